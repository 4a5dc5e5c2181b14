"""Store token ids in raw binary shards for streaming to a trainer, with a perfect hash index for random access.

A store is a directory containing:

- ``shards/NNNNNNN.ids``: raw little-endian token ids, 16-bit if all ids fit and 32-bit otherwise. Read in file name
  order, the shards contain the documents in ascending key order, each followed by the end-of-document token.
- ``index/NNNNNNN.mph``: the index, hash-partitioned by document. Each partition contains its key count, the pilots of
  a minimal perfect hash, and one ``SLOT_DTYPE`` record per key with its fingerprint and the document's location.
- ``catalog/``: Parquet rows with each document's ``key`` and ``occurrence``, for listing the store's contents.
- ``manifest.json``: the commit marker. It is written last, so a store without it is incomplete.

Tasks write to temporary files through Arrow's file systems and then rename them. Every task attempt produces the same
bytes, so writes are idempotent under executor loss and speculative execution. A failed attempt deletes its temporary
file; a hard-killed attempt leaves it behind with an underscore-prefixed name.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.functions.columns import quoted
from eventledger.llm import perfect_hash
from eventledger.llm.frames import sanitize_text
from eventledger.llm.token_encoding import Encoder, get_token_id_dtype
from eventledger.llm.words import get_utf8_buffers
from eventledger.llm.workers import prepare_workers, release_memory, iter_slices
from eventledger.operators.running import running
from eventledger.sources import files

SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i4"),
        ("n_tokens", "<u4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)

_LOCATION_FIELDS = ("shard", "n_tokens", "offset", "start")
# The SHA-256 digest of a document's lookup key, interpreted as four independent hashes.
_DIGEST_DTYPE = np.dtype(
    [("part", ">u8"), ("first", ">u8"), ("second", ">u8"), ("fingerprint", ">u8")]
)
_COUNT_DTYPE = np.dtype("<i8")
_KEYS_PER_PARTITION = 250_000
_TOKENS_PER_READ = 1 << 20
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. Documents are identified by key and ``occurrence``, a 0-based index within each key."""

    folder: str
    id_type: str
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open the store at a URI or absolute path. Does not require a Spark session."""
        with _open_input_file(folder, _MANIFEST) as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, key: int | str | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes four small reads regardless of store size."""
        lookup_key = f"{occurrence}" if key is None else f"{occurrence}:{key}"
        digest = np.frombuffer(
            hashlib.sha256(lookup_key.encode()).digest(), _DIGEST_DTYPE
        )
        slots, found = self._probe(
            (int(digest["part"][0]) >> 4) % self.index_parts, digest
        )
        if not found[0]:
            return None
        with _open_input_file(
            self.folder, _get_shard_path(slots["shard"][0])
        ) as shard_file:
            return _read_array_slice(
                shard_file,
                0,
                np.dtype(self.id_type),
                int(slots["offset"][0]),
                int(slots["n_tokens"][0]),
            )

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return the ``key`` and ``occurrence`` of every document."""
        return spark.read.parquet(f"{unquote(self.folder)}/catalog").select(
            "key", "occurrence"
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up and read the document for each distinct ``key`` and ``occurrence`` in ``keys_df``.

        Adds ``start`` (the total token count of all preceding documents), ``n_tokens``, and ``ids`` as little-endian
        unsigned 32-bit integers. Unmatched keys are dropped. Reads of nearby documents are coalesced.
        """
        prepare_workers(keys_df.sparkSession)
        key_schema = (
            f"key {keys_df.schema['key'].dataType.simpleString()}, occurrence bigint"
        )
        lookups_df = _with_digest(
            keys_df.select("key", F.col("occurrence").cast("long")).distinct(),
            self.index_parts,
        )
        partitioned_df = lookups_df.repartition(
            self.index_parts, "part"
        ).sortWithinPartitions("part")
        locations_df = partitioned_df.mapInArrow(
            self._locate,
            ", ".join([key_schema, *(f"{field} bigint" for field in _LOCATION_FIELDS)]),
        )
        reads_df = locations_df.withColumn(
            "read", F.expr(f"offset div {_TOKENS_PER_READ}")
        )
        read_groups = reads_df.repartition(self.index_parts, "shard", "read").groupBy(
            "shard", "read"
        )
        return read_groups.applyInArrow(
            lambda group: self._load(group),
            f"{key_schema}, start bigint, n_tokens bigint, ids binary",
        )

    def _probe(
        self, partition_id: int, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index slot for each digest and a mask of matching fingerprints."""
        with _open_input_file(
            self.folder, _get_index_partition_path(partition_id)
        ) as index_file:
            num_keys = int(_read_array_slice(index_file, 0, _COUNT_DTYPE, 0, 1)[0])
            if not num_keys:
                return np.zeros(len(digests), SLOT_DTYPE), np.zeros(len(digests), bool)
            first_hashes = digests["first"].astype(np.uint64)
            second_hashes = digests["second"].astype(np.uint64)
            pilots = _read_at_indices(
                index_file,
                _COUNT_DTYPE.itemsize,
                perfect_hash.PILOT,
                perfect_hash.bucket_of(first_hashes, num_keys),
            )
            slots_offset = (
                _COUNT_DTYPE.itemsize
                + perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT.itemsize
            )
            slots = _read_at_indices(
                index_file,
                slots_offset,
                SLOT_DTYPE,
                perfect_hash.slot_of(first_hashes, second_hashes, pilots, num_keys),
            )
        return slots, slots["fingerprint"] == digests["fingerprint"]

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, start, count in zip(
                *np.unique(
                    batch["part"].to_numpy(), return_index=True, return_counts=True
                )
            ):
                lookups = batch.slice(start, count)
                slots, found = self._probe(
                    partition_id, _unpack_digests(lookups["digest"])
                )
                location_columns = {
                    field: slots[field].astype(np.int64) for field in _LOCATION_FIELDS
                }
                key_columns = {
                    "key": lookups["key"],
                    "occurrence": lookups["occurrence"],
                }
                yield pa.record_batch(key_columns | location_columns).filter(found)

    def _load(self, locations: pa.Table) -> pa.Table:
        starts = locations["offset"].to_numpy()
        min_offset = int(starts.min())
        ends = starts + locations["n_tokens"].to_numpy()
        with _open_input_file(
            self.folder, _get_shard_path(locations["shard"][0].as_py())
        ) as shard_file:
            token_ids = _read_array_slice(
                shard_file,
                0,
                np.dtype(self.id_type),
                min_offset,
                int(ends.max()) - min_offset,
            ).astype("<u4")
        documents = [
            token_ids[start:end].tobytes()
            for start, end in zip(starts - min_offset, ends - min_offset)
        ]
        return locations.select(
            ["key", "occurrence", "start", "n_tokens"]
        ).append_column("ids", pa.array(documents))


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    shard_text_bytes: int = 256 << 20,
) -> TokenStore:
    """Tokenize documents with a ``tokenizers`` definition and write a new store. ``folder`` must be empty or absent.

    Keys are integers or strings. Null keys sort last, and duplicate keys are ordered by text hash. Null or empty text
    is encoded as just ``end_id``. Each shard covers about ``shard_text_bytes`` of text, or less if needed to use all
    cores; rows sharing a key, even exact duplicates, may span multiple shards. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(folder)
    prepare_workers(spark)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    input_df = docs_df.select(
        F.col(quoted(key)).alias("key"),
        F.col(quoted(text)).cast("string").alias("text"),
    )
    num_docs, text_bytes = input_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    num_shards = max(
        -(-text_bytes // shard_text_bytes), 2 * spark.sparkContext.defaultParallelism
    )
    store = TokenStore(
        files.qualify_path(spark, folder), get_token_id_dtype(definition, end_id), 0
    )

    # Salt with the input partition id so range partitioning can split duplicate rows. Their order does not matter.
    input_df = input_df.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("key"), "content"]
    sorted_df = input_df.repartitionByRange(
        num_shards, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys, "text")
    sorted_df = sorted_df.select("key", sanitize_text("text").alias("text"))
    schema = f"key {input_df.schema['key'].dataType.simpleString()}, shard bigint, offset bigint, n_tokens bigint"
    with files.scratch_folder(spark, "token-store") as scratch_dir:
        write_shard = partial(_write_shard, store, definition, end_id)
        locations_df = files.materialize(
            sorted_df.mapInArrow(write_shard, schema), scratch_dir
        )
        add_running_totals = partial(running, order=["offset"], segment=F.col("shard"))
        cumulative_df = files.materialize(
            add_running_totals(locations_df, [], sums={"reached": "n_tokens"}),
            scratch_dir,
        )
        numbered_df = add_running_totals(cumulative_df, ["key"], sums={"seen": "1L"})
        catalog_df = numbered_df.withColumns(
            {"occurrence": F.expr("seen - 1"), "start": F.expr("reached - n_tokens")}
        )
        catalog_df.select("key", "occurrence", *_LOCATION_FIELDS).write.parquet(
            f"{folder}/catalog"
        )

    store = replace(
        store, index_parts=max(num_shards, -(-num_docs // _KEYS_PER_PARTITION))
    )
    entries_df = _with_digest(
        spark.read.parquet(f"{folder}/catalog"), store.index_parts
    ).select("part", "digest", *_LOCATION_FIELDS)
    # Add a placeholder row per index partition so that empty partitions are still written.
    entries_df = entries_df.unionByName(
        spark.range(store.index_parts).toDF("part"), allowMissingColumns=True
    )
    key_counts_df = entries_df.groupBy("part").applyInArrow(
        lambda group: _write_index_partition(store, group), "keys bigint"
    )
    if key_counts_df.agg(F.sum("keys")).first()[0] != num_docs:
        raise RuntimeError("The documents changed while their tokens were written.")
    manifest = {"id_type": store.id_type, "index_parts": store.index_parts}
    files.publish_text(spark, folder, _MANIFEST, json.dumps(manifest))
    return store


def _write_shard(
    store: TokenStore, definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a sorted partition, stream it to its shard, and yield each document's location."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    encoder = Encoder(definition, store.id_type)
    with _open_atomic_output(store.folder, _get_shard_path(shard_id)) as shard_file:
        for batch in chain([first_batch], batches):
            byte_offsets = [np.array([shard_file.tell()])]
            for texts in iter_slices(batch["text"]):
                token_bytes, offsets = get_utf8_buffers(encoder.encode(texts, end_id))
                byte_offsets.append(shard_file.tell() + offsets[1:])
                shard_file.write(token_bytes)
            offsets = np.concatenate(byte_offsets) // np.dtype(store.id_type).itemsize
            location_columns = {
                "shard": np.full(len(batch), shard_id),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch({"key": batch["key"], **location_columns})
    del encoder
    release_memory()


def _write_index_partition(store: TokenStore, entries: pa.Table) -> pa.Table:
    """Build and write one index partition, and return its key count."""
    partition_id = entries["part"][0].as_py()
    entries = entries.drop_null()
    digests = _unpack_digests(entries["digest"].combine_chunks())
    first_hashes = digests["first"].astype(np.uint64)
    second_hashes = digests["second"].astype(np.uint64)
    pilots = perfect_hash.find_pilots(first_hashes, second_hashes)
    slot_indices = perfect_hash.slot_of(
        first_hashes,
        second_hashes,
        pilots[perfect_hash.bucket_of(first_hashes, len(first_hashes))],
        len(first_hashes),
    )
    slots = np.zeros(len(slot_indices), SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = digests["fingerprint"]
    for field in _LOCATION_FIELDS:
        slots[field][slot_indices] = entries[field].to_numpy()
    with _open_atomic_output(
        store.folder, _get_index_partition_path(partition_id)
    ) as index_file:
        index_file.write(
            np.array(len(slots), _COUNT_DTYPE).tobytes()
            + pilots.tobytes()
            + slots.tobytes()
        )
    return pa.table({"keys": [len(slots)]})


def _with_digest(keys_df: DataFrame, num_partitions: int) -> DataFrame:
    digest = F.sha2(F.concat_ws(":", "occurrence", F.col("key").cast("string")), 256)
    partition_id = (
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % num_partitions
    )
    return keys_df.withColumns({"digest": F.unhex(digest), "part": partition_id})


def _unpack_digests(column: pa.Array) -> np.ndarray:
    return get_utf8_buffers(column)[0].view(_DIGEST_DTYPE)


def _get_shard_path(shard_id: int) -> str:
    return f"shards/{shard_id:07d}.ids"


def _get_index_partition_path(partition_id: int) -> str:
    return f"index/{partition_id:07d}.mph"


def _read_array_slice(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, start: int, count: int
) -> np.ndarray:
    """Read ``count`` elements from index ``start`` of the array stored at byte ``base_offset``."""
    return np.frombuffer(
        file.read_at(count * dtype.itemsize, base_offset + start * dtype.itemsize),
        dtype,
        count,
    )


def _read_at_indices(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Return the elements at ``indices`` using a single range read from the lowest index to the highest."""
    min_index = int(indices.min())
    return _read_array_slice(
        file, base_offset, dtype, min_index, int(indices.max()) + 1 - min_index
    )[indices - min_index]


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    file_system, root = pyarrow.fs.FileSystem.from_uri(folder)
    return file_system.open_input_file(f"{root}/{name}")


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, root = pyarrow.fs.FileSystem.from_uri(folder)
    parent_dir = f"{root}/{name}".rpartition("/")[0]
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(temp_path) as stream:
            yield stream
        file_system.move(temp_path, f"{root}/{name}")
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
