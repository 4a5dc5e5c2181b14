"""Build shingle sets and compute a cheap upper bound on how many shingles each text shares with other texts.

Shingles are compared by 64-bit hash. The probability of a collision between two sets of ten thousand shingles is below
one in 10^11.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.llm.words import (
    WHITESPACE_WORD_RULE,
    hash_texts,
    mark_adjacent_duplicates,
    mark_run_starts,
)
from eventledger.llm.workers import compute_partial_aggregates

# If a retried task's shuffle output differs from that of its lost attempt, Spark reruns all readers or fails the job.
CONSISTENT_RETRIES = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_POSTINGS_PER_SHARD = 1 << 20
_OWNER_HASH_BITS = 36
_OWNER_HASH_MASK = np.uint64((1 << _OWNER_HASH_BITS) - 1)
_MULTIPLE_OWNERS = np.uint64(0)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the shingle count per text.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = WHITESPACE_WORD_RULE.split(texts)
    hashes = words.shingles(width)
    ends = words.offsets[:-1] + np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = [
        np.sort(hashes[start:end])
        for start, end in zip(words.offsets.tolist(), ends.tolist())
    ]
    sets = [shingles[mark_run_starts(shingles)] for shingles in sorted_shingles]
    return np.concatenate([hashes[:0], *sets]), np.fromiter(
        map(len, sets), np.int64, len(sets)
    )


def compute_owner_hashes(texts: pa.Array) -> np.ndarray:
    """Return a truncated, nonzero hash of each text."""
    return np.maximum(hash_texts(texts) & _OWNER_HASH_MASK, 1)


def compute_shared_shingle_bounds(
    docs: DataFrame, text: Column, width: int, total_shingles: int
) -> DataFrame:
    """Return ``shared`` per ``owner`` hash: an upper bound on how many of the text's shingles occur in other texts.

    This is the only step that shuffles every shingle in the corpus, so each is sent as an eight-byte posting (part of
    the shingle hash plus the owner hash), packed into blocks. Truncated-hash collisions and duplicate texts can only
    increase the bound. A shingle shared within a batch is resolved locally and emitted once, so a phrase that occurs
    in every document does not cause skew. The shard count is derived from ``total_shingles``.

    Block contents depend on how texts are batched, and a shuffled input can change order when it is recomputed. Blocks
    from different task attempts must not be mixed, so compute the result with ``CONSISTENT_RETRIES`` set.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(total_shingles // _POSTINGS_PER_SHARD, 4 * num_partitions)

    def pack_postings(texts: pa.Array) -> list[list]:
        texts = texts.unique()
        (shingles, sizes), owner_hashes = build_shingle_sets(
            texts, width
        ), compute_owner_hashes(texts)
        order = np.argsort(shingles.view(np.uint64))
        shingles = shingles.view(np.uint64)[order]
        owners = np.repeat(owner_hashes, sizes)[order]
        is_shared = mark_adjacent_duplicates(shingles)
        is_first = mark_run_starts(shingles)
        postings = (
            shingles << _OWNER_HASH_BITS | np.where(is_shared, _MULTIPLE_OWNERS, owners)
        )[is_first]
        shard_ids = (shingles[is_first] >> 32) * np.uint64(num_shards) >> 32
        starts = np.flatnonzero(mark_run_starts(shard_ids))
        blocks = [
            postings[start:end].tobytes()
            for start, end in pairwise([*starts.tolist(), len(postings)])
        ]
        # Shards with negative ids hold the owners of shingles that are already known to be shared.
        return [
            [*shard_ids[starts].tolist(), ~(int(owner_hashes.sum()) % num_shards)],
            [*blocks, np.sort(owners[is_shared]).tobytes()],
        ]

    def get_shared_owners(shard: pa.Table) -> pa.Table:
        postings = np.frombuffer(b"".join(shard["postings"].to_pylist()), np.uint64)
        if shard["shard"][0].as_py() >= 0:
            postings = np.sort(postings)
            starts = np.flatnonzero(mark_run_starts(postings >> _OWNER_HASH_BITS))
            ends = np.append(starts[1:], len(postings))
            postings = (
                postings[
                    np.repeat(postings[starts] != postings[ends - 1], ends - starts)
                ]
                & _OWNER_HASH_MASK
            )
        return pa.table(
            {"owner": postings[postings != _MULTIPLE_OWNERS].view(np.int64)}
        )

    by_shard = compute_partial_aggregates(
        docs, text, pack_postings, "shard bigint, postings binary"
    ).groupBy("shard")
    return (
        by_shard.applyInArrow(get_shared_owners, "owner bigint")
        .groupBy("owner")
        .agg(F.count("*").alias("shared"))
    )
