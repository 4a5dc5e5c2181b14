"""A set of Parquet tables with atomic multi-table commits.

Spark writes each batch of rows to a new folder, ``data/<table>/<unique name>``. A numbered manifest under
``versions/`` lists the folders that make up each table. Readers use the latest manifest, so a job's tables,
cursors and batch IDs are committed atomically, no matter where the job is interrupted.

Files are never overwritten or deleted. Concurrent readers are supported, but only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventledger.functions.columns import integer_divide
from eventledger.operators.joins import (
    choose_join_hint,
    build_key_filter,
    filter_by_keys,
)
from eventledger.sources import files
from eventledger.sources.block_ranges import (
    ALL_BLOCKS,
    BLOCKS_PER_BUCKET,
    BUCKET,
    BlockRanges,
)
from eventledger.sources.ledger import create_literal_df

# Small recent folders are compacted before a table exceeds this limit. The first (base) folder is never included.
MAX_FOLDERS = 16

# The result of one read is often reused by several queries.
_USES_PER_READ = 4
_VERSIONS_PER_FOLDER = 1000
_REVISION = "_revision"
_TOMBSTONE = "_withdrawn"
_FILE = "_file"


@dataclass(frozen=True)
class _Table:
    schema: str
    description: str = ""
    key: Sequence[str] = ()
    by_blocks: bool = False
    folders: Sequence[str] = ()
    dropped_files: Sequence[str] = ()


class Version:
    """A snapshot of the tables. ``notes`` holds small JSON metadata values committed with them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        tables: dict[str, _Table],
        notes: dict,
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.notes = notes
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def marks(self, name: str) -> dict[int, int]:
        """Return the per-chain high-water marks, such as cursors, stored under ``name`` in ``notes``."""
        return {
            int(chain_id): value for chain_id, value in self.notes.get(name, {}).items()
        }

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def description(self, name: str) -> str:
        """Return the table description. Column descriptions are in the schema's ``comment`` metadata."""
        return self._tables[name].description

    def schema(self, name: str) -> StructType:
        """Return the table schema."""
        return StructType.fromJson(json.loads(self._tables[name].schema))

    def folders(self, *names: str) -> list[str]:
        """Return the Parquet folder paths of the given tables."""
        return [
            f"{self.root}/data/{name}/{folder}"
            for name in names
            for folder in self._tables[name].folders
        ]

    def read(
        self,
        name: str,
        among: DataFrame | None = None,
        blocks: BlockRanges = ALL_BLOCKS,
    ) -> DataFrame:
        """Read a table. ``among`` and ``blocks`` filter on subsets of the key columns before any shuffle.

        Upserted tables are merged on read. Only the delta folders are shuffled to find each key's latest revision.
        The larger base folder is anti-joined against the delta keys, which are sized here and broadcast if small.
        """
        table = self._tables[name]
        key_filter = (lambda rows: rows) if among is None else build_key_filter(among)
        if not table.key:
            return key_filter(self._stored(name, table.folders, blocks))
        df = key_filter(self._stored(name, table.folders[:1], blocks))
        if len(table.folders) > 1:
            deltas = self._stored(name, table.folders[1:], blocks)
            hint = choose_join_hint(deltas.select(*table.key), _USES_PER_READ)
            deltas = key_filter(deltas)
            latest_revisions = (
                _get_latest_revisions(deltas, table.key)
                if len(table.folders) > 2
                else deltas
            )
            df = filter_by_keys(
                df, deltas.select(*table.key).hint(hint), "left_anti"
            ).union(latest_revisions)
        return _drop_tombstones(df)

    def read_together(
        self,
        names: Sequence[str],
        schema: StructType | str,
        blocks: BlockRanges = ALL_BLOCKS,
    ) -> DataFrame:
        """Read unkeyed tables with the same layout in one scan, adding ``table_name``. Missing columns are null."""
        df = self._scan(
            {name: self._tables[name].folders for name in names},
            _to_struct_type(schema),
            blocks,
        )
        return df.withColumn("table_name", F.substring_index(_FILE, "/", 1)).drop(_FILE)

    def _stored(
        self, name: str, folders: Sequence[str], blocks: BlockRanges = ALL_BLOCKS
    ) -> DataFrame:
        schema = self.schema(name)
        if self._tables[name].key:
            schema = schema.add(_REVISION, "integer").add(_TOMBSTONE, "boolean")
        return self._scan({name: folders}, schema, blocks).drop(_FILE)

    def _scan(
        self,
        folders: Mapping[str, Sequence[str]],
        schema: StructType,
        blocks: BlockRanges,
    ) -> DataFrame:
        """Scan the given folders of each table, adding each row's file path relative to ``data``."""
        paths = [
            f"{self.root}/data/{name}/{folder}"
            for name, subfolders in folders.items()
            for folder in subfolders
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema).withColumn(
                _FILE, F.lit("")
            )
        if any(self._tables[name].by_blocks for name in folders):
            # This option lets partition discovery treat each folder as a separate root.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            df = blocks.select(
                reader.schema(StructType([*schema]).add(BUCKET, "long")).parquet(*paths)
            )
            df = df.withColumn(_FILE, F.substring_index("_metadata.file_path", "/", -5))
            df = df.to(StructType([*schema]).add(_FILE, "string"))
        else:
            df = blocks.select(self.spark.read.schema(schema).parquet(*paths))
            df = df.withColumn(_FILE, F.substring_index("_metadata.file_path", "/", -3))
        dropped_files = [
            file for name in folders for file in self._tables[name].dropped_files
        ]
        return df.filter(~F.col(_FILE).isin(dropped_files)) if dropped_files else df


class Draft(Version):
    """The uncommitted next version. It reads its own writes, and different tables may be written concurrently."""

    def declare(
        self,
        name: str,
        schema: StructType | str,
        description: str = "",
        key: Sequence[str] = (),
        by_blocks: bool = False,
    ) -> None:
        """Create an empty table if it does not exist.

        A table with a ``key`` supports upserts. ``by_blocks`` partitions the table by chain and block bucket.
        """
        self._tables.setdefault(
            name,
            _Table(_to_struct_type(schema).json(), description, tuple(key), by_blocks),
        )

    def raise_marks(self, name: str, values: Mapping[int, int | None]) -> None:
        """Advance the per-chain high-water marks stored under ``name``. Lower and ``None`` values are ignored."""
        marks = self.notes.setdefault(name, {})
        for chain_id, value in values.items():
            if value is not None:
                marks[str(chain_id)] = max(value, marks.get(str(chain_id), value))

    def clear(self, name: str) -> None:
        """Truncate a table."""
        self._tables[name] = replace(self._tables[name], folders=(), dropped_files=())

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table."""
        self.declare(name, rows.schema)
        self._make_room(name)
        self._write(name, rows)

    def last_written(self, name: str) -> DataFrame:
        """Return the rows from the table's most recent write."""
        table = self._tables[name]
        df = self._stored(name, table.folders[-1:])
        return _drop_tombstones(df) if table.key else df

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows, read back from storage."""
        self.declare(name, rows.schema)
        self.clear(name)
        if key := self._tables[name].key:
            return self.upsert(name, rows, key)
        self.append(name, rows)
        return self.last_written(name)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        withdrawn: str = "false",
        gone: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same key, and return them read back from storage.

        Rows matching the ``withdrawn`` predicate are written as tombstones that delete their key. Keys in ``gone``
        are also deleted unless ``rows`` supplies a replacement. Nothing else is written.
        """
        self.declare(name, rows.schema)
        if self._tables[name].folders and tuple(key) != tuple(self._tables[name].key):
            raise ValueError(f"{name} was not written with the key {', '.join(key)}.")
        self._tables[name] = replace(self._tables[name], key=tuple(key))
        self._make_room(name)
        changes = rows.selectExpr("*", f"({withdrawn}) IS TRUE AS {_TOMBSTONE}")
        if gone is not None:
            changes = changes.unionByName(
                gone.selectExpr(*key, f"true AS {_TOMBSTONE}"), allowMissingColumns=True
            )
        self._write(name, changes)
        return self.last_written(name)

    def delete(
        self, name: str, keys: DataFrame, blocks: BlockRanges = ALL_BLOCKS
    ) -> None:
        """Delete rows matching ``keys`` from an unkeyed table, rewriting only the affected files.

        ``blocks`` is used for file pruning and must cover all matching rows.
        """
        table = self._tables[name]
        df, pruned = (
            self._scan({name: table.folders}, self.schema(name), ranges)
            for ranges in (ALL_BLOCKS, blocks)
        )
        if affected := [
            file
            for (file,) in filter_by_keys(pruned, keys)
            .select(_FILE)
            .distinct()
            .collect()
        ]:
            self._tables[name] = replace(
                table, dropped_files=(*table.dropped_files, *affected)
            )
            self.append(
                name,
                filter_by_keys(
                    df.filter(F.col(_FILE).isin(affected)), keys, "left_anti"
                ).drop(_FILE),
            )

    def compact(self, name: str, cluster_by: Sequence[str] = ()) -> None:
        """Compact a table into one folder of well-sized files, optionally range-partitioned by ``cluster_by``."""
        df = self.read(name)
        if cluster_by:
            df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        self.replace(name, df)

    def _write(self, name: str, rows: DataFrame) -> None:
        table = self._tables[name]
        folder = uuid.uuid4().hex
        partition_columns = ("chain_id", BUCKET) if table.by_blocks else ()
        if table.key:
            rows = rows.withColumn(_REVISION, F.lit(len(table.folders)))
        if partition_columns:
            rows = rows.withColumn(
                BUCKET, integer_divide("block_number", BLOCKS_PER_BUCKET)
            )
            rows = rows.sortWithinPartitions(*partition_columns, "block_number")
        rows.write.partitionBy(*partition_columns).parquet(
            f"{self.root}/data/{name}/{folder}"
        )
        self._tables[name] = replace(table, folders=(*table.folders, folder))

    def _make_room(self, name: str) -> None:
        """Compact recent folders, stopping at one larger than their combined size to limit write amplification."""
        table = self._tables[name]
        if len(table.folders) < MAX_FOLDERS:
            return
        sizes = [
            files.get_folder_size(self.spark, folder)
            for folder in self.folders(name)[1:]
        ]
        merge_count = 2
        while merge_count < len(sizes) and sizes[-merge_count - 1] <= sum(
            sizes[-merge_count:]
        ):
            merge_count += 1
        retained_folders = table.folders[:-merge_count]
        df = self._stored(name, table.folders[-merge_count:])
        dropped_files = [
            file
            for file in table.dropped_files
            if file.split("/")[1] in retained_folders
        ]
        self._tables[name] = replace(
            table, folders=retained_folders, dropped_files=dropped_files
        )
        self._write(name, _get_latest_revisions(df, table.key) if table.key else df)


class TableSet(Version):
    """The tables under ``root``, pinned to the version this handle opened or last committed."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, 0, {}, {})
        for group in reversed(files.list_folder(spark, f"{root}/versions")):
            if versions := files.list_folder(spark, f"{root}/versions/{group}"):
                manifest = json.loads(
                    files.read_text(spark, f"{root}/versions/{group}/{versions[-1]}")
                )
                self.number = manifest["number"]
                self.notes = manifest["notes"]
                self._tables = {
                    name: _Table(**table) for name, table in manifest["tables"].items()
                }
                break

    @contextmanager
    def draft(self, from_scratch: bool = False) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it if the block succeeds and made changes.

        Raises ``FileExistsError`` if another writer has committed since this handle's version.
        """
        tables, notes = (
            ({}, {})
            if from_scratch
            else (dict(self._tables), copy.deepcopy(self.notes))
        )
        draft = Draft(self.spark, self.root, self.number + 1, tables, notes)
        yield draft
        if (tables, notes) != (self._tables, self.notes):
            manifest = {
                "number": draft.number,
                "notes": notes,
                "tables": {n: asdict(t) for n, t in tables.items()},
            }
            group_path = (
                f"{self.root}/versions/{draft.number // _VERSIONS_PER_FOLDER:09d}"
            )
            files.publish_text(
                self.spark,
                group_path,
                f"{draft.number:012d}.json",
                json.dumps(manifest),
            )
            self.number, self.notes, self._tables = draft.number, notes, tables

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and incomplete runs, for a retention job to expire."""
        data_dir = f"{self.root}/data"
        existing_folders = {
            f"{data_dir}/{name}/{folder}"
            for name in files.list_folder(self.spark, data_dir)
            for folder in files.list_folder(self.spark, f"{data_dir}/{name}")
        }
        return sorted(existing_folders - set(self.folders(*self.names())))


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _get_latest_revisions(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    is_latest = F.col(_REVISION) == F.max(_REVISION).over(Window.partitionBy(*key))
    return rows.withColumn(_REVISION, F.when(is_latest, F.col(_REVISION))).filter(
        F.isnotnull(_REVISION)
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(_TOMBSTONE)).drop(_REVISION, _TOMBSTONE)
