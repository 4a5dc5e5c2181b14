"""Index storage: one typed table per alias and event, the child contract registry, and holding tables for logs."""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventledger.functions.columns import integer_divide
from eventledger.index import routing, typed
from eventledger.index.routing import DECODED_COLUMN, LOG_KEY
from eventledger.operators.fold import Fold
from eventledger.operators.joins import filter_without_pushdown, union_all
from eventledger.session import run_concurrently
from eventledger.sources import files
from eventledger.sources.block_ranges import ALL_BLOCKS, BlockRanges
from eventledger.sources.ledger import Ledger, create_literal_df
from eventledger.sources.manifest import COMMON_FIELDS, EventTable, Manifest
from eventledger.sources.schemas import EVENT_SCHEMAS, SCHEMAS
from eventledger.sources.table_set import Draft, TableSet, Version

CHILDREN = "children"
QUARANTINE = "quarantine"
UNCLAIMED = "unclaimed_logs"
HEADERLESS = "headerless_logs"
ORPHANED = "orphaned_logs"
WAITING = "waiting_logs"

# Files are clustered by table, chain and ranges of this many blocks, so that Parquet statistics can prune them.
BLOCKS_PER_CLUSTER = 131_072
# Small files of low-volume events are coalesced up to this size.
_MIN_FILE_BYTES = 4 * 1024**2

HOLDING_TABLES = {
    QUARANTINE: "Malformed logs of indexed events, as they were received.",
    UNCLAIMED: "Logs that look like a child's, from before any known creation of their emitter.",
    HEADERLESS: "Logs of heights that have no header yet.",
    ORPHANED: "Logs of blocks that are not the canonical one of their height.",
}
_PAYLOAD_COLUMNS = ("topics", "data_hex", DECODED_COLUMN)
_QUARANTINE_SCHEMA = f"{SCHEMAS['raw_logs']}, status string"
_HOLDING_TABLE_SCHEMA = f"{_QUARANTINE_SCHEMA}, {DECODED_COLUMN} array<string>"
_LOCATION_SCHEMA = """
    chain_id bigint, block_number bigint, block_hash string, log_index bigint, tx_hash string, address string"""


class EventIndex:
    """Reader for one version of an index. The index stores the manifest that it was built with."""

    def __init__(self, version: Version):
        if "manifest" not in version.notes:
            raise FileNotFoundError(f"There is no index at {version.root}.")
        self.version = version
        self.manifest = Manifest.from_dict(version.notes["manifest"])

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "EventIndex":
        """Open the latest version of the index in a folder."""
        return cls(TableSet(spark, folder))

    @property
    def last_blocks(self) -> dict[int, int]:
        """The highest indexed block per chain, whether or not it contains an event."""
        return {
            int(chain_id): block
            for chain_id, block in self.version.notes.get("last_blocks", {}).items()
        }

    def status(self, chain_heads: DataFrame) -> DataFrame:
        """Return ``as_of`` (the last indexed block), ``tip``, ``lag_blocks`` and ``sealed_through`` per indexed chain.

        A stale tip gives a lag of 0. All but ``as_of`` are null for a chain without a head.
        """
        progress_rows = [
            {"chain_id": chain_id, "as_of": block}
            for chain_id, block in self.last_blocks.items()
        ]
        chains = create_literal_df(
            self.version.spark, progress_rows, "chain_id bigint, as_of bigint"
        )
        return chains.join(chain_heads, "chain_id", "left").selectExpr(
            "chain_id",
            "as_of",
            "tip",
            "if(as_of > tip, 0, tip - as_of) AS lag_blocks",
            "if(as_of < finalized, as_of, finalized) AS sealed_through",
        )

    def table(self, name: str) -> DataFrame:
        """Read a table by name, such as ``liquidity_vault__fast_filled``, ``children`` or ``quarantine``."""
        return self.version.read(name)

    def events(self, blocks: BlockRanges = ALL_BLOCKS) -> DataFrame:
        """Return the rows of all event tables in decoded form."""
        groups = _group_by_compatible_schema(self.manifest.tables.values())
        return union_all(
            typed.typed_to_decoded(self._scan(group, blocks), group) for group in groups
        )

    def as_logs(self, blocks: BlockRanges) -> DataFrame:
        """Return the event and holding table rows in ``blocks`` as logs for reclassification, with ``table_name``."""
        topics_sql = typed.case_by_table_sql(
            {
                t.name: f"array('{t.event.topic0}')"
                for t in self.manifest.tables.values()
            }
        )
        events = (
            self.events(blocks)
            .withColumn("topics", F.expr(topics_sql))
            .withColumnRenamed("param_values", DECODED_COLUMN)
        )
        holding_logs = self.version.read_together(
            list(HOLDING_TABLES), _HOLDING_TABLE_SCHEMA, blocks
        )
        return union_all([holding_logs.drop("status"), events.drop("_seq")])

    def locations(
        self, *other_tables: str, blocks: BlockRanges = ALL_BLOCKS
    ) -> DataFrame:
        """Return ``table_name``, position, hashes and address for all stored events and logs in ``other_tables``."""
        return self.version.read_together(
            [*self.manifest.tables, *other_tables], _LOCATION_SCHEMA, blocks
        )

    def growth_since(self, previous_index: "EventIndex") -> DataFrame:
        """Return ``rows_before`` and ``rows_after`` counts per chain and event table, including empty tables."""
        chain_ids = {binding.chain_id for binding in self.manifest.bindings}
        chain_tables = [
            {"chain_id": chain_id, "table_name": name}
            for chain_id in chain_ids
            for name in self.manifest.tables_on(chain_id)
        ]
        count_agg = Fold(
            keys=("chain_id", "table_name"), sums=("rows_before", "rows_after")
        )
        count_inputs = [
            create_literal_df(
                self.version.spark, chain_tables, "chain_id bigint, table_name string"
            ),
            previous_index.locations().selectExpr(*count_agg.keys, "1 AS rows_before"),
            self.locations().selectExpr(*count_agg.keys, "1 AS rows_after"),
        ]
        return count_agg.of(union_all(count_inputs)).fillna(0)

    def ledger(
        self, blocks: BlockRanges = ALL_BLOCKS, **other_tables: DataFrame
    ) -> Ledger:
        """Expose the events as a ``Ledger`` for the views, together with other tables such as ``chain_heads``."""

        def load_table(name: str) -> DataFrame:
            if name not in EVENT_SCHEMAS:
                return other_tables[name]
            groups = _group_by_compatible_schema(
                t
                for t in self.manifest.tables.values()
                if typed.get_ledger_table_name(t) == name
            )
            return union_all(
                typed.typed_to_ledger(self._scan(group, blocks), group, name)
                for group in groups
            )

        return Ledger(load_table)

    def _scan(self, tables: list[EventTable], blocks: BlockRanges) -> DataFrame:
        column_types = {name: data_type for name, data_type, _ in COMMON_FIELDS}
        column_types |= {
            field.name: field.dataType for table in tables for field in table.schema
        }
        schema = StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )
        return self.version.read_together(
            [table.name for table in tables], schema, blocks
        )


def declare_tables(draft: Draft, manifest: Manifest) -> None:
    """Record the manifest and create an empty table for each one missing from the index."""
    draft.notes["manifest"] = manifest.to_dict()
    draft.declare(
        CHILDREN,
        routing.CHILDREN_SCHEMA,
        "The contracts that factories have created.",
        routing.CHILD_KEY,
    )
    for name, description in HOLDING_TABLES.items():
        schema = _QUARANTINE_SCHEMA if name == QUARANTINE else _HOLDING_TABLE_SCHEMA
        draft.declare(name, schema, description, by_blocks=True)
    for name, table in manifest.tables.items():
        draft.declare(name, table.schema, table.description, by_blocks=True)


def assign_tables(classified_logs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the classified logs that the index stores, each with its target ``table_name``.

    These are events, malformed logs, and logs that may be accepted once a later header or factory log
    arrives. Only logs routed to holding tables keep their raw payload.
    """
    status = F.col("status")
    is_child = F.col("contract_alias").isin(manifest.templates)
    is_before_creation = (status == "unknown_address") | (
        is_child & (status == "too_early")
    )
    has_template_topic = routing.has_topic_of(manifest.template_routes)
    is_event = status == routing.ACCEPTED
    table_name = (
        F.when(is_event, F.col("table_name"))
        .when(status == "malformed", QUARANTINE)
        .when(status == "no_header", HEADERLESS)
        .when(status == "orphaned", ORPHANED)
        .when(is_before_creation & has_template_topic, UNCLAIMED)
    )
    assigned = classified_logs.withColumns(
        {
            "table_name": table_name,
            "address": F.when(is_event, F.col("emitter")).otherwise(F.col("address")),
            "block_timestamp": F.when(is_event, F.col("block_timestamp")),
            **{
                name: F.when(~is_event, F.col(name))
                for name in classified_logs.columns
                if name in _PAYLOAD_COLUMNS
            },
        }
    ).drop("emitter", "contract_alias")
    return filter_without_pushdown(assigned, F.isnotnull("table_name"))


def append_assigned(draft: Draft, manifest: Manifest, assigned: DataFrame) -> None:
    """Append decoded events, or the output of ``assign_tables``, to the tables named in ``table_name``.

    The logs are read, decoded and shuffled once, into one staging partition per table. Each partition is then cast
    to its table's schema, so the work does not grow with the number of tables.
    """
    spark = draft.spark
    clustered = (
        assigned.withColumn(
            "cluster", integer_divide("block_number", BLOCKS_PER_CLUSTER)
        )
        .hint("rebalance", "table_name", "chain_id", "cluster")
        .drop("cluster")
        .sortWithinPartitions("table_name", "chain_id", "block_number", "log_index")
    )
    staged_schema = (
        f"{_HOLDING_TABLE_SCHEMA}, block_timestamp bigint, param_values array<string>"
    )

    with files.scratch_folder(spark, "decoded") as staging_dir:
        clustered.write.partitionBy("table_name").parquet(f"{staging_dir}/rows")

        def append_partition(partition: str) -> None:
            name = partition.removeprefix("table_name=")
            partition_path = f"{staging_dir}/rows/{partition}"
            file_count = math.ceil(
                files.get_folder_size(spark, partition_path) / _MIN_FILE_BYTES
            )
            df = (
                spark.read.schema(staged_schema)
                .parquet(partition_path)
                .coalesce(file_count)
            )
            if name in HOLDING_TABLES:
                draft.append(name, df.selectExpr(*draft.schema(name).names))
            else:
                draft.append(name, typed.decoded_to_typed(df, manifest.tables[name]))

        run_concurrently(
            spark,
            [
                partial(append_partition, partition)
                for partition in files.list_folder(spark, f"{staging_dir}/rows")
            ],
        )


def remove_assigned(draft: Draft, assigned: DataFrame, blocks: BlockRanges) -> None:
    """Delete the given logs from the tables named in ``table_name``. All of them must fall within ``blocks``."""

    def delete_from_table(name: str) -> None:
        draft.delete(
            name, assigned.filter(F.col("table_name") == name).select(*LOG_KEY), blocks
        )

    run_concurrently(
        draft.spark,
        [
            partial(delete_from_table, name)
            for (name,) in assigned.select("table_name").distinct().collect()
        ],
    )


def compact_index(spark: SparkSession, folder: str) -> None:
    """Compact each event table written by multiple batches, range-partitioning it by chain and position."""
    tables = TableSet(spark, folder)
    fragmented_tables = [
        name
        for name in EventIndex(tables).manifest.tables
        if len(tables.folders(name)) > 1
    ]
    with tables.draft() as draft:
        run_concurrently(
            spark,
            [
                partial(draft.compact, name, ["chain_id", "_seq"])
                for name in fragmented_tables
            ],
        )


def _group_by_compatible_schema(tables: Iterable[EventTable]) -> list[list[EventTable]]:
    """Group tables whose shared columns match in case and data type, so that each group can be read in one scan."""
    groups: list[tuple[dict, list[EventTable]]] = [({}, [])]
    for table in tables:
        columns = {
            field.name.lower(): (field.name, field.dataType) for field in table.schema
        }
        for group_columns, group_tables in groups:
            if all(
                group_columns.get(name, column) == column
                for name, column in columns.items()
            ):
                group_columns.update(columns)
                group_tables.append(table)
                break
        else:
            groups.append((columns, [table]))
    return [group_tables for _, group_tables in groups]
