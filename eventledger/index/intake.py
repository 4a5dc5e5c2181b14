"""Ingest JSON Lines files from the landing zone into a raw logs table."""

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventledger.index import routing
from eventledger.operators.joins import filter_without_pushdown
from eventledger.sources import files
from eventledger.sources.json_logs import read_json_logs
from eventledger.sources.manifest import Binding
from eventledger.sources.table_set import TableSet

LOGS = "logs"
UNREADABLE = "unreadable_lines"


def ingest_json_logs(
    spark: SparkSession, landing_path: str, bindings: Iterable[Binding], folder: str
) -> TableSet:
    """Write the bound contracts' deduplicated logs to ``logs`` and corrupt records to ``unreadable_lines``.

    Hex strings are lowercased and ``copies`` counts each log's occurrences. Orphaned logs and malformed payloads are
    kept for the index to classify. Parsing dominates the cost, so it is done once and staged for both tables.
    """
    parsed_logs = routing.with_binding(read_json_logs(spark, landing_path), bindings)
    filtered_logs = filter_without_pushdown(
        parsed_logs, F.expr("NOT is_readable OR block_number >= start_block")
    ).selectExpr(
        *routing.LOG_KEY,
        "block_number",
        "tx_hash",
        "contract_alias",
        "emitter AS address",
        "transform(topics, topic -> lower(topic)) AS topics",
        "lower(data_hex) AS data_hex",
        "if(is_readable, NULL, line) AS line",
    )
    tables = TableSet(spark, folder)
    with files.scratch_folder(spark, "intake") as scratch_dir, tables.draft(
        from_scratch=True
    ) as draft:
        staged_logs = files.materialize(filtered_logs, scratch_dir)
        draft.replace(UNREADABLE, staged_logs.filter("line IS NOT NULL").select("line"))
        draft.replace(
            LOGS,
            routing.deduplicate_logs(staged_logs.filter("line IS NULL").drop("line")),
        )
    return tables
