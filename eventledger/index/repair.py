"""Repair a stored index after a chain reorganization (reorg)."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.index import ingest, routing
from eventledger.index.routing import HEIGHT_KEY, LOG_KEY
from eventledger.index.store import (
    CHILDREN,
    HOLDING_TABLES,
    EventIndex,
    append_assigned,
    assign_tables,
    remove_assigned,
)
from eventledger.operators.joins import lookup_join, union_all
from eventledger.session import run_concurrently
from eventledger.sources import files
from eventledger.sources.block_ranges import BlockRanges
from eventledger.sources.table_set import TableSet

_EVENT_KEY = [*LOG_KEY, "table_name"]
_REPORT_COLUMNS = (
    "chain_id",
    "block_hash",
    "log_index",
    "block_number",
    "tx_hash",
    "address",
    "table_name",
    "change",
)


def repair_index(
    logs: DataFrame,
    headers: DataFrame,
    folder: str,
    since: Mapping[int, int] | None = None,
) -> DataFrame:
    """Reconcile an index with the canonical headers and return the events ``removed`` or ``added``.

    ``logs`` holds the raw logs that the index covers, and ``headers`` all fetched headers, including orphaned ones.
    ``since`` optionally maps each chain to the lowest block that may have changed, such as the finalized block at the
    last repair; older blocks are then not read.

    Only two kinds of log are reprocessed: those at a height with more than one block hash, and those of a child
    contract whose creation was added, removed or moved. Only files containing a removed event are rewritten, and no
    new version is committed if the index is already correct.
    """
    spark = logs.sparkSession
    tables = TableSet(spark, folder)
    index = EventIndex(tables)
    manifest = index.manifest
    registry = index.table(CHILDREN)
    repair_ranges = BlockRanges.since(ingest.first_blocks(manifest) | dict(since or {}))
    logs = repair_ranges.select(ingest.candidates(logs, manifest))
    headers = repair_ranges.select(headers)
    older_children = registry.filter(~repair_ranges.condition("created_at_block"))
    creations = union_all(
        [older_children, routing.discover_children(logs, headers, manifest)]
    )

    with files.scratch_folder(spark, "repair") as scratch_dir:
        inputs = (
            routing.get_earliest_creations(creations),
            _find_forked_heights(headers),
        )
        children, forked_heights = run_concurrently(
            spark, [partial(files.materialize, df, scratch_dir) for df in inputs]
        )
        changed_children = _find_changed_children(registry, children)
        classified_logs = routing.classify_logs(
            _filter_repair_candidates(logs, forked_heights, changed_children),
            headers,
            manifest,
            children,
        )
        expected = files.materialize(
            assign_tables(classified_logs, manifest), scratch_dir
        )
        stored = _filter_repair_candidates(
            index.locations(*HOLDING_TABLES, blocks=repair_ranges),
            forked_heights,
            changed_children,
        )
        changes = files.materialize(
            _diff_events(stored, expected), files.new_work_path(spark, "repair-report")
        )

        if not changes.isEmpty():
            added_keys = changes.filter("change = 'added'").select(*_EVENT_KEY)
            with tables.draft() as draft:
                delete_task = partial(
                    remove_assigned,
                    draft,
                    changes.filter("change = 'removed'"),
                    repair_ranges,
                )
                run_concurrently(
                    spark, [delete_task, partial(draft.replace, CHILDREN, children)]
                )
                append_assigned(
                    draft, manifest, expected.join(added_keys, _EVENT_KEY, "left_semi")
                )
    return changes.filter(F.col("table_name").isin(list(manifest.tables))).select(
        *_REPORT_COLUMNS
    )


def _find_forked_heights(headers: DataFrame) -> DataFrame:
    heights = headers.groupBy(*HEIGHT_KEY).agg(
        (F.min("block_hash") != F.max("block_hash")).alias("is_contested")
    )
    return heights.filter("is_contested")


def _find_changed_children(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the child contracts whose registry row was added, removed or changed."""
    unmatched = (
        before.unionByName(after).groupBy(*after.columns).count().filter("count = 1")
    )
    return unmatched.select(
        "chain_id", F.col("child").alias("emitter"), F.lit(True).alias("is_moved")
    ).distinct()


def _filter_repair_candidates(
    df: DataFrame, forked_heights: DataFrame, changed_children: DataFrame
) -> DataFrame:
    flagged = lookup_join(
        df.withColumn("emitter", F.lower("address")),
        changed_children,
        ["chain_id", "emitter"],
        "left",
    )
    return (
        lookup_join(flagged, forked_heights, HEIGHT_KEY, "left")
        .filter("is_contested OR is_moved")
        .select(df.columns)
    )


def _diff_events(stored: DataFrame, expected: DataFrame) -> DataFrame:
    def label_change(df: DataFrame, change_type: str) -> DataFrame:
        details = F.struct(
            "block_number", "tx_hash", "address", F.lit(change_type).alias("change")
        )
        return df.select(*_EVENT_KEY, details.alias(change_type))

    joined = label_change(stored, "removed").join(
        label_change(expected, "added"), _EVENT_KEY, "full"
    )
    unmatched = joined.filter("removed IS NULL OR added IS NULL").withColumn(
        "details", F.coalesce("removed", "added")
    )
    return unmatched.select(*_EVENT_KEY, "details.*")
