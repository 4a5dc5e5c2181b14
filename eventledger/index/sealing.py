"""Manage sealed (finalized) and hot (unfinalized) event storage.

Events in finalized blocks never change, so they are kept in an append-only *sealed* table. Newer events may still
be replaced by a reorg, and are kept in a small *hot* table that is rewritten as the chain advances.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.operators.joins import union_all
from eventledger.session import run_concurrently
from eventledger.sources.ledger import Ledger
from eventledger.sources.schemas import EVENT_SCHEMAS
from eventledger.sources.table_set import TableSet

SEALED = "sealed"
HOT = "hot"
SEALED_THROUGH = "sealed_through"


def seal_finalized_events(tables: TableSet, chain_heads: DataFrame) -> DataFrame:
    """Move events in finalized blocks from the hot table to the sealed table, and return them.

    Existing sealed files are not modified. Both tables and each chain's ``sealed_through`` watermark are committed
    atomically, so an interrupted run neither loses nor duplicates rows. A chain without a head stays hot, and a
    stale head never lowers ``sealed_through``.
    """
    with tables.draft() as draft:
        draft.declare(SEALED_THROUGH, "chain_id bigint, sealed_through bigint")
        candidate_watermarks = draft.read(SEALED_THROUGH).union(
            chain_heads.select("chain_id", "finalized")
        )
        max_watermarks = candidate_watermarks.groupBy("chain_id").agg(
            F.max("sealed_through").alias("sealed_through")
        )
        watermarks = draft.replace(SEALED_THROUGH, max_watermarks)

        hot = draft.read(HOT)
        hot_with_watermark = hot.join(watermarks, "chain_id", "left")
        is_finalized = F.expr("(block_number <= sealed_through) IS TRUE")
        write_tasks = [
            lambda: draft.append(
                SEALED, hot_with_watermark.filter(is_finalized).select(hot.columns)
            ),
            lambda: draft.replace(
                HOT, hot_with_watermark.filter(~is_finalized).select(hot.columns)
            ),
        ]
        run_concurrently(tables.spark, write_tasks)
    return draft.last_written(SEALED)


def build_seal_report(tables: TableSet, newly_sealed: DataFrame) -> DataFrame:
    """Report the row count, block range and number of newly sealed rows per chain, event and store."""
    group_keys = ("chain_id", "event_name")
    stored_dfs = [
        tables.read(store).selectExpr(
            *group_keys, f"'{store}' AS store", "block_number"
        )
        for store in (SEALED, HOT)
    ]
    moved_df = newly_sealed.selectExpr(
        *group_keys, f"'{SEALED}' AS store", "true AS is_moved"
    )
    return (
        union_all([*stored_dfs, moved_df])
        .groupBy(*group_keys, "store")
        .agg(
            F.count("block_number").alias("row_count"),
            F.count("is_moved").alias("moved_rows"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )


def read_snapshot(
    table: str, sealed_folder: str, hot_folder: str, chain_heads: DataFrame
) -> DataFrame:
    """Read an event table's sealed and hot Parquet folders with its declared schema and apply ``build_snapshot``."""
    reader = chain_heads.sparkSession.read.schema(EVENT_SCHEMAS[table])
    return build_snapshot(
        reader.parquet(sealed_folder), reader.parquet(hot_folder), chain_heads
    )


def build_snapshot(
    sealed: DataFrame, hot: DataFrame, chain_heads: DataFrame
) -> DataFrame:
    """Union both stores as of each chain's tip, adding ``source``, ``as_of`` and ``sealed_through``.

    ``sealed`` must be complete through ``finalized``. The stores may overlap: each block is taken from only one
    of them, so no shuffle is needed to deduplicate. Chains without a head are excluded.
    """
    cutoffs = chain_heads.select(
        "chain_id",
        F.col("tip").alias("as_of"),
        F.col("finalized").alias("sealed_through"),
    )
    combined = sealed.withColumn("source", F.lit(SEALED)).unionByName(
        hot.withColumn("source", F.lit(HOT))
    )
    expected_source = F.when(
        F.col("block_number") <= F.col("sealed_through"), SEALED
    ).otherwise(HOT)
    return combined.join(cutoffs, "chain_id").filter(
        (F.col("source") == expected_source) & (F.col("block_number") <= F.col("as_of"))
    )


def index_status(ledger: Ledger) -> DataFrame:
    """Return the last indexed block, lag behind the tip, and sealed and hot row counts for each chain with a head.

    Headers count towards ``last_block`` because most blocks contain no events. A stale tip gives a lag of 0.
    """
    heads = ledger.chain_heads
    events = ledger.activity().select(
        "chain_id", "block_number", F.lit(True).alias("is_event")
    )
    events_and_headers = events.unionByName(
        ledger.block_headers.select("chain_id", "block_number"),
        allowMissingColumns=True,
    )
    progress = (
        events_and_headers.join(heads.select("chain_id", "finalized"), "chain_id")
        .groupBy("chain_id")
        .agg(
            F.max("block_number").alias("last_block"),
            F.expr("count_if(is_event AND block_number <= finalized) AS sealed_rows"),
            F.expr("count_if(is_event AND block_number > finalized) AS hot_rows"),
        )
    )
    return heads.join(progress, "chain_id", "left").selectExpr(
        "chain_id",
        "chain_name",
        "last_block",
        "tip",
        "if(last_block > tip, 0, tip - last_block) AS lag_blocks",
        "if(last_block > finalized, finalized, last_block) AS sealed_through",
        "coalesce(sealed_rows, 0) AS sealed_rows",
        "coalesce(hot_rows, 0) AS hot_rows",
    )
