"""Address graph analytics: clustering, centrality and fund tracing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount
from eventledger.functions.columns import integer_divide
from eventledger.functions.events import LOGS_PER_BLOCK, ZERO_ADDRESS, position
from eventledger.operators.fold import Fold
from eventledger.operators.graph import connected_components, page_rank
from eventledger.operators.joins import lookup_join, union_all
from eventledger.sources import files
from eventledger.sources.ledger import Ledger
from eventledger.views.fills import INTENT_KEY
from eventledger.views.vaults import filter_events


def address_clusters(ledger: Ledger) -> DataFrame:
    """Cluster senders and recipients into connected components of the intent graph across all chains.

    The cluster id is the lowest address in the component.
    """
    intents = ledger.intent_created
    components = connected_components(
        intents.selectExpr("sender AS a", "recipient AS b")
    )
    addresses = (
        intents.selectExpr("stack(2, sender, 1, recipient, 0) AS (address, sent)")
        .groupBy("address")
        .agg(F.sum("sent").alias("sent"))
        .join(components.withColumnRenamed("node", "address"), "address", "left")
        .withColumn("cluster_id", F.coalesce("component", "address"))
    )
    cluster_stats = addresses.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.sum("sent").alias("cluster_intents")
    )
    return lookup_join(addresses, cluster_stats, ["cluster_id"]).select(
        "address", *cluster_stats.columns
    )


def address_rank(ledger: Ledger, iterations: int = 15) -> DataFrame:
    """Compute address PageRank per chain, weighted by transfer count and excluding mints, burns and self-transfers."""
    edges = ledger.token_transfers.selectExpr(
        "chain_id", "from_address AS source", "to_address AS target"
    )
    holder_edges = edges.filter(
        f"source <> target AND '{ZERO_ADDRESS}' NOT IN (source, target)"
    )
    return page_rank(holder_edges, ["chain_id"], iterations).withColumnRenamed(
        "node", "address"
    )


def fund_tracing(ledger: Ledger, max_hops: int = 5) -> DataFrame:
    """Find addresses that funds from a duplicate fill could have reached through time-ordered transfers.

    ``hops`` is the shortest path length and ``first_block`` is the earliest arrival over all paths. An earlier arrival
    never excludes an outgoing transfer, so each hop keeps only the earliest per address instead of enumerating paths.
    """
    spark = ledger.token_transfers.sparkSession
    min_fold = Fold(
        keys=("chain_id", "address"), least=("hops", "arrival", "arrival_before")
    )
    transfers = ledger.token_transfers.filter(
        (F.col("to_address") != ZERO_ADDRESS) & (parse_amount("amount") > 0)
    ).select(
        "chain_id",
        F.col("from_address").alias("address"),
        "to_address",
        position().alias("position"),
    )
    work_dir = files.new_work_path(spark, "tracing")
    visited, has_updates = files.materialize_and_check_flag(
        _find_duplicate_fill_recipients(ledger.vault_events), work_dir, "is_earlier"
    )
    for hop in range(1, max_hops + 1):
        if not has_updates:
            break
        next_arrivals = (
            lookup_join(transfers, visited.filter("is_earlier"), min_fold.keys)
            .filter("position > arrival")
            .selectExpr(
                "chain_id",
                "to_address AS address",
                f"{hop}L AS hops",
                "position AS arrival",
            )
        )
        merged = min_fold.of(
            union_all(
                [visited.withColumn("arrival_before", F.col("arrival")), next_arrivals]
            )
        )
        flagged = merged.selectExpr(
            *min_fold.keys,
            "hops",
            "arrival",
            "NOT arrival <=> arrival_before AS is_earlier",
        )
        visited, has_updates = files.materialize_and_check_flag(
            flagged, work_dir, "is_earlier"
        )
    return visited.select(
        *min_fold.keys,
        "hops",
        integer_divide("arrival", LOGS_PER_BLOCK).alias("first_block"),
    )


def _find_duplicate_fill_recipients(vault_events: DataFrame) -> DataFrame:
    """Return recipients of duplicate fills (any after an intent's first), each with its earliest such position."""
    fills = filter_events(vault_events, "FastFilled").filter("intent_id IS NOT NULL")
    fill_stats = fills.groupBy(*INTENT_KEY).agg(
        F.min("position").alias("first"), F.count("*").alias("fills")
    )
    return (
        lookup_join(fills, fill_stats.filter("fills > 1"), INTENT_KEY)
        .filter("position > first AND recipient IS NOT NULL")
        .groupBy("chain_id", F.col("recipient").alias("address"))
        .agg(F.min("position").alias("arrival"))
        .selectExpr("*", "0L AS hops", "true AS is_earlier")
    )
