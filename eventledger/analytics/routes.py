"""Cross-chain route reports: latency, volume, intent funnel, swap quality and sender retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount, sum_or_zero
from eventledger.functions.calendar import utc_day, utc_week
from eventledger.functions.columns import safe_divide
from eventledger.operators.ranking import exact_percentiles
from eventledger.sources.ledger import Ledger
from eventledger.views import intents
from eventledger.views.fills import get_first_fills
from eventledger.views.intents import DESTINATION

ROUTE = ("chain_id", "destination_chain_id")
PERCENTS = (50, 90, 99)


def route_latency(ledger: Ledger) -> DataFrame:
    """Compute exact fill and settlement latency percentiles in seconds, per source and destination chain.

    Latency can be negative due to clock skew between chains.
    """
    latencies = intents.cross_chain_intents(ledger).selectExpr(
        *ROUTE,
        """stack(2, 'fill', filled_at_timestamp - created_at_timestamp,
                    'settle', settled_at_timestamp - created_at_timestamp) AS (step, delay)""",
    )
    step_percentiles = exact_percentiles(latencies, [*ROUTE, "step"], "delay", PERCENTS)
    pivot_specs = [
        ("fill", "value_count", "filled"),
        ("settle", "value_count", "settled"),
    ]
    pivot_specs += [
        (step, f"p{percent}", f"{step}_p{percent}")
        for step in ("fill", "settle")
        for percent in PERCENTS
    ]
    return step_percentiles.groupBy(*ROUTE).agg(
        F.max("row_count").alias("intent_count"),
        *[
            F.expr(f"max({measure}) FILTER (WHERE step = '{step}') AS {name}")
            for step, measure, name in pivot_specs
        ],
    )


def route_volume_rollup(ledger: Ledger) -> DataFrame:
    """Roll up intents, trades, volume and exact distinct senders by route and day, with subtotals and a grand total.

    Intents are pre-aggregated by route, day and sender, so the four rollup levels expand aggregates, not raw rows.
    """
    sender_totals = ledger.intent_created.groupBy(
        *ROUTE, utc_day().alias("day"), "sender"
    ).agg(
        F.count("*").alias("intent_count"),
        F.count_if(intents.is_trade()).alias("trade_count"),
        sum_or_zero(parse_amount("amount")).alias("volume"),
    )
    sum_cols = ("intent_count", "trade_count", "volume")
    rollup_totals = sender_totals.rollup(*ROUTE, "day").agg(
        F.expr(
            "array('day', 'route', 'source', 'total')[bit_count(grouping_id())] AS level"
        ),
        *[F.sum(name).alias(name) for name in sum_cols],
        F.count_distinct("sender").alias("senders"),
    )
    return rollup_totals.select("level", *ROUTE, "day", *sum_cols, "senders")


def intent_funnel(ledger: Ledger) -> DataFrame:
    """Aggregate intents by destination, maximum fee and the funnel stage reached on the destination chain."""
    outcomes = intents.OUTCOME_FOLD.of(intents.build_outcome_time_facts(ledger))
    chain_tips = ledger.chain_heads.select(
        F.col("chain_id").alias(DESTINATION), "tip_timestamp"
    )
    stage_expr = F.expr("""CASE
        WHEN fill IS NOT NULL THEN if(settlement IS NULL, 'awaiting_settlement', 'completed')
        WHEN settlement IS NOT NULL THEN 'settled_unfilled'
        WHEN tip_timestamp IS NULL THEN 'unknown_destination'
        WHEN deadline < tip_timestamp THEN 'expired'
        ELSE 'waiting' END AS stage""")
    stage_totals = (
        intents.join_matches(ledger.intent_created, outcomes, DESTINATION)
        .join(chain_tips, DESTINATION, "left")
        .groupBy(DESTINATION, "max_fee_bps", stage_expr)
        .agg(
            F.count("*").alias("intent_count"),
            sum_or_zero(parse_amount("amount")).alias("volume"),
        )
    )
    total_intents = F.sum("intent_count").over(
        Window.partitionBy(DESTINATION, "max_fee_bps")
    )
    return stage_totals.withColumn("share", F.col("intent_count") / total_intents)


def swap_quality(ledger: Ledger) -> DataFrame:
    """Count trades that were swapped, fell back or missed their minimum output, per destination and requested token."""
    deliveries = get_first_fills(ledger.vault_events).selectExpr(
        "intent_id", "chain_id AS match_chain_id", "delivered_via", "amount_out"
    )
    is_swap = F.col("delivered_via") == "SWAP"
    return (
        intents.join_matches(
            ledger.intent_created.filter(intents.is_trade()), deliveries, DESTINATION
        )
        .groupBy(DESTINATION, "token_out")
        .agg(
            F.count("*").alias("trade_count"),
            F.count("delivered_via").alias("filled"),
            F.count_if(is_swap).alias("swapped"),
            F.count_if(F.col("delivered_via") == "SWAP_FALLBACK").alias("fell_back"),
            F.count_if(
                is_swap & (F.col("amount_out") < parse_amount("target_min_out"))
            ).alias("below_minimum"),
        )
        .withColumn("fallback_rate", safe_divide("fell_back", "filled"))
    )


def sender_retention(ledger: Ledger) -> DataFrame:
    """Compute weekly sender retention across all chains, with cohorts defined by first active week.

    Both windows run over weekly aggregates, so each partition has at most one row per calendar week.
    """
    weekly_counts = ledger.intent_created.groupBy(
        "sender", utc_week().alias("week")
    ).count()
    cohorts = (
        weekly_counts.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("sender"))
        )
        .groupBy(
            "cohort_week", F.expr("datediff(week, cohort_week) div 7 AS week_offset")
        )
        .agg(F.count("*").alias("active_senders"), F.sum("count").alias("intent_count"))
    )
    # Every sender is active in their cohort's first week, so the maximum weekly sender count is the cohort size.
    cohorts_with_size = cohorts.withColumn(
        "cohort_size", F.max("active_senders").over(Window.partitionBy("cohort_week"))
    )
    return cohorts_with_size.withColumn(
        "retention", safe_divide("active_senders", "cohort_size")
    )
