"""Sketches and summary aggregates whose size stays small regardless of input row count."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount
from eventledger.functions.calendar import utc_day
from eventledger.functions.events import ZERO_ADDRESS
from eventledger.sources.ledger import Ledger
from eventledger.views.tokens import explode_holders
from eventledger.views.vaults import filter_events

# 2^14 registers give a standard error of 0.8% in 16 KB.
SKETCH_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
FILL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_address_sketches(ledger: Ledger) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of sender and recipient addresses for each chain and day with transfers."""
    active_address = F.nullif("holder", F.lit(ZERO_ADDRESS))
    by_day = explode_holders(ledger.token_transfers).groupBy(
        "chain_id", utc_day().alias("day")
    )
    return by_day.agg(
        F.hll_sketch_agg(active_address, SKETCH_PRECISION).alias("sketch")
    )


def active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative active address counts.

    Each window partition has at most one sketch per calendar day.
    """
    day_window = Window.partitionBy("chain_id").orderBy(F.unix_date("day"))
    frame_starts = {
        "active_1d": 0,
        "active_7d": -6,
        "active_total": Window.unboundedPreceding,
    }
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(day_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return sketches.select("chain_id", "day", *estimates)


def estimate_active_addresses_between(
    sketches: DataFrame, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Estimate ``active`` addresses per chain over an inclusive date range, without scanning transfers."""
    sketches_in_range = sketches.filter(F.col("day").between(first_day, last_day))
    return sketches_in_range.groupBy("chain_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active")
    )


def fill_quantiles(ledger: Ledger) -> DataFrame:
    """Return approximate fill size quantiles per vault, plus a chain-level row with vault ``all``."""
    sizes = filter_events(ledger.vault_events, "FastFilled").select(
        "chain_id",
        F.expr("explode(array(vault, 'all')) AS vault"),
        parse_amount("input_amount").cast("double").alias("size"),
    )
    quantiles_expr = F.percentile_approx(
        "size", list(FILL_QUANTILES.values()), QUANTILE_ACCURACY
    )
    fill_stats = sizes.groupBy("chain_id", "vault").agg(
        F.count("size").alias("fill_count"), quantiles_expr.alias("quantiles")
    )
    quantile_cols = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(FILL_QUANTILES)
    ]
    return fill_stats.filter("fill_count > 0").selectExpr(
        "chain_id", "vault", "fill_count", *quantile_cols
    )


def heavy_emitters(ledger: Ledger, min_percent: float = 1) -> DataFrame:
    """Return emitters of at least ``min_percent`` of all raw logs (including duplicates), with an ``is_bound`` flag.

    Counts are exact, since only two columns are read and partial aggregation reduces a hot key to one row per task.
    """
    counts = ledger.raw_logs.groupBy(
        "chain_id", F.lower("address").alias("address")
    ).agg(F.count("*").alias("estimated_rows"))
    total_rows = ledger.raw_logs.select(F.count("*")).scalar()
    bindings = ledger["contract_bindings"].select(
        "chain_id", "address", F.lit(True).alias("is_bound")
    )
    heavy_hitters = counts.filter(
        F.col("estimated_rows") * 100 >= total_rows * min_percent
    )
    return heavy_hitters.join(bindings, ["chain_id", "address"], "left").fillna(
        {"is_bound": False}
    )
