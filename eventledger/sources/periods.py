"""Split historical data into consecutive periods to replay through an incremental job.

Each function returns one predicate per period. Every row matches exactly one predicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.operators.joins import union_all

NUM_PERIODS = 3
_PERCENTILE_ACCURACY = 100


def split_by_arrival(
    tables: Sequence[DataFrame], num_periods: int = NUM_PERIODS
) -> list[Column]:
    """Return ``indexed_at`` range predicates that split the tables' events into periods of roughly equal row counts."""
    arrivals_df = union_all(table.select("indexed_at") for table in tables)
    bounds = arrivals_df.select(
        _approx_quantiles("unix_micros(indexed_at)", num_periods)
    ).first()[0] or [0] * (num_periods - 1)
    return [
        F.expr(predicate)
        for predicate in _build_range_predicates(
            "indexed_at", [f"timestamp_micros({bound})" for bound in bounds]
        )
    ]


def split_by_block(df: DataFrame, num_periods: int = NUM_PERIODS) -> list[Column]:
    """Return block range predicates that split each chain into periods of roughly equal row counts."""
    chain_bounds = (
        df.groupBy("chain_id")
        .agg(_approx_quantiles("block_number", num_periods))
        .collect()
    )
    predicates_by_chain = {
        chain_id: _build_range_predicates("block_number", bounds)
        for chain_id, bounds in chain_bounds
    }
    return [
        F.expr(
            " OR ".join(
                f"chain_id = {chain_id} AND {predicates[period]}"
                for chain_id, predicates in predicates_by_chain.items()
            )
            or "false"
        )
        for period in range(num_periods)
    ]


def split_by_hash(
    num_periods: int = NUM_PERIODS, key_cols: str = "chain_id, block_number, log_index"
) -> list[Column]:
    """Return hash bucket predicates that ignore event order, so that most events arrive before one they depend on."""
    return [
        F.expr(f"pmod(xxhash64({key_cols}), {num_periods}) = {period}")
        for period in range(num_periods)
    ]


def _approx_quantiles(value_expr: str, num_periods: int) -> Column:
    return F.percentile_approx(
        F.expr(value_expr),
        [i / num_periods for i in range(1, num_periods)],
        _PERCENTILE_ACCURACY,
    )


def _build_range_predicates(column: str, bounds: Sequence[object]) -> list[str]:
    lower_predicates = ["true", *(f"{column} > {bound}" for bound in bounds)]
    upper_predicates = [*(f"{column} <= {bound}" for bound in bounds), "true"]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_predicates, upper_predicates)
    ]
