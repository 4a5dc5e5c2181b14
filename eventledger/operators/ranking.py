"""Top-k, ranks and exact percentiles within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.amounts import magnitude_bucket
from eventledger.functions.columns import safe_divide, integer_divide
from eventledger.operators.joins import lookup_join
from eventledger.operators.running import running

_TOP_K_SALT_BUCKETS = 256
_RANK_SEGMENTS_PER_DIGIT = 1000
_VALUES_PER_SEGMENT = 65_536


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, numbered from 1 in the column ``rank``.

    Spark limits each group to ``k`` rows per input task before the shuffle, but only up to
    ``windowGroupLimitThreshold``. For a larger ``k``, groups are salted and the top rows per bucket are taken first.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        ranked = input_df.withColumn(
            rank,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )
        return ranked.filter(F.col(rank) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_K_SALT_BUCKETS))
        )
    return limit_per_group(df, *keys).withColumn(rank, F.col(rank).cast("long"))


def rank_descending(
    df: DataFrame, keys: Sequence[str], amount: str, rank: str, share: str
) -> DataFrame:
    """Add ``rank`` (SQL ``RANK`` by descending amount within the group) and each row's ``share`` of the group total.

    Amounts must be non-negative. Ties are aggregated before sorting, so each distinct amount is sorted as one row.
    """
    amount_counts = df.groupBy(*keys, amount).agg(F.count("*").alias("ties"))
    cumulative = running(
        amount_counts,
        keys,
        order=[amount],
        segment=magnitude_bucket(amount, _RANK_SEGMENTS_PER_DIGIT),
        sums={"not_greater": "ties"},
        totals={"group_size": "ties", "group_sum": f"double({amount}) * ties"},
    )
    ranks = cumulative.select(
        *keys,
        amount,
        F.expr("group_size - not_greater + 1").alias(rank),
        safe_divide(amount, "group_sum").alias(share),
    )
    return lookup_join(df, ranks, [*keys, amount])


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's ``row_count``, ``value_count`` and percentile columns, such as ``p50`` or ``p999`` for 99.9.

    Uses the nearest-rank method: percentile p of n sorted non-null integers is the value at rank ceil(p * n / 100).
    It is computed from a cumulative histogram, so no task holds or sorts all of a group's values. ``extra_aggs`` are
    additional aggregates over that histogram, which contains ``value_col`` and its ``row_count``.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("row_count"), F.count(value_col).alias("ties")
    )
    cumulative = running(
        histogram,
        keys,
        order=[value_col],
        segment=integer_divide(value_col, _VALUES_PER_SEGMENT),
        sums={"reached": "ties"},
        totals={"value_count": "ties"},
    )
    cum_count = F.col("reached")
    total = F.col("value_count")
    per_mille = {
        f"p{percentile}".replace(".", ""): round(10 * percentile)
        for percentile in percentiles
    }
    return cumulative.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.max(total).alias("value_count"),
        *[
            F.min(F.when(cum_count * 1000 >= total * k, F.col(value_col))).alias(name)
            for name, k in per_mille.items()
        ],
        *extra_aggs,
    )
