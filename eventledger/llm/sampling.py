"""Deterministic training samples with a guaranteed maximum size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.llm.frames import left_join_by_key
from eventledger.sources import files

_LEVELS_PER_HALVING = 64


def bounded_sample(
    df: DataFrame, limit: int, *, per: str | None = None, seed: int = 0
) -> DataFrame:
    """Return a materialized sample of at most ``limit`` distinct rows, for each value of the column ``per`` if given.

    Keeps all distinct rows if they fit within the limit, and otherwise about ``limit`` rows with the smallest hashes.
    The sample is therefore independent of row order and partitioning, and duplicate rows count once. The cutoff comes
    from a log-scale histogram of the hashes, which avoids collecting the candidates in one task as ``LIMIT`` would.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    level = F.floor(F.log2(F.shiftrightunsigned(row_hash, 2) + 1) * _LEVELS_PER_HALVING)
    group = F.xxhash64(per) if per else F.lit(0)

    histogram = df.groupBy(group.alias("_group"), level.alias("_level")).agg(
        F.count_distinct(row_hash).alias("rows")
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy("_group").orderBy("_level")
    )
    levels_within_limit = histogram.withColumn("reached", cumulative_count).filter(
        F.col("reached") <= limit
    )
    work_path = files.new_work_path(df.sparkSession, "sample")
    cutoffs = files.materialize(
        levels_within_limit.groupBy("_group").agg(F.max("_level").alias("_cut")),
        work_path,
    )
    sampled = left_join_by_key(df, group, cutoffs, "_group").filter(
        level <= F.col("_cut")
    )
    return files.materialize(sampled.drop("_cut").distinct(), work_path)
