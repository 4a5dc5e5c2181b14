"""Joins, unions and filters."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.columns import safe_divide

MAX_BROADCAST_BYTES = 64 << 20

_BYTES_PER_KEY = 64
_FILTER_KEY_PREFIX = "_wanted_"
_KEY_HASH = "_key_hash"
_KEEP_FLAG = "_kept"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup``, tolerating heavily skewed or null join keys in ``rows``.

    Spark broadcasts ``lookup`` if its measured size is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions of ``rows`` and replicates the matching lookup rows. AQE can only do this when both sides
    come directly from a shuffle and nothing downstream relies on the join's partitioning, which is not the case
    next to an aggregation or window on the same keys. Adding a key hash to the join keys forces dedicated
    shuffles, and provides a more selective sort prefix than ``chain_id``.
    """
    key_hash = _build_join_key_hash(rows, lookup, keys)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys``. Pass ``left_anti`` to return the unmatched rows instead.

    The comparison is null-safe, as in grouping.
    """
    renamed = keys.toDF(*(f"{_FILTER_KEY_PREFIX}{name}" for name in keys.columns))
    return rows.join(
        renamed,
        F.expr(
            " AND ".join(
                f"`{name}` <=> `{_FILTER_KEY_PREFIX}{name}`" for name in keys.columns
            )
        ),
        how,
    )


def choose_join_hint(keys: DataFrame, uses: int = 1) -> str:
    """Measure the size of ``keys`` and return a join hint: ``broadcast`` if small enough, otherwise ``merge``.

    Spark's own estimate is based on compressed file size, which is far too low for repetitive keys. Each query also
    collects the broadcast on the driver again, so the total across all ``uses`` must fit in ``MAX_BROADCAST_BYTES``.
    """
    length_exprs = [
        f"coalesce(octet_length(string(`{key}`)), 0)" for key in keys.columns
    ]
    (size_bytes,) = keys.selectExpr(
        f"coalesce(sum({' + '.join(length_exprs)} + {_BYTES_PER_KEY}), 0)"
    ).first()
    return "broadcast" if size_bytes * uses <= MAX_BROADCAST_BYTES else "merge"


def build_key_filter(
    keys_df: DataFrame, uses: int = 1
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies ``filter_by_keys``, for reuse in ``uses`` queries.

    When Spark cannot estimate the size of the keys, it starts shuffling the large table before discovering that there
    are only a few. The keys are therefore deduplicated and hinted with ``choose_join_hint``. The result is unaffected.
    """
    keys_df = keys_df.distinct()
    keys_df = keys_df.hint(choose_join_hint(keys_df, uses))
    return lambda rows: filter_by_keys(rows, keys_df)


def with_share(
    rows: DataFrame, keys: Sequence[str], value: str, share: str
) -> DataFrame:
    """Add column ``share``: the SQL expression ``value`` divided by its group total, or null if the total is 0.

    The total is aggregated and joined back, because a window would put a whole group into one task.
    """
    with_sums = lookup_join(rows, sum_by_group(rows, keys, value, share), keys)
    return with_sums.withColumn(share, safe_divide(value, f"`{share}`"))


def sum_by_group(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Sum ``value`` per group and cast to double for use as a denominator. Summation is exact unless it overflows."""
    return rows.groupBy(*keys).agg(
        F.expr(f"coalesce(double(try_sum({value})), sum(double({value})))").alias(name)
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on expensive columns that are also in the output.

    Spark pushes a filter below a projection by inlining the projected expressions, so each column reference
    parses or validates the row again. Filtering with a generator avoids this, as generators are not pushed down.
    """
    return rows.withColumn(
        _KEEP_FLAG, F.explode(F.when(condition, F.expr("array(true)")))
    ).drop(_KEEP_FLAG)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # A balanced union tree avoids quadratic plan analysis time with dozens of tables.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def _build_join_key_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Hash the join keys, rejecting mismatched types, which hash differently and would silently drop matches."""
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"The key {key} must have the same type on both sides.")
    return F.expr(f"xxhash64({', '.join(f'`{key}`' for key in keys)})")
