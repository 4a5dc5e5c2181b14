"""Reconcile a view against the same entity from another source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.columns import labels_where


def parity_diff(
    actual: DataFrame, expected: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that is ``missing`` from ``actual``, ``extra`` in it, or ``changed``.

    ``changed_columns`` lists a changed row's differing columns in ascending order, using null-safe equality. Both
    DataFrames must have the same columns, and ``join_keys`` must form a unique, non-null key in each.
    """
    if unmatched_columns := sorted(set(actual.columns) ^ set(expected.columns)):
        raise ValueError(
            f"Only one side has the columns {', '.join(unmatched_columns)}."
        )
    value_columns = sorted(set(actual.columns) - set(join_keys))
    joined = actual.select(*join_keys, F.struct(*value_columns).alias("actual")).join(
        expected.select(*join_keys, F.struct(*value_columns).alias("expected")),
        list(join_keys),
        "full",
    )
    difference = (
        F.when(F.isnull("actual"), "missing")
        .when(F.isnull("expected"), "extra")
        .otherwise("changed")
    )
    is_changed = {
        name: F.expr(
            f"difference = 'changed' AND NOT actual.`{name}` <=> expected.`{name}`"
        )
        for name in value_columns
    }
    mismatches = joined.filter("NOT actual <=> expected").withColumn(
        "difference", difference
    )
    return mismatches.select(
        *join_keys, "difference", labels_where(is_changed).alias("changed_columns")
    )
