"""Schema-agnostic DataFrame helpers."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.columns import quoted


def sanitize_text(column_name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(
        F.coalesce(F.col(quoted(column_name)).cast("string"), F.lit(""))
    )


def fingerprint(text: Column) -> Column:
    """Hash text to a 16-byte join key, so results can be computed once and shared by all duplicates."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [F.col(quoted(name)) for name in df.columns if name.lower() not in excluded]


def left_join_by_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``key == lookup_key``, adding the non-key columns (null if unmatched).

    ``lookup_df`` must have at most one row per key and should be a materialized or literal table. Spark can then
    decide whether to broadcast it, and otherwise splits a skewed key in ``df`` across multiple tasks.
    """
    temp_key = temp_column_name()
    lookup_df = lookup_df.withColumnRenamed(lookup_key, temp_key)
    return (
        df.select(*columns_except(df, lookup_df.columns), key.alias(temp_key))
        .join(lookup_df, temp_key, "left")
        .drop(temp_key)
    )
