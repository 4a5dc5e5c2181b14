"""Test helpers for creating a local SparkSession and comparing DataFrames with each other and with SQL results."""

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventledger import build_session
from eventledger.sources import files
from eventledger.sources.ledger import create_literal_df
from eventledger.sources.schemas import SCHEMAS

_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}
_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def local_session() -> SparkSession:
    spark = build_session("local[*]", _LOCAL_SETTINGS)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def table(spark: SparkSession, values: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(column_names, row)) for row in values], schema
    )


@contextmanager
def stopped_before_publishing():
    """Interrupt the wrapped job after its rows are written but before its version is published."""
    with mock.patch.object(
        files, "publish_text", side_effect=InterruptedError("stopped on purpose")
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def stopped_after_publishing():
    """Interrupt the wrapped job immediately after its version is published."""
    original_publish = files.publish_text

    def publish_and_interrupt(*args):
        original_publish(*args)
        raise InterruptedError("stopped on purpose")

    with mock.patch.object(files, "publish_text", publish_and_interrupt):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    if len(actual) == len(expected) and all(
        _rows_approx_equal(a, e) for a, e in zip(actual, expected)
    ):
        return
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}\n"
        f"{len(extra)} unexpected, such as {list(extra)[:3]}\n{len(missing)} missing, such as {list(missing)[:3]}"
    )


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert actual.dtypes == expected.dtypes, f"{actual.dtypes} != {expected.dtypes}"
    assert_same_rows(actual.collect(), expected.collect())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that columns, types and rows match DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_same_rows(actual.collect(), expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes this local session has read from Parquet and other files."""
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def _sorted_rows(table: list) -> list[tuple]:
    normalized_rows = [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in table
    ]
    return sorted(normalized_rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    return (value is not None, repr(value) if isinstance(value, tuple) else value)


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-15)
            if isinstance(a, float) and isinstance(e, float)
            else a == e
        )
        for a, e in zip(actual, expected)
    )
