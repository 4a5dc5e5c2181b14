"""Run user-defined SQL checks, treating each returned row as a violation."""

from collections import Counter
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from eventledger.serving.sql_access import RejectedStatementError, run_read_only_query
from eventledger.session import run_concurrently
from eventledger.sources import files
from eventledger.sources.ledger import create_literal_df

_CHECK_ERRORS = (RejectedStatementError, UnicodeError, PySparkException, Py4JJavaError)


def run_checks(spark: SparkSession, checks_dir: str, output_dir: str) -> DataFrame:
    """Run every ``.sql`` file under ``checks_dir`` against the registered views, writing to a new ``output_dir``.

    Return each ``check_name`` with its ``status``, number of ``violations`` and any ``error``, and write the same rows
    to ``<output_dir>/outcomes``. A check that is invalid, is not read-only or fails at runtime gets the status
    ``error`` without stopping the others. Violating rows are written as JSON Lines to
    ``<output_dir>/violations/<check_name>``. A check is named after its file, prefixed with its subdirectory only when
    names collide.
    """
    paths = [
        file.removesuffix(".sql")
        for file in files.list_files(spark, checks_dir)
        if file.endswith(".sql")
    ]
    if not paths:
        raise FileNotFoundError(f"There are no checks under {checks_dir}.")
    stems = {path: path.rpartition("/")[2] for path in paths}
    stem_counts = Counter(stems.values())

    def build_error_outcome(name: str, error: Exception) -> dict:
        return {"check_name": name, "status": "error", "error": str(error)}

    def run_check(name: str, violations: DataFrame) -> dict:
        try:
            violations.selectExpr("to_json(struct(*))").write.text(
                f"{output_dir}/violations/{name}"
            )
        except _CHECK_ERRORS as error:
            return build_error_outcome(name, error)
        count = spark.read.text(f"{output_dir}/violations/{name}").count()
        return {
            "check_name": name,
            "status": "failed" if count else "passed",
            "violations": count,
        }

    actions = []
    for path, stem in stems.items():
        name = stem if stem_counts[stem] == 1 else path.replace("/", ".")
        try:
            actions.append(
                partial(
                    run_check,
                    name,
                    run_read_only_query(
                        spark, files.read_text(spark, f"{checks_dir}/{path}.sql")
                    ),
                )
            )
        except _CHECK_ERRORS as error:
            actions.append(partial(build_error_outcome, name, error))
    schema = "check_name string, status string, violations bigint, error string"
    outcomes = create_literal_df(spark, run_concurrently(spark, actions), schema)
    outcomes.write.parquet(f"{output_dir}/outcomes")
    return outcomes


def all_passed(outcomes: DataFrame) -> bool:
    """Return whether every check completed with no violations."""
    return outcomes.filter("status <> 'passed'").isEmpty()
