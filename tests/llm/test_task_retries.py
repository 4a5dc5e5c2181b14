"""Test the pipeline end to end when tasks fail after producing their output and Spark retries them."""

from collections.abc import Iterator
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest import mock

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

import corpus_pipeline
from eventledger import build_session
from eventledger.sources import files
from tests.support import rows


def run_with_lost_attempts(folder: str, losses: Path) -> list[tuple]:
    """Run the pipeline, failing the first task of each materialized step once after it emits its rows.

    Each injected failure leaves a marker file in ``losses``.
    """

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == 0 and task.attemptNumber() == 0:
            (losses / str(task.stageId())).touch()
            raise ConnectionError("lost on purpose")

    def materialize_with_failure(df: DataFrame, output_dir: str) -> DataFrame:
        return original_materialize(
            df.mapInArrow(fail_first_attempt, df.schema), output_dir
        )

    original_materialize = files.materialize
    with build_session("local[2,2]", {"spark.sql.shuffle.partitions": "3"}) as spark:
        spark.sparkContext.setLogLevel("OFF")
        with mock.patch.object(files, "materialize", materialize_with_failure):
            return rows(corpus_pipeline.run(spark, folder))


def test_output_is_unaffected_by_task_retries_and_partitioning(
    spark, data_root, tmp_path
):
    folder = str(data_root / "sf0.001")
    # A local session's retry limit is fixed at startup, so the session with retries needs its own process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(run_with_lost_attempts, folder, tmp_path)
        expected = rows(corpus_pipeline.run(spark, folder))
        assert expected and retry_future.result() == expected
    assert len(list(tmp_path.iterdir())) > len(corpus_pipeline.STAGES)
