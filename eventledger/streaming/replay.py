"""Replay historical data through a streaming job to backfill its state before going live or to test a change."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventledger.session import run_concurrently, settings
from eventledger.sources import files
from eventledger.streaming.feeds import read_streams


class Replay:
    """Simulates a collector by delivering tables, one period at a time, to a landing folder that ``streams`` reads.

    ``state_partitions`` cannot be changed after a stream's first run, so size it for the production load. It
    defaults to the number of cores.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        periods: Sequence[Column],
        folder: str,
        state_partitions: int | None = None,
    ):
        self._spark = next(iter(tables.values())).sparkSession
        self._tables = tables
        self._folder = folder
        self._period_count = len(periods)
        period = F.coalesce(
            *[F.when(predicate, index) for index, predicate in enumerate(periods)]
        )

        def stage_table(name: str) -> None:
            tables[name].withColumn("period", period).write.partitionBy(
                "period"
            ).parquet(f"{folder}/staged/{name}")
            files.make_folder(self._spark, f"{folder}/landing/{name}")

        run_concurrently(self._spark, [partial(stage_table, name) for name in tables])
        self.streams = read_streams(self._spark, f"{folder}/landing", list(tables))

        self._settings = {
            "spark.sql.shuffle.partitions": str(
                state_partitions or self._spark.sparkContext.defaultParallelism
            ),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }

    def run(self, job: DataStreamWriter) -> None:
        """Run the job over all periods in order."""
        for period in range(self._period_count):
            self.advance(job, period)

    def advance(self, job: DataStreamWriter, period: int) -> None:
        """Move one period to the landing folder and run the job from its checkpoint until the new data is processed."""
        partition = f"period={period}"
        for name, df in self._tables.items():
            staging_dir = f"{self._folder}/staged/{name}"
            landing_dir = f"{self._folder}/landing/{name}/{partition}"
            if partition in files.list_folder(self._spark, staging_dir):
                files.move(self._spark, f"{staging_dir}/{partition}", landing_dir)
            else:
                df.limit(0).write.parquet(landing_dir)
        with settings(self._spark, self._settings):
            query = job.trigger(availableNow=True).start()
        query.awaitTermination()


@contextmanager
def replaying(
    tables: Mapping[str, DataFrame],
    periods: Sequence[Column],
    state_partitions: int | None = None,
) -> Iterator[Replay]:
    """Yield a ``Replay`` and delete its temporary copy of the tables on exit."""
    with files.scratch_folder(
        next(iter(tables.values())).sparkSession, "replay"
    ) as folder:
        yield Replay(tables, periods, folder, state_partitions)
