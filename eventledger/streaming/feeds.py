"""File stream sources and an exactly-once sink for published tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventledger.sources.schemas import SCHEMAS
from eventledger.sources.table_set import Draft, TableSet


def read_streams(
    spark: SparkSession,
    landing: str,
    names: Sequence[str],
    max_files_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Return one Parquet file stream per table, read from ``<landing>/<table>`` with its declared schema."""
    options = {"recursiveFileLookup": True}
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = max_files_per_batch
    return {
        name: spark.readStream.load(
            f"{landing}/{name}", "parquet", SCHEMAS[name], **options
        )
        for name in names
    }


def publish_batches(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[Draft, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` on each micro-batch and commits it as one version in ``folder``.

    Spark may redeliver the last batch after a failure. The batch ID is committed with the data, so retries are
    detected and each batch is applied exactly once.

    Spark saves streaming state only when the batch is fully consumed. A join may skip partitions that cannot match,
    so ``process_batch`` must either write the whole batch or wrap it in ``cached``.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        tables = TableSet(batch.sparkSession, folder)
        committed_id = tables.notes.get("batch_id", -1)
        if batch_id < committed_id:
            raise RuntimeError(
                f"{folder} holds batch {committed_id}, but its checkpoint is back at batch {batch_id}."
            )
        if batch_id == committed_id:
            # The batch must still be computed, or its aggregation state would never be saved.
            batch.write.format("noop").mode("append").save()
            return
        with tables.draft() as draft:
            process_batch(draft, batch)
            draft.notes["batch_id"] = batch_id

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(commit_batch)
