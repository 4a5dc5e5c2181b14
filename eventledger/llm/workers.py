"""Helpers for running Python functions over text batches on executors with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventledger.llm.frames import columns_except
from eventledger.sources import files

SLICE_BYTES = 2 << 20

BatchFunction = Callable[[pa.Array], Sequence]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-sources.zip"
_ARCHIVE_LOCK = threading.Lock()
# Every slice allocates and frees the same few megabytes. With these settings a worker reuses that memory, instead of
# returning it to the kernel and faulting it in again in huge pages, which is very slow on some virtual machines.
_ALLOCATOR_SETTINGS = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "MALLOC_MMAP_THRESHOLD_": str(8 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(48 << 20),
}
_SINGLE_THREAD_SETTINGS = {"TOKENIZERS_PARALLELISM": "false"}


def with_arrow_columns(
    rows: DataFrame, source: Column, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema``. ``batch_fn`` maps an Arrow array of ``source`` to one sequence per column.

    Only ``source`` is serialized to Python. The result is unpacked with a generator expression, because Spark would
    otherwise inline the UDF call into every filter on the new columns and evaluate it twice.
    """
    prepare_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                build_record_batch(batch_fn(chunk), arrow_schema).to_struct_array()
                for chunk in iter_slices(values)
            ]
        )

    return rows.select(
        *columns_except(rows, spark_schema.names),
        F.inline(F.array(compute_columns(source))),
    )


def compute_partial_aggregates(
    rows: DataFrame, source: Column, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each slice of ``source`` as a map-side aggregation. It may emit any number of rows."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch.column(0)):
                yield build_record_batch(batch_fn(chunk), arrow_schema)
        release_memory()

    return rows.select(source.alias("source")).mapInArrow(aggregate_batches, schema)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string array into slices of at most ``SLICE_BYTES`` plus one string. Other arrays are yielded unsplit."""
    if not (pa.types.is_string(values.type) or pa.types.is_large_string(values.type)):
        yield values
        return
    lengths = pc.binary_length(values).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // SLICE_BYTES)) + 1
    )
    for start, end in pairwise([0, *split_indices.tolist(), len(values)]):
        yield values[start:end]


def build_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, casting each column to match the schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def release_memory() -> None:
    """Return unused memory to the OS, since the Python worker outlives the task and runs alongside the executor JVM."""
    pa.default_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Set small batches and allocator options for Python workers, and ship the library so it need not be installed.

    Existing session settings take precedence. If the library runs from an archive, it was already shipped with the job.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    sc = spark.sparkContext
    for name, value in (_ALLOCATOR_SETTINGS | _SINGLE_THREAD_SETTINGS).items():
        sc.environment.setdefault(name, value)
    with _ARCHIVE_LOCK:
        if _PACKAGE.is_dir() and not any(
            file.endswith(_ARCHIVE) for file in sc.listFiles
        ):
            sc.addPyFile(_build_source_archive(spark))


def _build_source_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_path in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source_path.relative_to(_PACKAGE.parent).as_posix(),
                source_path.read_bytes(),
            )
    archive_dir = files.new_work_path(spark, "library")
    files.write_bytes_atomically(spark, archive_dir, _ARCHIVE, buffer.getvalue())
    return files.qualify_path(spark, f"{archive_dir}/{_ARCHIVE}")
