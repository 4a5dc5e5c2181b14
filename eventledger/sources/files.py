"""Directory and small-file utilities for any Hadoop file system that Spark is configured to use."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out, and then gets a temporary folder that lasts as long as the process.
    On a cluster, a machine's own disk is lost with the machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="eventledger-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary working directory and delete it recursively on exit."""
    folder = new_work_path(spark, purpose)
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write the DataFrame to a new Parquet dataset under ``folder`` and read it back.

    This truncates lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_check_flag(
    rows: DataFrame, folder: str, flag_col: str
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether ``flag_col`` is true in any row, as observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(flag_col).alias("flagged")), folder
    )
    return materialized_df, observation.get["flagged"] > 0


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, for code that is unaware of Spark's default file system."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list non-hidden files as sorted relative paths. Intended for small directories."""
    relative_paths = []
    for name in list_folder(spark, folder):
        file_system, path = _locate(spark, f"{folder}/{name}")
        nested_files = (
            list_files(spark, f"{folder}/{name}")
            if file_system.getFileStatus(path).isDirectory()
            else None
        )
        relative_paths += (
            [name]
            if nested_files is None
            else [f"{name}/{file}" for file in nested_files]
        )
    return relative_paths


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = _locate(spark, folder)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _locate(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write UTF-8 text to a new file using ``write_bytes_atomically``."""
    write_bytes_atomically(spark, folder, name, text.encode())


def write_bytes_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if the target exists."""
    temp_file = f"{folder}/_{uuid.uuid4().hex}"
    file_system, path = _locate(spark, temp_file)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_file, f"{folder}/{name}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if the target exists."""
    file_system, target_path = _locate(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}.")


def _locate(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
