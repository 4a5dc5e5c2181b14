"""JSON exports that preserve decimal precision for clients that parse numbers as doubles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import coalesce_zero

ROWS = "rows"
PROVENANCE = "provenance"


def export_exact_json(df: DataFrame, provenance: DataFrame, output_dir: str) -> None:
    """Write a view to ``<output_dir>/rows`` as JSON Lines, with decimals as strings and explicit nulls.

    ``<output_dir>/provenance`` contains one line per chain, with the row count of the written files and the chain's
    ``as_of`` and ``sealed_through`` blocks. It is written last and serves as the completion marker. An existing export
    is never overwritten.
    """
    decimal_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    export_df = df.withColumns(
        {name: F.col(name).cast("string") for name in decimal_columns}
    )
    export_df.write.json(f"{output_dir}/{ROWS}", ignoreNullFields=False)

    written_df = df.sparkSession.read.schema("chain_id bigint").json(
        f"{output_dir}/{ROWS}"
    )
    counts = written_df.groupBy("chain_id").agg(F.count("*").alias("row_count"))
    metadata_df = counts.join(provenance, "chain_id", "full").withColumn(
        "row_count", coalesce_zero("row_count")
    )
    metadata_df.write.json(f"{output_dir}/{PROVENANCE}", ignoreNullFields=False)
