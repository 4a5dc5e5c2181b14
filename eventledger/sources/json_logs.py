"""Read and parse JSON-RPC logs stored as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Log fields from a node's JSON-RPC response, plus the chain ID. Numbers are 0x-prefixed hex strings.
NODE_LOG_SCHEMA = """
    chainId string, blockNumber string, logIndex string, blockHash string, transactionHash string,
    address string, topics array<string>, data string"""

_HEX_QUANTITY_PATTERN = r"\A0[xX]0*([0-9a-fA-F]{1,16})\z"
_REQUIRED_COLUMNS = (
    "chain_id",
    "block_number",
    "block_hash",
    "tx_hash",
    "log_index",
    "address",
)


def read_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a directory and parse each line with ``parse_json_logs``."""
    return parse_json_logs(spark.read.text(folder).toDF("line"))


def parse_json_logs(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame into raw log columns and an ``is_readable`` flag.

    A line is readable if it is a well-formed JSON object that identifies the log's position and emitting contract.
    The payload is not validated here.
    """
    parsed = F.from_json(
        "line", f"{NODE_LOG_SCHEMA}, torn string", {"columnNameOfCorruptRecord": "torn"}
    )
    logs_df = lines_df.withColumn("log", parsed).selectExpr(
        f"{_parse_hex_quantity('log.chainId')} AS chain_id",
        f"{_parse_hex_quantity('log.blockNumber')} AS block_number",
        "lower(log.blockHash) AS block_hash",
        "lower(log.transactionHash) AS tx_hash",
        f"{_parse_hex_quantity('log.logIndex')} AS log_index",
        "log.address",
        "log.topics",
        "log.data AS data_hex",
        "log.torn IS NULL AS is_readable",
        "line",
    )
    has_required_fields = " AND ".join(
        f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS
    )
    return logs_df.withColumn(
        "is_readable", F.expr(f"is_readable AND {has_required_fields}")
    )


def _parse_hex_quantity(hex_expr: str) -> str:
    """Build a SQL expression that parses a hex string as a BIGINT, returning null for invalid input."""
    return f"try_cast(conv(nullif(regexp_extract({hex_expr}, r'{_HEX_QUANTITY_PATTERN}', 1), ''), 16, 10) AS bigint)"
