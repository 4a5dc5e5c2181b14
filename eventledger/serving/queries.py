"""Entry points for running client queries on a directory of tables."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount
from eventledger.index.store import EventIndex
from eventledger.serving import export, listings, lookups, sql_access
from eventledger.serving.index_reader import IndexReader
from eventledger.sources.files import new_work_path
from eventledger.sources.ledger import Ledger
from eventledger.sources.manifest import Manifest
from eventledger.views.fills import fills

EXAMPLE_VIEWS = f"file:{Path(__file__).resolve().with_name('example_views')}"
FAST_FILLED = "liquidity_vault__fast_filled"

DELIVERY_MIX = """
    SELECT chain_id, delivered_via, count(*) AS fill_count, count(DISTINCT vault) AS vaults,
           coalesce(sum(fee_amount), 0) AS fees
    FROM fills
    GROUP BY chain_id, delivered_via"""


def entity_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested event by its padded position id."""
    return lookups.entity_by_id(Ledger.read(spark, data_dir))


def vault_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current state of each requested vault."""
    return lookups.vault_state(Ledger.read(spark, data_dir))


def fill_for_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the fill for each requested intent."""
    return lookups.fill_for_intent(Ledger.read(spark, data_dir))


def balance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the token balances of each requested address."""
    return lookups.balance_lookup(Ledger.read(spark, data_dir))


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest events per event table and chain."""
    return listings.recent_rows(Ledger.read(spark, data_dir))


def oldest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 oldest pending intents per chain."""
    return listings.oldest_pending(Ledger.read(spark, data_dir))


def vault_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all vaults in creation order, with balance, utilisation and current fee."""
    return listings.vault_listing(Ledger.read(spark, data_dir))


def top_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten holders of each token, with their share."""
    return listings.top_balances(Ledger.read(spark, data_dir))


def sql_views(
    spark: SparkSession, data_dir: str, user_views: str = EXAMPLE_VIEWS
) -> DataFrame:
    """Register all tables and views for SQL access and return the last user-defined view."""
    ledger = Ledger.read(spark, data_dir)
    return spark.table(
        sql_access.register_views(ledger, Manifest.of(ledger), user_views)[-1]
    )


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = DELIVERY_MIX
) -> DataFrame:
    """Run a read-only statement as of each chain's tip. Every row includes the as-of blocks in ``_provenance``."""
    ledger = Ledger.read(spark, data_dir)
    return sql_access.run_query_at_tip(ledger, Manifest.of(ledger), statement).stamped()


def export_exact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fills as JSON Lines with amounts as strings, and read the lines back."""
    ledger = Ledger.read(spark, data_dir)
    output_dir = new_work_path(spark, "export")
    export.export_exact_json(fills(ledger), sql_access.provenance(ledger), output_dir)
    lines = spark.read.text(f"{output_dir}/{export.ROWS}").toDF("line")
    key = F.from_json("line", "chain_id bigint, block_number bigint, id string")
    return lines.withColumn("key", key).select("key.*", "line")
