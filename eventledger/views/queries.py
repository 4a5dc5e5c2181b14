"""Entry points that build the entity views from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventledger.sources.ledger import Ledger
from eventledger.views import fills as fill_views
from eventledger.views import intents as intent_views
from eventledger.views import protocol, snapshots, tokens
from eventledger.views import settlements as settlement_views
from eventledger.views import vaults as vault_views


def vault_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's current fee policy and caps."""
    return vault_views.vault_policy(Ledger.read(spark, data_dir))


def vault_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's balances, fees, fill count, pause flag and last activity."""
    return vault_views.vault_flows(Ledger.read(spark, data_dir))


def vaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full state of every vault, with its utilisation and current fee."""
    return vault_views.vaults(Ledger.read(spark, data_dir))


def house_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full state of each chain's first vault."""
    return vault_views.house_vault(Ledger.read(spark, data_dir))


def fee_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's balances, utilisation and fee after every balance movement."""
    return snapshots.fee_snapshots(Ledger.read(spark, data_dir))


def fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fast fill with its delivery method."""
    return fill_views.fills(Ledger.read(spark, data_dir))


def settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every settlement across all receivers, with its outcome and any proof."""
    return settlement_views.settlements(Ledger.read(spark, data_dir))


def intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every intent with its first fill and settlement on its own chain."""
    return intent_views.intents(Ledger.read(spark, data_dir))


def pending_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intents without a fill on their own chain, oldest first."""
    return intent_views.pending_intents(Ledger.read(spark, data_dir))


def cross_chain_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every intent with its first fill and settlement on its destination chain."""
    return intent_views.cross_chain_intents(Ledger.read(spark, data_dir))


def protocol_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return protocol-wide counters and totals per chain."""
    return protocol.protocol_state(Ledger.read(spark, data_dir))


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance for each token and holder."""
    return tokens.token_balances(Ledger.read(spark, data_dir))
