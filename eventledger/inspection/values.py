"""Inspection queries that show derived columns alongside their inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.functions import events, fees, words
from eventledger.functions.amounts import parse_amount, coalesce_zero
from eventledger.index.routing import LOG_KEY
from eventledger.sources.ledger import Ledger
from eventledger.views import intents, protocol, snapshots, vaults
from eventledger.views.fills import get_first_fills
from eventledger.views.snapshots import BALANCE_SUMS
from eventledger.views.vaults import VAULT_KEY

_POSITION_COLUMNS = ("chain_id", "block_number", "log_index")


def uint256_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each 32-byte word of log data as a uint256, skipping payloads that are not word-aligned hex."""
    logs_df = (
        Ledger.read(spark, data_dir).raw_logs.select(*LOG_KEY, "data_hex").distinct()
    )
    payloads_df = logs_df.filter(
        r"data_hex RLIKE r'\A0[xX][0-9a-fA-F]+\z' AND length(data_hex) % 64 = 2"
    )
    explode_expr = "posexplode(regexp_extract_all(substr(data_hex, 3), '.{64}', 0)) AS (place, word)"
    words_df = payloads_df.selectExpr(*LOG_KEY, explode_expr)
    return words_df.select(
        *LOG_KEY,
        F.col("place").cast("long"),
        words.uint256_text("unhex(word)").alias("value")
    )


def uint256_dec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer amount as an exact string and as a decimal, which is null for values >= 10^38."""
    return Ledger.read(spark, data_dir).token_transfers.select(
        *_POSITION_COLUMNS, "amount", parse_amount("amount").alias("amount_dec")
    )


def flatten_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's raw creation policy and its seven flattened columns."""
    creations_df = vaults.parse_creations(Ledger.read(spark, data_dir).vault_created)
    return creations_df.select(*VAULT_KEY, "policy", *fees.POLICY_COLUMNS)


def text_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault pause event's raw value and parsed boolean, which defaults to false when missing."""
    pause_events_df = vaults.filter_events(
        Ledger.read(spark, data_dir).vault_events, "PausedSet"
    )
    return pause_events_df.select(
        *_POSITION_COLUMNS,
        "paused",
        F.ifnull(events.parse_bool("paused"), F.lit(False)).alias("is_paused")
    )


def event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's transaction-based ID, as used by fills and settlements."""
    return (
        Ledger.read(spark, data_dir)
        .activity()
        .select(*_POSITION_COLUMNS, events.event_id().alias("id"))
    )


def position_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's padded ID, as used for entity lookups."""
    return (
        Ledger.read(spark, data_dir)
        .activity()
        .select(*_POSITION_COLUMNS, events.entity_id().alias("entity_id"))
    )


def position_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's packed position, the sort key for finding the earliest and latest events."""
    return (
        Ledger.read(spark, data_dir)
        .activity()
        .select(*_POSITION_COLUMNS, events.position().alias("position"))
    )


def net_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five flow totals per vault address, with the resulting liquid balance and exposure."""
    totals_df = vaults.FLOW_AGGREGATION.of(
        vaults.event_facts(
            Ledger.read(spark, data_dir).vault_events, vaults.MOVEMENT_EVENTS
        )
    )
    total_columns = (
        "total_deposited",
        "total_withdrawn",
        "advanced",
        "received",
        "cleared",
    )
    balances_df = totals_df.withColumns(vaults.net_balance_exprs())
    return balances_df.select(
        *VAULT_KEY,
        *[coalesce_zero(name).alias(name) for name in total_columns],
        *BALANCE_SUMS
    )


def utilisation_bps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's utilisation as an unrounded ratio (for fees) and in rounded basis points (for display)."""
    flows_df = vaults.vault_flows(Ledger.read(spark, data_dir)).withColumn(
        "ratio", fees.utilisation_ratio(*BALANCE_SUMS)
    )
    return flows_df.select(
        *VAULT_KEY,
        *BALANCE_SUMS,
        "ratio",
        fees.utilisation_bps("ratio").alias("utilisation_bps")
    )


def tiered_fee_bps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vault's fee tier and fee after each balance movement."""
    ledger = Ledger.read(spark, data_dir)
    balances_df = snapshots.with_running_balances(
        snapshots.get_balance_movements(ledger.vault_events)
    )
    fees_df = snapshots.with_snapshot_fees(balances_df, vaults.vault_policy(ledger))
    return fees_df.select(
        *_POSITION_COLUMNS,
        "vault",
        F.get(F.lit(list(fees.TIERS)), "tier").alias("tier"),
        "fee_bps"
    )


def delivery_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filled intent's delivery route on the chain where it was filled."""
    first_fills_df = get_first_fills(Ledger.read(spark, data_dir).vault_events)
    return first_fills_df.select(
        "chain_id", "intent_id", "delivered_via", "token_out", "amount_out"
    )


def match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intents by source chain and by fill and settlement status on the destination chain."""
    outcomes_df = intents.with_outcomes(
        Ledger.read(spark, data_dir), intents.DESTINATION
    )
    return outcomes_df.groupBy("chain_id", *intents.build_status_columns()).agg(
        F.count("*").alias("intent_count")
    )


def pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advanced and cleared totals per chain, with the derived pending settlement value and time."""
    totals_df = protocol.FOLD.of(
        protocol.build_protocol_facts(Ledger.read(spark, data_dir))
    )
    total_columns = [
        coalesce_zero(name).alias(name) for name in ("advanced", "cleared")
    ]
    return totals_df.select(
        "chain_id", *total_columns, *protocol.build_pending_settlement_columns()
    )
