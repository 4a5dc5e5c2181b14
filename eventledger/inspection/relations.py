"""Inspection queries for the unions, aggregations and joins used to build the views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount, sum_or_zero
from eventledger.functions.events import table_name
from eventledger.functions.fees import POLICY_COLUMNS
from eventledger.index import typed
from eventledger.index.store import EventIndex, append_assigned, declare_tables
from eventledger.operators.fold import Fold
from eventledger.operators.joins import union_all
from eventledger.sources.files import new_work_path
from eventledger.sources.ledger import Ledger
from eventledger.sources.manifest import Manifest
from eventledger.sources.schemas import EVENT_SCHEMAS
from eventledger.sources.table_set import TableSet
from eventledger.views import intents, protocol, snapshots, vaults
from eventledger.views.settlements import PROOF_EVENT, settlement_events
from eventledger.views.vaults import (
    CAP_COLUMNS,
    SETTING_COLUMNS,
    SETTING_EVENTS,
    VAULT_KEY,
)

_POSITION_COLUMNS = ("chain_id", "block_number", "log_index")


def event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write decoded events to the manifest's typed tables and return row counts per chain and table."""
    ledger = Ledger.read(spark, data_dir)
    tables = TableSet(spark, new_work_path(spark, "event-tables"))
    manifest = Manifest.of(ledger)
    with tables.draft() as draft:
        declare_tables(draft, manifest)
        append_assigned(
            draft, manifest, typed.ledger_to_decoded(ledger, manifest.tables.values())
        )
    return (
        EventIndex(tables)
        .locations()
        .groupBy("chain_id", "table_name")
        .agg(F.count("*").alias("row_count"))
    )


def project_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project intent fields to their entity column names, with numeric amounts and a string nonce."""
    return Ledger.read(spark, data_dir).intent_created.select(
        "chain_id",
        F.col("intent_id").alias("id"),
        *[parse_amount(name).alias(name) for name in ("amount", "target_min_out")],
        "nonce",
        F.col("block_number").alias("created_at_block"),
    )


def filter_status(
    spark: SparkSession, data_dir: str, fast_status: str = "FAST_FILLED"
) -> DataFrame:
    """Return intents with the given fill status on their source chain."""
    return intents.filter_by_status(
        intents.intents(Ledger.read(spark, data_dir)), fast_status
    )


def oldest_first(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the oldest pending intents across all chains. The limit turns the view's sort into a top-k."""
    return intents.pending_intents(Ledger.read(spark, data_dir)).limit(count)


def unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intents with no fill on their destination chain."""
    unfilled_df = intents.get_unfilled_intents(Ledger.read(spark, data_dir))
    return unfilled_df.select(
        "intent_id", "chain_id", "destination_chain_id", "deadline"
    )


def union_deployments(
    spark: SparkSession, data_dir: str, event_name: str = PROOF_EVENT
) -> DataFrame:
    """Union an event's typed rows across all deployments that emit it."""
    ledger = Ledger.read(spark, data_dir)
    return union_all(
        typed.ledger_to_typed(ledger, table).withColumn(
            "contract_alias", F.lit(table.alias)
        )
        for table in Manifest.of(ledger).tables.values()
        if table.event.name == event_name
    )


def union_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three settlement event types across all receivers, labeled by outcome."""
    settlements_df = settlement_events(Ledger.read(spark, data_dir).receiver_events)
    return settlements_df.select(
        *_POSITION_COLUMNS,
        "contract_alias",
        "intent_id",
        "outcome",
        "vault",
        "recipient",
    )


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, timestamp and table name of every event."""
    return (
        Ledger.read(spark, data_dir)
        .activity()
        .select(*_POSITION_COLUMNS, "block_timestamp", table_name().alias("table_name"))
    )


def signed_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each balance movement as signed deltas to its vault's liquid balance and exposure."""
    return snapshots.get_balance_movements(
        Ledger.read(spark, data_dir).vault_events
    ).drop("position")


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running balances after each movement, including vault addresses with no creation event."""
    balances_df = snapshots.with_running_balances(
        snapshots.get_balance_movements(Ledger.read(spark, data_dir).vault_events)
    )
    return balances_df.drop("position", *snapshots.BALANCE_SUMS.values())


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each setting per vault address, or null if it was never set."""
    changes_df = vaults.event_facts(
        Ledger.read(spark, data_dir).vault_events, SETTING_EVENTS
    )
    return vaults.SETTING_AGGREGATION.of(changes_df).select(
        *VAULT_KEY, *SETTING_COLUMNS
    )


def earliest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest fill and settlement per chain and intent ID, including IDs with no matching intent."""
    first_outcomes_df = intents.OUTCOME_FOLD.of(
        intents.build_outcome_facts(Ledger.read(spark, data_dir))
    )
    return first_outcomes_df.selectExpr(
        "match_chain_id AS chain_id",
        "intent_id",
        "fill.id AS fill",
        "settlement.id AS settlement",
    )


def totals_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact flow totals per vault address. Totals with no contributing events are null."""
    flows_df = vaults.event_facts(
        Ledger.read(spark, data_dir).vault_events, vaults.FLOW_EVENTS
    )
    return vaults.FLOW_AGGREGATION.of(flows_df).select(
        *VAULT_KEY, *vaults.FLOW_AGGREGATION.sums
    )


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest block number and timestamp at which each contract emitted an event."""
    aggregation = Fold(
        keys=("chain_id", "address"), greatest=("block_number", "block_timestamp")
    )
    return aggregation.of(Ledger.read(spark, data_dir).activity())


def count_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intents and trades (intents requesting a different token) per source chain."""
    by_chain = Ledger.read(spark, data_dir).intent_created.groupBy("chain_id")
    return by_chain.agg(
        F.count("*").alias("intent_count"),
        F.count_if(intents.is_trade()).alias("trade_count"),
    )


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate protocol counts and sums across all chains into one row, even if there are no events."""
    facts_df = protocol.build_protocol_facts(Ledger.read(spark, data_dir))
    first_fill = F.min("first_fill_timestamp").alias("first_fill_timestamp")
    return facts_df.agg(
        *[sum_or_zero(name).alias(name) for name in protocol.FOLD.sums], first_fill
    )


def combine_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-chain row counts of the six event tables as columns, using one aggregation to avoid joins."""
    ledger = Ledger.read(spark, data_dir)
    indicators_df = union_all(
        ledger[name].selectExpr("chain_id", f"1 AS {name}") for name in EVENT_SCHEMAS
    )
    return (
        Fold(keys=("chain_id",), sums=tuple(EVENT_SCHEMAS)).of(indicators_df).fillna(0)
    )


def overlay_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's initial and current caps."""
    ledger = Ledger.read(spark, data_dir)
    latest_settings_df = vaults.SETTING_AGGREGATION.of(
        vaults.event_facts(ledger.vault_events, SETTING_EVENTS)
    )
    state_df = vaults.join_creations(latest_settings_df, ledger.vault_created)
    return state_df.selectExpr(
        *VAULT_KEY,
        *[f"creation.{cap} AS initial_{cap}" for cap in CAP_COLUMNS],
        *CAP_COLUMNS,
    )


def attach_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every intent with the position and vault of its earliest fill on the destination chain."""
    ledger = Ledger.read(spark, data_dir)
    first_fills_df = Fold(intents.MATCH_KEY, least=("fill",)).of(
        intents.build_fill_facts(ledger.vault_events)
    )
    joined_df = intents.join_matches(
        ledger.intent_created, first_fills_df, intents.DESTINATION
    )
    return joined_df.selectExpr(
        "intent_id", "fill.position AS fill_position", "fill.vault AS fill_vault"
    )


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advanced, received and cleared totals for each created vault, with zeros for vaults with no activity."""
    ledger = Ledger.read(spark, data_dir)
    totals_df = vaults.FLOW_AGGREGATION.of(
        vaults.event_facts(ledger.vault_events, vaults.MOVEMENT_EVENTS)
    )
    return vaults.join_creations(totals_df, ledger.vault_created).select(
        *VAULT_KEY, "advanced", "received", "cleared"
    )


def attach_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each created vault's balance movements to its current fee policy."""
    ledger = Ledger.read(spark, data_dir)
    joined_df = snapshots.join_policies(
        snapshots.get_balance_movements(ledger.vault_events),
        vaults.vault_policy(ledger),
    )
    return joined_df.select(*_POSITION_COLUMNS, "vault", *POLICY_COLUMNS)
