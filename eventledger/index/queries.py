"""Indexing jobs over a folder of tables. What they store goes to a new folder under ``spark.checkpoint.dir``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.functions.amounts import coalesce_zero
from eventledger.index import routing, sealing, typed
from eventledger.index.store import CHILDREN, QUARANTINE, EventIndex
from eventledger.operators.joins import lookup_join
from eventledger.sources import files
from eventledger.sources.ledger import Ledger
from eventledger.sources.manifest import VAULT_FACTORY, Manifest
from eventledger.sources.table_set import TableSet

_CATCH_UP_RUNS = 3
_INTENT_CREATED = "intent_router__intent_created"
_VAULT_CREATED = "vault_factory__vault_created"
_POLICY_CONFIGURED = "liquidity_vault__fee_policy_configured"


def log_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw log's status (accepted or a rejection reason) and write rejected logs to a quarantine table."""
    ledger = Ledger.read(spark, data_dir)
    manifest = Manifest.of(ledger)
    folder = files.new_work_path(spark, "triage")
    deduplicated_logs = routing.deduplicate_logs(ledger.raw_logs)
    classified_logs = routing.classify_logs(
        deduplicated_logs,
        ledger.block_headers,
        manifest,
        _materialize_child_registry(ledger, manifest),
    )
    is_rejected = F.col("status") != routing.ACCEPTED
    payload_columns = {
        name: F.when(is_rejected, F.col(name)) for name in ("topics", "data_hex")
    }
    results = classified_logs.select(
        *routing.LOG_COLUMNS, "status", "contract_alias", "copies"
    ).withColumns(payload_columns)
    with TableSet(spark, folder).draft() as draft:
        results = draft.replace("verdicts", results)
        draft.replace(QUARANTINE, results.filter(is_rejected).drop("contract_alias"))
    return results.select(
        "chain_id",
        "block_hash",
        "log_index",
        "block_number",
        "status",
        "contract_alias",
        "copies",
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode IntentCreated events into a typed table with exact 256-bit values and derived numeric columns."""
    ledger = Ledger.read(spark, data_dir)
    manifest = Manifest.of(ledger)
    table = manifest.tables[_INTENT_CREATED]
    intents = typed.decoded_to_typed(
        routing.decode(ledger.raw_logs, ledger.block_headers, manifest, [table]), table
    )
    position_columns = ("chain_id", "block_number", "log_index")
    return intents.selectExpr(
        *position_columns, *intents.drop("_seq", *position_columns).columns
    )


def decode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the events with string or tuple parameters: vault creations and fee policy changes."""
    ledger = Ledger.read(spark, data_dir)
    manifest = Manifest.of(ledger)
    tables = [manifest.tables[_VAULT_CREATED], manifest.tables[_POLICY_CONFIGURED]]
    decoded = routing.decode(ledger.raw_logs, ledger.block_headers, manifest, tables)
    return typed.with_named_params(decoded, tables).selectExpr(
        "chain_id",
        "block_number",
        "log_index",
        "event_name",
        "coalesce(params.vault, address) AS vault",
        *[f"params.{name} AS {name}" for name in ("owner", "label", "policy")],
        *[
            f"bigint(params.{name}) AS {name}"
            for name in ("reserveFloorBps", "maxFillBps", "maxExposureBps")
        ],
    )


def contract_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw logs of each static contract in the manifest from its start block onward, with its alias."""
    ledger = Ledger.read(spark, data_dir)
    return routing.contract_logs(ledger.raw_logs, Manifest.of(ledger))


def child_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child contract's raw logs for the template's listed events, from its creation block onward."""
    ledger = Ledger.read(spark, data_dir)
    manifest = Manifest.of(ledger)
    return routing.child_logs(
        ledger.raw_logs, manifest, _materialize_child_registry(ledger, manifest)
    )


def with_block_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw logs of canonical blocks with their block timestamps."""
    ledger = Ledger.read(spark, data_dir)
    return routing.with_block_time(ledger.raw_logs, ledger.block_headers)


def index_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's indexing progress, lag behind the tip, and sealed and hot row counts."""
    return sealing.index_status(Ledger.read(spark, data_dir))


def _materialize_child_registry(ledger: Ledger, manifest: Manifest) -> DataFrame:
    """Materialize the child registry so that Spark knows its size before planning the join with all logs."""
    children = routing.discover_children(
        ledger.raw_logs, ledger.block_headers, manifest
    )
    spark = children.sparkSession
    with TableSet(spark, files.new_work_path(spark, "registry")).draft() as draft:
        return draft.replace(CHILDREN, children)
