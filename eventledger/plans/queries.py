"""Whole jobs over a folder of tables. What they store goes to a new folder under ``spark.checkpoint.dir``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventledger.index import routing, typed
from eventledger.plans import publish, upserts
from eventledger.sources import files
from eventledger.sources.ledger import Ledger
from eventledger.sources.manifest import Manifest
from eventledger.sources.periods import split_by_arrival
from eventledger.sources.table_set import TableSet
from eventledger.views.vaults import vaults, deduplicate_creations

VAULT_SUMMARY = (
    "chain_id",
    "id",
    "label",
    "created_at_block",
    "liquid_balance",
    "outstanding_exposure",
    "utilisation_bps",
    "current_fee_bps",
    "fill_count",
    "paused",
)


def publish_entity_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten entity views as of the finalized block, and return row counts per chain and view."""
    published = publish.publish_entity_views(
        Ledger.read(spark, data_dir), files.new_work_path(spark, "views")
    )
    return publish.count_published_rows(published)


def logs_to_protocol_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event tables and all ten views from raw logs, and return the protocol totals."""
    ledger = Ledger.read(spark, data_dir)
    path = files.new_work_path(spark, "project")
    views = publish.run_project(
        ledger.raw_logs,
        ledger.block_headers,
        ledger.chain_heads,
        Manifest.of(ledger),
        path,
    )
    return views.read(publish.AS_OF).join(
        views.read("protocol_state").drop("id"), "chain_id"
    )


def logs_to_vaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode only the factory and vault logs, write the vaults view, and return its summary columns."""
    ledger = Ledger.read(spark, data_dir)
    manifest = Manifest.of(ledger)
    specs = [
        t
        for t in manifest.tables.values()
        if typed.get_ledger_table_name(t) in ("vault_created", "vault_events")
    ]
    tables = TableSet(spark, files.new_work_path(spark, "vaults"))
    with files.scratch_folder(spark, "decoded") as scratch_dir, tables.draft() as draft:
        decoded = files.materialize(
            routing.decode(ledger.raw_logs, ledger.block_headers, manifest, specs),
            scratch_dir,
        )
        draft.replace(
            "vaults",
            vaults(deduplicate_creations(typed.decoded_to_ledger(decoded, specs))),
        )
    return tables.read("vaults").select(*VAULT_SUMMARY)


def upsert_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cross-chain intents table by incrementally upserting events in the order they were indexed."""
    names = ("intent_created", "vault_events", "receiver_events")
    return _merge_history(spark, data_dir, names, upserts.upsert_intents).read(
        upserts.CROSS_CHAIN_INTENTS
    )


def upsert_vault_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vault balances table by incrementally upserting events in the order they were indexed."""
    names = ("vault_created", "vault_events")
    return _merge_history(spark, data_dir, names, upserts.upsert_vault_flows).read(
        upserts.VAULT_FLOWS
    )


def _merge_history(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    upsert: Callable[[TableSet, str, Ledger], bool],
) -> TableSet:
    ledger = Ledger.read(spark, data_dir)
    tables = TableSet(spark, files.new_work_path(spark, "upserts"))
    for i, period_filter in enumerate(
        split_by_arrival([ledger[name] for name in names])
    ):
        upsert(
            tables,
            f"period-{i}",
            Ledger.of(**{name: ledger[name].filter(period_filter) for name in names}),
        )
    return tables
