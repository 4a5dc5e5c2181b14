"""Publish the entity views from decoded events or directly from raw logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.index.ingest import backfill
from eventledger.session import run_concurrently
from eventledger.sources.ledger import Ledger
from eventledger.sources.manifest import Manifest
from eventledger.sources.table_set import Draft, TableSet
from eventledger.views import intents, vaults
from eventledger.views.catalog import ENTITY_VIEWS
from eventledger.views.snapshots import fee_snapshots

AS_OF = "as_of"


def publish_entity_views(ledger: Ledger, output_dir: str) -> TableSet:
    """Write the ten entity views as of each chain's finalized block, and record that block in the ``as_of`` table.

    The tables are replaced atomically, so readers never see mixed versions. Chains without a head are excluded.
    """
    finalized = ledger.as_of("finalized")
    tables = TableSet(ledger.chain_heads.sparkSession, output_dir)
    with tables.draft(from_scratch=True) as draft:
        jobs = [
            lambda: _write_vault_views(draft, vaults.deduplicate_creations(finalized)),
            lambda: _write_intent_views(draft, finalized),
            lambda: _write_view(draft, finalized, "fills"),
            lambda: _write_view(draft, finalized, "settlements"),
            lambda: _write_view(draft, finalized, "protocol_state"),
            lambda: draft.replace(
                AS_OF, ledger.chain_heads.selectExpr("chain_id", "finalized AS as_of")
            ),
        ]
        run_concurrently(tables.spark, jobs)
    return tables


def run_project(
    logs: DataFrame,
    headers: DataFrame,
    chain_heads: DataFrame,
    manifest: Manifest,
    output_dir: str,
) -> TableSet:
    """Index raw logs into ``<output_dir>/index`` and publish the resulting entity views to ``<output_dir>/views``."""
    index = backfill(logs, headers, manifest, f"{output_dir}/index")
    return publish_entity_views(
        index.ledger(chain_heads=chain_heads), f"{output_dir}/views"
    )


def count_published_rows(published: TableSet) -> DataFrame:
    """Return the row count per chain and published view, along with the chain's as-of block."""
    rows = published.read_together(list(ENTITY_VIEWS), "chain_id bigint")
    counts = rows.groupBy("chain_id", F.col("table_name").alias("view_name")).agg(
        F.count("*").alias("row_count")
    )
    chain_views = published.read(AS_OF).withColumn(
        "view_name", F.explode(F.lit(list(ENTITY_VIEWS)))
    )
    joined = chain_views.join(counts, ["chain_id", "view_name"], "left")
    return joined.selectExpr(
        "chain_id", "view_name", "coalesce(row_count, 0) AS row_count", "as_of"
    )


def _write_view(draft: Draft, ledger: Ledger, view_name: str) -> DataFrame:
    return draft.replace(view_name, ENTITY_VIEWS[view_name](ledger))


def _write_vault_views(draft: Draft, ledger: Ledger) -> None:
    """Write ``vaults`` and derive the other vault views from it, so vault state is aggregated only once."""
    vaults_df = _write_view(draft, ledger, "vaults")
    by_address = vaults_df.withColumnRenamed("id", "vault")
    derived_views = {
        "fee_snapshots": fee_snapshots(ledger, policies=by_address),
        "vault_policy": by_address.selectExpr(*vaults.POLICY_VIEW_COLUMNS),
        "vault_flows": by_address.selectExpr(*vaults.FLOW_VIEW_COLUMNS),
        "vault": vaults.get_first_vault_per_chain(vaults_df),
    }
    run_concurrently(
        draft.spark,
        [partial(draft.replace, name, df) for name, df in derived_views.items()],
    )


def _write_intent_views(draft: Draft, ledger: Ledger) -> None:
    draft.replace(
        "pending_intents", intents.filter_pending(_write_view(draft, ledger, "intents"))
    )
