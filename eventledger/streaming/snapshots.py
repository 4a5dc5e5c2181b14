"""Build the fee snapshot time series incrementally from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventledger.functions.events import is_event
from eventledger.operators.joins import union_all
from eventledger.operators.running import running
from eventledger.plans.upserts import merge_facts
from eventledger.session import cached, run_concurrently
from eventledger.sources.ledger import Ledger
from eventledger.sources.table_set import Draft, TableSet, Version
from eventledger.streaming.feeds import publish_batches
from eventledger.views import snapshots, vaults
from eventledger.views.snapshots import BALANCE_SUMS
from eventledger.views.vaults import MOVEMENT_EVENTS, SETTING_EVENTS, VAULT_KEY

SERIES = "balance_series"
_STATE = "vault_state"
_EVENT_TIME_COLUMNS = ("block_number", "log_index", "block_timestamp")
_FOLD = vaults.SETTING_AGGREGATION.plus(
    sums=tuple(BALANCE_SUMS.values()), greatest=("moved_through",)
)


def track_fee_snapshots(streams: Ledger, folder: str) -> DataStreamWriter:
    """Append the balances after each movement in the ``vault_events`` stream to ``balance_series``.

    A vault's movements must arrive in block order across batches, or the stream fails; order within a batch does not
    matter. Each batch computes a segmented running sum seeded with the stored closing balances. This avoids the skew
    of a per-key stateful function, which would send all of a high-volume vault's rows to one task.
    """
    events = vaults.filter_events(
        streams.vault_events, *MOVEMENT_EVENTS, *SETTING_EVENTS
    )
    movement_position = F.when(is_event(*MOVEMENT_EVENTS), F.col("position"))
    change_exprs = {
        **snapshots.balance_change_exprs(),
        "moved_through": movement_position,
    }
    facts = vaults.with_setting_changes(events).withColumns(change_exprs)
    # Select columns here because Spark cannot push column pruning from foreachBatch down to the scan.
    return publish_batches(
        facts.selectExpr(*_FOLD.inputs, *_EVENT_TIME_COLUMNS), folder, _append_snapshots
    )


def read_fee_snapshots(tables: TableSet, vault_created: DataFrame) -> DataFrame:
    """Read the snapshots of created vaults. Fees are computed on read because a new policy reprices all history."""
    policies = vaults.join_creations(tables.read(_STATE), vault_created)
    return snapshots.with_snapshot_fees(tables.read(SERIES), policies).selectExpr(
        "chain_id",
        "block_number",
        "log_index",
        "vault",
        *BALANCE_SUMS,
        "utilisation_bps",
        "fee_bps",
        "block_timestamp AS timestamp",
    )


def _append_snapshots(draft: Draft, facts: DataFrame) -> None:
    with cached(facts):
        series = _compute_incremental_series(
            draft, facts.filter("moved_through IS NOT NULL")
        )
        writes = [
            lambda: draft.append(SERIES, series),
            lambda: merge_facts(draft, _STATE, _FOLD, facts),
        ]
        run_concurrently(draft.spark, writes)


def _compute_incremental_series(tables: Version, movements: DataFrame) -> DataFrame:
    timeline = movements.withColumn("carried_through", F.lit(None).cast("long"))
    if _STATE in tables:
        state = tables.read(_STATE, among=movements.select(*VAULT_KEY))
        seed_rows = state.selectExpr(
            *VAULT_KEY,
            *_FOLD.sums,
            "moved_through AS carried_through",
            "-1L AS position",
        )
        timeline = union_all([timeline, seed_rows])
    balances = running(
        timeline,
        VAULT_KEY,
        sums=BALANCE_SUMS,
        latest={"carried_through": "carried_through"},
    )
    ordering_error = "raise_error(printf('A movement of %s in block %d came after a later one.', vault, block_number))"
    return balances.filter("position >= 0").selectExpr(
        *VAULT_KEY,
        f"if(position <= carried_through, {ordering_error}, block_number) AS block_number",
        "log_index",
        "block_timestamp",
        *BALANCE_SUMS,
    )
