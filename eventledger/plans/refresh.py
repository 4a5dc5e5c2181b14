"""Incrementally refresh the ten entity views stored with an index as events are added and retracted.

Aggregates such as latest value and minimum are not invertible, so vault and protocol state is stored as partial
aggregates per cell (a range of blocks). Each batch re-aggregates the affected cells, then merges the stored cells into
the views. Intent-level views are recomputed for the affected intents, reading only the blocks containing their events.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.events import is_event, position
from eventledger.index.store import EventIndex
from eventledger.index.typed import decoded_to_ledger
from eventledger.operators.fold import Fold
from eventledger.operators.joins import (
    choose_join_hint,
    build_key_filter,
    lookup_join,
    union_all,
)
from eventledger.plans.publish import AS_OF
from eventledger.session import run_concurrently
from eventledger.sources import files
from eventledger.sources.block_ranges import BlockRanges, get_cell_start
from eventledger.sources.ledger import Ledger
from eventledger.sources.table_set import Draft
from eventledger.views import intents, protocol, snapshots, vaults
from eventledger.views.fills import INTENT_KEY, SWAP_EVENTS, fills
from eventledger.views.settlements import settlements
from eventledger.views.vaults import MOVEMENT_EVENTS, VAULT_KEY

_VAULT_CELLS = "vault_cells"
_PROTOCOL_CELLS = "protocol_cells"
_INTENT_BLOCKS = "intent_blocks"
_BALANCE_FOLD = Fold(keys=VAULT_KEY, sums=tuple(snapshots.BALANCE_SUMS.values()))
_VAULT_FOLD = vaults.EVENT_AGGREGATION.plus(
    sums=_BALANCE_FOLD.sums, earliest=("creation",)
)
_ID_KEY = ("chain_id", "id")


def refresh_views(draft: Draft, chain_heads: DataFrame, changed_df: DataFrame) -> None:
    """Update the view rows affected by the decoded events in ``changed_df``, and record chain progress in ``as_of``.

    The draft's index must already include the changes. If the draft has no views yet, they are built from all events.
    """
    index = EventIndex(draft)
    changed_df = changed_df if AS_OF in draft else index.events()
    changes = decoded_to_ledger(changed_df, index.manifest.tables.values())
    blocks = BlockRanges.around(changed_df)
    affected_ledger = index.ledger(blocks)

    def refresh_protocol() -> None:
        _reaggregate_cells(
            draft,
            _PROTOCOL_CELLS,
            protocol.FOLD,
            protocol.build_protocol_facts(affected_ledger),
            blocks,
        )
        totals = protocol.FOLD.merge(draft.read(_PROTOCOL_CELLS))
        draft.replace(
            "protocol_state", protocol.select_protocol_columns(totals, chain_heads)
        )
        draft.replace(AS_OF, index.status(chain_heads))

    def refresh_vaults() -> None:
        _reaggregate_cells(
            draft,
            _VAULT_CELLS,
            _VAULT_FOLD,
            _build_vault_facts(affected_ledger),
            blocks,
        )
        _refresh_vault_views(draft, changes)

    run_concurrently(
        draft.spark,
        [
            refresh_vaults,
            partial(_refresh_intent_views, draft, changes),
            refresh_protocol,
        ],
    )


def _reaggregate_cells(
    draft: Draft, table: str, fold: Fold, facts: DataFrame, blocks: BlockRanges
) -> None:
    """Aggregate ``facts`` per cell and replace the stored state of all cells in ``blocks``."""
    by_cell = fold.plus(keys=("block_number",))
    existing = draft.read(table, blocks=blocks) if table in draft else None
    draft.upsert(
        table,
        by_cell.of(facts.withColumn("block_number", get_cell_start())),
        by_cell.keys,
        gone=existing,
    )


def _build_vault_facts(ledger: Ledger) -> DataFrame:
    events = vaults.event_facts(
        ledger.vault_events, vaults.FLOW_EVENTS + vaults.SETTING_EVENTS
    )
    creations = vaults.parse_creations(ledger.vault_created).withColumn(
        "position", position()
    )
    creations = creations.select(
        *VAULT_KEY, "block_number", "position", vaults.creation_struct()
    )
    return union_all([events.withColumns(snapshots.balance_change_exprs()), creations])


def _refresh_vault_views(draft: Draft, changes: Ledger) -> None:
    # A changed balance movement invalidates snapshots from that point on; a fee policy change invalidates them all.
    stale_since = F.when(is_event(*MOVEMENT_EVENTS), get_cell_start()).when(
        is_event("FeePolicyConfigured"), 0
    )
    vault_changes = [
        changes.vault_events.select(
            "chain_id", F.col("address").alias("vault"), stale_since.alias("since")
        ),
        changes.vault_created.selectExpr(*VAULT_KEY, "0L AS since"),
    ]
    with files.scratch_folder(draft.spark, "refresh") as scratch_dir:
        affected = files.materialize(
            Fold(VAULT_KEY, least=("since",)).of(union_all(vault_changes)), scratch_dir
        )
        cells = draft.read(_VAULT_CELLS, among=affected.select(*VAULT_KEY))
        states = vaults.select_vault_columns(vaults.resolve(_VAULT_FOLD.merge(cells)))
        states = draft.upsert(
            "vaults", states, _ID_KEY, gone=affected.withColumnRenamed("vault", "id")
        )
        states = states.withColumnRenamed("id", "vault")
        view_columns = {
            "vault_policy": vaults.POLICY_VIEW_COLUMNS,
            "vault_flows": vaults.FLOW_VIEW_COLUMNS,
        }
        jobs = [
            partial(
                _refresh_snapshots,
                draft,
                changes,
                states.join(affected.dropna(), list(VAULT_KEY)),
                cells,
            ),
            partial(
                draft.replace,
                "vault",
                vaults.get_first_vault_per_chain(draft.read("vaults")),
            ),
            *[
                partial(
                    draft.upsert,
                    name,
                    states.selectExpr(*columns),
                    VAULT_KEY,
                    gone=affected,
                )
                for name, columns in view_columns.items()
            ],
        ]
        run_concurrently(draft.spark, jobs)


def _refresh_snapshots(
    draft: Draft, changes: Ledger, stale: DataFrame, cells: DataFrame
) -> None:
    """Recompute each ``stale`` vault's snapshots from block ``since``, taking opening balances from earlier cells."""
    start_blocks = stale.select(
        *VAULT_KEY,
        F.greatest("since", get_cell_start("created_at_block")).alias("since")
    )
    events = (
        EventIndex(draft).ledger(BlockRanges.onward(start_blocks, "since")).vault_events
    )
    # Without a hint, Spark's size estimates would make it broadcast the event history instead of the vaults.
    hint = choose_join_hint(start_blocks, uses=3)
    start_blocks = start_blocks.hint(hint)
    stale = stale.hint(hint)
    deltas = lookup_join(
        snapshots.get_balance_movements(events), start_blocks, VAULT_KEY
    ).filter("block_number >= since")
    opening_balances = _BALANCE_FOLD.of(
        lookup_join(cells, start_blocks, VAULT_KEY).filter("block_number < since")
    )
    balances = snapshots.with_running_balances(
        union_all([deltas, opening_balances.withColumn("position", F.lit(-1))])
    )
    rows = snapshots.select_snapshot_columns(balances.filter("position >= 0"), stale)
    draft.upsert(
        "fee_snapshots",
        rows,
        (*VAULT_KEY, "block_number"),
        gone=snapshots.get_balance_movements(changes.vault_events),
    )


def _refresh_intent_views(draft: Draft, changes: Ledger) -> None:
    fill_events = changes.vault_events.filter(is_event("FastFilled", *SWAP_EVENTS))
    sources = (changes.intent_created, fill_events, changes.receiver_events)
    intent_blocks = union_all(
        events.select(*INTENT_KEY, get_cell_start().alias("block_number"))
        for events in sources
    )
    draft.append(_INTENT_BLOCKS, intent_blocks.distinct())
    affected = draft.last_written(_INTENT_BLOCKS).select(*INTENT_KEY)
    # The filter is used by four queries: one block lookup and three view writes.
    key_filter = build_key_filter(affected, uses=4)
    ledger = (
        EventIndex(draft)
        .ledger(BlockRanges.around(key_filter(draft.read(_INTENT_BLOCKS))))
        .restrict(key_filter)
    )

    def refresh_intents() -> None:
        ids = affected.withColumnRenamed("intent_id", "id")
        upserted = draft.upsert("intents", intents.intents(ledger), _ID_KEY, gone=ids)
        draft.upsert(
            "pending_intents",
            intents.filter_by_status(upserted, intents.PENDING),
            _ID_KEY,
            gone=ids,
        )

    jobs = [
        refresh_intents,
        lambda: draft.upsert("fills", fills(ledger), INTENT_KEY, gone=affected),
        lambda: draft.upsert(
            "settlements", settlements(ledger), INTENT_KEY, gone=affected
        ),
    ]
    run_concurrently(draft.spark, jobs)
