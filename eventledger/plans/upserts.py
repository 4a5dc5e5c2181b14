"""Incrementally update stored views by upserting newly indexed events.

Each view is stored alongside the aggregate state it is derived from. The state also covers events that have no row
in the view yet, such as a fill whose intent has not arrived, so historical events never need to be reread.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.operators.fold import Fold
from eventledger.session import run_concurrently
from eventledger.sources.ledger import Ledger, create_literal_df
from eventledger.sources.table_set import Draft, TableSet
from eventledger.views import intents, vaults

CROSS_CHAIN_INTENTS = "cross_chain_intents"
VAULT_FLOWS = "vault_flows"
INCREMENTS = "applied_increments"

_FLOW_FOLD = vaults.FLOW_AGGREGATION.plus(least=("creation",))


def upsert_intents(tables: TableSet, increment_id: str, increment: Ledger) -> bool:
    """Upsert an increment into ``cross_chain_intents``. Return False if ``increment_id`` was already applied."""

    def merge(draft: Draft) -> None:
        facts = intents.build_incremental_facts(increment, intents.DESTINATION)
        updated_state = merge_facts(
            draft, "intent_state", intents.INCREMENTAL_FOLD, facts
        )
        draft.upsert(
            CROSS_CHAIN_INTENTS,
            intents.select_cross_chain_columns(
                intents.unpack_known_intents(updated_state)
            ),
            ["id"],
        )

    return _apply_once(tables, CROSS_CHAIN_INTENTS, increment_id, merge)


def upsert_vault_flows(tables: TableSet, increment_id: str, increment: Ledger) -> bool:
    """Upsert an increment into ``vault_flows``. Return False if ``increment_id`` was already applied."""

    def merge(draft: Draft) -> None:
        updated_state = merge_facts(
            draft,
            "vault_state",
            _FLOW_FOLD,
            vaults.incremental_facts(increment, vaults.FLOW_EVENTS),
        )
        draft.upsert(
            VAULT_FLOWS,
            vaults.resolve(updated_state).selectExpr(*vaults.FLOW_VIEW_COLUMNS),
            vaults.VAULT_KEY,
        )

    return _apply_once(tables, VAULT_FLOWS, increment_id, merge)


def merge_facts(
    draft: Draft,
    table: str,
    aggregation: Fold,
    facts: DataFrame,
    delete_condition: str = "false",
) -> DataFrame:
    """Aggregate facts into a stored state table and return the updated state of the affected keys.

    Only affected keys are merged and written. Keys whose updated state matches ``delete_condition`` are deleted.
    """
    state = aggregation.of(facts)
    if table in draft:
        state = aggregation.merge(
            state, draft.read(table, among=facts.select(*aggregation.keys))
        )
    return draft.upsert(table, state, aggregation.keys, delete_condition)


def _apply_once(
    tables: TableSet, view_name: str, increment_id: str, merge: Callable[[Draft], None]
) -> bool:
    """Apply an increment idempotently, committing its id with its changes so that retries never double-count."""
    matches_increment = (F.col("view") == view_name) & (
        F.col("increment_id") == increment_id
    )
    if (
        INCREMENTS in tables
        and not tables.read(INCREMENTS).filter(matches_increment).isEmpty()
    ):
        return False
    record = {"view": view_name, "increment_id": increment_id}
    record_df = create_literal_df(
        tables.spark, [record], "view string, increment_id string"
    )
    with tables.draft() as draft:
        run_concurrently(
            tables.spark,
            [lambda: merge(draft), lambda: draft.append(INCREMENTS, record_df)],
        )
    return True
