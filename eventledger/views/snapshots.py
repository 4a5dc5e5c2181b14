"""Snapshots of each vault's balances, utilisation and fee after every balance movement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import negate_exact, parse_amount
from eventledger.functions.events import is_event
from eventledger.functions.fees import POLICY_COLUMNS
from eventledger.operators.joins import lookup_join
from eventledger.operators.running import running
from eventledger.sources.ledger import Ledger
from eventledger.views.vaults import (
    MOVEMENT_EVENTS,
    VAULT_KEY,
    filter_events,
    with_fee_columns,
    vault_policy,
)

# Maps each running balance to the change column it accumulates.
BALANCE_SUMS = {
    "liquid_balance": "liquid_change",
    "outstanding_exposure": "exposure_change",
}


def fee_snapshots(ledger: Ledger, policies: DataFrame | None = None) -> DataFrame:
    """Return one row per balance movement of a created vault, with the resulting balances, utilisation and fee.

    All history is priced with the vault's current policy, so a policy change reprices old rows without adding any.
    Pass ``policies`` to reuse a precomputed ``vault_policy`` view.
    """
    policies = vault_policy(ledger) if policies is None else policies
    return select_snapshot_columns(
        with_running_balances(get_balance_movements(ledger.vault_events)), policies
    )


def select_snapshot_columns(balances: DataFrame, policies: DataFrame) -> DataFrame:
    """Add fees to running balances and select the ``fee_snapshots`` view columns."""
    return with_snapshot_fees(balances, policies).select(
        *VAULT_KEY,
        *BALANCE_SUMS,
        "utilisation_bps",
        "fee_bps",
        "block_number",
        F.col("block_timestamp").alias("timestamp"),
    )


def balance_change_exprs() -> dict[str, Column]:
    """Return expressions for an event's change in liquid balance and exposure; null for non-movements and overflows."""
    is_fill = is_event("FastFilled")
    is_reimbursement = is_event("ReimbursementRecorded")
    assets = parse_amount("assets")
    output_amount = parse_amount("output_amount")
    return {
        "liquid_change": F.when(is_event("Deposit"), assets)
        .when(is_event("Withdraw"), negate_exact(assets))
        .when(is_fill, negate_exact(output_amount))
        .when(is_reimbursement, parse_amount("amount_received")),
        "exposure_change": F.when(is_event("Deposit", "Withdraw"), 0)
        .when(is_fill, output_amount)
        .when(is_reimbursement, negate_exact(parse_amount("exposure_cleared"))),
    }


def get_balance_movements(vault_events: DataFrame) -> DataFrame:
    """Return deposits, withdrawals, fills and reimbursements as signed balance changes."""
    changes = filter_events(vault_events, *MOVEMENT_EVENTS).withColumns(
        balance_change_exprs()
    )
    ordering_columns = ("position", "block_number", "log_index", "block_timestamp")
    return changes.selectExpr(*VAULT_KEY, *ordering_columns, *BALANCE_SUMS.values())


def with_running_balances(changes: DataFrame) -> DataFrame:
    """Add running balances per vault. A balance is null until its first non-null change."""
    return running(changes, VAULT_KEY, sums=BALANCE_SUMS)


def join_policies(df: DataFrame, policies: DataFrame) -> DataFrame:
    """Join the policy columns on ``VAULT_KEY``, dropping rows for vaults with no creation event."""
    return lookup_join(df, policies.select(*VAULT_KEY, *POLICY_COLUMNS), VAULT_KEY)


def with_snapshot_fees(balances: DataFrame, policies: DataFrame) -> DataFrame:
    """Add ``utilisation_bps``, ``tier`` and ``fee_bps`` to running balances."""
    return with_fee_columns(join_policies(balances, policies), "fee_bps")
