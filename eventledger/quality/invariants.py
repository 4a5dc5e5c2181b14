"""Invariants that a valid index must satisfy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.events import LOGS_PER_BLOCK
from eventledger.operators.fold import Fold
from eventledger.operators.joins import union_all
from eventledger.sources.ledger import Ledger
from eventledger.sources.schemas import EVENT_SCHEMAS
from eventledger.views.snapshots import BALANCE_SUMS, balance_change_exprs
from eventledger.views.vaults import (
    FLOW_AGGREGATION,
    VAULT_KEY,
    flow_amount_exprs,
    net_balance_exprs,
)

RULES = {
    "repeated_position": "No two events of a chain share a position.",
    "log_index_range": "Every log index fits the packed position.",
    "uncreated_vault": "Every vault with events has a creation event.",
    "double_fill": "No intent is filled twice on a chain.",
    "negative_balance": "No vault has a negative balance or exposure.",
    "snapshot_mismatch": "A vault's last snapshot shows its current balances.",
    "exposure_total": "The vaults' exposures add up to the protocol's pending value.",
    "fill_total": "The vaults' fills add up to the protocol's.",
    "fee_total": "The vaults' fees add up to the protocol's.",
}

# Maps each reconciliation rule to the column whose sum over created vaults must equal its sum over all emitters.
_TOTALS = {
    "exposure_total": "outstanding_exposure",
    "fill_total": "fill_count",
    "fee_total": "total_fees_earned",
}
_VAULT_FOLD = Fold(
    keys=VAULT_KEY, sums=(*FLOW_AGGREGATION.sums, *BALANCE_SUMS.values(), "creations")
)


def invariant_checks(ledger: Ledger) -> DataFrame:
    """Count violations of each rule in ``RULES`` per chain in ``chain_heads``. All rules run even if some fail."""
    counts = union_all([_check_uniqueness_rules(ledger), _check_vault_rules(ledger)])
    per_chain = counts.groupBy("chain_id").agg(
        *[F.expr(f"sum({rule}) AS {rule}") for rule in RULES]
    )
    all_chains = (
        ledger.chain_heads.select("chain_id")
        .join(per_chain, "chain_id", "left")
        .fillna(0)
    )
    violations = all_chains.unpivot("chain_id", list(RULES), "rule", "violations")
    return violations.withColumn("passed", F.col("violations") == 0)


def _check_uniqueness_rules(ledger: Ledger) -> DataFrame:
    """Check for duplicate positions, duplicate fills and out-of-range log indexes in a single aggregation."""

    def select_keys(table: str) -> DataFrame:
        filled_id = (
            "if(event_name = 'FastFilled', intent_id, NULL)"
            if table == "vault_events"
            else "string(NULL)"
        )
        stack_expr = f"stack(2, true, block_number, log_index, NULL, false, NULL, NULL, {filled_id})"
        return ledger[table].selectExpr(
            "chain_id",
            f"{stack_expr} AS (is_position, block_number, log_index, filled)",
        )

    keys_df = union_all(map(select_keys, EVENT_SCHEMAS)).filter(
        "is_position OR filled IS NOT NULL"
    )
    key_counts = keys_df.groupBy(keys_df.columns).count()
    return key_counts.selectExpr(
        "chain_id",
        "int(is_position AND count > 1) AS repeated_position",
        f"if(log_index < 0 OR log_index >= {LOGS_PER_BLOCK}, count, 0) AS log_index_range",
        "int(NOT is_position AND count > 1) AS double_fill",
    )


def _check_vault_rules(ledger: Ledger) -> DataFrame:
    """Check vault totals, protocol totals and the latest snapshot using a single per-address aggregation."""
    events = ledger.vault_events.withColumns(
        {"vault": F.col("address"), **flow_amount_exprs(), **balance_change_exprs()}
    )
    creations = ledger.vault_created.filter("vault IS NOT NULL").selectExpr(
        *VAULT_KEY, "1 AS creations"
    )
    address_totals = _VAULT_FOLD.of(union_all([events, creations])).withColumns(
        net_balance_exprs()
    )
    mismatch = " OR ".join(
        f"{balance} <> coalesce({change}, 0)"
        for balance, change in BALANCE_SUMS.items()
    )
    return address_totals.groupBy("chain_id").agg(
        F.expr("count_if(creations IS NULL) AS uncreated_vault"),
        F.expr(
            "sum(creations) FILTER (WHERE liquid_balance < 0 OR outstanding_exposure < 0) AS negative_balance"
        ),
        F.expr(f"sum(creations) FILTER (WHERE {mismatch}) AS snapshot_mismatch"),
        *[
            F.expr(
                f"int(coalesce(sum({column} * creations), 0) <> coalesce(sum({column}), 0)) AS {rule}"
            )
            for rule, column in _TOTALS.items()
        ],
    )
