"""Settlement receiver reports: held funds, vault reconciliation and deployment migration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount, sum_or_zero
from eventledger.functions.calendar import utc_day
from eventledger.functions.events import is_event
from eventledger.operators.fold import Fold
from eventledger.operators.joins import lookup_join, union_all
from eventledger.sources.ledger import Ledger
from eventledger.views.fills import INTENT_KEY
from eventledger.views.settlements import OUTCOMES, settlement_events, settlements
from eventledger.views.vaults import VAULT_KEY, filter_events


def held_funds(ledger: Ledger) -> DataFrame:
    """Return each intent's first hold and its release, if any: the next reimbursement from either receiver."""
    events = settlement_events(ledger.receiver_events)
    hold_struct = F.struct(
        "position",
        "vault",
        "address",
        parse_amount("amount").alias("amount"),
        "block_timestamp",
    )
    holds = (
        events.filter(is_event("HeldForVault"))
        .groupBy(*INTENT_KEY)
        .agg(F.min(hold_struct).alias("hold"))
    )
    releases = (
        lookup_join(events.filter(is_event("LpReimbursed")), holds, INTENT_KEY)
        .filter("position > hold.position")
        .groupBy(*INTENT_KEY)
        .agg(F.min_by("block_timestamp", "position").alias("released_at_timestamp"))
    )
    return holds.join(releases, list(INTENT_KEY), "left").selectExpr(
        "chain_id",
        "intent_id",
        "hold.vault",
        "hold.address AS receiver",
        "hold.amount",
        "hold.block_timestamp AS held_at_timestamp",
        "if(released_at_timestamp IS NULL, 'held', 'released') AS state",
        "released_at_timestamp",
        "released_at_timestamp - hold.block_timestamp AS held_seconds",
    )


def settlement_reconciliation(ledger: Ledger) -> DataFrame:
    """Reconcile receiver ``paid`` and vault ``recorded`` amounts per vault and intent. A missing side is null."""
    fold = Fold(keys=(*VAULT_KEY, "intent_id"), sums=("paid", "recorded"))

    def select_amounts(
        events: DataFrame, amount_col: str, output_col: str
    ) -> DataFrame:
        return events.select(
            *fold.keys, F.ifnull(parse_amount(amount_col), F.lit(0)).alias(output_col)
        ).dropna(subset=fold.keys)

    paid = select_amounts(
        ledger.receiver_events.filter(is_event("LpReimbursed")), "amount", "paid"
    )
    recorded = select_amounts(
        filter_events(ledger.vault_events, "ReimbursementRecorded"),
        "amount_received",
        "recorded",
    )
    return fold.of(union_all([paid, recorded])).selectExpr(
        "*",
        """CASE WHEN recorded IS NULL THEN 'receiver_only' WHEN paid IS NULL THEN 'vault_only'
                WHEN paid = recorded THEN 'matched' ELSE 'amount_differs' END AS status""",
        "coalesce(paid, 0) - coalesce(recorded, 0) AS difference",
    )


def receiver_migration(ledger: Ledger) -> DataFrame:
    """Return each receiver deployment's settlement counts by outcome and share of the total, per chain and day."""
    outcome_events = {
        "reimbursed": "LpReimbursed",
        "fallbacks": "RecipientPaidByFallback",
        "held": "HeldForVault",
    }
    daily_totals = (
        settlements(ledger)
        .groupBy("chain_id", utc_day("timestamp").alias("day"), "receiver")
        .agg(
            F.count("*").alias("settlement_count"),
            *[
                F.count_if(F.col("outcome") == OUTCOMES[event]).alias(name)
                for name, event in outcome_events.items()
            ],
            F.count_if("via_proof").alias("with_proof"),
            sum_or_zero("amount").alias("volume"),
        )
    )
    # Each window partition has one row per deployment.
    total_settlements = F.sum("settlement_count").over(
        Window.partitionBy("chain_id", "day")
    )
    return daily_totals.withColumn(
        "share", F.col("settlement_count") / total_settlements
    )
