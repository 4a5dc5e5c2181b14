"""Settlements: the canonical transfer repays the vault, pays the recipient, or is held."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount
from eventledger.functions.events import event_id, is_event, position
from eventledger.operators.fold import Fold
from eventledger.operators.joins import lookup_join
from eventledger.sources.ledger import Ledger
from eventledger.views.fills import INTENT_KEY

# Maps each receiver event that settles an intent to its outcome label.
OUTCOMES = {
    "LpReimbursed": "LP_REIMBURSED",
    "RecipientPaidByFallback": "RECIPIENT_FALLBACK",
    "HeldForVault": "HELD_FOR_VAULT",
}
PROOF_EVENT = "SettledWithProof"

_PROOF_AGGREGATION = Fold(keys=INTENT_KEY, sums=("proofs",), earliest=("cctp_nonce",))


def settlements(ledger: Ledger) -> DataFrame:
    """Return one row per settlement across all receiver deployments, with its intent's proof if there is one.

    Proof events only enrich settlements and never add rows. ``held_for_vault`` is also set on reimbursements.
    """
    events = ledger.receiver_events
    proofs = events.filter(is_event(PROOF_EVENT)).withColumns(
        {"position": position(), "proofs": F.lit(1)}
    )
    is_fallback = is_event("RecipientPaidByFallback")
    return lookup_join(
        settlement_events(events).drop("cctp_nonce"),
        _PROOF_AGGREGATION.of(proofs),
        INTENT_KEY,
        "left",
    ).select(
        "chain_id",
        "id",
        "intent_id",
        "outcome",
        F.when(is_fallback, F.col("recipient"))
        .otherwise(F.col("vault"))
        .alias("counterparty"),
        F.when(~is_fallback, F.col("vault")).alias("held_for_vault"),
        parse_amount("amount").alias("amount"),
        F.isnotnull("proofs").alias("via_proof"),
        "cctp_nonce",
        "block_number",
        F.col("block_timestamp").alias("timestamp"),
        "tx_hash",
        F.col("address").alias("receiver"),
    )


def settlement_events(receiver_events: DataFrame) -> DataFrame:
    """Filter to events that settle an intent and add their ``id``, ``position`` and ``outcome`` label."""
    outcome = F.coalesce(
        *[F.when(is_event(event), label) for event, label in OUTCOMES.items()]
    )
    settlements_df = receiver_events.filter(is_event(*OUTCOMES))
    return settlements_df.withColumns(
        {"id": event_id(), "position": position(), "outcome": outcome}
    )
