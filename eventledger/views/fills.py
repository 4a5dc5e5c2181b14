"""Fast fills: a vault advances an intent's funds before the canonical transfer arrives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount
from eventledger.functions.events import event_id, is_event
from eventledger.operators.fold import Fold
from eventledger.operators.joins import lookup_join
from eventledger.sources.ledger import Ledger
from eventledger.views.vaults import filter_events

# The id comes first because sorts compare a prefix of the first key, and chains are few.
INTENT_KEY = ("intent_id", "chain_id")
SWAP_EVENTS = ("DeliveredViaSwap", "SwapFellBack")

_SWAP_FOLD = Fold(
    keys=INTENT_KEY,
    greatest=("fell_back",),
    earliest=("swap_token", "swap_amount", "fallback_token", "fallback_amount"),
)


def fills(ledger: Ledger) -> DataFrame:
    """One row per FastFilled event, with how it was delivered.

    Swap events match on chain and intent alone, whichever vault emitted them.
    """
    events = ledger.vault_events
    swaps = _SWAP_FOLD.of(_build_intent_facts(events, *SWAP_EVENTS))
    delivered = lookup_join(
        filter_events(events, "FastFilled"), swaps, INTENT_KEY, "left"
    ).withColumns(_build_delivery_columns())
    return delivered.select(
        "chain_id",
        event_id().alias("id"),
        "intent_id",
        "vault",
        "recipient",
        "signer",
        *[
            parse_amount(name).alias(name)
            for name in ("input_amount", "output_amount", "fee_amount")
        ],
        "fee_bps",
        "delivered_via",
        "token_out",
        "amount_out",
        "block_number",
        F.col("block_timestamp").alias("timestamp"),
        "tx_hash",
    )


def get_first_fills(vault_events: DataFrame) -> DataFrame:
    """The earliest fill of each intent on each chain, with its delivery. One aggregate and no join."""
    fill = F.when(
        is_event("FastFilled"), F.struct(event_id().alias("id"), "vault", "fee_bps")
    )
    facts = _build_intent_facts(vault_events, "FastFilled", *SWAP_EVENTS).withColumn(
        "fill", fill
    )
    filled = _SWAP_FOLD.plus(earliest=("fill",)).of(facts).filter(F.isnotnull("fill"))
    return filled.withColumns(_build_delivery_columns()).select(
        *INTENT_KEY, "fill.*", "delivered_via", "token_out", "amount_out"
    )


def _build_intent_facts(vault_events: DataFrame, *kinds: str) -> DataFrame:
    swapped, fell_back = map(is_event, SWAP_EVENTS)
    return filter_events(
        vault_events.filter(F.isnotnull("intent_id")), *kinds
    ).withColumns(
        {
            "fell_back": F.when(swapped | fell_back, fell_back),
            "swap_token": F.when(swapped, F.col("token_out")),
            "swap_amount": F.when(swapped, parse_amount("amount_out")),
            "fallback_token": F.when(fell_back, F.col("token_out")),
            "fallback_amount": F.when(fell_back, parse_amount("usdc_delivered")),
        }
    )


def _build_delivery_columns() -> dict[str, Column]:
    """When an intent has both swap events, the fallback decides the route but the swap supplies the values."""
    fell_back = F.col("fell_back")
    return {
        "delivered_via": F.when(fell_back.isNull(), "USDC")
        .when(fell_back, "SWAP_FALLBACK")
        .otherwise("SWAP"),
        "token_out": F.coalesce("swap_token", "fallback_token"),
        "amount_out": F.coalesce("swap_amount", "fallback_amount"),
    }
