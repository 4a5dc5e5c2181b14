"""Intents with their first fill and first settlement.

An intent is created on its source chain, and filled and settled on its destination. The chain-local
views join on the intent's own chain; the cross-chain view joins on the destination chain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount
from eventledger.functions.events import ZERO_ADDRESS, event_id
from eventledger.operators.fold import Fold
from eventledger.operators.joins import union_all
from eventledger.sources.ledger import Ledger
from eventledger.views.settlements import settlement_events
from eventledger.views.vaults import filter_events

PENDING = "PENDING"

# Chain ID columns on which an intent can be joined to its fill and settlement.
OWN_CHAIN = "chain_id"
DESTINATION = "destination_chain_id"

MATCH_KEY = ("intent_id", "match_chain_id")
# ``fill`` and ``settlement`` are structs whose first field is the position, so the minimum is the earliest.
OUTCOME_FOLD = Fold(keys=MATCH_KEY, least=("fill", "settlement"))
# Incremental jobs may receive a fill or settlement before its intent, so they aggregate the intent as well.
INCREMENTAL_FOLD = OUTCOME_FOLD.plus(least=("intent",))


def intents(ledger: Ledger) -> DataFrame:
    """Return every intent with the earliest fill and settlement on its own chain."""
    return select_intent_columns(with_outcomes(ledger, OWN_CHAIN))


def pending_intents(ledger: Ledger) -> DataFrame:
    """Return intents without a fill on their own chain, oldest first, including settled and expired ones."""
    return filter_pending(intents(ledger))


def cross_chain_intents(ledger: Ledger) -> DataFrame:
    """Return every intent with its end-to-end status: the earliest fill and settlement on its destination chain."""
    return select_cross_chain_columns(with_outcomes(ledger, DESTINATION))


def filter_by_status(intents_df: DataFrame, fast_status: str) -> DataFrame:
    """Filter an intents view to the given ``fast_status``."""
    return intents_df.filter(F.col("fast_status") == fast_status)


def filter_pending(intents_df: DataFrame) -> DataFrame:
    """Filter an intents view to unfilled intents, sorted oldest first."""
    return filter_by_status(intents_df, PENDING).orderBy("created_at_timestamp", "id")


def is_trade() -> Column:
    """Return a predicate for intents that request a different token from the one they send."""
    return F.col("token_out") != ZERO_ADDRESS


def with_outcomes(ledger: Ledger, chain_column: str) -> DataFrame:
    """Add the ``fill`` and ``settlement`` structs to ``intent_created``. Each is null if unmatched.

    Matches are aggregated to one row per intent first, so duplicate IDs cannot fan out the join.
    """
    return join_matches(
        ledger.intent_created,
        OUTCOME_FOLD.of(build_outcome_facts(ledger)),
        chain_column,
    )


def get_unfilled_intents(ledger: Ledger) -> DataFrame:
    """Return the ``intent_created`` rows that have no fill on their destination chain."""
    filled_keys = build_fill_facts(ledger.vault_events).select(*MATCH_KEY).distinct()
    return join_matches(ledger.intent_created, filled_keys, DESTINATION, "left_anti")


def join_matches(
    intent_created: DataFrame, matches: DataFrame, chain_column: str, how: str = "left"
) -> DataFrame:
    """Join intents to ``matches``, which must be unique on ``MATCH_KEY``."""
    keyed_intents = intent_created.withColumn("match_chain_id", F.col(chain_column))
    return keyed_intents.join(matches, list(MATCH_KEY), how).drop("match_chain_id")


def build_outcome_facts(ledger: Ledger) -> DataFrame:
    """Union fill and settlement facts as the input to ``OUTCOME_FOLD``."""
    return union_all(
        [
            build_fill_facts(ledger.vault_events),
            build_settlement_facts(ledger.receiver_events),
        ]
    )


def build_outcome_time_facts(ledger: Ledger) -> DataFrame:
    """Build a narrower input to ``OUTCOME_FOLD``, with ``fill`` and ``settlement`` as block timestamps only."""
    timestamp_exprs = (
        "fill.block_timestamp AS fill",
        "settlement.block_timestamp AS settlement",
    )
    return build_outcome_facts(ledger).selectExpr(*MATCH_KEY, *timestamp_exprs)


def build_fill_facts(vault_events: DataFrame) -> DataFrame:
    """Return ``MATCH_KEY`` and a ``fill`` struct for each fill with a non-null intent ID."""
    fill = F.struct("position", event_id().alias("id"), "vault", "block_timestamp")
    return _select_with_match_key(
        filter_events(vault_events, "FastFilled"), OWN_CHAIN, fill.alias("fill")
    )


def build_settlement_facts(receiver_events: DataFrame) -> DataFrame:
    """Return ``MATCH_KEY`` and a ``settlement`` struct for each settlement."""
    settlement = F.struct("position", "id", "outcome", "block_timestamp")
    return _select_with_match_key(
        settlement_events(receiver_events), OWN_CHAIN, settlement.alias("settlement")
    )


def build_intent_facts(intent_created: DataFrame, chain_column: str) -> DataFrame:
    """Return ``MATCH_KEY`` and an ``intent`` struct for each intent."""
    pruned_df = intent_created.drop("log_index", "block_hash", "address", "indexed_at")
    return _select_with_match_key(
        pruned_df,
        chain_column,
        F.struct(*pruned_df.drop("intent_id").columns).alias("intent"),
    )


def build_incremental_facts(ledger: Ledger, chain_column: str) -> DataFrame:
    """Union intent and outcome facts as the input to ``INCREMENTAL_FOLD``."""
    return union_all(
        [
            build_intent_facts(ledger.intent_created, chain_column),
            build_outcome_facts(ledger),
        ]
    )


def unpack_known_intents(aggregated_df: DataFrame) -> DataFrame:
    """Flatten the ``intent`` struct, dropping aggregated rows whose intent has not arrived yet."""
    return (
        aggregated_df.filter(F.isnotnull("intent"))
        .select("*", "intent.*")
        .drop("intent")
    )


def build_status_columns() -> list[Column]:
    """Derive ``fast_status`` and ``canonical_status`` from the ``fill`` and ``settlement`` structs."""
    return [
        F.when(F.isnull("fill"), PENDING).otherwise("FAST_FILLED").alias("fast_status"),
        F.when(F.isnull("settlement"), PENDING)
        .otherwise("SETTLED")
        .alias("canonical_status"),
    ]


def select_intent_columns(joined_df: DataFrame) -> DataFrame:
    """Select the ``intents`` view columns. The nonce remains a string because it uses all 256 bits."""
    return joined_df.select(
        "chain_id",
        F.col("intent_id").alias("id"),
        "sender",
        "recipient",
        "intent_version",
        "input_token",
        parse_amount("amount").alias("amount"),
        "token_out",
        parse_amount("target_min_out").alias("target_min_out"),
        "source_chain_id",
        "destination_chain_id",
        "max_fee_bps",
        "deadline",
        "nonce",
        "settlement_ref",
        *build_status_columns(),
        F.col("block_number").alias("created_at_block"),
        F.col("block_timestamp").alias("created_at_timestamp"),
        F.col("tx_hash").alias("created_tx_hash"),
        F.col("fill.id").alias("fill"),
        F.col("fill.vault").alias("fill_vault"),
        F.col("settlement.id").alias("settlement"),
        F.col("settlement.outcome").alias("settlement_outcome"),
    )


def select_cross_chain_columns(joined_df: DataFrame) -> DataFrame:
    """Select the ``cross_chain_intents`` view columns."""
    return joined_df.select(
        F.col("intent_id").alias("id"),
        "chain_id",
        "destination_chain_id",
        parse_amount("amount").alias("amount"),
        F.col("block_timestamp").alias("created_at_timestamp"),
        *build_status_columns(),
        F.col("fill.id").alias("fill"),
        F.col("fill.vault").alias("fill_vault"),
        F.col("fill.block_timestamp").alias("filled_at_timestamp"),
        F.col("settlement.id").alias("settlement"),
        F.col("settlement.outcome").alias("settlement_outcome"),
        F.col("settlement.block_timestamp").alias("settled_at_timestamp"),
    )


def _select_with_match_key(
    events: DataFrame, chain_column: str, fact: Column
) -> DataFrame:
    return events.filter(F.isnotnull("intent_id")).select(
        "intent_id", F.col(chain_column).alias("match_chain_id"), fact
    )
