"""Maintain a filling agent's work list as new blocks arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventledger.functions.amounts import parse_amount
from eventledger.operators.fold import Fold
from eventledger.operators.joins import union_all
from eventledger.operators.ranking import top_k
from eventledger.plans.upserts import merge_facts
from eventledger.session import cached, run_concurrently
from eventledger.sources.ledger import Ledger
from eventledger.sources.table_set import Draft, Version
from eventledger.streaming.feeds import publish_batches
from eventledger.streaming.live_views import PROTOCOL_STREAMS
from eventledger.views import intents, protocol, vaults
from eventledger.views.intents import DESTINATION, MATCH_KEY

WORK_LIST = "work_list"

_UNMATCHED = "unmatched"
_VAULT_STATE = "vault_state"
_CHAIN_STATE = "chain_state"
# Maps each state table to its aggregation and the predicate for evicting a key.
_STATES = {
    _UNMATCHED: (
        Fold(MATCH_KEY, least=("intent", "fill")),
        "intent IS NOT NULL AND fill IS NOT NULL",
    ),
    _VAULT_STATE: (vaults.INCREMENTAL_AGGREGATION, "false"),
    _CHAIN_STATE: (protocol.FOLD.plus(greatest=("last_block",)), "false"),
}


def poll(streams: Ledger, folder: str, queue_length: int = 50) -> DataStreamWriter:
    """Publish ``work_list`` after each non-empty batch: per destination chain, the oldest intents not filled there.

    Each row includes the destination's first vault and pending settlement value. The ``PROTOCOL_STREAMS`` may arrive
    in any order; ``chain_heads`` is static. An intent is evicted from state once it matches a fill, so the list is
    built from open intents rather than the full history.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with cached(batch):
            if WORK_LIST not in draft or not batch.isEmpty():
                run_concurrently(
                    draft.spark,
                    [partial(_merge_state, draft, batch, state) for state in _STATES],
                )
                draft.replace(
                    WORK_LIST,
                    _build_work_list(draft, streams.chain_heads, queue_length),
                )

    return publish_batches(_union_tagged_facts(streams), folder, process_batch)


def last_blocks(tables: Version) -> DataFrame:
    """Return the highest block per chain in which ``poll`` has processed an event."""
    return tables.read(_CHAIN_STATE).select("chain_id", "last_block")


def _union_tagged_facts(streams: Ledger) -> DataFrame:
    """Union all facts into one stream, wrapping each in a struct column named after its state table."""
    intent_terms = streams.intent_created.select(
        "intent_id", "chain_id", DESTINATION, "amount", "block_timestamp"
    )
    fills = intents.build_fill_facts(streams.vault_events).selectExpr(
        *MATCH_KEY, "fill.position AS fill"
    )
    blocks = [
        streams[name].selectExpr("chain_id", "block_number AS last_block")
        for name in PROTOCOL_STREAMS
    ]
    facts = {
        _UNMATCHED: union_all(
            [intents.build_intent_facts(intent_terms, DESTINATION), fills]
        ),
        _VAULT_STATE: vaults.incremental_facts(streams),
        _CHAIN_STATE: union_all([protocol.build_protocol_facts(streams), *blocks]),
    }
    return union_all(
        facts[state].select(F.struct(*agg.inputs).alias(state))
        for state, (agg, _) in _STATES.items()
    )


def _merge_state(draft: Draft, tagged_facts: DataFrame, state: str) -> None:
    agg, eviction_predicate = _STATES[state]
    merge_facts(
        draft,
        state,
        agg,
        tagged_facts.filter(F.isnotnull(state)).select(f"{state}.*"),
        eviction_predicate,
    )


def _build_work_list(
    state: Version, chain_heads: DataFrame, queue_length: int
) -> DataFrame:
    open_intents = intents.unpack_known_intents(state.read(_UNMATCHED))
    queue = top_k(
        open_intents,
        [DESTINATION],
        ["block_timestamp", "intent_id"],
        queue_length,
        "queue_rank",
    )
    all_vaults = vaults.select_vault_columns(vaults.resolve(state.read(_VAULT_STATE)))
    first_vaults = vaults.get_first_vault_per_chain(all_vaults).selectExpr(
        f"chain_id AS {DESTINATION}", "id AS vault", "liquid_balance", "current_fee_bps"
    )
    chain_totals = protocol.select_protocol_columns(
        state.read(_CHAIN_STATE), chain_heads
    ).selectExpr(f"chain_id AS {DESTINATION}", "pending_settlement_value")
    work_items = queue.select(
        DESTINATION,
        "queue_rank",
        F.col("intent_id").alias("id"),
        "chain_id",
        parse_amount("amount").alias("amount"),
        F.col("block_timestamp").alias("created_at_timestamp"),
    )
    return work_items.join(first_vaults, DESTINATION, "left").join(
        chain_totals, DESTINATION, "left"
    )
