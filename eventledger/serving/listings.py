"""Ranked listings: latest events, oldest pending intents, all vaults and top token holders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import parse_amount
from eventledger.functions.columns import safe_divide, integer_divide
from eventledger.functions.events import entity_id, table_name
from eventledger.operators.joins import sum_by_group, lookup_join
from eventledger.operators.ranking import top_k
from eventledger.operators.running import get_blocks_per_segment, running
from eventledger.sources.ledger import Ledger
from eventledger.views import intents
from eventledger.views.tokens import TOKEN_KEY, token_balances
from eventledger.views.vaults import vaults


def recent_rows(ledger: Ledger, limit: int = 10) -> DataFrame:
    """Return the latest events by position for each event table and chain; ``recency`` is 1 for the latest."""
    latest_first = [F.desc(name) for name in ("block_number", "log_index", "tx_hash")]
    latest = top_k(
        ledger.activity(),
        ["event_name", "contract_alias", "chain_id"],
        latest_first,
        limit,
        "recency",
    )
    enriched = latest.withColumns(
        {"table_name": table_name(), "entity_id": entity_id()}
    )
    return enriched.select(
        "chain_id",
        "table_name",
        "recency",
        "entity_id",
        "block_timestamp",
        "tx_hash",
        "address",
    )


def oldest_pending(ledger: Ledger, limit: int = 50) -> DataFrame:
    """Return each chain's oldest intents without a fill on that chain; ``queue_rank`` is 1 for the oldest."""
    outcomes = intents.OUTCOME_FOLD.of(intents.build_outcome_time_facts(ledger))
    pending = intents.join_matches(
        ledger.intent_created, outcomes, intents.OWN_CHAIN
    ).filter("fill IS NULL")
    _, canonical_status = intents.build_status_columns()
    return top_k(
        pending, ["chain_id"], ["block_timestamp", "intent_id"], limit, "queue_rank"
    ).select(
        "chain_id",
        "queue_rank",
        F.col("intent_id").alias("id"),
        "sender",
        parse_amount("amount").alias("amount"),
        "destination_chain_id",
        "max_fee_bps",
        "deadline",
        F.col("block_timestamp").alias("created_at_timestamp"),
        canonical_status,
    )


def vault_listing(ledger: Ledger) -> DataFrame:
    """List each chain's vaults ordered by creation block and address, with balance, utilisation and fee."""
    creations = ledger.vault_created.selectExpr(
        "chain_id", "block_number", "vault AS id"
    )
    ranks = running(
        creations,
        ["chain_id"],
        order=["block_number", "id"],
        segment=integer_divide(
            "block_number", get_blocks_per_segment(creations.sparkSession)
        ),
        sums={"list_rank": "1"},
    )
    ranked_vaults = vaults(ledger).join(ranks, ["chain_id", "id"])
    output_columns = (
        "chain_id",
        "id",
        "list_rank",
        "label",
        "liquid_balance",
        "utilisation_bps",
        "current_fee_bps",
    )
    return ranked_vaults.select(*output_columns).orderBy("chain_id", "list_rank")


def top_balances(ledger: Ledger, limit: int = 10) -> DataFrame:
    """Return the top holders of each token, with their ``share`` of its total positive balances."""
    positive_balances = token_balances(ledger).filter("balance > 0")
    top_holders = top_k(
        positive_balances,
        TOKEN_KEY,
        [F.desc("balance"), "holder"],
        limit,
        "holder_rank",
    )
    return lookup_join(
        top_holders,
        sum_by_group(positive_balances, TOKEN_KEY, "balance", "all_held"),
        TOKEN_KEY,
    ).select(
        *TOKEN_KEY,
        "holder_rank",
        "holder",
        "balance",
        safe_divide("balance", "all_held").alias("share")
    )
