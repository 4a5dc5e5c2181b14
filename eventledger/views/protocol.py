"""Protocol-wide counters and totals per chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.amounts import coalesce_zero
from eventledger.functions.events import is_event
from eventledger.operators.fold import Fold
from eventledger.operators.joins import union_all
from eventledger.sources.ledger import Ledger
from eventledger.views.intents import is_trade
from eventledger.views.settlements import OUTCOMES
from eventledger.views.vaults import flow_amount_exprs

PROTOCOL_ID = "protocol"
COUNTERS = (
    "intents_created",
    "trade_intents_created",
    "intents_filled",
    "intents_settled",
    "intents_fallen_back",
    "vault_count",
)

FOLD = Fold(
    keys=("chain_id",),
    sums=(*COUNTERS, "advanced", "cleared", "total_fees_earned"),
    least=("first_fill_timestamp",),
    greatest=("updated_at_block", "updated_at_timestamp"),
)


def protocol_state(ledger: Ledger, protocol_id: str = PROTOCOL_ID) -> DataFrame:
    """Return one row of counters and totals per chain in ``chain_heads``, including inactive chains.

    Counters count events, not distinct intents, and ``intents_fallen_back`` counts failed swaps.
    """
    return select_protocol_columns(
        FOLD.of(build_protocol_facts(ledger)), ledger.chain_heads, protocol_id
    )


def build_protocol_facts(ledger: Ledger) -> DataFrame:
    """Build the per-event measures for ``FOLD``. Failed swaps are counted but do not advance ``updated_at_*``."""
    one, amounts = F.lit(1), flow_amount_exprs()
    is_failed_swap = is_event("SwapFellBack")
    vault_facts = _activity_facts(
        ledger.vault_events.filter(
            is_event(
                "FastFilled", "ReimbursementRecorded", "FeesAccrued", "SwapFellBack"
            )
        ),
        is_activity=~is_failed_swap,
        intents_filled=amounts["fill_count"],
        intents_fallen_back=F.when(is_failed_swap, one),
        first_fill_timestamp=F.when(is_event("FastFilled"), F.col("block_timestamp")),
        **{
            name: amounts[name] for name in ("advanced", "cleared", "total_fees_earned")
        },
    )
    return union_all(
        [
            vault_facts,
            _activity_facts(
                ledger.intent_created,
                intents_created=one,
                trade_intents_created=F.when(is_trade(), one),
            ),
            _activity_facts(ledger.vault_created, vault_count=one),
            _activity_facts(
                ledger.receiver_events.filter(is_event(*OUTCOMES)), intents_settled=one
            ),
        ]
    )


def build_pending_settlement_columns() -> list[Column]:
    """Derive the outstanding value (advanced minus cleared) and oldest unsettled timestamp from the ``FOLD`` totals.

    While any value is outstanding, ``oldest_unsettled_timestamp`` is the timestamp of the earliest fill, even if
    that fill is settled. Use ``analytics.liquidity.open_exposure_aging`` to find the fills that are still open.
    """
    outstanding = coalesce_zero("advanced") - coalesce_zero("cleared")
    return [
        outstanding.alias("pending_settlement_value"),
        F.when(outstanding > 0, F.col("first_fill_timestamp"))
        .otherwise(0)
        .alias("oldest_unsettled_timestamp"),
    ]


def select_protocol_columns(
    aggregated_df: DataFrame, chain_heads: DataFrame, protocol_id: str = PROTOCOL_ID
) -> DataFrame:
    """Select the ``protocol_state`` view columns from the output of ``FOLD``."""
    chain_totals = chain_heads.select("chain_id").join(
        aggregated_df, "chain_id", "left"
    )
    return chain_totals.select(
        "chain_id",
        F.lit(protocol_id).alias("id"),
        *[coalesce_zero(name).alias(name) for name in COUNTERS],
        *build_pending_settlement_columns(),
        coalesce_zero("total_fees_earned").alias("total_fees_earned"),
        *FOLD.greatest,
    )


def _activity_facts(
    events: DataFrame, is_activity: Column | None = None, **measures: Column
) -> DataFrame:
    updated_at = {
        "updated_at_block": F.col("block_number"),
        "updated_at_timestamp": F.col("block_timestamp"),
    }
    if is_activity is not None:
        updated_at = {
            name: F.when(is_activity, expr) for name, expr in updated_at.items()
        }
    return events.select(
        "chain_id",
        "block_number",
        *[expr.alias(name) for name, expr in (updated_at | measures).items()],
    )
