"""The current state of each vault: policy, balances, utilisation and fee.

Each view uses one scan of the vault events, one aggregation, and a one-to-one join with the creation events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions import fees
from eventledger.functions.amounts import parse_amount, coalesce_zero
from eventledger.functions.events import is_event, position, parse_bool
from eventledger.operators.fold import Fold
from eventledger.operators.joins import filter_by_keys, union_all
from eventledger.operators.ranking import top_k
from eventledger.sources.ledger import Ledger

VAULT_KEY = ("chain_id", "vault")

MOVEMENT_EVENTS = ("Deposit", "Withdraw", "FastFilled", "ReimbursementRecorded")
FLOW_EVENTS = (*MOVEMENT_EVENTS, "FeesAccrued", "PausedSet")
SETTING_EVENTS = (
    "FeePolicyConfigured",
    "FillLimitsConfigured",
    "ReserveFloorConfigured",
)

CAP_COLUMNS = ("reserve_floor_bps", "max_fill_bps", "max_exposure_bps")
SETTING_COLUMNS = (*fees.POLICY_COLUMNS, *CAP_COLUMNS)
IDENTITY_COLUMNS = ("owner", "label", "created_at_block", "created_at_timestamp")
POLICY_VIEW_COLUMNS = (*VAULT_KEY, *IDENTITY_COLUMNS, *SETTING_COLUMNS)

_BALANCES = ("liquid_balance", "outstanding_exposure", "accrued_protocol_fees")
_TOTALS = ("total_fees_earned", "total_deposited", "total_withdrawn")
_UPDATED_AT = ("updated_at_block", "updated_at_timestamp")
FLOW_VIEW_COLUMNS = (
    *VAULT_KEY,
    *_BALANCES,
    *_TOTALS,
    "fill_count",
    "paused",
    *_UPDATED_AT,
)

FLOW_AGGREGATION = Fold(
    keys=VAULT_KEY,
    sums=(
        *_TOTALS,
        "accrued_protocol_fees",
        "advanced",
        "received",
        "cleared",
        "fill_count",
    ),
    greatest=_UPDATED_AT,
    latest=("paused",),
)
SETTING_AGGREGATION = Fold(keys=VAULT_KEY, latest=SETTING_COLUMNS)
EVENT_AGGREGATION = FLOW_AGGREGATION.plus(latest=SETTING_COLUMNS)
# Incremental jobs may receive a vault's events before its creation event, so they aggregate the creation as well.
INCREMENTAL_AGGREGATION = EVENT_AGGREGATION.plus(least=("creation",))


def vault_policy(ledger: Ledger) -> DataFrame:
    """Return each created vault's fee policy and caps, using each column's latest update or else its initial value."""
    return _build_vault_state(ledger, SETTING_AGGREGATION, SETTING_EVENTS).selectExpr(
        *POLICY_VIEW_COLUMNS
    )


def vault_flows(ledger: Ledger) -> DataFrame:
    """Return each created vault's balances, fees, fill count, pause flag and last activity.

    Balances are not clamped and fees are not deducted from them. Setting changes do not count as activity.
    """
    return _build_vault_state(ledger, FLOW_AGGREGATION, FLOW_EVENTS).selectExpr(
        *FLOW_VIEW_COLUMNS
    )


def vaults(ledger: Ledger) -> DataFrame:
    """Return each created vault's policy and flows, with its utilisation and the fee for its current tier."""
    return select_vault_columns(
        _build_vault_state(ledger, EVENT_AGGREGATION, FLOW_EVENTS + SETTING_EVENTS)
    )


def house_vault(ledger: Ledger) -> DataFrame:
    """Return the ``vaults`` row of each chain's first vault, breaking ties within a block by lowest address."""
    first_vaults = top_k(
        ledger.vault_created, ["chain_id"], ["block_number", "vault"], 1, "place"
    )
    # Broadcast the keys (one row per chain) so that only these vaults' events are aggregated.
    events = filter_by_keys(
        ledger.vault_events,
        F.broadcast(first_vaults.selectExpr("chain_id", "vault AS address")),
    )
    return vaults(ledger.with_tables(vault_created=first_vaults, vault_events=events))


def get_first_vault_per_chain(vaults_df: DataFrame) -> DataFrame:
    """Filter a ``vaults`` view to the first vault created on each chain."""
    return top_k(vaults_df, ["chain_id"], ["created_at_block", "id"], 1, "place").drop(
        "place"
    )


def deduplicate_creations(ledger: Ledger) -> Ledger:
    """Return the ledger with only the earliest creation event per vault, as raw logs may contain duplicates."""
    deduplicated_df = top_k(
        ledger.vault_created, VAULT_KEY, ["block_number", "log_index"], 1, "place"
    ).drop("place")
    return ledger.with_tables(vault_created=deduplicated_df)


def parse_creations(vault_created: DataFrame) -> DataFrame:
    """Parse each vault's identity and initial settings from its creation event."""
    return vault_created.withColumn(
        "members", fees.parse_numeric_tuple("policy")
    ).withColumns(
        {
            "created_at_block": F.col("block_number"),
            "created_at_timestamp": F.col("block_timestamp"),
            **fees.flatten_tuple("members", fees.POLICY_COLUMNS),
        }
    )


def creation_struct() -> Column:
    """Build the ``creation`` struct from the identity and setting columns of ``parse_creations``."""
    return F.struct(*IDENTITY_COLUMNS, *SETTING_COLUMNS).alias("creation")


def filter_events(vault_events: DataFrame, *event_names: str) -> DataFrame:
    """Filter to the named events, adding their ``position`` and the emitter address as ``vault``."""
    return vault_events.filter(is_event(*event_names)).withColumns(
        {"vault": F.col("address"), "position": position()}
    )


def with_setting_changes(vault_events: DataFrame) -> DataFrame:
    """Add the ten setting columns, each null unless the event updates that setting."""
    is_limits_update = is_event("FillLimitsConfigured")
    policy_values = F.when(
        is_event("FeePolicyConfigured"), fees.parse_numeric_tuple("policy")
    )
    return vault_events.withColumn("members", policy_values).withColumns(
        {
            **fees.flatten_tuple("members", fees.POLICY_COLUMNS),
            "reserve_floor_bps": F.when(
                is_event("ReserveFloorConfigured"), F.col("reserve_floor_bps")
            ),
            "max_fill_bps": F.when(is_limits_update, F.col("max_fill_bps")),
            "max_exposure_bps": F.when(is_limits_update, F.col("max_exposure_bps")),
        }
    )


def flow_amount_exprs() -> dict[str, Column]:
    """Return expressions for an event's contribution to each total. The total fee is null if either part overflows."""
    is_fill, is_reimbursement, is_fee = map(
        is_event, ("FastFilled", "ReimbursementRecorded", "FeesAccrued")
    )
    return {
        "total_deposited": F.when(is_event("Deposit"), parse_amount("assets")),
        "total_withdrawn": F.when(is_event("Withdraw"), parse_amount("assets")),
        "advanced": F.when(is_fill, parse_amount("output_amount")),
        "received": F.when(is_reimbursement, parse_amount("amount_received")),
        "cleared": F.when(is_reimbursement, parse_amount("exposure_cleared")),
        "accrued_protocol_fees": F.when(is_fee, parse_amount("to_protocol")),
        "total_fees_earned": F.when(
            is_fee, parse_amount("to_protocol") + parse_amount("to_lps")
        ),
        "fill_count": F.when(is_fill, 1),
    }


def event_facts(vault_events: DataFrame, event_names: tuple[str, ...]) -> DataFrame:
    """Build the input to the vault aggregations from the named events."""
    is_activity = is_event(*FLOW_EVENTS)
    return with_setting_changes(filter_events(vault_events, *event_names)).withColumns(
        {
            **flow_amount_exprs(),
            "paused": F.when(is_event("PausedSet"), parse_bool("paused")),
            "updated_at_block": F.when(is_activity, F.col("block_number")),
            "updated_at_timestamp": F.when(is_activity, F.col("block_timestamp")),
        }
    )


def incremental_facts(
    ledger: Ledger, event_names: tuple[str, ...] = FLOW_EVENTS + SETTING_EVENTS
) -> DataFrame:
    """Union event and creation facts as the input to ``INCREMENTAL_AGGREGATION``."""
    return union_all(
        [
            event_facts(ledger.vault_events, event_names),
            _creation_facts(ledger.vault_created),
        ]
    )


def net_balance_exprs() -> dict[str, Column]:
    """Return expressions for a vault's liquid balance and exposure from the ``FLOW_AGGREGATION`` totals."""
    advanced = coalesce_zero("advanced")
    net_deposits = coalesce_zero("total_deposited") - coalesce_zero("total_withdrawn")
    return {
        "liquid_balance": net_deposits + (coalesce_zero("received") - advanced),
        "outstanding_exposure": advanced - coalesce_zero("cleared"),
    }


def join_creations(aggregated_df: DataFrame, vault_created: DataFrame) -> DataFrame:
    """Left join creations to aggregated events and resolve each vault's state, including vaults with no events."""
    return resolve(
        _creation_facts(vault_created).join(aggregated_df, list(VAULT_KEY), "left")
    )


def resolve(aggregated_df: DataFrame) -> DataFrame:
    """Resolve each created vault's state from its ``creation`` struct and aggregated settings, flows or both.

    Columns that no event has set default to their creation value or to zero.
    """
    state_exprs = {name: F.expr(f"creation.{name}") for name in IDENTITY_COLUMNS}
    if set(SETTING_COLUMNS) <= set(aggregated_df.columns):
        state_exprs |= {
            name: F.expr(f"coalesce({name}, creation.{name})")
            for name in SETTING_COLUMNS
        }
    if set(FLOW_AGGREGATION.sums) <= set(aggregated_df.columns):
        state_exprs |= {
            name: coalesce_zero(name) for name in FLOW_AGGREGATION.sums
        } | net_balance_exprs()
        state_exprs["paused"] = F.expr("paused IS TRUE")
        state_exprs["updated_at_block"] = F.expr(
            "coalesce(updated_at_block, creation.created_at_block)"
        )
        state_exprs["updated_at_timestamp"] = F.expr(
            "coalesce(updated_at_timestamp, creation.created_at_timestamp)"
        )
    return aggregated_df.filter("creation IS NOT NULL").withColumns(state_exprs)


def with_fee_columns(
    df: DataFrame,
    fee_column: str,
    liquid_column: str = "liquid_balance",
    exposure_column: str = "outstanding_exposure",
) -> DataFrame:
    """Add ``utilisation_bps``, ``tier`` and the fee (as ``fee_column``) from the balance and policy columns."""
    return (
        df.withColumn("ratio", fees.utilisation_ratio(liquid_column, exposure_column))
        .withColumns(
            {
                "utilisation_bps": fees.utilisation_bps("ratio"),
                "tier": fees.fee_tier("ratio"),
            }
        )
        .withColumn(fee_column, fees.tier_fee_bps("tier"))
    )


def select_vault_columns(state_df: DataFrame) -> DataFrame:
    """Add fees to resolved vault state and select the ``vaults`` view columns."""
    return with_fee_columns(state_df, "current_fee_bps").selectExpr(
        "chain_id",
        "vault AS id",
        *IDENTITY_COLUMNS,
        *SETTING_COLUMNS,
        *_BALANCES,
        "utilisation_bps",
        "current_fee_bps",
        "fill_count",
        *_TOTALS,
        "paused",
        *_UPDATED_AT,
    )


def _creation_facts(vault_created: DataFrame) -> DataFrame:
    return parse_creations(vault_created).select(*VAULT_KEY, creation_struct())


def _build_vault_state(
    ledger: Ledger, aggregation: Fold, event_names: tuple[str, ...]
) -> DataFrame:
    return join_creations(
        aggregation.of(event_facts(ledger.vault_events, event_names)),
        ledger.vault_created,
    )
