"""Historical reports on the fixed contracts and protocol-wide state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.amounts import negate_exact, parse_amount, coalesce_zero
from eventledger.functions.calendar import utc_day
from eventledger.functions.events import is_event, parse_json_params, position
from eventledger.operators.joins import lookup_join, union_all
from eventledger.operators.running import running
from eventledger.sources.ledger import Ledger, create_literal_df
from eventledger.views import protocol
from eventledger.views.fills import INTENT_KEY
from eventledger.views.settlements import settlement_events

# Event-to-setting mappings: (event name, setting, value parameter, optional subject parameter).
SETTING_SOURCES = (
    ("RouterInitialized", "owner", "owner", None),
    ("FactoryInitialized", "owner", "owner", None),
    ("ReceiverInitialized", "owner", "owner", None),
    ("OwnerTransferred", "owner", "newOwner", None),
    ("PausedSet", "paused", "paused", None),
    ("TradeIntentsAllowedSet", "trade_intents_allowed", "allowed", None),
    ("LimitsConfigured", "max_intent_amount", "maxIntentAmount", None),
    ("LimitsConfigured", "max_in_flight_value", "maxInFlightValue", None),
    ("DestinationConfigured", "destination", "receiver", "chainId"),
    ("ReporterSet", "reporter", "allowed", "reporter"),
)

# Sentinel for an effectively unlimited cap, which must still override the previous one. Real caps are unsigned.
_UNLIMITED = -1


def router_in_flight(ledger: Ledger) -> DataFrame:
    """Return the router's in-flight value and headroom under the active cap after each intent and release."""
    event_cols = ("chain_id", "block_number", "log_index", "event_name")
    is_release = is_event("InFlightReleased")
    is_limit_update = is_event("LimitsConfigured")
    intent_events = ledger.labelled("intent_created").select(
        *event_cols, parse_amount("amount").alias("delta"), F.lit(0).alias("tie")
    )
    router_events = (
        ledger.control_events.filter(
            (F.col("contract_alias") == "intent_router")
            & (is_release | is_limit_update)
        )
        .withColumn("params", parse_json_params())
        .select(
            *event_cols,
            F.when(is_release, negate_exact(parse_amount("params.amount"))).alias(
                "delta"
            ),
            F.when(
                is_limit_update,
                F.ifnull(parse_amount("params.maxInFlightValue"), F.lit(_UNLIMITED)),
            ).alias("cap"),
            F.lit(1).alias("tie"),
        )
    )
    timeline = union_all([intent_events, router_events]).withColumn(
        "position", position()
    )
    states = running(
        timeline,
        ["chain_id"],
        order=["position", "tie"],
        sums={"in_flight": "coalesce(delta, 0)"},
        latest={"cap": "cap"},
    )
    states_with_cap = states.filter(~is_limit_update).withColumn(
        "cap", F.nullif("cap", F.lit(_UNLIMITED))
    )
    return states_with_cap.selectExpr(
        *event_cols, "delta", "in_flight", "cap", "cap - in_flight AS headroom"
    )


def in_flight_backlog(ledger: Ledger) -> DataFrame:
    """Reconcile router releases with intents and their destination settlements, per source chain and intent id.

    Status ``due`` means the intent is settled but not yet released. ``unknown_intent``, ``released_unsettled`` and
    ``amount_differs`` indicate invalid releases. All other rows are ``in_flight`` or ``closed``.
    """
    releases = (
        ledger.control_events.filter(
            (F.col("contract_alias") == "intent_router") & is_event("InFlightReleased")
        )
        .withColumn("params", parse_json_params())
        .groupBy(F.col("params.intentId").alias("intent_id"), "chain_id")
        .agg(
            F.count("*").alias("release_count"),
            F.sum(parse_amount("params.amount")).alias("released"),
        )
        .filter("intent_id IS NOT NULL")
    )
    settlements = (
        settlement_events(ledger.receiver_events)
        .groupBy("intent_id", F.col("chain_id").alias("destination_chain_id"))
        .agg(F.min("block_timestamp").alias("settled_at_timestamp"))
    )
    intents = ledger.intent_created.select(
        *INTENT_KEY, "destination_chain_id", parse_amount("amount").alias("amount")
    )
    known_intents = lookup_join(
        intents, settlements, ["intent_id", "destination_chain_id"], "left"
    )
    joined = known_intents.withColumn("is_known", F.lit(True)).join(
        releases, list(INTENT_KEY), "full"
    )
    return joined.selectExpr(
        "chain_id",
        "intent_id",
        "amount",
        "coalesce(release_count, 0) AS release_count",
        "coalesce(released, 0) AS released",
        "settled_at_timestamp",
        """CASE WHEN is_known IS NULL THEN 'unknown_intent'
                WHEN release_count IS NULL THEN if(settled_at_timestamp IS NULL, 'in_flight', 'due')
                WHEN settled_at_timestamp IS NULL THEN 'released_unsettled'
                WHEN amount = coalesce(released, 0) THEN 'closed' ELSE 'amount_differs' END AS status""",
    )


def setting_changes(ledger: Ledger) -> DataFrame:
    """Return one row per control event and ``setting``, with its ``subject``, ``setting_value`` and ``position``."""
    mapping_cols = ("event_name", "setting", "value_param", "subject_param")
    setting_mappings = create_literal_df(
        ledger.control_events.sparkSession,
        [dict(zip(mapping_cols, source)) for source in SETTING_SOURCES],
        ", ".join(f"{name} string" for name in mapping_cols),
    )
    return (
        ledger.control_events.filter(
            is_event(*sorted({source[0] for source in SETTING_SOURCES}))
        )
        .withColumns({"params": parse_json_params(), "position": position()})
        .join(F.broadcast(setting_mappings), "event_name")
        .selectExpr(
            "*",
            "params[value_param] AS setting_value",
            "if(subject_param IS NULL, '', params[subject_param]) AS subject",
        )
        .dropna(subset=["setting_value", "subject"])
    )


def contract_settings_history(ledger: Ledger) -> DataFrame:
    """Return the SCD Type 2 history of each owner, flag, limit, destination and reporter setting, by block range."""
    changes = setting_changes(ledger)
    key_cols = ("chain_id", "address", "setting", "subject")
    return running(
        changes, key_cols, sums={"version": "1"}, following={"to_block": "block_number"}
    ).selectExpr(
        *key_cols,
        "version",
        "contract_alias",
        "setting_value",
        "block_number AS from_block",
        "to_block",
        "to_block IS NULL AS is_current",
    )


def protocol_state_daily(ledger: Ledger) -> DataFrame:
    """Return cumulative protocol counters and totals at the end of each day with activity.

    Events are pre-aggregated by day, so each chain's window partition has at most one row per calendar day.
    """
    counters = [name for name in protocol.COUNTERS if name != "intents_fallen_back"]
    measures = (*counters, "advanced", "cleared", "total_fees_earned")
    activity = protocol.build_protocol_facts(ledger).filter(
        "updated_at_timestamp IS NOT NULL"
    )
    daily_totals = protocol.FOLD.plus(keys=("day",)).of(
        activity.withColumn("day", utc_day("updated_at_timestamp"))
    )
    cumulative_window = (
        Window.partitionBy("chain_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_totals.withColumns(
        {name: F.sum(coalesce_zero(name)).over(cumulative_window) for name in measures}
    ).selectExpr(
        "chain_id",
        "day",
        *counters,
        "advanced - cleared AS pending_settlement_value",
        "total_fees_earned",
    )
