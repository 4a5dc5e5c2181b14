"""History of each vault's settings, balances and fees."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions import fees
from eventledger.functions.amounts import bps_of, coalesce_zero, sum_or_zero
from eventledger.functions.calendar import utc_day
from eventledger.functions.columns import safe_divide
from eventledger.functions.events import is_event, parse_bool
from eventledger.operators.joins import lookup_join, union_all
from eventledger.operators.running import running
from eventledger.sources.ledger import Ledger
from eventledger.views import snapshots, vaults
from eventledger.views.snapshots import BALANCE_SUMS
from eventledger.views.vaults import (
    CAP_COLUMNS,
    MOVEMENT_EVENTS,
    SETTING_COLUMNS,
    SETTING_EVENTS,
    VAULT_KEY,
)

_POSITION_COLUMNS = ("chain_id", "block_number", "log_index")


def vault_policy_history(ledger: Ledger) -> DataFrame:
    """Return every version of each created vault's policy and caps, with its validity range (SCD Type 2).

    Version 1 is the creation. Each later event overwrites only the values that it sets.
    """
    versions = running(
        _build_vault_timeline(ledger, SETTING_EVENTS),
        VAULT_KEY,
        sums={"version": "1"},
        latest={name: name for name in (*SETTING_COLUMNS, "is_created")},
        following={"to_block": "block_number", "to_log_index": "log_index"},
    )
    return versions.filter("is_created").selectExpr(
        *VAULT_KEY,
        "version",
        "event_name",
        f"array({', '.join(fees.POLICY_COLUMNS)}) AS policy",
        *CAP_COLUMNS,
        "block_number AS from_block",
        "log_index AS from_log_index",
        "to_block",
        "to_log_index",
    )


def fee_snapshots_as_of(ledger: Ledger) -> DataFrame:
    """Return the balances after each movement, with fees under both the point-in-time and the current policy."""
    with_as_of_fees = vaults.with_fee_columns(
        _get_movements_with_policy(ledger), "fee_bps"
    ).drop(*fees.POLICY_COLUMNS)
    with_current_policy = snapshots.join_policies(
        with_as_of_fees, vaults.vault_policy(ledger)
    )
    with_current_fees = vaults.with_fee_columns(
        with_current_policy, "current_policy_fee_bps"
    )
    return with_current_fees.select(
        *_POSITION_COLUMNS,
        "vault",
        *BALANCE_SUMS,
        "utilisation_bps",
        "fee_bps",
        "current_policy_fee_bps",
    )


def fill_fee_audit(ledger: Ledger) -> DataFrame:
    """Compare each fill's charged fee with the tiered fee expected from the vault's pre-fill state."""
    fills = _get_movements_with_policy(ledger).filter(is_event("FastFilled"))
    pre_fill_balances = {
        "liquid_before": coalesce_zero("liquid_balance")
        - coalesce_zero("liquid_change"),
        "exposure_before": coalesce_zero("outstanding_exposure")
        - coalesce_zero("exposure_change"),
    }
    return vaults.with_fee_columns(
        fills.withColumns(pre_fill_balances), "ladder_fee_bps", *pre_fill_balances
    ).selectExpr(
        *_POSITION_COLUMNS,
        "vault",
        "intent_id",
        *pre_fill_balances,
        "ladder_fee_bps",
        "fee_bps AS charged_fee_bps",
        "fee_bps - ladder_fee_bps AS excess_bps",
    )


def fill_cap_audit(ledger: Ledger) -> DataFrame:
    """Return one row per fill and violated limit: ``fill_cap``, ``exposure_cap`` or ``reserve_floor``.

    Limits are taken as of the fill and are fractions of the vault's pre-fill capital. A value equal to a limit passes.
    """
    states = _get_movements_with_settings(
        ledger, ("FillLimitsConfigured", "ReserveFloorConfigured"), CAP_COLUMNS
    )
    # A fill only converts liquid balance into exposure, so capital is the same before and after it.
    fills = states.filter(is_event("FastFilled") & F.isnotnull("exposure_change"))
    fills = fills.withColumn(
        "capital", F.expr("greatest(liquid_balance + outstanding_exposure, 0)")
    )
    rules = """stack(3, 'fill_cap', max_fill_bps, exposure_change,
                        'exposure_cap', max_exposure_bps, outstanding_exposure,
                        'reserve_floor', reserve_floor_bps, liquid_balance) AS (rule, limit_bps, tested_amount)"""
    amount = F.col("tested_amount")
    is_below = amount < bps_of("capital", "limit_bps", round_up=True)
    is_above = amount > bps_of("capital", "limit_bps")
    violations = fills.selectExpr("*", rules).filter(
        F.when(F.col("rule") == "reserve_floor", is_below).otherwise(is_above)
    )
    return violations.select(
        *_POSITION_COLUMNS,
        "rule",
        "vault",
        "intent_id",
        "capital",
        "limit_bps",
        "tested_amount",
    )


def vault_daily_balances(ledger: Ledger) -> DataFrame:
    """Return each created vault's daily closing balances, forward-filled from its first movement to its chain's last.

    Movements are pre-aggregated by day, so each vault's window partition has at most one row per calendar day.
    """
    daily = (
        snapshots.get_balance_movements(ledger.vault_events)
        .groupBy(*VAULT_KEY, utc_day().alias("active_day"))
        .agg(
            *[sum_or_zero(change).alias(change) for change in BALANCE_SUMS.values()],
            F.count("*").alias("movements"),
        )
        .join(ledger.vault_created, list(VAULT_KEY), "left_semi")
    )
    vault_window = Window.partitionBy(*VAULT_KEY).orderBy("active_day")
    cumulative_window = vault_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    closing_balances = daily.withColumns(
        {
            **{
                balance: F.sum(change).over(cumulative_window)
                for balance, change in BALANCE_SUMS.items()
            },
            "quiet_until": F.date_sub(F.lead("active_day").over(vault_window), 1),
        }
    ).withColumn("ratio", fees.utilisation_ratio(*BALANCE_SUMS))
    last_days = daily.groupBy("chain_id").agg(F.max("active_day").alias("last_day"))
    date_spine = F.expr(
        "explode(sequence(active_day, coalesce(quiet_until, last_day)))"
    )
    return (
        lookup_join(closing_balances, last_days, ["chain_id"])
        .withColumn("day", date_spine)
        .select(
            *VAULT_KEY,
            "day",
            *BALANCE_SUMS,
            fees.utilisation_bps("ratio").alias("utilisation_bps"),
            F.expr("if(day = active_day, movements, 0) AS movement_count"),
        )
    )


def vault_tier_time(ledger: Ledger) -> DataFrame:
    """Return the seconds each vault spent in each tier of its current policy, and its time-weighted utilisation.

    Each snapshot is valid until the next one, and the last is valid until the chain tip.
    """
    changes = snapshots.get_balance_movements(ledger.vault_events)
    balances = running(
        changes, VAULT_KEY, sums=BALANCE_SUMS, following={"ends_at": "block_timestamp"}
    )
    intervals = (
        snapshots.with_snapshot_fees(balances, vaults.vault_policy(ledger))
        .join(
            ledger.chain_heads.select("chain_id", "tip_timestamp"), "chain_id", "left"
        )
        .withColumn(
            "span",
            F.expr("greatest(coalesce(ends_at, tip_timestamp) - block_timestamp, 0)"),
        )
    )
    return intervals.groupBy(*VAULT_KEY).agg(
        *[
            F.expr(f"sum(if(tier = {tier}, span, 0)) AS seconds_{name}")
            for tier, name in enumerate(fees.TIERS)
        ],
        safe_divide("sum(double(utilisation_bps) * span)", "sum(span)").alias(
            "mean_utilisation_bps"
        ),
    )


def vault_pause_spells(ledger: Ledger) -> DataFrame:
    """Return each vault's pause intervals and the number of fills in each. An open interval has a null end.

    Uses gaps-and-islands grouping: resume events split a vault's history into segments. A segment containing a pause
    yields one interval, from its first pause to the resume that ends the segment.
    """
    events = vaults.filter_events(ledger.vault_events, "PausedSet", "FastFilled")
    states = running(
        events.withColumn(
            "pauses", F.when(is_event("PausedSet"), parse_bool("paused"))
        ),
        VAULT_KEY,
        sums={"resumes": "int(pauses IS FALSE)"},
        latest={"is_paused": "pauses"},
    )
    segments = (
        states.filter("is_paused OR NOT pauses")
        .groupBy(*VAULT_KEY, F.expr("resumes - int(pauses IS FALSE)"))
        .agg(
            F.expr(
                "min(if(pauses, struct(block_number, log_index, block_timestamp), NULL)) AS start"
            ),
            F.expr(
                "min(if(NOT pauses, struct(block_number, block_timestamp), NULL)) AS finish"
            ),
            F.count_if(is_event("FastFilled")).alias("fills_while_paused"),
        )
    )
    return segments.filter("start IS NOT NULL").selectExpr(
        *VAULT_KEY,
        "start.block_number AS start_block",
        "start.log_index AS start_log_index",
        "finish.block_number AS end_block",
        "finish.block_timestamp - start.block_timestamp AS seconds",
        "fills_while_paused",
    )


def _build_vault_timeline(ledger: Ledger, event_names: tuple[str, ...]) -> DataFrame:
    """Return the named vault events with their setting changes, plus a creation row that sorts before them."""
    creations = vaults.parse_creations(ledger.vault_created).selectExpr(
        *_POSITION_COLUMNS,
        "vault",
        *SETTING_COLUMNS,
        "'VaultCreated' AS event_name",
        "-1L AS position",
        "true AS is_created",
    )
    return union_all(
        [
            vaults.with_setting_changes(
                vaults.filter_events(ledger.vault_events, *event_names)
            ),
            creations,
        ]
    )


def _get_movements_with_policy(ledger: Ledger) -> DataFrame:
    return _get_movements_with_settings(
        ledger, ("FeePolicyConfigured",), fees.POLICY_COLUMNS
    )


def _get_movements_with_settings(
    ledger: Ledger, setting_events: tuple[str, ...], setting_columns: tuple[str, ...]
) -> DataFrame:
    """Return movements of created vaults with the resulting balances and point-in-time ``setting_columns``."""
    timeline = _build_vault_timeline(
        ledger, (*MOVEMENT_EVENTS, *setting_events)
    ).withColumns(snapshots.balance_change_exprs())
    forward_fill_columns = {name: name for name in (*setting_columns, "is_created")}
    states = running(
        timeline, VAULT_KEY, sums=BALANCE_SUMS, latest=forward_fill_columns
    )
    return states.filter(F.col("is_created") & is_event(*MOVEMENT_EVENTS))
