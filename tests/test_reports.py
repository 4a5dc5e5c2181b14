"""Edge case tests for reports against hand-computed rows. Block timestamps are ten times the block number."""

from datetime import date
from decimal import Decimal

from eventledger.analytics import (
    control,
    earnings,
    liquidity,
    networks,
    receivers,
    routes,
    token_supply,
    vault_history,
)
from tests.builders import (
    DEFAULT_FEE_POLICY,
    RECEIVER,
    RECEIVER_2,
    Events,
    address,
    policy,
)
from tests.support import assert_same_rows, rows

ZERO, A, B, C, D, X, Y, Z = map(address, (0, 0x11, 0x12, 0x13, 0x14, 0xB1, 0xB2, 0xB3))
BLOCKS_PER_DAY = 8640
OVERFLOW_AMOUNT = 10**38


def date_from_epoch_day(epoch_day: int) -> date:
    return date.fromordinal(date(1970, 1, 1).toordinal() + epoch_day)


def funded_vault_events(assets: int = 1000) -> Events:
    return Events().create((1, 0), X).vault((2, 0), X, "Deposit", assets=str(assets))


def test_policy_history_forward_fills_missing_fields(spark):
    events = funded_vault_events().vault(
        (3, 0), X, "FeePolicyConfigured", policy=policy(5, "x")
    )
    events.vault((3, 1), X, "FillLimitsConfigured", max_fill_bps=2000).vault(
        (4, 0), Y, "FillLimitsConfigured"
    )
    history = vault_history.vault_policy_history(events.ledger(spark))
    updated_policy = (5, *DEFAULT_FEE_POLICY[1:])
    assert rows(
        history, "version", "policy", "max_exposure_bps", "to_block", "to_log_index"
    ) == [
        (1, DEFAULT_FEE_POLICY, 8000, 3, 0),
        (2, updated_policy, 8000, 3, 1),
        (3, updated_policy, 8000, None, None),
    ]


def test_policy_change_takes_effect_at_its_log_index(spark):
    events = (
        funded_vault_events()
        .fill((3, 0), X, "a", 300)
        .vault((3, 1), X, "FeePolicyConfigured", policy=policy(1, 2))
    )
    ledger = events.fill((3, 2), X, "b", 1, fee_bps=None).ledger(spark)
    snapshots = vault_history.fee_snapshots_as_of(ledger)
    assert rows(snapshots, "utilisation_bps", "fee_bps", "current_policy_fee_bps") == [
        (0, 10, 1),
        (3000, 20, 2),
        (3010, 2, 2),
    ]
    fee_audit = vault_history.fill_fee_audit(ledger)
    assert rows(fee_audit, "exposure_before", "ladder_fee_bps", "excess_bps") == [
        (0, 10, 0),
        (300, 2, None),
    ]


def test_fill_cap_audit_allows_amounts_exactly_at_the_cap(spark):
    events = (
        funded_vault_events(1001)
        .fill((3, 0), X, "under", 200)
        .fill((3, 1), X, "over", 201)
        .fill((3, 2), X, "wide", OVERFLOW_AMOUNT)
    )
    events.vault((3, 3), X, "ReserveFloorConfigured", reserve_floor_bps=5985)
    events.vault((3, 4), X, "FillLimitsConfigured", max_exposure_bps=0).fill(
        (3, 5), X, "thin", 1
    )
    events.create((4, 0), Y).vault((4, 1), Y, "Deposit", assets=str(10**37))
    events.fill((5, 0), Y, "exact", 2 * 10**36).fill(
        (5, 1), Y, "one more", 2 * 10**36 + 1
    )
    violations = vault_history.fill_cap_audit(events.ledger(spark))
    assert rows(violations, "intent_id", "rule", "capital", "tested_amount") == [
        ("one more", "fill_cap", 10**37, 2 * 10**36 + 1),
        ("over", "fill_cap", 1001, 201),
        ("thin", "exposure_cap", 1001, 402),
        ("thin", "reserve_floor", 1001, 599),
    ]


def test_daily_balances_forward_fill_to_last_movement_of_any_created_vault_on_chain(
    spark,
):
    events = (
        funded_vault_events()
        .create((1, 1), Y)
        .vault((2 * BLOCKS_PER_DAY, 0), Y, "Deposit", assets=str(OVERFLOW_AMOUNT))
    )
    daily = vault_history.vault_daily_balances(
        events.fill((9 * BLOCKS_PER_DAY, 0), Z, "a").ledger(spark)
    )
    expected = [
        (X, date_from_epoch_day(0), 1000, 1),
        (X, date_from_epoch_day(1), 1000, 0),
        (X, date_from_epoch_day(2), 1000, 0),
        (Y, date_from_epoch_day(2), 0, 1),
    ]
    assert rows(daily, "vault", "day", "liquid_balance", "movement_count") == expected


def test_tier_time_ends_at_chain_tip_and_is_never_negative(spark):
    events = (
        funded_vault_events()
        .head(tip=7)
        .fill((5, 0), X, "a", 300)
        .fill((9, 0), X, "b", 600)
    )
    assert_same_rows(
        vault_history.vault_tier_time(events.ledger(spark)).collect(),
        [(1, X, 30, 40, 0, 0, 12_000 / 7)],
    )


def test_repeated_pauses_merge_into_one_interval_and_any_other_string_unpauses(spark):
    events = Events().fill((2, 1), X, "inside").fill((5, 1), X, "after")
    for block, paused in enumerate(["false", "true", "true", None, "TRUE", "true"], 1):
        events.vault((block, 0), X, "PausedSet", paused=paused)
    assert rows(vault_history.vault_pause_spells(events.ledger(spark))) == [
        (1, X, 2, 0, 5, 30, 1),
        (1, X, 6, 0, None, None, 0),
    ]


def test_open_exposure_age_is_measured_from_first_fill(spark):
    events = (
        Events()
        .head(tip=400)
        .fill((40, 0), X, "hour", 5)
        .fill((399, 0), X, "hour", 6)
        .fill((41, 0), X, "less", 7)
    )
    events.fill((500, 0), X, "ahead", 8).fill((1, 0), X, None).fill(
        (2, 0), X, "repaid", 9
    )
    events.vault(
        (3, 0), X, "ReimbursementRecorded", intent_id="repaid", exposure_cleared="10"
    )
    aging = liquidity.open_exposure_aging(events.ledger(spark))
    assert rows(aging) == [
        (1, X, "under_1d", 1, 11, 400),
        (1, X, "under_1h", 2, 15, 410),
    ]


def test_ownership_and_fees_are_allocated_only_to_holders_with_positive_shares(spark):
    events = Events().vault((1, 0), X, "FeesAccrued", to_lps="7")
    events.vault((2, 0), X, "Deposit", caller=D, receiver=A, shares="1")
    events.vault((2, 1), X, "FeesAccrued", to_lps=str(10**30)).vault(
        (2, 2), X, "Deposit", receiver=B, shares="3"
    )
    events.vault((3, 0), X, "Withdraw", receiver=A, share_owner=C, shares="9").vault(
        (3, 1), X, "Deposit", shares="50"
    )
    ledger = (
        events.vault((4, 0), X, "FeesAccrued", to_lps="2")
        .vault((5, 0), X, "FeesAccrued")
        .ledger(spark)
    )
    assert rows(liquidity.lp_positions(ledger), "holder", "shares", "ownership") == [
        (A, 1, 0.25),
        (B, 3, 0.75),
        (C, -9, 0),
    ]
    fee_earnings = rows(
        earnings.lp_fee_earnings(ledger), "holder", "fees_earned", "fee_count"
    )
    assert_same_rows(
        fee_earnings, [(A, 1e30, 2), (B, 1.5, 1), (C, 0.0, 0), ("unallocated", 7.0, 1)]
    )


def test_market_share_ranks_ties_equally_and_starts_weeks_on_monday(spark):
    events = (
        Events()
        .fill((1, 0), X, "a", 39)
        .fill((2, 0), Y, "a", 39)
        .fill((4 * BLOCKS_PER_DAY - 1, 0), Z, "b", 19)
    )
    shares = liquidity.vault_market_share(
        events.fill((4 * BLOCKS_PER_DAY, 0), X, "c", OVERFLOW_AMOUNT).ledger(spark)
    )
    expected = [
        (date_from_epoch_day(-3), X, 0.4, 1),
        (date_from_epoch_day(-3), Y, 0.4, 1),
        (date_from_epoch_day(-3), Z, 0.2, 3),
        (date_from_epoch_day(4), X, None, 1),
    ]
    assert rows(shares, "week", "vault", "share", "volume_rank") == expected


def test_quote_selects_cheapest_unpaused_vault_with_sufficient_liquidity(spark):
    events = (
        funded_vault_events(100)
        .create((3, 0), Y, policy=policy(30))
        .vault((3, 1), Y, "Deposit", assets="500")
    )
    events.create((4, 0), Z).vault((4, 1), Z, "Deposit", assets="900").vault(
        (4, 2), Z, "PausedSet", paused="true"
    )
    events.intent((5, 0), "fits", 100).intent((5, 1), "larger", 101, max_fee_bps=30)
    events.intent((5, 2), "stingy", 101, max_fee_bps=29).intent(
        (5, 3), "wide", OVERFLOW_AMOUNT
    )
    quotes = liquidity.cheapest_vault_quote(events.ledger(spark))
    assert rows(quotes, "id", "vault") == [
        ("fits", X),
        ("larger", Y),
        ("stingy", None),
        ("wide", None),
    ]


def test_route_percentiles_keep_negative_delays_and_do_not_interpolate(spark):
    events = Events().intent((10, 9), "unfilled")
    for log_index, block in enumerate((9, 11, 20, 50)):
        events.intent((10, log_index), str(log_index)).fill(
            (block, 0), X, str(log_index)
        )
    assert rows(routes.route_latency(events.ledger(spark))) == [
        (1, 1, 5, 4, 0, 10, 400, 400, None, None, None)
    ]


def test_distinct_senders_are_counted_per_rollup_group_and_cohort_week(spark):
    events = (
        Events()
        .intent((1, 0), "a", 5, sender=A)
        .intent((2, 0), "b", OVERFLOW_AMOUNT, sender=B, token_out=C)
    )
    ledger = events.intent(
        (14 * BLOCKS_PER_DAY, 0), "c", 7, sender=A, chain_id=2
    ).ledger(spark)
    rollup = (
        routes.route_volume_rollup(ledger)
        .filter("destination_chain_id IS NULL")
        .drop("destination_chain_id", "day")
    )
    assert rows(rollup) == [
        ("source", 1, 2, 1, 5, 2),
        ("source", 2, 1, 0, 7, 1),
        ("total", None, 3, 1, 12, 2),
    ]
    assert rows(routes.sender_retention(ledger)) == [
        (date_from_epoch_day(-3), 0, 2, 2, 2, 1.0),
        (date_from_epoch_day(-3), 2, 1, 1, 2, 0.5),
    ]


def test_intent_funnel_assigns_first_matching_stage(spark):
    events = (
        Events()
        .head(tip=10)
        .intent((1, 0), "done", 1)
        .fill((2, 0), X, "done")
        .fill((2, 1), X, "done")
    )
    events.receiver((3, 0), "HeldForVault", "done").intent(
        (1, 1), "proved", 2, deadline=Decimal(99)
    )
    events.receiver((3, 1), "SettledWithProof", "proved").intent(
        (1, 2), "due now", 4, deadline=Decimal(100)
    )
    events.intent((1, 3), "nowhere", 8, destination_chain_id=77, deadline=Decimal(0))
    funnel = rows(
        routes.intent_funnel(events.ledger(spark)), "stage", "volume", "share"
    )
    assert funnel == [
        ("completed", 1, 1 / 3),
        ("expired", 2, 1 / 3),
        ("unknown_destination", 8, 1),
        ("waiting", 4, 1 / 3),
    ]


def test_swap_quality_excludes_fallbacks_from_minimum_output_check(spark):
    events = Events().intent((1, 0), "plain").intent((1, 1), "unfilled", token_out=C)
    for block, (intent_id, amount_out) in enumerate(
        {"short": "9", "exact": "10", "both": "1"}.items(), 2
    ):
        events.intent((block, 0), intent_id, token_out=C, target_min_out="10").fill(
            (block, 1), X, intent_id
        )
        events.vault(
            (block, 2),
            X,
            "DeliveredViaSwap",
            intent_id=intent_id,
            amount_out=amount_out,
        )
    events.vault((9, 0), X, "SwapFellBack", intent_id="both")
    assert rows(routes.swap_quality(events.ledger(spark))) == [
        (1, C, 4, 3, 2, 1, 1, 1 / 3)
    ]


def test_held_funds_are_released_only_by_later_reimbursement_from_any_receiver(spark):
    events = Events().receiver((1, 0), "LpReimbursed", "a", 1, vault=X)
    events.receiver((2, 0), "HeldForVault", "a", 2, vault=X)
    events.receiver((3, 0), "HeldForVault", "b", OVERFLOW_AMOUNT, vault=X)
    events.receiver((5, 0), "LpReimbursed", "b", 4, True, vault=Y)
    ledger = events.receiver(
        (BLOCKS_PER_DAY, 0), "SettledWithProof", "b", second=True
    ).ledger(spark)
    holds = rows(
        receivers.held_funds(ledger), "intent_id", "amount", "state", "held_seconds"
    )
    assert holds == [("a", 2, "held", None), ("b", None, "released", 20)]
    assert rows(receivers.receiver_migration(ledger)) == [
        (1, date_from_epoch_day(0), RECEIVER, 3, 1, 0, 2, 1, 3, 0.75),
        (1, date_from_epoch_day(0), RECEIVER_2, 1, 1, 0, 0, 1, 4, 0.25),
    ]


def test_reconciliation_uses_null_for_missing_events_and_zero_for_missing_amounts(
    spark,
):
    events = Events()
    for block, (intent_id, amount) in enumerate(
        [("split", 2), ("split", 3), ("wide", OVERFLOW_AMOUNT), ("paid", 4), (None, 1)]
    ):
        events.receiver((block, 0), "LpReimbursed", intent_id, amount, vault=X)
    for block, intent_id in enumerate(["split", "wide", "recorded"]):
        events.vault(
            (block, 1),
            X,
            "ReimbursementRecorded",
            intent_id=intent_id,
            amount_received="5",
        )
    assert rows(
        receivers.settlement_reconciliation(events.ledger(spark)).drop(
            "chain_id", "vault"
        )
    ) == [
        ("paid", 4, None, "receiver_only", 4),
        ("recorded", None, 5, "vault_only", -5),
        ("split", 5, 5, "matched", 0),
        ("wide", 0, 5, "amount_differs", -5),
    ]


def test_unlimited_cap_replaces_previous_cap_and_malformed_releases_count_as_zero(
    spark,
):
    events = (
        Events()
        .control((1, 0), "LimitsConfigured", {"maxInFlightValue": "50"})
        .intent((2, 0), "a", 60)
    )
    events.control(
        (3, 0),
        "LimitsConfigured",
        {"maxIntentAmount": "1", "maxInFlightValue": str(2**256 - 1)},
    )
    events.control((4, 0), "InFlightReleased", "{")
    ledger = events.control((5, 0), "InFlightReleased", {"amount": "70"}).ledger(spark)
    series = rows(
        control.router_in_flight(ledger),
        "block_number",
        "delta",
        "in_flight",
        "headroom",
    )
    assert series == [(2, 60, 60, -10), (4, None, 60, None), (5, -70, -10, None)]
    history = rows(
        control.contract_settings_history(ledger),
        "setting",
        "version",
        "to_block",
        "is_current",
    )
    assert history == [
        ("max_in_flight_value", 1, 3, False),
        ("max_in_flight_value", 2, None, True),
        ("max_intent_amount", 1, None, True),
    ]


def test_in_flight_backlog_assigns_expected_status_to_each_intent(spark):
    events = Events()
    statuses = [
        "in_flight",
        "due",
        "amount_differs",
        "closed",
        "released_unsettled",
        "unknown_intent",
    ]
    for block, intent_id in enumerate(statuses[:5]):
        events.intent((block, 0), intent_id, 10, destination_chain_id=2)
        events.receiver(
            (block, 1),
            "LpReimbursed",
            intent_id,
            chain_id=2 if intent_id in statuses[1:4] else 1,
        )
    for block, intent_id in enumerate([*statuses[2:], "closed", None]):
        events.control(
            (block, 2), "InFlightReleased", {"intentId": intent_id, "amount": "5"}
        )
    assert rows(
        control.in_flight_backlog(events.ledger(spark)), "intent_id", "status"
    ) == sorted(zip(statuses, statuses))


def test_daily_protocol_totals_are_cumulative_and_skip_inactive_days(spark):
    events = (
        Events()
        .fill((1, 0), X, "a", 5)
        .vault((BLOCKS_PER_DAY, 0), X, "SwapFellBack", intent_id="a")
    )
    daily = control.protocol_state_daily(
        events.fill((2 * BLOCKS_PER_DAY, 0), X, "a", OVERFLOW_AMOUNT).ledger(spark)
    )
    assert rows(daily, "day", "intents_filled", "pending_settlement_value") == [
        (date_from_epoch_day(0), 1, 5),
        (date_from_epoch_day(2), 2, 5),
    ]


def test_overflow_amounts_are_excluded_from_supply_but_included_in_wide_balances(spark):
    events = (
        Events()
        .transfer((1, 0), ZERO, A, 5)
        .transfer((1, 1), ZERO, B, 1)
        .transfer((1, 2), ZERO, ZERO, 2)
    )
    events.transfer((BLOCKS_PER_DAY, 0), A, ZERO, 9).transfer(
        (BLOCKS_PER_DAY, 1), C, C, OVERFLOW_AMOUNT
    )
    for log_index in (2, 3):
        events.transfer((BLOCKS_PER_DAY, log_index), A, B, 2**256 - 1)
    ledger = events.ledger(spark)
    supply = token_supply.token_supply_daily(ledger).drop("chain_id", "token")
    assert rows(supply) == [
        (date_from_epoch_day(0), 3, 8, 2, 6, 2),
        (date_from_epoch_day(1), 4, 0, 9, -3, 1),
    ]
    balances = token_supply.wide_token_balances(ledger).drop("chain_id", "token")
    assert rows(balances) == [
        (A, str(-2 - 2**257), 2),
        (B, str(2**257 - 1), 2),
        (C, "0", 1),
    ]


def test_clusters_ignore_direction_and_chain(spark):
    events = (
        Events()
        .intent((1, 0), "a", sender=C, recipient=B)
        .intent((1, 0), "b", sender=A, recipient=B, chain_id=2)
    )
    clusters = networks.address_clusters(
        events.intent((2, 0), "c", sender=D, recipient=D).ledger(spark)
    )
    assert rows(clusters) == [(A, A, 3, 2), (B, A, 3, 2), (C, A, 3, 2), (D, D, 1, 1)]


def test_fund_tracing_follows_event_order_and_finds_earliest_arrival_via_longer_path(
    spark,
):
    events = (
        Events()
        .fill((1, 0), X, "a", recipient=D)
        .fill((2, 1), X, "a", recipient=A)
        .transfer((2, 0), A, D)
    )
    events.transfer((3, 0), A, B).transfer((4, 0), B, C).transfer((9, 0), A, C)
    traced = networks.fund_tracing(
        events.transfer((10, 0), C, D, 0).transfer((11, 0), C, ZERO).ledger(spark)
    )
    assert rows(traced) == [(1, A, 0, 2), (1, B, 1, 3), (1, C, 1, 4)]
