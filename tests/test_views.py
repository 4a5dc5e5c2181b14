"""Tests for entity views, covering an event history with hand-calculated results and edge cases."""

import pytest
from pyspark.errors import ArithmeticException

from eventledger.views.catalog import ENTITY_VIEWS
from eventledger.views.fills import fills
from eventledger.views.intents import cross_chain_intents, intents, pending_intents
from eventledger.views.protocol import protocol_state
from eventledger.views.settlements import settlements
from eventledger.views.snapshots import fee_snapshots
from eventledger.views.vaults import house_vault, vault_flows, vault_policy, vaults
from tests.builders import (
    DEFAULT_FEE_POLICY,
    RECEIVER,
    RECEIVER_2,
    Events,
    address,
    policy,
)
from tests.support import rows

X, Y, T, U, USER = map(address, (0xB1, 0xB2, 0xE1, 0xE2, 0xC1))


@pytest.fixture(scope="module")
def story(spark):
    return (
        Events()
        .head()
        .create((1, 0), Y)
        .create((1, 1), X)
        .vault((2, 0), X, "Deposit", assets="100000")
        .intent((3, 0), "i1", 30_000)
        .intent((3, 1), "i2", 40_000, token_out=T)
        .intent((3, 2), "i3", 5000)
        .intent((4, 0), "i0", 700)
        .fill((5, 0), X, "i1", 29_996, 4)
        .fill((6, 0), X, "i2", 39_920, 80)
        .vault(
            (6, 1), X, "DeliveredViaSwap", intent_id="i2", token_out=T, amount_out="777"
        )
        .vault(
            (6, 2),
            X,
            "SwapFellBack",
            intent_id="i2",
            token_out=T,
            usdc_delivered="39920",
        )
        .receiver((7, 0), "HeldForVault", "i1", 30_000, vault=X)
        .receiver((8, 0), "LpReimbursed", "i1", 30_000, vault=X, second=True)
        .receiver((8, 1), "SettledWithProof", "i1", 30_000, cctp_nonce="n", second=True)
        .vault(
            (8, 2),
            X,
            "ReimbursementRecorded",
            intent_id="i1",
            amount_received="30000",
            exposure_cleared="29996",
        )
        .vault((8, 3), X, "FeesAccrued", intent_id="i1", to_protocol="1", to_lps="3")
        .receiver((9, 0), "RecipientPaidByFallback", "i3", 5000, recipient=USER)
        .vault((10, 0), X, "Withdraw", assets="56000")
        .vault((11, 0), X, "PausedSet", paused="true")
        .vault((11, 1), X, "PausedSet", paused="false")
        .vault(
            (12, 0),
            X,
            "FeePolicyConfigured",
            policy=policy(11, 21, 41, 81, 3000, 6000, 9000),
        )
        .ledger(spark)
    )


def test_snapshots_use_current_policy_and_unrounded_utilisation(story):
    columns = (
        "block_number",
        "liquid_balance",
        "outstanding_exposure",
        "utilisation_bps",
        "fee_bps",
    )
    assert rows(fee_snapshots(story), *columns) == [
        (2, 100_000, 0, 0, 11),
        (5, 70_004, 29_996, 3000, 11),
        (6, 30_084, 69_916, 6992, 41),
        (8, 60_084, 39_920, 3992, 21),
        (10, 4084, 39_920, 9072, 81),
    ]


def test_vaults_aggregate_events_and_default_to_zero_when_inactive(story):
    columns = (
        "id",
        "liquid_balance",
        "outstanding_exposure",
        "accrued_protocol_fees",
        "total_fees_earned",
    )
    columns += (
        "total_deposited",
        "total_withdrawn",
        "fill_count",
        "paused",
        "current_fee_bps",
        "updated_at_block",
    )
    assert rows(vaults(story), *columns) == [
        (X, 4084, 39_920, 1, 4, 100_000, 56_000, 2, False, 81, 11),
        (Y, 0, 0, 0, 0, 0, 0, 0, False, 10, 1),
    ]


def test_house_vault_is_lowest_address_in_earliest_block(story):
    assert rows(house_vault(story), "id", "liquid_balance") == [(X, 4084)]


def test_fill_takes_route_from_fallback_and_amount_from_swap(story):
    assert rows(
        fills(story), "intent_id", "delivered_via", "token_out", "amount_out"
    ) == [
        ("i1", "USDC", None, None),
        ("i2", "SWAP_FALLBACK", T, 777),
    ]


def test_proof_applies_to_all_settlements_of_its_intent_without_adding_rows(story):
    columns = (
        "block_number",
        "outcome",
        "counterparty",
        "held_for_vault",
        "via_proof",
        "cctp_nonce",
        "receiver",
    )
    assert rows(settlements(story), *columns) == [
        (7, "HELD_FOR_VAULT", X, X, True, "n", RECEIVER),
        (8, "LP_REIMBURSED", X, X, True, "n", RECEIVER_2),
        (9, "RECIPIENT_FALLBACK", USER, None, False, None, RECEIVER),
    ]


def test_intents_use_earliest_settlement(story):
    assert rows(
        intents(story), "id", "fast_status", "canonical_status", "settlement_outcome"
    ) == [
        ("i0", "PENDING", "PENDING", None),
        ("i1", "FAST_FILLED", "SETTLED", "HELD_FOR_VAULT"),
        ("i2", "FAST_FILLED", "PENDING", None),
        ("i3", "PENDING", "SETTLED", "RECIPIENT_FALLBACK"),
    ]


def test_pending_intents_are_sorted_oldest_first_and_include_settled_intents(story):
    assert [row.id for row in pending_intents(story).collect()] == ["i3", "i0"]


def test_protocol_state_counts_events(story):
    assert rows(protocol_state(story)) == [
        (1, "protocol", 4, 1, 2, 3, 1, 2, 39_920, 50, 4, 9, 90)
    ]


def test_empty_ledger_produces_only_protocol_state_row(spark):
    ledger = Events().head().ledger(spark)
    results = {name: rows(view(ledger)) for name, view in ENTITY_VIEWS.items()}
    assert results.pop("protocol_state") == [(1, "protocol", *[0] * 9, None, None)]
    assert not any(results.values())


def test_vault_policy_settings_are_resolved_independently(spark):
    events = Events().create((1, 0), X)
    events.vault((2, 0), X, "FeePolicyConfigured", policy=policy(1, 2, 3))
    events.vault((2, 1), X, "FeePolicyConfigured", policy=policy("unreadable", 5))
    events.vault((3, 0), X, "FillLimitsConfigured", max_fill_bps=7)
    events.vault((4, 0), X, "VaultInitialized", reserve_floor_bps=1)
    assert rows(vault_policy(events.ledger(spark)))[0][6:] == (
        1,
        5,
        3,
        *DEFAULT_FEE_POLICY[3:],
        500,
        7,
        8000,
    )


def test_overflowed_amounts_are_excluded_and_large_amounts_keep_precision(spark):
    events = Events().create((1, 0), X)
    events.vault((2, 0), X, "Deposit", assets=str(10**38))
    events.vault((3, 0), X, "Withdraw", assets=str(10**37 + 1))
    events.vault((4, 0), X, "FeesAccrued", to_protocol="5", to_lps=str(2**256 - 1))
    ledger = events.ledger(spark)
    columns = ("liquid_balance", "accrued_protocol_fees", "total_fees_earned")
    assert rows(vault_flows(ledger), *columns) == [(-(10**37 + 1), 5, 0)]
    assert rows(fee_snapshots(ledger), "liquid_balance", "fee_bps") == [
        (None, 10),
        (-(10**37 + 1), 10),
    ]


def test_sum_overflow_raises_arithmetic_exception(spark):
    events = Events().create((1, 0), X)
    for block in (2, 3):
        events.vault((block, 0), X, "Deposit", assets="9" * 38)
    with pytest.raises(ArithmeticException):
        vault_flows(events.ledger(spark)).collect()


def test_swap_token_and_amount_are_selected_independently(spark):
    events = Events().fill((1, 0), X, "i1").fill((1, 1), X, None)
    events.vault(
        (2, 0),
        Y,
        "DeliveredViaSwap",
        intent_id="i1",
        token_out=T,
        amount_out=str(10**38),
    )
    events.vault(
        (3, 0), Y, "DeliveredViaSwap", intent_id="i1", token_out=U, amount_out="5"
    )
    events.vault((4, 0), X, "SwapFellBack", token_out=U)
    columns = ("intent_id", "delivered_via", "token_out", "amount_out")
    assert rows(fills(events.ledger(spark)), *columns) == [
        (None, "USDC", None, None),
        ("i1", "SWAP", T, 5),
    ]


def test_vault_without_creation_event_counts_only_toward_protocol_state(spark):
    ledger = (
        Events()
        .head()
        .create((1, 0), X, chain_id=2)
        .fill((2, 0), X, "i1")
        .ledger(spark)
    )
    assert rows(vaults(ledger), "chain_id", "fill_count") == [(2, 0)]
    assert rows(fee_snapshots(ledger)) == []
    assert rows(
        protocol_state(ledger), "intents_filled", "pending_settlement_value"
    ) == [(1, 99)]


def test_only_cross_chain_view_joins_first_fill_on_destination_chain(spark):
    events = Events().intent((9, 0), "i1", destination_chain_id=2)
    events.fill((5, 8), X, "i1", chain_id=2).fill((5, 3), Y, "i1", chain_id=2).fill(
        (1, 0), X, "i1", chain_id=3
    )
    ledger = events.ledger(spark)
    assert rows(intents(ledger), "fast_status", "fill_vault") == [("PENDING", None)]
    assert rows(cross_chain_intents(ledger), "fast_status", "fill_vault") == [
        ("FAST_FILLED", Y)
    ]
