"""Tests for data quality checks against hand-computed rows. All logs are synthetic, some deliberately corrupted."""

import json
from decimal import Decimal

import pytest

from eventledger.analytics import estimates
from eventledger.quality import admission, audits, invariants, parity, user_checks
from tests.builders import (
    EVENTS,
    MANIFEST,
    ROUTER,
    Events,
    Logs,
    address,
    manifest_tables,
    utc_datetime,
)
from tests.support import rows, table

ZERO, X, Y = map(address, (0, 0xB1, 0xB2))


def test_invariant_violations_are_counted_per_chain(spark):
    events = (
        Events()
        .head()
        .head(2)
        .create((1, 0), X)
        .transfer((1, 0), X, Y)
        .intent((2, 10**6), "a")
    )
    events.fill((4, 0), X, "a").fill((4, 1), Y, "a").fill((4, 2), Y, None).fill(
        (4, 3), Y, None
    )
    results = invariants.invariant_checks(
        events.fill((5, 0), Y, "b", chain_id=9).ledger(spark)
    )
    assert results.count() == 2 * len(invariants.RULES)
    failed = sorted(set(invariants.RULES) - {"snapshot_mismatch", "fee_total"})
    assert rows(results.filter("NOT passed"), "chain_id", "rule", "violations") == [
        (1, rule, 1) for rule in failed
    ]


def test_overflow_audit_flags_amounts_over_38_digits_and_malformed_strings(spark):
    events = Events()
    for block, amount in enumerate([10**38 - 1, "-1", 10**38, "1e3"]):
        events.transfer((block, 0), X, Y, amount)
    assert rows(audits.overflow_audit(events.ledger(spark))) == [
        (1, "token_transfers", "amount", 4, 3, 1)
    ]


def test_topic_coverage_deduplicates_logs_but_heavy_emitters_counts_all_rows(spark):
    chain, events = Logs(), Events()
    chain.logs += [chain.emit((1, 0), ROUTER, "PausedSet", [1])] * 300
    chain.emit(
        (2, 0),
        ROUTER.upper(),
        "PausedSet",
        [0],
        topics=[EVENTS["PausedSet"].topic0.upper()],
    )
    chain.emit((3, 0), X, "PausedSet", [0], topics=[])
    chain.logs += [chain.emit((4, 0), Y, "Approval", [X, X, 1])] * 3
    events.tables.update(manifest_tables(MANIFEST), raw_logs=chain.logs)
    assert rows(
        audits.topic_coverage(events.ledger(spark)).drop(
            "chain_id", "topic0", "first_block"
        )
    ) == [
        (1, 1, 3, False, False, None, ()),
        (1, 1, 4, True, False, "Approval", ("liquidity_vault",)),
        (2, 1, 2, True, True, "PausedSet", ("intent_router", "liquidity_vault")),
    ]
    assert rows(estimates.heavy_emitters(events.ledger(spark))) == [
        (1, ROUTER, 302, True),
        (1, Y, 4, False),
    ]


def test_fill_terms_audit_flags_violations_but_not_boundary_values_or_nulls(spark):
    events = (
        Events()
        .intent((1, 0), "a", 100, deadline=Decimal(50), max_fee_bps=10)
        .fill((5, 0), X, "a")
    )
    events.fill((5, 1), X, "a", 10**38, recipient=None).fill((5, 2), X, "unknown", 1)
    events.fill((6, 0), X, "a", chain_id=2, recipient=Y, fee_bps=11, input_amount="101")
    failed = [
        "after_deadline",
        "bad_split",
        "fee_above_max",
        "wrong_amount",
        "wrong_chain",
        "wrong_recipient",
    ]
    assert rows(
        audits.fill_terms_audit(events.ledger(spark)), "block_number", "rule"
    ) == [(6, rule) for rule in failed]


def test_orphan_activity_matches_later_events_but_not_other_vaults(spark):
    events = (
        Events()
        .intent((1, 0), "a", chain_id=2)
        .vault((2, 0), X, "FeesAccrued", intent_id="a")
    )
    events.fill((3, 0), X, "a")
    events.vault((4, 0), Y, "FeesAccrued", intent_id="a").fill((5, 0), X, None).vault(
        (6, 0), X, "SwapFellBack"
    )
    orphans = audits.orphan_activity(
        events.receiver((7, 0), "SettledWithProof", "a").ledger(spark)
    )
    assert rows(orphans, "block_number", "problem") == [
        (4, "no_fill"),
        (5, "unknown_intent"),
        (6, "no_fill"),
        (7, "no_settlement"),
    ]


def test_admission_audit_uses_settings_as_of_intent_creation(spark):
    events = Events().intent((1, 0), "early", nonce="1")
    events.control((1, 1), "DestinationConfigured", {"chainId": "1", "receiver": X})
    events.control((1, 2), "LimitsConfigured", {"maxIntentAmount": "100"})
    events.control((1, 3), "TradeIntentsAllowedSet", {"allowed": "false"})
    events.control(
        (1, 4), "PausedSet", {"paused": "true"}, contract_alias="vault_factory"
    )
    events.intent((1, 5), "clean", nonce="2")
    events.control((2, 0), "PausedSet", {"paused": "true"})
    events.control((2, 1), "DestinationConfigured", {"chainId": "1", "receiver": ZERO})
    violations = admission.intent_admission_audit(
        events.intent((3, 0), "worst", 101, nonce="1", token_out=Y).ledger(spark)
    )
    assert rows(violations, "intent_id", "rule", "setting_value") == [
        ("early", "destination_not_allowed", None),
        ("worst", "amount_above_cap", "100"),
        ("worst", "destination_not_allowed", ZERO),
        ("worst", "nonce_reused", None),
        ("worst", "router_paused", "true"),
        ("worst", "trades_disabled", "false"),
    ]


def test_indexing_delays_are_rounded_up_and_may_be_negative(spark):
    events = Events()
    for log_index, delay in enumerate((-9, -1.5, 3600, 3600.000001)):
        events.transfer((100, log_index), X, Y, indexed_at=utc_datetime(1000 + delay))
    assert rows(audits.indexing_delay(events.ledger(spark))) == [
        (1, "token_transfers", 4, -1, 3601, 3601, 3601, 3601, 1, 0)
    ]


def test_parity_diff_reports_changed_columns_using_null_safe_equality(spark):
    actual = table(
        spark,
        [(1, None, "x"), (2, None, "x"), (3, None, None)],
        "id int, b int, a string",
    )
    expected = table(
        spark, [(1, "x", None), (2, "y", 5), (4, None, None)], "id int, a string, b int"
    )
    differences = [(2, "changed", ("a", "b")), (3, "extra", ()), (4, "missing", ())]
    assert rows(parity.parity_diff(actual, expected, ["id"])) == differences
    with pytest.raises(ValueError, match="Only one side"):
        parity.parity_diff(actual.drop("a"), expected, ["id"])


def test_user_checks_run_in_isolation(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("numbers")
    checks = {
        "a_drop": "DROP VIEW numbers",
        "breaks_off": "SELECT raise_error('on purpose') FROM numbers",
        "deep/er/positive": "SELECT id FROM numbers WHERE id > 0;",
        "deep/twin": "SELECT * FROM nowhere",
        "twin": "SELECT id FROM numbers WHERE id < 0",
    }
    for name, statement in checks.items():
        (tmp_path / "checks" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "checks" / f"{name}.sql").write_text(statement)
    results = user_checks.run_checks(spark, f"{tmp_path}/checks", f"{tmp_path}/report")
    assert rows(
        results.selectExpr("check_name", "status", "violations", "error IS NULL")
    ) == [
        ("a_drop", "error", None, False),
        ("breaks_off", "error", None, False),
        ("deep.twin", "error", None, False),
        ("positive", "failed", 2, True),
        ("twin", "passed", 0, True),
    ]
    assert [
        json.loads(line)
        for (line,) in rows(spark.read.text(f"{tmp_path}/report/violations/positive"))
    ] == [{"id": 1}, {"id": 2}]
    assert not user_checks.all_passed(results) and user_checks.all_passed(
        results.filter("check_name = 'twin'")
    )
