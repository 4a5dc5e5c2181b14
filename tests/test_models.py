"""Tests for model accuracy on held-out data and for data leakage."""

import datetime
import math
import random
import statistics
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from eventledger.functions.calendar import HOUR, WEEK
from eventledger.models.anomalies import vault_anomalies
from eventledger.models.demand import demand_forecast
from eventledger.models.intent_outcomes import fill_probability, settlement_delay
from eventledger.sources.ledger import Ledger
from eventledger.views.intents import cross_chain_intents
from tests.builders import Events, address
from tests.support import rows

X, Y, Z = map(address, (0xB1, 0xB2, 0xB3))
BLOCKS_PER_DAY = 8640


@pytest.fixture(scope="module")
def large(spark, data_root) -> Ledger:
    return Ledger.read(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def messy(spark, messy_dir) -> Ledger:
    return Ledger.read(spark, messy_dir)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.75)])
def test_fill_probability_meets_minimum_roc_auc(spark, data_root, scale, least_area):
    scored = rows(
        fill_probability(Ledger.read(spark, str(data_root / scale))),
        "probability",
        "filled",
    )
    filled, unfilled = (
        [p for p, was_filled in scored if was_filled == label]
        for label in (True, False)
    )
    u_statistic = (
        sum(bisect_left(unfilled, p) + bisect_right(unfilled, p) for p in filled) / 2
    )
    assert u_statistic / (len(filled) * len(unfilled)) >= least_area
    assert 0 <= scored[0][0] <= scored[-1][0] <= 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_settlement_delay_outperforms_training_median_baseline(spark, data_root, scale):
    ledger = Ledger.read(spark, str(data_root / scale))
    predictions = settlement_delay(ledger)
    train_df = (
        cross_chain_intents(ledger)
        .join(predictions, "id", "left_anti")
        .filter("settlement IS NOT NULL")
    )
    median = train_df.selectExpr(
        "median(greatest(settled_at_timestamp - created_at_timestamp, 0))"
    ).first()[0]
    settled = rows(predictions.dropna(), "actual_seconds", "predicted_seconds")

    def mean_absolute_log_error(pairs) -> float:
        return statistics.mean(
            abs(math.log1p(actual) - math.log1p(predicted))
            for actual, predicted in pairs
        )

    assert mean_absolute_log_error(settled) <= 0.7 * mean_absolute_log_error(
        (actual, median) for actual, _ in settled
    )


def test_demand_forecast_outperforms_destination_mean_baseline(large):
    forecast = rows(demand_forecast(large))
    cutoff = min(hour for _, hour, _, _ in forecast)
    train_df = large.intent_created.filter(F.col("block_timestamp") < cutoff)
    train_hours = (
        cutoff // HOUR - train_df.agg(F.min("block_timestamp")).first()[0] // HOUR
    )
    means = {
        chain: count / train_hours
        for chain, count in rows(train_df.groupBy("destination_chain_id").count())
    }

    assert len(forecast) == 168 * len(means)
    assert (
        sum(actual for _, _, actual, _ in forecast)
        == large.intent_created.count() - train_df.count()
    )
    squared_error = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecast
    )
    assert squared_error <= 0.85 * sum(
        (actual - means[chain]) ** 2 for chain, _, actual, _ in forecast
    )


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [(fill_probability, "vault_events"), (settlement_delay, "receiver_events")],
)
def test_held_out_outcomes_do_not_change_predictions(messy, model, outcomes):
    baseline_df = model(messy)
    train_outcomes = messy[outcomes].join(
        baseline_df.selectExpr("id AS intent_id"), "intent_id", "left_anti"
    )
    masked_df = model(messy.with_tables(**{outcomes: train_outcomes}))
    assert [row[1] for row in rows(masked_df)] != [row[1] for row in rows(baseline_df)]
    assert [row[2] for row in rows(masked_df)] == pytest.approx(
        [row[2] for row in rows(baseline_df)], rel=1e-9
    )


def test_held_out_counts_do_not_change_the_forecast(messy):
    latest_df = messy.intent_created.orderBy(
        F.desc("block_timestamp"), "intent_id"
    ).limit(20)
    new_chain_df = latest_df.withColumn("destination_chain_id", F.lit(1000))
    actual = rows(
        demand_forecast(
            Ledger.of(
                intent_created=messy.intent_created.union(latest_df).union(new_chain_df)
            )
        )
    )
    expected = [row[3] for row in rows(demand_forecast(messy))] + [0.0] * 168
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-9)


def test_models_fall_back_on_insufficient_training_data(spark):
    events = Events().intent((10**6, 0), "new")
    assert rows(fill_probability(events.ledger(spark))) == [("new", False, 0.5)]
    assert rows(settlement_delay(events.ledger(spark))) == [("new", None, 0.0)]
    assert set(rows(demand_forecast(events.ledger(spark)), "forecast")) == {(0.0,)}

    events.intent((10**6 - WEEK // 10, 0), "old").fill((1, 0), X, "old")
    assert rows(fill_probability(events.ledger(spark))) == [("new", False, 1.0)]
    forecast = [
        value for (value,) in rows(demand_forecast(events.ledger(spark)), "forecast")
    ]
    assert forecast == pytest.approx([1] * 168, 0.01)


def test_vault_anomalies_flags_only_injected_anomalies(spark):
    rng, events = random.Random(4), Events()
    for vault, scale, fills_per_day in ((X, 10**3, 2), (Y, 10**9, 30)):
        events.create((0, int(vault, 16)), vault)
        for day in range(30):
            block = day * BLOCKS_PER_DAY + int(vault, 16)
            events.vault(
                (block, 0),
                vault,
                "Withdraw",
                assets=str(int(scale * rng.lognormvariate(0, 0.5))),
            )
            for i in range(fills_per_day + rng.randrange(3)):
                events.fill((block, 1 + i), vault, "any", scale)
    events.vault((10 * BLOCKS_PER_DAY, 0), X, "Withdraw", assets=str(10**9))
    events.vault((12 * BLOCKS_PER_DAY, 0), Y, "Withdraw", assets=str(2**255))
    events.fill((25 * BLOCKS_PER_DAY, 0), Y, "any", fee_bps=900)
    for i in range(30):
        events.fill((15 * BLOCKS_PER_DAY, i), X, "any", 1)
    for i in range(4):
        events.vault((20 * BLOCKS_PER_DAY, i), Y, "FeePolicyConfigured")
    events.create((0, 0), Z).vault((1, 0), Z, "Withdraw", assets=str(10**30))

    flagged = rows(
        vault_anomalies(events.ledger(spark)).filter("is_anomaly"),
        "day",
        "vault",
        "reasons",
    )
    assert [
        ((day - datetime.date(1970, 1, 1)).days, *rest) for day, *rest in flagged
    ] == [
        (10, X, ("withdrawn",)),
        (12, Y, ("withdrawn",)),
        (15, X, ("fills",)),
        (20, Y, ("policy_changes",)),
        (25, Y, ("top_fee_bps",)),
    ]
