"""Micro-batch tests for streaming jobs: late and early events, restarts and batch replay."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from eventledger.sources.table_set import TableSet
from eventledger.streaming import monitors, snapshots
from eventledger.streaming.feeds import read_streams
from tests.builders import RECEIVER, Events, address, utc_datetime, policy, write_table
from tests.support import rows, stopped_after_publishing, stopped_before_publishing

X, Y = address(0xB1), address(0xB2)


class StreamingJobHarness:
    """Run a streaming job on a landing directory, rebuilding it for each batch to simulate a process restart."""

    def __init__(self, spark, base_dir, job, table_names):
        self.spark = spark
        self.job = job
        self.names = table_names
        self.heads = Events().head().head(2)
        self.landing = base_dir / "landing"
        self.out = str(base_dir / "out")

    def feed(self, events: Events) -> TableSet:
        for name in self.names:
            write_table(
                name,
                events.tables[name],
                self.landing / name / f"{uuid.uuid4().hex}.parquet",
            )
        return self.resume()

    def feed_twice(self, events: Events) -> TableSet:
        """Replay a batch by failing before publishing, then again after publishing but before Spark commits it."""
        with stopped_before_publishing():
            self.feed(events)
        with stopped_after_publishing():
            self.resume()
        return self.resume()

    def resume(self) -> TableSet:
        streams = read_streams(self.spark, str(self.landing), self.names)
        ledger = self.heads.ledger(self.spark).with_tables(**streams)
        self.query = self.job(ledger, self.out).trigger(availableNow=True).start()
        self.query.awaitTermination()
        return TableSet(self.spark, self.out)


def test_snapshots_preserve_precision_use_latest_policy_and_reject_out_of_order_blocks(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, snapshots.track_fee_snapshots, ["vault_events"]
    )
    vault_created_df = Events().create((1, 0), X).ledger(spark).vault_created
    harness.feed(Events().vault((2, 0), X, "Deposit", assets=str(10**37 + 1)))
    second_batch = Events().vault((9000, 0), X, "Withdraw", assets="2")
    second_batch.vault((9001, 0), X, "FeePolicyConfigured", policy=policy(7))
    snapshots_df = snapshots.read_fee_snapshots(
        harness.feed_twice(second_batch), vault_created_df
    )
    assert rows(snapshots_df, "block_number", "liquid_balance", "fee_bps") == [
        (2, 10**37 + 1, 7),
        (9000, 10**37 - 1, 7),
    ]

    with pytest.raises(StreamingQueryException, match="came after a later one"):
        harness.feed(Events().vault((3, 0), X, "Deposit", assets="1"))
    assert TableSet(spark, harness.out).read(snapshots.SERIES).count() == 2


def test_fills_and_intents_match_across_batches_in_either_order_and_expired_state_is_evicted(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, monitors.match_fills, ["intent_created", "vault_events"]
    )
    harness.feed(
        Events().intent((1000, 0), "a").fill((1000, 1), X, "b").fill((999, 0), X, "b")
    )
    second_batch = (
        Events().intent((1006, 0), "b").fill((1360, 0), X, "a").fill((1361, 0), X, "a")
    )
    second_batch.fill((1001, 0), X, "a", chain_id=2)
    second_batch.fill((1002, 0), X, "a", indexed_at=utc_datetime(10_020 + 21_600))
    second_batch.fill((1003, 0), X, "a", indexed_at=utc_datetime(10_030 + 21_601))
    harness.feed(second_batch)
    tables = harness.feed(Events().intent((90_000, 0), "c").fill((90_000, 1), X, "d"))
    assert rows(tables.read("fill_matches"), "intent_id", "delay_seconds") == [
        ("a", 20),
        ("a", 3600),
        ("b", -60),
    ]
    assert rows(tables.read(monitors.MATCHABLE), "intent_id") == [("c",), ("d",)]
    with pytest.raises(StreamingQueryException, match="came out of order"):
        harness.feed(Events().fill((1004, 0), X, "a"))


@pytest.mark.parametrize(
    ("job", "table", "count"),
    [
        (monitors.match_fills, "fill_matches", 2),
        (monitors.track_fill_windows, "fill_windows", 4),
    ],
)
def test_future_block_timestamp_does_not_drop_rows_from_other_chains(
    spark, tmp_path, job, table, count
):
    harness = StreamingJobHarness(
        spark, tmp_path, job, ["intent_created", "vault_events"]
    )
    overrides = {"chain_id": 2, "indexed_at": utc_datetime(9000)}
    harness.feed(
        Events()
        .intent((90_000, 0), "ahead", **overrides)
        .fill((90_000, 1), X, "other", **overrides)
    )
    harness.feed(Events().intent((901, 0), "a").fill((901, 1), X, "a"))
    assert (
        harness.feed(Events().fill((902, 0), X, "a"))
        .read(table)
        .filter("chain_id = 1")
        .count()
        == count
    )


def test_late_fills_go_to_side_table_and_on_time_fills_are_counted_exactly_once(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, monitors.track_fill_windows, ["vault_events"]
    )
    harness.feed(Events().fill((900, 0), X, "a").fill((1259, 0), X, "b"))
    delayed_events = Events().fill((900, 1), X, "c", indexed_at=utc_datetime(12_600))
    delayed_events.fill((900, 2), X, "d", indexed_at=utc_datetime(12_600.5))
    tables = harness.feed_twice(delayed_events)
    expected_counts = [
        (6300, 2),
        (7200, 2),
        (8100, 2),
        (9000, 3),
        (9900, 1),
        (10_800, 1),
        (11_700, 1),
    ]
    assert (
        rows(tables.read("fill_windows"), "window_start", "fill_count")
        == expected_counts
    )
    assert rows(tables.read("late_fills"), "intent_id") == [("d",)]
