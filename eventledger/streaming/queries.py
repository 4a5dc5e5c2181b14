"""Queries that replay streaming jobs over stored tables, restarting the stream after each batch.

Each query returns the job's final output table, written to a new folder under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from eventledger.index.store import EventIndex
from eventledger.operators.fold import Fold
from eventledger.operators.joins import union_all
from eventledger.plans.publish import AS_OF
from eventledger.plans.queries import VAULT_SUMMARY
from eventledger.sources.files import new_work_path
from eventledger.sources.ledger import Ledger
from eventledger.sources.manifest import Manifest
from eventledger.sources.periods import split_by_arrival, split_by_block, split_by_hash
from eventledger.sources.table_set import TableSet
from eventledger.streaming import agent, monitors, snapshots
from eventledger.streaming.replay import replaying


def stream_fee_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's balance and fee snapshots, built incrementally in block order."""
    ledger = Ledger.read(spark, data_dir)
    tables = _replay(
        ledger,
        ["vault_events"],
        split_by_block(ledger.vault_events),
        snapshots.track_fee_snapshots,
    )
    return snapshots.read_fee_snapshots(tables, ledger.vault_created)


def stream_fill_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the intent and fill streams within the allowed delay range and return each match with its delay."""
    names = ("intent_created", "vault_events")
    return _replay_in_arrival_order(
        Ledger.read(spark, data_dir), names, monitors.match_fills
    ).read("fill_matches")


def stream_fill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill count, volume and fees per chain over one-hour sliding windows, excluding late-arriving fills."""
    ledger = Ledger.read(spark, data_dir)
    return _replay_in_arrival_order(
        ledger, ["vault_events"], monitors.track_fill_windows
    ).read("fill_windows")


def _replay(
    ledger: Ledger,
    names: Sequence[str],
    periods: Sequence[Column],
    job: Callable[[Ledger, str], DataStreamWriter],
) -> TableSet:
    spark = ledger[names[0]].sparkSession
    output_dir = new_work_path(spark, "stream")
    with replaying({name: ledger[name] for name in names}, periods) as replay:
        replay.run(job(ledger.with_tables(**replay.streams), output_dir))
    return TableSet(spark, output_dir)


def _replay_in_arrival_order(
    ledger: Ledger, names: Sequence[str], job: Callable[[Ledger, str], DataStreamWriter]
) -> TableSet:
    return _replay(
        ledger, names, split_by_arrival([ledger[name] for name in names]), job
    )
