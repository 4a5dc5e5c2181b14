"""Entry points for running data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventledger.quality import admission, audits, invariants
from eventledger.sources.ledger import Ledger


def invariant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each invariant per chain."""
    return invariants.invariant_checks(Ledger.read(spark, data_dir))


def overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uint256 values that overflow and are excluded from sums, per chain and column."""
    return audits.overflow_audit(Ledger.read(spark, data_dir))


def topic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every event topic observed on each chain and whether an ABI declares it."""
    return audits.topic_coverage(Ledger.read(spark, data_dir))


def fill_terms_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fills that violate their intent's terms."""
    return audits.fill_terms_audit(Ledger.read(spark, data_dir))


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose intent, fill or settlement is missing from the index."""
    return audits.orphan_activity(Ledger.read(spark, data_dir))


def intent_admission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intents the router should have rejected under the settings in effect at the time."""
    return admission.intent_admission_audit(Ledger.read(spark, data_dir))


def indexing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the delay from block time to indexing, per chain and event table."""
    return audits.indexing_delay(Ledger.read(spark, data_dir))
