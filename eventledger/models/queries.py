"""Entry points that train and apply models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventledger.models import anomalies, demand, intent_outcomes
from eventledger.sources.ledger import Ledger


def fill_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fast-fill probability of each intent from the last week."""
    return intent_outcomes.fill_probability(Ledger.read(spark, data_dir))


def settlement_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the settlement delay of each intent from the last week."""
    return intent_outcomes.settlement_delay(Ledger.read(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly intent counts per destination from the preceding weeks."""
    return demand.demand_forecast(Ledger.read(spark, data_dir))


def vault_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vault's active days, flagging those with anomalous withdrawals, fills or fees."""
    return anomalies.vault_anomalies(Ledger.read(spark, data_dir))
