"""Hourly demand forecast per destination chain."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.calendar import DAY, HOUR, WEEK
from eventledger.session import cached
from eventledger.sources import files
from eventledger.sources.ledger import Ledger
from eventledger.views.intents import DESTINATION

HORIZON_HOURS = 168

_DAILY_HARMONICS = 2
_MIN_SECONDS_FOR_TREND = 2 * WEEK
# L2 regularization strength, expressed as the weight of a zero-mean prior in training hours.
_PRIOR_HOURS = 2.0


def demand_forecast(ledger: Ledger, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Return actual and forecast hourly intent counts per destination for the last ``horizon_hours`` hours.

    The model is trained on earlier hours only. A Poisson regression forecasts the total across destinations from hour
    of day, day of week and a logarithmic trend. That total is then allocated by each destination's historical share.
    Pooling lets low-volume destinations use the daily seasonality learned from high-volume ones.
    """
    spark = ledger.intent_created.sparkSession
    hour_start = F.expr(
        f"block_timestamp - pmod(block_timestamp, {HOUR}) AS hour_start"
    )
    hourly = ledger.intent_created.groupBy(DESTINATION, hour_start).agg(
        F.count("*").alias("actual_count")
    )
    hourly = files.materialize(hourly, files.new_work_path(spark, "demand"))
    first_hour, last_hour = (
        bound or 0
        for bound in hourly.agg(F.min("hour_start"), F.max("hour_start")).first()
    )
    cutoff = last_hour - (horizon_hours - 1) * HOUR

    past_count = F.expr(f"sum(if(hour_start < {cutoff}, actual_count, 0))")
    forecast_df = (
        hourly.groupBy(DESTINATION)
        .agg(past_count.alias("past_count"))
        .withColumn(
            "hour_start", F.expr(f"explode(sequence({cutoff}L, {last_hour}L, {HOUR}L))")
        )
    )
    if first_hour < cutoff:
        past_hours = spark.range(first_hour, cutoff, HOUR, 1).selectExpr(
            "id AS hour_start", "0L AS actual_count"
        )
        observed = (
            hourly.filter(F.col("hour_start") < cutoff)
            .drop(DESTINATION)
            .union(past_hours)
        )
        # A single partition is enough: there is one row per hour, regardless of intent volume.
        totals = (
            observed.groupBy("hour_start")
            .agg(F.sum("actual_count").alias("label"))
            .repartition(1)
        )
        regression = GeneralizedLinearRegression(
            family="poisson",
            regParam=_PRIOR_HOURS * HOUR / (cutoff - first_hour),
            tol=1e-3,
        )
        with cached(_with_calendar_features(totals, first_hour, cutoff)) as train_df:
            model = regression.fit(train_df)
        share = F.col("past_count") / hourly.select(past_count).scalar()
        forecast_df = model.transform(
            _with_calendar_features(forecast_df, first_hour, cutoff)
        )
        forecast_df = forecast_df.withColumn("forecast", F.col("prediction") * share)
    else:
        forecast_df = forecast_df.withColumn("forecast", F.lit(0.0))
    with_actuals = forecast_df.join(hourly, [DESTINATION, "hour_start"], "left").fillna(
        {"actual_count": 0}
    )
    return with_actuals.select(DESTINATION, "hour_start", "actual_count", "forecast")


def _with_calendar_features(df: DataFrame, first_hour: int, cutoff: int) -> DataFrame:
    feature_exprs = [
        f"{trig_func}(2 * pi() * {harmonic} * pmod(hour_start, {DAY}) / {DAY})"
        for harmonic in range(1, _DAILY_HARMONICS + 1)
        for trig_func in ("sin", "cos")
    ]
    feature_exprs += [
        f"double(pmod(hour_start, {WEEK}) div {DAY} = {day})" for day in range(7)
    ]
    if cutoff - first_hour >= _MIN_SECONDS_FOR_TREND:
        feature_exprs.append(f"log1p((hour_start - {first_hour}L) / {WEEK})")
    features = {f"feature_{i}": F.expr(expr) for i, expr in enumerate(feature_exprs)}
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.withColumns(features)
    )
