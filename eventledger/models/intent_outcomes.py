"""Predict fill probability and settlement delay from an intent's own attributes.

Both are generalised linear models. Intents with the same rounded features are aggregated into one weighted row
and categorical features are hashed, so neither the cost per training iteration nor the model size grows with the data.
"""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.calendar import DAY, WEEK
from eventledger.operators.fold import Fold
from eventledger.session import cached
from eventledger.sources import files
from eventledger.sources.ledger import Ledger
from eventledger.views import intents
from eventledger.views.intents import DESTINATION, MATCH_KEY

HOLDOUT_SECONDS = WEEK

_MINUTES_ALLOWED = f"greatest(least(double(deadline - block_timestamp), {DAY}), 0) / 60"
_NUMERIC_FEATURES = {
    "log_amount": "log10(1 + greatest(try_cast(amount AS double), 0))",
    "log_fee_ceiling": "log1p(greatest(max_fee_bps, 0))",
    "log_minutes_allowed": f"log1p({_MINUTES_ALLOWED})",
    "urgency": f"2 / (1 + {_MINUTES_ALLOWED})",
}
_CATEGORIES = ("chain_id", "destination_chain_id", "input_token", "is_trade")
_HASHED_CATEGORIES = 128
_FEATURE_DECIMALS = 1
# Numeric features are clipped to these quantiles of the training set to limit the influence of outliers.
_CLIP_QUANTILES = [0.005, 0.995]
# L2 regularization strength, expressed as the weight of a zero-mean prior in training rows.
_PRIOR_ROWS = 2.0


def fill_probability(
    ledger: Ledger, holdout_seconds: int = HOLDOUT_SECONDS
) -> DataFrame:
    """Return whether each holdout intent was ``filled`` on its destination, and the predicted ``probability``."""
    filled = (
        intents.build_fill_facts(ledger.vault_events)
        .select(*MATCH_KEY)
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    labelled = intents.join_matches(ledger.intent_created, filled, DESTINATION).fillna(
        {"label": 0.0}
    )
    scored = _predict_holdout(
        labelled.withColumn("outcome", F.expr("label = 1")),
        "binomial",
        0.5,
        holdout_seconds,
    )
    return scored.selectExpr("id", "outcome AS filled", "prediction AS probability")


def settlement_delay(
    ledger: Ledger, holdout_seconds: int = HOLDOUT_SECONDS
) -> DataFrame:
    """Return the actual and predicted seconds until first settlement for each holdout intent.

    Delays span orders of magnitude, so the label is log-transformed. Only settled intents are used for training.
    """
    settled = Fold(keys=MATCH_KEY, least=("settlement",)).of(
        intents.build_settlement_facts(ledger.receiver_events)
    )
    delay = F.expr(
        "if(settlement IS NULL, NULL, greatest(settlement.block_timestamp - block_timestamp, 0))"
    )
    labelled = intents.join_matches(ledger.intent_created, settled, DESTINATION)
    labelled = labelled.withColumns({"outcome": delay, "label": F.log1p(delay)})
    scored = _predict_holdout(labelled, "gaussian", 0.0, holdout_seconds)
    return scored.selectExpr(
        "id", "outcome AS actual_seconds", "expm1(prediction) AS predicted_seconds"
    )


def _predict_holdout(
    labelled: DataFrame, family: str, default_prediction: float, holdout_seconds: int
) -> DataFrame:
    """Train on older intents and score the holdout set, clipping ``prediction`` to the range of the training labels."""
    examples = labelled.withColumn("is_trade", intents.is_trade()).selectExpr(
        "intent_id AS id",
        "block_timestamp",
        "outcome",
        "label",
        *[f"string({name}) AS {name}" for name in _CATEGORIES],
        *[f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()],
    )
    work_path = files.new_work_path(labelled.sparkSession, "examples")
    examples = files.materialize(examples, work_path)
    max_timestamp = examples.agg(F.max("block_timestamp")).first()[0] or 0
    is_holdout = F.col("block_timestamp") > max_timestamp - holdout_seconds
    train_df = examples.filter(~is_holdout & F.isnotnull("label"))
    holdout_df = examples.filter(is_holdout).drop("label")

    quantiles = [
        F.percentile_approx(name, _CLIP_QUANTILES) for name in _NUMERIC_FEATURES
    ]
    row_count, y_min, y_max, *ranges = train_df.agg(
        F.count("*"), F.min("label"), F.max("label"), *quantiles
    ).first()
    if y_min == y_max:
        return holdout_df.withColumn(
            "prediction", F.lit(y_min if row_count else default_prediction)
        )

    def with_features(df: DataFrame) -> DataFrame:
        clipped = df.withColumns(
            {
                name: _clip(name, *bounds)
                for name, bounds in zip(_NUMERIC_FEATURES, ranges)
            }
        )
        hasher = FeatureHasher(
            inputCols=list(_CATEGORIES),
            outputCol="categories",
            numFeatures=_HASHED_CATEGORIES,
        )
        assembler = VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
        )
        return assembler.transform(hasher.transform(clipped))

    rounded = [
        F.round(name, _FEATURE_DECIMALS).alias(name) for name in _NUMERIC_FEATURES
    ]
    binned = train_df.groupBy(*_CATEGORIES, *rounded).agg(
        F.avg("label").alias("label"), F.count("*").alias("rows")
    )
    penalty = _PRIOR_ROWS / row_count
    with cached(with_features(files.materialize(binned, work_path))) as features:
        model = GeneralizedLinearRegression(
            family=family, weightCol="rows", regParam=penalty, tol=1e-3
        ).fit(features)
    return model.transform(with_features(holdout_df)).withColumn(
        "prediction", _clip("prediction", y_min, y_max)
    )


def _clip(col_name: str, lower: float, upper: float) -> Column:
    return F.expr(f"least(greatest({col_name}, double('{lower}')), double('{upper}'))")
