"""Detect anomalies in each vault's daily activity relative to its own baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.calendar import utc_day
from eventledger.functions.columns import labels_where
from eventledger.sources.ledger import Ledger
from eventledger.views.vaults import VAULT_KEY, filter_events

THRESHOLD = 3.5
MIN_DAYS = 5

# Daily event counts. Days without events count as zero.
_COUNT_METRICS = {
    "withdrawals": "count_if(event_name = 'Withdraw')",
    "fills": "count_if(event_name = 'FastFilled')",
    "policy_changes": "count_if(event_name = 'FeePolicyConfigured')",
}
# Daily amounts, defined only on days with a matching event. Cast to double so amounts over 38 digits are not lost.
_AMOUNT_METRICS = {
    "withdrawn": "sum(try_cast(assets AS double)) FILTER (WHERE event_name = 'Withdraw')",
    "advanced": "sum(try_cast(output_amount AS double)) FILTER (WHERE event_name = 'FastFilled')",
    "top_fee_bps": "max(fee_bps) FILTER (WHERE event_name = 'FastFilled')",
}
# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed data.
_MAD_TO_STDDEV = 1.4826
# Lower bound on the spread of log amounts, so that a low-variance vault is not flagged for a small change.
_MIN_LOG_SPREAD = 0.5

_VAULT_WINDOW = f"OVER (PARTITION BY {', '.join(VAULT_KEY)})"


def vault_anomalies(ledger: Ledger, threshold: float = THRESHOLD) -> DataFrame:
    """Score each day on which a created vault had a withdrawal, fill or policy change against its other days.

    Each metric is scored in standard deviations above the vault's baseline, and ``score`` is the maximum.
    ``reasons`` lists the metrics that reach ``threshold``. A metric needs ``MIN_DAYS`` of history to be scored.
    Window functions run over daily aggregates, so each window partition has at most one row per calendar day.
    """
    metrics = _COUNT_METRICS | _AMOUNT_METRICS
    vaults_df = ledger.vault_created.select(*VAULT_KEY, utc_day().alias("created_on"))
    daily_df = (
        filter_events(
            ledger.vault_events, "Withdraw", "FastFilled", "FeePolicyConfigured"
        )
        .groupBy(*VAULT_KEY, utc_day().alias("day"))
        .agg(
            *[F.expr(f"{agg_expr} AS {metric}") for metric, agg_expr in metrics.items()]
        )
        .join(vaults_df, list(VAULT_KEY))
    )
    baselines_df = daily_df.selectExpr(
        "*",
        f"datediff(max(day) {_VAULT_WINDOW}, min(least(day, created_on)) {_VAULT_WINDOW}) AS other_days",
        *[
            f"sum({metric}) {_VAULT_WINDOW} - {metric} AS {metric}_elsewhere"
            for metric in _COUNT_METRICS
        ],
        *[
            f"sum(pow({metric}, 2)) {_VAULT_WINDOW} - pow({metric}, 2) AS {metric}_squares"
            for metric in _COUNT_METRICS
        ],
        *[
            f"median(log1p({metric})) {_VAULT_WINDOW} AS {metric}_normal"
            for metric in _AMOUNT_METRICS
        ],
    )
    scores = {metric: _score_count(metric) for metric in _COUNT_METRICS} | {
        metric: _score_amount(metric) for metric in _AMOUNT_METRICS
    }
    scored_df = baselines_df.withColumns(
        {f"{metric}_score": score for metric, score in scores.items()}
    )
    max_score = F.greatest(F.lit(0.0), *[f"{metric}_score" for metric in metrics])
    return scored_df.select(
        *VAULT_KEY,
        "day",
        *metrics,
        max_score.alias("score"),
        (max_score >= threshold).alias("is_anomaly"),
        labels_where(
            {metric: F.col(f"{metric}_score") >= threshold for metric in metrics}
        ).alias("reasons"),
    )


def _score_count(metric: str) -> Column:
    """Return the Poisson deviance residual against the leave-one-out daily rate, adjusted for overdispersion."""
    rate = f"(({metric}_elsewhere + 0.5D) / other_days)"
    dispersion = (
        f"greatest(({metric}_squares / other_days - pow({rate}, 2)) / {rate}, 1)"
    )
    deviance = f"2 * ({metric} * ln({metric} / {rate}) - {metric} + {rate})"
    return F.expr(
        f"""CASE WHEN other_days < {MIN_DAYS} THEN NULL WHEN {metric} <= {rate} THEN 0
                           ELSE sqrt(greatest({deviance}, 0) / {dispersion}) END"""
    )


def _score_amount(metric: str) -> Column:
    """Return the robust z-score of the log amount, with a small-sample correction that widens the spread."""
    deviation = f"(log1p({metric}) - {metric}_normal)"
    observed_days = f"count({metric}) {_VAULT_WINDOW}"
    spread = f"greatest({_MAD_TO_STDDEV} * median(abs({deviation})) {_VAULT_WINDOW}, {_MIN_LOG_SPREAD})"
    correction = f"(1 + {MIN_DAYS} / {observed_days})"
    return F.expr(
        f"CASE WHEN {observed_days} >= {MIN_DAYS} THEN {deviation} / ({spread} * {correction}) END"
    )
