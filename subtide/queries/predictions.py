"""Model training, prediction and forecasting queries.

Models, scores and evaluation reports are saved under ``<root>/models/<name>``. The default cutoffs are far
enough before ``as_of`` for every prediction to be backtested against actual outcomes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from subtide.models import (
    churn,
    clusters,
    conversion,
    failures,
    forecast,
    hazard,
    projection,
    retry_policy,
    smoothing,
    uplift,
    value,
)
from subtide.models.training import ModelArtifactStore
from subtide.queries.inputs import EXPORT_DATE, Inputs
from subtide.session import new_run_folder


def _model_folder(
    spark: SparkSession, root: str | None, name: str
) -> ModelArtifactStore:
    return ModelArtifactStore(f"{root or new_run_folder(spark)}/models/{name}")


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Predict each subscriber's probability of churning in the 90 days after the cutoff."""
    inputs = Inputs(spark, data_dir)
    artifact_store = _model_folder(spark, root, "churn")
    cutoff = cutoff or as_of - timedelta(days=90)
    return churn.predict_churn(
        inputs.dimension, inputs.emails, inputs.payments, cutoff, as_of, artifact_store
    )


def ltv_prediction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Predict each subscriber's revenue in the 180 days after the cutoff."""
    inputs = Inputs(spark, data_dir)
    artifact_store = _model_folder(spark, root, "revenue")
    cutoff = cutoff or as_of - timedelta(days=180)
    return value.predict_revenue(
        inputs.dimension, inputs.emails, inputs.payments, cutoff, as_of, artifact_store
    )


def lead_conversion_scores(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Predict each week-old lead's conversion probability, from the cutoff until 60 days before ``as_of``."""
    inputs = Inputs(spark, data_dir)
    artifact_store = _model_folder(spark, root, "conversion")
    end_date = as_of - timedelta(days=conversion.OUTCOME_DAYS)
    cutoff = cutoff or end_date - timedelta(days=183)
    return conversion.score_leads(
        inputs.dimension, inputs.emails, cutoff, end_date, artifact_store
    )


def payment_failure_prediction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Predict the failure probability of each charge on or after the cutoff, using data as of the prior day."""
    artifact_store = _model_folder(spark, root, "payment_failure")
    cutoff = cutoff or as_of - timedelta(days=90)
    return failures.predict_failures(
        Inputs(spark, data_dir).payments, cutoff, artifact_store
    )


def reengagement_uplift(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Estimate each subscriber's churn reduction from a re-engagement email and its expected value."""
    inputs = Inputs(spark, data_dir)
    artifact_store = _model_folder(spark, root, "uplift")
    return uplift.estimate_uplift(
        inputs.dimension, inputs.emails, inputs.payments, as_of, artifact_store
    )


def engagement_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign each recipient to one of five clusters based on opens, clicks and email volume."""
    model_path = f"{_model_folder(spark, root, 'clusters').path}/model.json"
    return clusters.cluster_recipients(Inputs(spark, data_dir).emails, model_path)


def mrr_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Forecast each partner's revenue for three months from the cutoff month, with a flat baseline and actuals."""
    default_cutoff = as_of.replace(day=15) - timedelta(days=90)
    first_month = (cutoff or default_cutoff).replace(day=1)
    return forecast.forecast_revenue(Inputs(spark, data_dir).payments, first_month)


def retry_timing_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the delay before each retry attempt, per payment method."""
    return retry_policy.recommend_delays(
        retry_policy.retry_outcomes(Inputs(spark, data_dir).payments)
    )


def retry_trial_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the delay before each retry attempt, based on a trial with randomised delays."""
    trial = Inputs(spark, data_dir).raw("retry_trial")
    return retry_policy.recommend_delays(retry_policy.trial_outcomes(trial))


def hazard_factor_fit(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Fit the churn rule's plan, channel and country hazard factors to observed churn."""
    return hazard.fit_hazard_factors(Inputs(spark, data_dir).subscribers, as_of)


def open_rate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each recipient's open rate, shrinking it towards the population rate for low email counts."""
    return smoothing.smooth_open_rates(Inputs(spark, data_dir).emails)


def engagement_state_projection(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Project each segment's distribution across engagement levels and churn over the next two years."""
    inputs = Inputs(spark, data_dir)
    return projection.project_states(inputs.dimension, inputs.emails, as_of)
