"""Uplift model estimating the effect of a re-engagement email on each subscriber's churn.

These emails are not randomly assigned, so comparing recipients with non-recipients mostly reflects selection
bias. This module implements the R-learner of Nie and Wager (Biometrika, 2021): a propensity model predicts
who is emailed, an outcome model predicts who churns, and an effect model regresses the outcome residuals on
the treatment residuals. As an observational estimate, it assumes there are no unobserved confounders.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, sqrt, trim, when

from subtide.functions import rules
from subtide.functions.arithmetic import safe_ratio
from subtide.functions.columns import is_true, coalesce_zero
from subtide.functions.text import ascii_lower
from subtide.models.snapshots import PERIOD_DAYS, period_index, subscriber_snapshots
from subtide.models.training import ModelArtifactStore, fit, fit_ridge_regression
from subtide.session import checkpointed, run_concurrently

# One treatment period in which the email may be sent, followed by three in which churn is measured.
_HORIZON_PERIODS = 4

# The ridge prior assumes that a feature shifts the treatment effect by about three percentage points of
# churn, given an outcome variance of about 0.15.
_PRIOR_WEIGHT = 0.15 / 0.03**2


def estimate_uplift(
    dimension: DataFrame,
    emails: DataFrame,
    payments: DataFrame,
    as_of: date,
    folder: ModelArtifactStore,
    training_snapshots: int = 4,
    email_type: str = "reengagement",
) -> DataFrame:
    """Estimate how much an email would reduce 90-day churn probability for each subscriber active on ``as_of``.

    ``expected_revenue_saved`` is the uplift times annual billing, and ``is_recommended`` flags subscribers with
    positive uplift who have not unsubscribed. The latest complete snapshot is used as a holdout set; the quality
    report gives its observed effect and standard error for subscribers with and without positive predicted uplift.
    """
    snapshot_offsets = [
        0,
        *(_HORIZON_PERIODS + 3 * step for step in range(training_snapshots + 1)),
    ]
    treatments = (
        emails.filter(ascii_lower(trim("email_type")) == email_type)
        .select(
            "subscriber_id",
            (period_index("sent_date", as_of) + 1).alias("back"),
            lit(1).alias("mailed"),
        )
        .distinct()
    )
    snapshots = checkpointed(
        subscriber_snapshots(
            dimension, emails, payments, as_of, snapshot_offsets, _HORIZON_PERIODS
        )
        .join(treatments, ["subscriber_id", "back"], "left")
        .fillna({"mailed": 0})
        .withColumn(
            "churned", (~rules.is_retained_after(col("horizon_end"))).cast("int")
        )
    )
    # Subscribers who churn in the treatment period have less time to be emailed, which would bias uplift upward.
    eligible = snapshots.filter(rules.is_retained_after(date_add("day", PERIOD_DAYS)))
    training = eligible.filter(col("back") > _HORIZON_PERIODS)
    holdout = eligible.filter(col("back") == _HORIZON_PERIODS)

    def fit_nuisance_model(name: str, label: str) -> PipelineModel:
        return folder.save(fit(training, col(label), f"{name}_probability"), name)

    labels = {"mailing": "mailed", "churn": "churned"}
    propensity_model, churn_model = run_concurrently(
        dimension.sparkSession, fit_nuisance_model, labels
    ).values()

    def with_nuisance_predictions(df: DataFrame) -> DataFrame:
        return churn_model.transform(
            propensity_model.transform(df).drop("features")
        ).drop("features")

    treatment_residual, retention_residual = _residuals()
    effect_training = with_nuisance_predictions(training).filter(
        treatment_residual != 0
    )
    label = retention_residual / treatment_residual
    weight = treatment_residual * treatment_residual
    effect_model = folder.save(
        fit_ridge_regression(effect_training, label, weight, "uplift", _PRIOR_WEIGHT),
        "effect",
    )
    folder.report(
        _observed_effects(effect_model.transform(with_nuisance_predictions(holdout)))
    )

    uplift = col("uplift")
    annual_billing = coalesce_zero("monthly_amount") * 365 / rules.billing_period_days()
    return folder.store_scores(
        effect_model.transform(
            with_nuisance_predictions(snapshots.filter(col("back") == 0))
        ).select(
            "subscriber_id",
            "partner_id",
            "churn_probability",
            uplift,
            (uplift * annual_billing).alias("expected_revenue_saved"),
            is_true((uplift > 0) & ~col("has_unsubscribed")).alias("is_recommended"),
        )
    )


def _residuals() -> tuple[Column, Column]:
    """Return the treatment and retention residuals, each as the actual minus the predicted value."""
    return col("mailed") - col("mailing_probability"), col("churn_probability") - col(
        "churned"
    )


def _observed_effects(scored: DataFrame) -> DataFrame:
    treatment_residual, retention_residual = _residuals()
    groups = {
        "everyone": lit(True),
        "gainers": col("uplift") > 0,
        "others": col("uplift") <= 0,
    }
    metrics = []
    for name, is_member in groups.items():
        residual_product = when(is_member, treatment_residual * retention_residual)
        sum_of_squares = F.sum(when(is_member, treatment_residual * treatment_residual))
        metrics += [
            count(residual_product).alias(f"{name}_rows"),
            safe_ratio(F.sum(residual_product), sum_of_squares).alias(f"{name}_effect"),
            safe_ratio(
                sqrt(F.sum(residual_product * residual_product)), sum_of_squares
            ).alias(f"{name}_standard_error"),
        ]
    return scored.agg(*metrics)
