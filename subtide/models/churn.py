"""90-day churn prediction for active subscribers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from subtide.functions import rules
from subtide.models.snapshots import mask_censored_outcome, subscriber_snapshots
from subtide.models.training import ModelArtifactStore, train_and_score
from subtide.session import checkpointed

_HORIZON_PERIODS = 3


def predict_churn(
    dimension: DataFrame,
    emails: DataFrame,
    payments: DataFrame,
    cutoff: date,
    as_of: date,
    folder: ModelArtifactStore,
    training_snapshots: int = 3,
) -> DataFrame:
    """Return ``churn_probability`` and the observed ``churned`` label for each subscriber active on ``cutoff``.

    The model trains on snapshots 90 days apart, the latest 90 days before the cutoff, so every training label
    was known by the cutoff. ``churned`` is null if the outcome is censored because the data ends on ``as_of``.
    """
    lookback_periods = [
        _HORIZON_PERIODS * step for step in range(training_snapshots + 1)
    ]
    snapshots = checkpointed(
        subscriber_snapshots(
            dimension, emails, payments, cutoff, lookback_periods, _HORIZON_PERIODS
        ).withColumn(
            "churned",
            mask_censored_outcome(~rules.is_retained_after(col("horizon_end")), as_of),
        )
    )
    training = snapshots.filter(col("back") > 0)
    scoring = snapshots.filter(col("back") == 0)
    return train_and_score(
        training, scoring, "subscriber_id", "churned", "churn_probability", folder
    )
