"""Predict conversion for leads that are still unconverted after their first week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, datediff, log1p

from subtide.functions import rules
from subtide.functions.arithmetic import true_fraction
from subtide.functions.columns import is_true
from subtide.models.training import (
    ModelArtifactStore,
    as_features,
    one_hot_encode,
    train_and_score,
)
from subtide.operators.joins import salted_join
from subtide.session import checkpointed

FIRST_WEEK_DAYS = 7
OUTCOME_DAYS = 60


def lead_features(subscribers: DataFrame, emails: DataFrame) -> DataFrame:
    """Build first-week features and the ``converted`` label for leads still unconverted after that week."""
    days_to_convert = datediff("conversion_date", "acquisition_date")
    leads = subscribers.filter(
        ~col("is_converted") | (days_to_convert > FIRST_WEEK_DAYS)
    )
    first_week_stats = (
        salted_join(
            emails, leads.select("subscriber_id", "acquisition_date"), "subscriber_id"
        )
        .filter(datediff("sent_date", "acquisition_date") <= FIRST_WEEK_DAYS)
        .groupBy("subscriber_id")
        .agg(
            log1p(count("*")).alias("emails"),
            true_fraction("opened").alias("open_rate"),
            true_fraction("clicked").alias("click_rate"),
            bool_or("unsubscribed").alias("unsubscribed"),
        )
    )
    features = {
        **one_hot_encode("acquisition_channel", rules.CHANNELS),
        "abroad": rules.STANDARD_HAZARD.is_abroad(),
        **{
            name: col(name)
            for name in ("emails", "open_rate", "click_rate", "unsubscribed")
        },
    }
    return leads.join(first_week_stats, "subscriber_id", "left").select(
        "subscriber_id",
        "acquisition_date",
        is_true(days_to_convert <= OUTCOME_DAYS).alias("converted"),
        *as_features(features),
    )


def score_leads(
    subscribers: DataFrame,
    emails: DataFrame,
    start_date: date,
    end_date: date,
    store: ModelArtifactStore,
) -> DataFrame:
    """Predict the 60-day ``conversion_probability`` for leads acquired from ``start_date`` to ``end_date``.

    The model is trained only on leads whose 60-day outcome window closed before ``start_date``.
    """
    leads = checkpointed(lead_features(subscribers, emails))
    acquisition_date = col("acquisition_date")
    training_df = leads.filter(
        acquisition_date < start_date - timedelta(days=OUTCOME_DAYS)
    )
    scoring_df = leads.filter(acquisition_date.between(start_date, end_date))
    return train_and_score(
        training_df,
        scoring_df,
        "subscriber_id",
        "converted",
        "conversion_probability",
        store,
    )
