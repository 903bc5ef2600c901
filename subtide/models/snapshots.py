"""Point-in-time snapshots of subscriber features.

Time is indexed in 30-day periods counting backwards from a cutoff: period 0 ends on the cutoff, and negative
periods come after it. A snapshot taken ``back`` periods before the cutoff uses only periods >= ``back``,
so earlier snapshots can be labelled with outcomes that are known by the cutoff. Emails and payments are
aggregated once per subscriber and period, regardless of the number of snapshots.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    log1p,
    when,
)

from subtide.functions import rules
from subtide.functions.arithmetic import count_total, exact_sum, money_total
from subtide.functions.columns import is_true, coalesce_zero
from subtide.models.training import as_features, one_hot_encode

PERIOD_DAYS = 30

# Smooth mean engagement scores with this many pseudo-observations so that a single click cannot dominate.
_PRIOR_EMAILS = 3
_PRIOR_ENGAGEMENT_SCORE = 0.5


def period_index(date_col: str, cutoff: date) -> Column:
    """Return the index of the ``period`` that contains the date."""
    return (
        floor(datediff(lit(cutoff), date_col) / PERIOD_DAYS).cast("int").alias("period")
    )


def explode_by_snapshot(
    period_totals: DataFrame, snapshot_offsets: Sequence[int]
) -> DataFrame:
    """Replicate per-period rows for each snapshot and add ``age`` in periods (negative after the snapshot)."""
    exploded = period_totals.withColumn("back", explode(lit(list(snapshot_offsets))))
    return exploded.withColumn("age", col("period") - col("back"))


def payment_periods(payments: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate revenue, failures and recoveries by subscriber and period."""
    return payments.groupBy(
        "subscriber_id", period_index("transaction_date", cutoff)
    ).agg(
        exact_sum("revenue").alias("revenue"),
        count_if(col("is_failed") & rules.is_first_attempt()).alias("failures"),
        count_if(col("is_retry") & rules.is_paid()).alias("recoveries"),
    )


def mask_censored_outcome(outcome: Column, as_of: date) -> Column:
    """Return a snapshot's outcome, or null if its prediction horizon ends after ``as_of``."""
    return when(col("horizon_end") <= as_of, outcome)


def _value_within_periods(value_col: str, num_periods: int) -> Column:
    return when(col("age") < num_periods, col(value_col))


def _payment_history(
    payments: DataFrame, cutoff: date, snapshot_offsets: Sequence[int], horizon: int
) -> DataFrame:
    failures = count_total(_value_within_periods("failures", 3))
    return (
        explode_by_snapshot(payment_periods(payments, cutoff), snapshot_offsets)
        .filter(col("age") >= 0)
        .groupBy("subscriber_id", "back")
        .agg(
            money_total(_value_within_periods("revenue", horizon)).alias(
                "past_revenue"
            ),
            (failures > 0).alias("recent_failure"),
            (failures > count_total(_value_within_periods("recoveries", 3))).alias(
                "open_failure"
            ),
        )
    )


def _email_history(
    emails: DataFrame, cutoff: date, snapshot_offsets: Sequence[int]
) -> DataFrame:
    period_totals = emails.groupBy(
        "subscriber_id", period_index("sent_date", cutoff)
    ).agg(
        count("*").alias("emails"),
        F.sum("engagement_score").alias("points"),
        bool_or("unsubscribed").alias("unsubscribed"),
    )
    smoothed_mean = (F.sum("points") + _PRIOR_EMAILS * _PRIOR_ENGAGEMENT_SCORE) / (
        F.sum("emails") + _PRIOR_EMAILS
    )

    def engagement_trend(periods: int) -> Column:
        score_sum = count_total(_value_within_periods("points", periods))
        num_sent = count_total(_value_within_periods("emails", periods))
        return (score_sum - smoothed_mean * num_sent) / (num_sent + _PRIOR_EMAILS)

    return (
        explode_by_snapshot(period_totals, snapshot_offsets)
        .filter(col("age") >= 0)
        .groupBy("subscriber_id", "back")
        .agg(
            (smoothed_mean - _PRIOR_ENGAGEMENT_SCORE).alias("engagement_level"),
            engagement_trend(1).alias("month_trend"),
            engagement_trend(3).alias("quarter_trend"),
            bool_or("unsubscribed").alias("has_unsubscribed"),
        )
    )


def subscriber_snapshots(
    subscribers: DataFrame,
    emails: DataFrame,
    payments: DataFrame,
    cutoff: date,
    snapshot_offsets: Sequence[int] = (0,),
    horizon: int = 3,
) -> DataFrame:
    """Build one feature row per snapshot for each subscriber active on the snapshot date (``day``).

    ``horizon`` is the prediction horizon in periods, ending on ``horizon_end``; ``past_revenue`` looks back
    the same number of periods. To avoid leakage, no feature uses the status, the churn fields or any data
    after ``day``. ``churn_date`` is included only for building labels.
    """
    snapshot_date = col("day")
    join_keys = ["subscriber_id", "back"]
    active_subscribers = (
        subscribers.withColumn("back", explode(lit(list(snapshot_offsets))))
        .withColumn("day", date_sub(lit(cutoff), col("back") * PERIOD_DAYS))
        .filter(
            (col("conversion_date") <= snapshot_date)
            & rules.is_retained_after(snapshot_date)
        )
    )
    email_feature_names = (
        "engagement_level",
        "month_trend",
        "quarter_trend",
        "has_unsubscribed",
    )
    features = {
        **one_hot_encode("plan_type", rules.PLAN_DAYS),
        **one_hot_encode("acquisition_channel", rules.CHANNELS),
        "abroad": rules.STANDARD_HAZARD.is_abroad(),
        "tenure": log1p(datediff(snapshot_date, "conversion_date") / PERIOD_DAYS),
        **{
            name: col(name)
            for name in (*email_feature_names, "recent_failure", "open_failure")
        },
    }
    return (
        active_subscribers.join(
            _email_history(emails, cutoff, snapshot_offsets), join_keys, "left"
        )
        .join(
            _payment_history(payments, cutoff, snapshot_offsets, horizon),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            snapshot_date,
            date_add(snapshot_date, horizon * PERIOD_DAYS).alias("horizon_end"),
            "partner_id",
            "plan_type",
            "monthly_amount",
            "conversion_date",
            "churn_date",
            coalesce_zero("past_revenue").alias("past_revenue"),
            is_true("has_unsubscribed").alias("has_unsubscribed"),
            *as_features(features),
        )
    )
