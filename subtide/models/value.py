"""Predict each current subscriber's revenue over the next 180 days.

Scheduled charges are already known from the billing schedule, so the model only learns the collection rate,
given the subscriber's plan, engagement and payment history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, greatest, least, lit, when

from subtide.functions.arithmetic import money_total, safe_ratio
from subtide.functions.columns import is_true, coalesce_zero
from subtide.models.snapshots import (
    PERIOD_DAYS,
    mask_censored_outcome,
    payment_periods,
    explode_by_snapshot,
    subscriber_snapshots,
)
from subtide.models.training import ModelArtifactStore, fit
from subtide.operators.billing import charge_number
from subtide.session import checkpointed

_HORIZON_PERIODS = 6

# The recorded price is considered unreliable if payments differ from it by more than this factor either way.
_PRICE_TOLERANCE = 2.0


def predict_revenue(
    dimension: DataFrame,
    emails: DataFrame,
    payments: DataFrame,
    cutoff: date,
    as_of: date,
    folder: ModelArtifactStore,
    training_snapshots: int = 2,
) -> DataFrame:
    """Return ``predicted_revenue`` with past and actual revenue for each subscriber active on ``cutoff``.

    Actual revenue is null if the 180-day horizon extends past ``as_of``, the last date in the data.
    """
    snapshot_offsets = [
        _HORIZON_PERIODS * step for step in range(training_snapshots + 1)
    ]
    outcomes = (
        explode_by_snapshot(payment_periods(payments, cutoff), snapshot_offsets)
        .filter(col("age").between(-_HORIZON_PERIODS, -1))
        .groupBy("subscriber_id", "back")
        .agg(money_total("revenue").alias("actual_revenue"))
    )
    snapshots = checkpointed(
        subscriber_snapshots(
            dimension, emails, payments, cutoff, snapshot_offsets, _HORIZON_PERIODS
        )
        .join(outcomes, ["subscriber_id", "back"], "left")
        .withColumn(
            "actual_revenue",
            mask_censored_outcome(coalesce_zero("actual_revenue"), as_of),
        )
        .withColumn("scheduled", _scheduled_revenue())
    )
    scheduled = col("scheduled")
    actual = col("actual_revenue")
    collection_rate = least(
        greatest(safe_ratio(actual, scheduled), lit(0.0)), lit(_PRICE_TOLERANCE)
    )
    training = snapshots.filter((col("back") > 0) & (scheduled > 0))
    model = folder.save(
        fit(training, collection_rate, "collected_share", family="poisson")
    )
    scores = folder.store_scores(
        model.transform(snapshots.filter(col("back") == 0)).select(
            "subscriber_id",
            "past_revenue",
            (scheduled * least("collected_share", lit(_PRICE_TOLERANCE))).alias(
                "predicted_revenue"
            ),
            actual,
        )
    )
    folder.report(
        scores.agg(
            count(actual).alias("rows"),
            avg(F.abs(col("predicted_revenue") - actual)).alias("mean_absolute_error"),
            avg(F.abs(col("past_revenue") - actual)).alias("past_revenue_error"),
            F.sum("predicted_revenue").alias("predicted_total"),
            money_total(actual).alias("actual_total"),
        )
    )
    return scores


def _scheduled_revenue() -> Column:
    """Return revenue due within the horizon at the recorded price or, if unreliable, the average paid per charge."""
    snapshot_date = col("day")
    price = col("monthly_amount")
    charge_before_lookback = greatest(
        charge_number(date_sub(snapshot_date, _HORIZON_PERIODS * PERIOD_DAYS)), lit(-1)
    )
    past_charge_count = charge_number(snapshot_date) - charge_before_lookback
    paid_per_charge = safe_ratio("past_revenue", past_charge_count)
    is_within_tolerance = paid_per_charge.between(
        price / _PRICE_TOLERANCE, price * _PRICE_TOLERANCE
    )
    use_recorded_price = price.isNotNull() & (
        (past_charge_count < 3) | is_true(is_within_tolerance)
    )
    charge_amount = greatest(
        when(use_recorded_price, price).otherwise(paid_per_charge), lit(0.0)
    )
    return (
        charge_number(col("horizon_end")) - charge_number(snapshot_date)
    ) * charge_amount
