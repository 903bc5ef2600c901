"""Forecast monthly collected revenue bottom-up from the billing schedule.

Each payment recurs after one billing period, scaled by the recent renewal rate of such revenue. New payers
are added at their recent run rate and renew in the same way. Unlike a trend line, this accounts for
upcoming annual renewals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    when,
)

from subtide.functions import rules
from subtide.functions.arithmetic import (
    count_total,
    exact_difference,
    exact_sum,
    money_total,
    safe_ratio,
    floor_divide,
)
from subtide.functions.columns import coalesce_zero
from subtide.functions.dates import (
    month_start,
    calendar_months_between,
    inclusive_range,
)
from subtide.operators.joins import union_by_name
from subtide.operators.silver import filter_paid
from subtide.session import checkpointed

# Number of due payments at which a partner's renewal rate gets the same weight as the platform-wide rate.
_CREDIBILITY_PAYMENT_COUNT = 500


def forecast_revenue(
    payments: DataFrame, first_month: date, months: int = 3, lookback_days: int = 180
) -> DataFrame:
    """Compute each partner's ``forecast_mrr`` from ``first_month`` onwards, using only earlier payments.

    ``baseline_mrr`` is the revenue of the last historical month, and ``actual_mrr`` is the revenue collected
    in each forecast month.
    """
    start_date = lit(first_month)
    daily_revenue = checkpointed(
        _daily_revenue(payments).withColumn("age", datediff(start_date, "day"))
    )
    history = daily_revenue.filter(col("age") > 0)
    horizon_days = datediff(add_months(start_date, months), start_date)
    expected_revenue = _expected_payments(
        history, _recent_run_rates(history, lookback_days), horizon_days
    )
    month_offset = col("offset")
    target_offset = col("wanted")
    return (
        union_by_name([daily_revenue, expected_revenue])
        .groupBy(
            "partner_id",
            calendar_months_between(start_date, date_sub(start_date, "age")).alias(
                "offset"
            ),
        )
        .agg(F.sum("expected").alias("expected"), exact_sum("revenue").alias("revenue"))
        .withColumn("wanted", explode(inclusive_range(0, months - 1)))
        .groupBy(
            "partner_id",
            add_months(month_start(start_date), target_offset).alias("month"),
        )
        .agg(
            coalesce_zero(
                F.sum(when(month_offset == target_offset, col("expected")))
            ).alias("forecast_mrr"),
            money_total(when(month_offset == -1, col("revenue"))).alias("baseline_mrr"),
            money_total(when(month_offset == target_offset, col("revenue"))).alias(
                "actual_mrr"
            ),
            (F.min(month_offset) < 0).alias("has_history"),
        )
        .filter("has_history")
        .drop("has_history")
    )


def _daily_revenue(payments: DataFrame) -> DataFrame:
    """Aggregate revenue by partner, billing period and day. ``new_revenue`` covers each payer's first day."""
    first_payment_date = F.min("day").over(
        Window.partitionBy("partner_id", "subscriber_id")
    )
    return (
        filter_paid(payments)
        .groupBy(
            "partner_id",
            "subscriber_id",
            rules.billing_period_days().alias("period"),
            col("transaction_date").alias("day"),
        )
        .agg(exact_sum("revenue").alias("revenue"), count("*").alias("payments"))
        .dropna(subset=["partner_id", "day"])
        .withColumn("is_new", col("day") == first_payment_date)
        .groupBy("partner_id", "period", "day")
        .agg(
            F.sum("payments").alias("payments"),
            money_total("revenue").alias("revenue"),
            money_total(when(col("is_new"), col("revenue"))).alias("new_revenue"),
        )
    )


def _recent_run_rates(history: DataFrame, lookback_days: int) -> DataFrame:
    """Estimate the ``renewal_rate`` and ``daily_new`` revenue per partner and billing period."""
    age, period = col("age"), col("period")
    is_recent = age <= lookback_days
    was_due = (age - period).between(1, lookback_days)
    partner_totals = history.groupBy("partner_id", period).agg(
        money_total(when(is_recent, exact_difference("revenue", "new_revenue"))).alias(
            "renewed"
        ),
        money_total(when(was_due, col("revenue"))).alias("due"),
        count_total(when(was_due, col("payments"))).alias("due_payments"),
        money_total(when(is_recent, col("new_revenue"))).alias("new_revenue"),
        F.max(age).alias("days_of_history"),
    )

    def capped_rate(renewed: Column, due: Column) -> Column:
        """Return the renewal rate capped at 1, defaulting to 1 if nothing was due."""
        return least(safe_ratio(renewed, due), lit(1.0))

    # Small enough to broadcast: one row for each of the three billing periods.
    platform_rates = broadcast(
        partner_totals.groupBy(period).agg(
            capped_rate(F.sum("renewed"), F.sum("due")).alias("usual_rate")
        )
    )
    weight = col("due_payments") / (col("due_payments") + _CREDIBILITY_PAYMENT_COUNT)
    renewal_rate = weight * capped_rate(col("renewed"), col("due")) + (
        1 - weight
    ) * col("usual_rate")
    days_in_business = F.max("days_of_history").over(Window.partitionBy("partner_id"))
    days_observed = greatest(least(days_in_business, lit(lookback_days)), lit(30))
    return partner_totals.join(platform_rates, "period").select(
        "partner_id",
        period,
        renewal_rate.alias("renewal_rate"),
        (col("new_revenue") / days_observed).alias("daily_new"),
    )


def _expected_payments(
    history: DataFrame, run_rates: DataFrame, horizon_days: Column
) -> DataFrame:
    """Project the ``expected`` revenue for each forecast day, where ``age`` 0 is the first forecast day."""
    age = col("age")
    period = col("period")
    renewals = col("renewals")
    existing_payments = history.filter(age <= period).join(
        run_rates, ["partner_id", "period"]
    )
    new_payments = run_rates.withColumn("revenue", col("daily_new")).withColumn(
        "age", explode(inclusive_range(1 - horizon_days, 0))
    )
    # Past payments contribute only their renewals; future ones also contribute the initial payment.
    first_renewal = when(age > 0, 1).otherwise(0)
    last_renewal = floor_divide(age + horizon_days - 1, period)
    return (
        union_by_name([existing_payments, new_payments])
        .withColumn("renewals", explode(inclusive_range(first_renewal, last_renewal)))
        .select(
            "partner_id",
            (age - renewals * period).alias("age"),
            (col("revenue") * F.pow("renewal_rate", renewals)).alias("expected"),
        )
    )
