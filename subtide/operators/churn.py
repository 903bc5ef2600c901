"""Churn rates and reasons. Churn rate here is the share of converted subscribers who have ever churned.

For churn over time, see :mod:`subtide.operators.retention`.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    floor,
    grouping_id,
    trim,
    when,
)

from subtide.functions import rules
from subtide.functions.arithmetic import (
    exact_sum,
    money_total,
    percentage,
    rounded_mean,
    rounded_ratio,
    safe_ratio,
)
from subtide.functions.columns import is_true
from subtide.functions.parsing import is_missing
from subtide.functions.text import ascii_lower
from subtide.operators.joins import salted_join
from subtide.operators.lifecycle import churn_risk
from subtide.operators.ltv import subscriber_ltv
from subtide.operators.ranking import median_of, with_middle_values
from subtide.operators.silver import filter_converted, distinct_payments

CUBE_DIMENSIONS = ("partner_id", "acquisition_channel", "country", "segment")


def churn_by_segment(
    subscribers: DataFrame, by: Sequence[str] = ("segment", "plan_type")
) -> DataFrame:
    """Compute converted and churned subscriber counts, churn rate and average price per group."""
    total_count = count("*")
    churned_count = count_if(rules.has_status("churned"))
    return (
        filter_converted(subscribers)
        .groupBy(*by)
        .agg(
            total_count.alias("total_subscribers"),
            churned_count.alias("churned_count"),
            rounded_ratio(churned_count, total_count, 2, scale=100).alias(
                "churn_rate_pct"
            ),
            rounded_mean("monthly_amount", 2).alias("avg_monthly_amount"),
        )
    )


def churn_cube(
    subscribers: DataFrame, payments: DataFrame, by: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute churn and average lifetime value for every subset of the ``by`` columns.

    ``rolled_up`` is the grouping ID bitmask, which distinguishes subtotals from null values. The input is
    pre-aggregated to the cube's finest grain, so subscriber rows are not replicated for each grouping set.
    """
    row_count = col("rows")
    lifetime_revenue = col("lifetime_revenue")
    pre_aggregated = (
        filter_converted(subscribers)
        .groupBy("subscriber_id", *by)
        .agg(
            count("*").alias("rows"),
            count_if(rules.has_status("churned")).alias("churned"),
        )
        .join(subscriber_ltv(payments), "subscriber_id", "left")
        .groupBy(*by)
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum("churned").alias("churned"),
            exact_sum(lifetime_revenue * row_count).alias("revenue"),
            F.sum(when(lifetime_revenue.isNotNull(), row_count)).alias("payers"),
        )
    )
    metrics = {
        "total_subscribers": F.sum("rows"),
        "churned_count": F.sum("churned"),
        "churn_rate_pct": percentage(F.sum("churned"), F.sum("rows")),
        "avg_ltv": safe_ratio(exact_sum("revenue"), F.sum("payers")),
    }
    return (
        pre_aggregated.cube(*by)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("rolled_up", *by, *metrics)
    )


def churn_reasons(subscribers: DataFrame) -> DataFrame:
    """Compute churned subscriber count, median tenure and lost billing per segment and churn reason.

    Reasons are trimmed and matched case-insensitively. Free text maps to ``other``, missing values to ``unknown``.
    """
    normalized = ascii_lower(trim("churn_reason"))
    reason = when(is_missing(normalized), "unknown").when(
        normalized.isin(*rules.CHURN_REASONS), normalized
    )
    tenure = datediff("churn_date", "conversion_date")
    churned_count = F.sum("rows")
    return (
        filter_converted(subscribers)
        .filter(rules.has_status("churned"))
        .groupBy(
            "segment",
            reason.otherwise("other").alias("reason"),
            when(tenure >= 0, tenure).alias("days"),
        )
        .agg(count("*").alias("rows"), exact_sum("monthly_amount").alias("amount"))
        .transform(
            with_middle_values,
            "days",
            "rows",
            within=["segment", "reason"],
            is_bounded=True,
        )
        .groupBy("segment", "reason")
        .agg(
            churned_count.alias("churned_count"),
            percentage(
                churned_count, F.sum(churned_count).over(Window.partitionBy("segment"))
            ).alias("share_pct"),
            money_total("amount").alias("lost_amount"),
            median_of("days").alias("median_tenure_days"),
        )
    )


def churn_after_payments(
    dimension: DataFrame, payments: DataFrame, as_of: date, horizon_days: int = 30
) -> DataFrame:
    """Compute the churn rate within ``horizon_days`` of failed and successful charges, per payment method.

    Only first attempts by subscribers active on the transaction date are included, and only if they are old
    enough for the outcome to be known.
    """
    transaction_date = col("transaction_date")
    charges = payments.filter(
        rules.is_first_attempt()
        & (transaction_date <= as_of - timedelta(days=horizon_days))
    )
    subscription_dates = dimension.select(
        "subscriber_id", "conversion_date", "churn_date"
    )
    eligible_charges = salted_join(charges, subscription_dates, "subscriber_id").filter(
        (col("conversion_date") <= transaction_date)
        & rules.is_retained_after(date_sub(transaction_date, 1))
    )
    outcomes = distinct_payments(
        eligible_charges,
        "subscriber_id",
        "payment_method",
        is_true("is_failed").alias("failed"),
        (datediff("churn_date", transaction_date) <= horizon_days).alias("left_soon"),
    )
    return outcomes.groupBy("payment_method", "failed").agg(
        count("*").alias("attempts"),
        count_distinct("subscriber_id").alias("subscribers"),
        count_if("left_soon").alias("followed_by_churn"),
        percentage(count_if("left_soon"), count("*")).alias("churn_rate_pct"),
    )


def risk_calibration(
    subscribers: DataFrame, as_of: date, rule: rules.HazardRule = rules.STANDARD_HAZARD
) -> DataFrame:
    """Compare expected and observed churn per plan and 10-percentage-point band of rule-based risk."""
    risk = col("cumulative_churn")
    outcome = rules.has_status("churned").cast("int")
    return (
        churn_risk(filter_converted(subscribers), as_of, rule)
        .groupBy("plan_type", floor(risk * 10).cast("int").alias("risk_band"))
        .agg(
            count(risk).alias("subscribers"),
            avg(risk).alias("expected_rate"),
            avg(outcome).alias("observed_rate"),
            avg(F.pow(risk - outcome, 2)).alias("brier_score"),
        )
        .filter(col("subscribers") > 0)
    )
