"""Lifetime value (LTV): total revenue collected from a subscriber, net of refunds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, row_number, when

from subtide.functions.arithmetic import (
    count_total,
    exact_sum,
    money_total,
    percentage,
    round_half_up,
    rounded_amount_per_count,
    safe_ratio,
)
from subtide.functions.dates import month_start, calendar_months_between
from subtide.operators.joins import null_safe_join, salted_join, union_by_name
from subtide.operators.ranking import median_of, with_middle_values
from subtide.operators.revenue import payment_month
from subtide.operators.series import (
    fill_missing_months,
    last_month_before,
    cumulative_month_window,
)
from subtide.operators.silver import filter_converted
from subtide.session import checkpointed


def subscriber_ltv(payments: DataFrame) -> DataFrame:
    """Compute ``lifetime_revenue`` per payer: zero if every payment failed, null if no amount could be parsed."""
    return payments.groupBy("subscriber_id").agg(
        exact_sum("revenue").alias("lifetime_revenue")
    )


def subscribers_with_ltv(subscribers: DataFrame, payments: DataFrame) -> DataFrame:
    """Join converted subscribers to their ``lifetime_revenue``, excluding those who were never charged."""
    return salted_join(
        filter_converted(subscribers), subscriber_ltv(payments), "subscriber_id"
    )


def ltv_by_channel(
    subscribers: DataFrame,
    payments: DataFrame,
    by: Sequence[str] = ("acquisition_channel",),
) -> DataFrame:
    """Compute the mean, exact median, minimum and maximum LTV per channel.

    Duplicate subscriber rows each contribute to the mean and median, but the subscriber is counted once.
    Rows are pre-aggregated by value, so the median only has to sort distinct values.
    """
    ltv_col = "lifetime_revenue"
    non_null_count = F.sum(when(col(ltv_col).isNotNull(), col("rows")))
    return (
        filter_converted(subscribers)
        .groupBy("subscriber_id", *by)
        .agg(count("*").alias("rows"))
        .join(subscriber_ltv(payments).hint("merge"), "subscriber_id")
        .groupBy(*by, ltv_col)
        .agg(F.sum("rows").alias("rows"), count("*").alias("people"))
        .transform(with_middle_values, ltv_col, "rows", within=by)
        .groupBy(*by)
        .agg(
            F.sum("people").alias("subscribers"),
            rounded_amount_per_count(
                exact_sum(col(ltv_col) * col("rows")), non_null_count, 2
            ).alias("avg_ltv"),
            round_half_up(median_of(ltv_col), 2).alias("median_ltv"),
            round_half_up(F.max(ltv_col), 2).alias("max_ltv"),
            round_half_up(F.min(ltv_col), 2).alias("min_ltv"),
        )
    )


def top_accounts(
    subscriber_dim: DataFrame, payments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each channel's top accounts by LTV, with their share of channel revenue and the channel median.

    Spark keeps only ``top_n`` accounts per channel in each task before the final ranking.
    """
    channel_col = "acquisition_channel"
    ltv_col = "lifetime_revenue"
    accounts = checkpointed(
        filter_converted(subscriber_dim)
        .join(subscriber_ltv(payments).dropna(subset=ltv_col), "subscriber_id")
        .select(channel_col, "subscriber_id", ltv_col)
    )
    channel_metrics = (
        accounts.groupBy(channel_col, ltv_col)
        .agg(count("*").alias("rows"), exact_sum(ltv_col).alias("total"))
        .transform(with_middle_values, ltv_col, "rows", within=[channel_col])
        .groupBy(channel_col)
        .agg(
            exact_sum("total").alias("total"),
            median_of(ltv_col).alias("channel_median"),
        )
    )
    rank_window = Window.partitionBy(channel_col).orderBy(
        desc(ltv_col), "subscriber_id"
    )
    ranked = accounts.withColumn("position", row_number().over(rank_window))
    return null_safe_join(
        ranked.filter(col("position") <= top_n), channel_metrics, [channel_col]
    ).select(
        channel_col,
        "position",
        "subscriber_id",
        ltv_col,
        percentage(ltv_col, "total").alias("share_pct"),
        percentage(exact_sum(ltv_col, over=rank_window), "total").alias(
            "cumulative_share_pct"
        ),
        "channel_median",
    )


def cohort_ltv_curve(
    subscriber_dim: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute cumulative revenue per subscriber by channel, monthly conversion cohort and cohort age.

    Comparing channels at the same age avoids bias towards those that acquired subscribers earlier.
    Payments made before conversion are attributed to age zero.
    """
    cohort_keys = ["acquisition_channel", "cohort_month"]
    members = subscriber_dim.filter(col("conversion_date") < as_of).select(
        "subscriber_id",
        "acquisition_channel",
        month_start("conversion_date").alias("cohort_month"),
    )
    monthly_revenue = (
        payments.groupBy("subscriber_id", payment_month())
        .agg(exact_sum("revenue").alias("revenue"))
        .dropna(subset="month")
    )
    cohort_totals = (
        union_by_name(
            [
                members.withColumn("joined", lit(1)),
                members.join(monthly_revenue, "subscriber_id"),
            ]
        )
        .groupBy(*cohort_keys, greatest("month", "cohort_month").alias("month"))
        .agg(
            count_total("joined").alias("joined"),
            money_total("revenue").alias("revenue"),
        )
    )
    running_window = cumulative_month_window(cohort_keys)
    cohort_size = F.sum("joined").over(running_window)
    cumulative_revenue = exact_sum("revenue", over=running_window)
    return fill_missing_months(
        cohort_totals, cohort_keys, lit(last_month_before(as_of))
    ).select(
        *cohort_keys,
        calendar_months_between("cohort_month", "month").alias("age_months"),
        cohort_size.alias("cohort_size"),
        cumulative_revenue.alias("cumulative_revenue"),
        safe_ratio(cumulative_revenue, cohort_size).alias("cumulative_ltv"),
    )
