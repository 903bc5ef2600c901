"""Effects of re-engagement campaigns, measured against randomised control groups."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, date_add, min_by, sqrt, unix_date, when

from subtide.functions import rules
from subtide.functions.arithmetic import exact_sum, money_total, safe_ratio
from subtide.functions.parsing import safe_date
from subtide.operators.joins import union_by_name
from subtide.operators.silver import distinct_payments

OUTCOME_DAYS = 90


def participants(
    assignments: DataFrame,
    dimension: DataFrame,
    as_of: date,
    outcome_days: int = OUTCOME_DAYS,
) -> DataFrame:
    """Return participants subscribed on their assignment date, with ``is_emailed`` and ``churned`` flags.

    Only campaigns whose outcome window has closed by ``as_of`` are included. Assignments are deduplicated
    to the first per subscriber and campaign, so no subscriber is in both arms.
    """
    assigned_date = col("assigned_date")
    return (
        assignments.withColumn("assigned_date", safe_date("assigned_date"))
        .filter(
            col("arm").isin("email", "control")
            & (assigned_date <= as_of - timedelta(outcome_days))
        )
        .groupBy("subscriber_id", assigned_date)
        .agg(min_by(col("arm") == "email", "assignment_id").alias("is_emailed"))
        .join(dimension, "subscriber_id")
        .filter(
            (col("conversion_date") <= assigned_date)
            & rules.is_retained_after(assigned_date)
        )
        .withColumn(
            "churned", ~rules.is_retained_after(date_add(assigned_date, outcome_days))
        )
    )


def campaign_effects(
    assignments: DataFrame,
    dimension: DataFrame,
    payments: DataFrame,
    as_of: date,
    outcome_days: int = OUTCOME_DAYS,
) -> DataFrame:
    """Compute arm sizes, churn reduction and per-subscriber revenue uplift by campaign and value segment.

    The differences are null if either arm is empty. Payments are pre-aggregated per subscriber and day, then
    summed over a forward-looking window, to avoid a many-to-many join between payments and campaigns.
    """
    enrolled = participants(assignments, dimension, as_of, outcome_days)
    daily_revenue = (
        distinct_payments(
            payments,
            "subscriber_id",
            col("transaction_date").alias("assigned_date"),
            "revenue",
        )
        .dropna()
        .groupBy("subscriber_id", "assigned_date")
        .agg(exact_sum("revenue").alias("revenue"))
    )
    outcome_window = (
        Window.partitionBy("subscriber_id")
        .orderBy(unix_date("assigned_date"))
        .rangeBetween(1, outcome_days)
    )

    def arm_metrics(in_arm: Column) -> tuple[Column, Column, Column, Column]:
        size = count_if(in_arm)
        churn_rate = safe_ratio(count_if(in_arm & col("churned")), size)
        avg_revenue = safe_ratio(money_total(when(in_arm, col("revenue"))), size)
        return (
            size,
            churn_rate,
            safe_ratio(churn_rate * (1 - churn_rate), size),
            avg_revenue,
        )

    sizes, churn_rates, variances, avg_revenues = zip(
        arm_metrics(col("is_emailed")), arm_metrics(~col("is_emailed"))
    )
    return (
        union_by_name(
            [
                enrolled.select(
                    "subscriber_id", "assigned_date", "segment", "is_emailed", "churned"
                ),
                daily_revenue,
            ]
        )
        .withColumn("revenue", exact_sum("revenue", over=outcome_window))
        .filter(col("is_emailed").isNotNull())
        .groupBy("assigned_date", "segment")
        .agg(
            sizes[0].alias("emailed"),
            sizes[1].alias("withheld"),
            (churn_rates[1] - churn_rates[0]).alias("churn_prevented"),
            sqrt(variances[0] + variances[1]).alias("standard_error"),
            (avg_revenues[0] - avg_revenues[1]).alias("revenue_gain"),
        )
    )
