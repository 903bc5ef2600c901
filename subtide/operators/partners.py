"""Monthly partner reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from subtide.functions.arithmetic import money_total, true_fraction
from subtide.functions.columns import coalesce_zero
from subtide.functions.dates import month_start
from subtide.operators.joins import union_by_name
from subtide.operators.revenue import payment_month

_MILESTONES = {
    "acquired": "acquisition_date",
    "converted": "conversion_date",
    "churned": "churn_date",
}


def monthly_reports(
    partners: DataFrame, subscribers: DataFrame, emails: DataFrame, payments: DataFrame
) -> DataFrame:
    """Report sign-ups, churn, email metrics, and collected and failed amounts per known partner and month.

    Each table is pre-aggregated by partner and month, so no large table is joined or shuffled.
    """
    subscriber_metrics = (
        subscribers.unpivot(
            "partner_id", list(_MILESTONES.values()), "milestone", "day"
        )
        .groupBy("partner_id", month_start("day").alias("month"))
        .agg(
            *[
                count_if(col("milestone") == date_col).alias(name)
                for name, date_col in _MILESTONES.items()
            ]
        )
    )
    email_metrics = emails.groupBy(
        "partner_id", month_start("sent_date").alias("month")
    ).agg(count("*").alias("emails_sent"), true_fraction("opened").alias("open_rate"))
    payment_metrics = payments.groupBy("partner_id", payment_month()).agg(
        money_total("revenue").alias("collected"),
        money_total(when(col("is_failed"), col("amount"))).alias("failed_amount"),
    )
    return (
        union_by_name([subscriber_metrics, email_metrics, payment_metrics])
        .dropna(subset="month")
        .join(partners, "partner_id")
        .groupBy("partner_id", "month", "partner_name")
        .agg(
            *[
                coalesce_zero(F.max(name)).alias(name)
                for name in (*_MILESTONES, "emails_sent")
            ],
            F.max("open_rate").alias("open_rate"),
            *[
                coalesce_zero(F.max(name)).alias(name)
                for name in ("collected", "failed_amount")
            ],
        )
    )
