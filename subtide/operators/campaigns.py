"""Email campaign analytics: performance, contact compliance, revenue attribution and fatigue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    last,
    lit,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from subtide.functions.arithmetic import safe_ratio, true_fraction
from subtide.functions.columns import case_when, coalesce_zero
from subtide.operators.joins import salted_join, union_by_name
from subtide.operators.silver import addressed_emails, distinct_payments, filter_paid
from subtide.session import tasks_for

# Maximum number of hash buckets per recipient and day, used to spread a burst of emails across tasks.
_BUCKETS_PER_DAY = 32


def email_type_performance(emails: DataFrame) -> DataFrame:
    """Compute reach and open, click and unsubscribe rates per partner and email type."""
    opened_and_clicked_count = count_if(col("opened") & col("clicked"))
    return emails.groupBy("partner_id", "email_type").agg(
        count("*").alias("emails_sent"),
        count_distinct("subscriber_id").alias("recipients"),
        true_fraction("opened").alias("open_rate"),
        true_fraction("clicked").alias("click_rate"),
        true_fraction("unsubscribed").alias("unsubscribe_rate"),
        safe_ratio(opened_and_clicked_count, count_if("opened")).alias(
            "click_to_open_rate"
        ),
    )


def find_contact_violations(emails: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find emails sent after an opt-out, before sign-up or after churn, labeled with the first rule violated.

    An opt-out applies even if the recipient is not a known subscriber. Deduplication runs after the filter,
    when few rows remain.
    """
    opt_outs = (
        emails.filter("unsubscribed")
        .groupBy("subscriber_id")
        .agg(F.min("sent_date").alias("opt_out"))
    )
    limit_dates = dimension.select(
        "subscriber_id", "acquisition_date", "churn_date"
    ).join(opt_outs, "subscriber_id", "full")
    sent_date = col("sent_date")
    checks = [
        ("after_unsubscribe", sent_date > col("opt_out"), col("opt_out")),
        (
            "before_acquisition",
            sent_date < col("acquisition_date"),
            col("acquisition_date"),
        ),
        ("after_churn", sent_date > col("churn_date"), col("churn_date")),
    ]
    return (
        salted_join(emails, limit_dates, "subscriber_id")
        .select(
            "event_id",
            "subscriber_id",
            "partner_id",
            sent_date,
            case_when((is_violated, name) for name, is_violated, _ in checks).alias(
                "violation"
            ),
            case_when(
                (is_violated, limit_date) for _, is_violated, limit_date in checks
            ).alias("limit_date"),
        )
        .filter(col("violation").isNotNull())
        .distinct()
    )


def attribute_revenue(
    payments: DataFrame, emails: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Attribute each collected payment to the subscriber's last clicked email within ``lookback_days``.

    This is an as-of join. Clicks and payments are aggregated to one row per subscriber and day, a window
    forward-fills the latest click, and the result is joined back to the payments. Each window partition has
    at most one row per calendar day regardless of skew, and no click-payment cross product is built.
    """
    paid = filter_paid(payments).withColumnRenamed("transaction_date", "day")
    clicks = addressed_emails(emails.filter("clicked")).select(
        "subscriber_id",
        col("sent_date").alias("day"),
        struct("sent_date", "event_id", "email_type").alias("click"),
    )
    payment_days = paid.select("subscriber_id", "day", lit(True).alias("is_pay_day"))
    subscriber_window = Window.partitionBy("subscriber_id").orderBy("day")
    attributions = (
        union_by_name([clicks, payment_days])
        .groupBy("subscriber_id", "day")
        .agg(F.max("click").alias("click"), F.max("is_pay_day").alias("is_pay_day"))
        .withColumn("click", last("click", ignorenulls=True).over(subscriber_window))
        .withColumn("days_before", datediff("day", "click.sent_date"))
        .filter(col("is_pay_day") & (col("days_before") <= lookback_days))
        .select(
            "subscriber_id", "day", "click.event_id", "click.email_type", "days_before"
        )
    )
    attributed_payments = salted_join(
        paid, attributions, ["subscriber_id", "day"], "left"
    )
    return distinct_payments(
        attributed_payments,
        "partner_id",
        "revenue",
        "event_id",
        "email_type",
        "days_before",
    )


def email_fatigue(emails: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute engagement and unsubscribe rate by the number of emails received in the previous ``lookback_days``.

    Returns one row per email count; ``recipients`` shows whether it represents many subscribers or one
    high-volume account. Emails are deduplicated and pre-aggregated per recipient, day and bucket, so the date
    range bounds the size of each window partition. The partition count scales with the number of emails.
    """
    num_partitions = tasks_for(emails)
    bucket_key = ["subscriber_id", "sent_date", "lot"]
    subscriber_window = Window.partitionBy("subscriber_id").orderBy(
        unix_date("sent_date")
    )
    return (
        addressed_emails(emails)
        .select(
            "event_id", "subscriber_id", "sent_date", "engagement_score", "unsubscribed"
        )
        .withColumn("lot", pmod(xxhash64("event_id"), lit(_BUCKETS_PER_DAY)))
        .repartition(num_partitions, *bucket_key)
        .distinct()
        .groupBy(bucket_key)
        .agg(
            count("*").alias("emails"),
            F.sum("engagement_score").alias("points"),
            count_if("unsubscribed").alias("opt_outs"),
        )
        .repartition(num_partitions, "subscriber_id")
        .withColumn(
            "recent_emails",
            coalesce_zero(
                F.sum("emails").over(subscriber_window.rangeBetween(-lookback_days, -1))
            ),
        )
        .groupBy("subscriber_id", "recent_emails")
        .agg(*[F.sum(name).alias(name) for name in ("emails", "points", "opt_outs")])
        .groupBy("recent_emails")
        .agg(
            F.sum("emails").alias("emails_sent"),
            count("*").alias("recipients"),
            safe_ratio(F.sum("points"), F.sum("emails")).alias("avg_engagement_score"),
            safe_ratio(F.sum("opt_outs"), F.sum("emails")).alias("unsubscribe_rate"),
        )
    )
