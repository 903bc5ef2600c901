"""Per-subscriber email engagement metrics and their correlation with churn."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    datediff,
    desc,
    least,
    lit,
    stddev_pop,
    when,
)

from subtide.functions import rules
from subtide.functions.arithmetic import (
    percentage,
    rounded_mean,
    rounded_ratio,
    safe_ratio,
    true_fraction,
    floor_divide,
)
from subtide.functions.columns import is_true, coalesce_zero
from subtide.operators.joins import salted_join
from subtide.operators.ltv import subscriber_ltv
from subtide.operators.ranking import assign_quantile, with_rank
from subtide.operators.silver import filter_converted
from subtide.session import checkpointed

MEASURES = ("open_rate", "click_rate", "avg_engagement_score", "emails_received")
QUARTILE = "open_rate_quartile"

# Many subscribers share an open rate, so the extra columns break ties deterministically at quartile boundaries.
_QUARTILE_SORT_COLUMNS = ("open_rate", "subscriber_id", "status")


def email_stats(emails: DataFrame) -> DataFrame:
    """Compute each recipient's all-time email count, open rate, click rate and average score, to 4 decimals.

    Both rates are per email and exclude emails whose flag is null.
    """
    email_count = count("*")
    return emails.groupBy("subscriber_id").agg(
        email_count.alias("emails_received"),
        rounded_ratio(count_if("opened"), count("opened"), 4).alias("open_rate"),
        rounded_ratio(count_if("clicked"), count("clicked"), 4).alias("click_rate"),
        rounded_ratio(F.sum("engagement_score"), email_count, 4).alias(
            "avg_engagement_score"
        ),
    )


def subscribers_with_engagement(subscribers: DataFrame, emails: DataFrame) -> DataFrame:
    """Join converted subscriber rows to their :func:`email_stats`, dropping subscribers who were never emailed."""
    return salted_join(
        filter_converted(subscribers), email_stats(emails), "subscriber_id"
    )


def engagement_quartiles(subscribers: DataFrame, emails: DataFrame) -> DataFrame:
    """Assign each converted, emailed subscriber row to one of four equal-sized tiers by open rate."""
    engagement = subscribers_with_engagement(subscribers, emails).select(
        "subscriber_id",
        "status",
        "segment",
        "plan_type",
        "emails_received",
        "open_rate",
    )
    tiered = assign_quantile(
        engagement, [*_QUARTILE_SORT_COLUMNS, "segment", "plan_type"], 4, QUARTILE
    )
    return tiered.withColumn("engagement_tier", rules.engagement_tier(QUARTILE))


def email_churn_correlation(subscribers: DataFrame, emails: DataFrame) -> DataFrame:
    """Compute engagement and churn per open rate quartile. Averages weight all subscribers equally."""
    return churn_by_quartile(subscribers, email_stats(emails))


def churn_by_quartile(subscribers: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute :func:`email_churn_correlation` from precomputed :func:`email_stats`."""
    converted = filter_converted(subscribers).select("subscriber_id", "status")
    # Checkpoint to avoid recomputing the join: ranking scans its input twice, first to find range boundaries.
    engagement = checkpointed(
        salted_join(converted, stats.hint("merge"), "subscriber_id")
    )
    total_count = count("*")
    churned_count = count_if(rules.has_status("churned"))
    return (
        assign_quantile(engagement, _QUARTILE_SORT_COLUMNS, 4, QUARTILE)
        .groupBy(QUARTILE)
        .agg(
            rules.engagement_tier(QUARTILE).alias("engagement_tier"),
            total_count.alias("subscribers"),
            rounded_mean("open_rate", 2, scale=100).alias("avg_open_rate_pct"),
            rounded_mean("click_rate", 2, scale=100).alias("avg_click_rate_pct"),
            rounded_mean("avg_engagement_score", 3).alias("avg_engagement_score"),
            rounded_ratio(F.sum("emails_received"), total_count, 1).alias(
                "avg_emails_received"
            ),
            churned_count.alias("churned_count"),
            rounded_ratio(churned_count, total_count, 2, scale=100).alias(
                "churn_rate_pct"
            ),
        )
    )


def partner_quartiles(subscribers: DataFrame, emails: DataFrame) -> DataFrame:
    """Compute churn by open rate quartile, with quartiles assigned within each partner."""
    engagement = subscribers_with_engagement(subscribers, emails).select(
        "partner_id", *_QUARTILE_SORT_COLUMNS
    )
    total_count = count("*")
    churned_count = count_if(rules.has_status("churned"))
    return (
        assign_quantile(
            engagement, _QUARTILE_SORT_COLUMNS, 4, QUARTILE, within=["partner_id"]
        )
        .groupBy("partner_id", QUARTILE)
        .agg(
            total_count.alias("subscribers"),
            F.min("open_rate").alias("min_open_rate"),
            F.max("open_rate").alias("max_open_rate"),
            churned_count.alias("churned_count"),
            percentage(churned_count, total_count).alias("churn_rate_pct"),
        )
    )


def churn_coefficients(subscribers: DataFrame, emails: DataFrame) -> DataFrame:
    """Compute each measure's churned and retained means and its Pearson correlation with churn, per segment."""
    value = col("value")
    outcome = when(value.isNotNull(), col("outcome"))
    # ``corr`` divides by zero on a constant column, which is an error in ANSI mode.
    both_have_variance = (F.min(value) < F.max(value)) & (
        F.min(outcome) < F.max(outcome)
    )
    pearson = safe_ratio(
        covar_pop(value, outcome), stddev_pop(value) * stddev_pop(outcome)
    )
    return (
        subscribers_with_engagement(subscribers, emails)
        .withColumn("outcome", rules.has_status("churned").cast("int"))
        .unpivot(["segment", "outcome"], list(MEASURES), "measure", "value")
        .groupBy("segment", "measure")
        .agg(
            count(value).alias("subscribers"),
            avg(when(outcome == 1, value)).alias("mean_churned"),
            avg(when(outcome == 0, value)).alias("mean_retained"),
            when(both_have_variance, pearson).alias("correlation"),
        )
    )


def reengagement_targets(
    subscribers: DataFrame, dimension: DataFrame, emails: DataFrame, payments: DataFrame
) -> DataFrame:
    """Rank active subscribers in the bottom two quartiles within each partner, excluding opt-outs.

    Targets are ranked by engagement quartile ascending, then by lifetime revenue descending.
    """
    disengaged = (
        engagement_quartiles(subscribers, emails)
        .filter(col(QUARTILE) <= 2)
        .groupBy("subscriber_id")
        .agg(F.min(QUARTILE).alias(QUARTILE), F.min("open_rate").alias("open_rate"))
    )
    opted_out = emails.filter("unsubscribed").select("subscriber_id").distinct()
    targets = (
        dimension.filter(rules.has_status("active"))
        .select("subscriber_id", "partner_id")
        .join(disengaged, "subscriber_id")
        .join(opted_out, "subscriber_id", "left_anti")
        .join(subscriber_ltv(payments), "subscriber_id", "left")
        .fillna({"lifetime_revenue": 0.0})
    )
    ranked = with_rank(
        targets, [QUARTILE, desc("lifetime_revenue"), "subscriber_id"], ["partner_id"]
    )
    return ranked.select(*targets.columns, col("rank").alias("priority"))


def engagement_drift(
    dimension: DataFrame,
    emails: DataFrame,
    as_of: date,
    recent_days: int = 90,
    min_emails: int = 5,
) -> DataFrame:
    """Flag active subscribers whose recent average score is less than half of their earlier average."""
    age_days = datediff(lit(as_of), "sent_date")
    score = col("engagement_score")
    period_totals = (
        emails.select("subscriber_id", score, age_days.alias("age"))
        .select(
            "subscriber_id",
            when(col("age").between(0, recent_days - 1), score).alias("recent"),
            when(col("age") >= recent_days, score).alias("earlier"),
        )
        .groupBy("subscriber_id")
        .agg(
            *[
                count(period).alias(f"{period}_emails")
                for period in ("recent", "earlier")
            ],
            *[
                F.sum(period).alias(f"{period}_points")
                for period in ("recent", "earlier")
            ],
        )
    )

    def cross_multiply(points_col: str, count_col: str) -> Column:
        return col(points_col).cast("decimal(16,0)") * col(count_col)

    is_below_half = 2 * cross_multiply(
        "recent_points", "earlier_emails"
    ) < cross_multiply("earlier_points", "recent_emails")
    has_min_emails = least("recent_emails", "earlier_emails") >= min_emails
    return (
        dimension.filter(rules.has_status("active"))
        .join(period_totals, "subscriber_id", "left")
        .select(
            "subscriber_id",
            coalesce_zero("recent_emails").alias("recent_emails"),
            coalesce_zero("earlier_emails").alias("earlier_emails"),
            safe_ratio("recent_points", "recent_emails").alias("recent_score"),
            safe_ratio("earlier_points", "earlier_emails").alias("earlier_score"),
            is_true(has_min_emails & is_below_half).alias("is_drifting"),
        )
    )


def engagement_before_churn(dimension: DataFrame, emails: DataFrame) -> DataFrame:
    """Compute engagement of churned subscribers by segment and number of whole weeks before churn."""
    churned_subscribers = (
        filter_converted(dimension)
        .filter(rules.has_status("churned"))
        .select("subscriber_id", "segment", "churn_date")
    )
    days_before_churn = datediff("churn_date", "sent_date")
    return (
        salted_join(emails, churned_subscribers, "subscriber_id")
        .filter(days_before_churn >= 0)
        .groupBy(
            "segment",
            floor_divide(days_before_churn, 7).cast("int").alias("weeks_before"),
        )
        .agg(
            count("*").alias("emails"),
            count_distinct("subscriber_id").alias("subscribers"),
            true_fraction("opened").alias("open_rate"),
            avg("engagement_score").alias("avg_engagement_score"),
        )
    )
