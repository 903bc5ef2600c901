"""Approximate aggregations using mergeable sketches, where exact results need a sort or a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from subtide.functions import rules
from subtide.functions.arithmetic import count_total, floor_divide
from subtide.functions.columns import single_partition_window
from subtide.functions.dates import inclusive_range
from subtide.operators.engagement import subscribers_with_engagement
from subtide.operators.ltv import subscribers_with_ltv
from subtide.operators.silver import addressed_emails


def ltv_percentiles(
    subscribers: DataFrame,
    payments: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate LTV percentiles per channel, with a relative rank error of at most ``rank_error``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        subscribers_with_ltv(subscribers, payments)
        .dropna(subset="lifetime_revenue")
        .groupBy("acquisition_channel")
        .agg(
            F.count("*").alias("value_count"),
            percentile_approx(
                "lifetime_revenue", quantiles, round(1 / rank_error)
            ).alias("estimates"),
        )
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "estimates")))
        .select(
            "acquisition_channel",
            col("key").alias("percentile"),
            "value_count",
            col("value").alias("ltv"),
        )
    )


def open_rate_thresholds(
    subscribers: DataFrame, emails: DataFrame, num_tiers: int = 4
) -> DataFrame:
    """Compute open-rate thresholds that split subscribers into roughly equal tiers, with churn per tier.

    Equal rates share a tier, so the thresholds can be reused on new data. Rates have four decimals, so an
    exact histogram has at most 10,001 rows and individual subscribers never need to be ranked.
    """
    rate_window = single_partition_window("open_rate")
    full_window = rate_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count, total = col("rows"), col("total")
    histogram = (
        subscribers_with_engagement(subscribers, emails)
        .dropna(subset="open_rate")
        .groupBy("open_rate")
        .agg(
            F.count("*").alias("rows"),
            count_if(rules.has_status("churned")).alias("churned"),
        )
        .withColumns(
            {
                "below": F.sum(count).over(rate_window) - count,
                "total": F.sum(count).over(full_window),
            }
        )
    )
    tier = col("tier")
    assigned_tier = floor_divide(col("below") * num_tiers, total) + 1
    return (
        histogram.withColumn("tier", explode(inclusive_range(1, num_tiers)))
        .groupBy(tier)
        .agg(
            F.max(when(assigned_tier <= tier, col("open_rate"))).alias("upper_rate"),
            count_total(when(assigned_tier == tier, count)).alias("subscribers"),
            count_total(when(assigned_tier == tier, col("churned"))).alias(
                "churned_count"
            ),
            F.max(total).alias("total_subscribers"),
        )
    )


def rolling_reach(
    emails: DataFrame, window_days: int = 30, log2_entries: int = 12
) -> DataFrame:
    """Estimate distinct reached and engaged subscribers per partner and sent date over a trailing window.

    One scan builds theta sketches per partner and day, so the window runs over daily rows, not emails.
    Counts up to ``2 ** log2_entries`` are exact; above that, the standard error is 1.6% by default. A merged
    sketch keeps the smallest hashes, so estimates are unaffected by row order or duplicates.
    """
    id_hash = xxhash64("subscriber_id")
    daily = (
        addressed_emails(emails)
        .groupBy("partner_id", "sent_date")
        .agg(
            F.count("*").alias("emails"),
            theta_sketch_agg(id_hash, log2_entries).alias("reached"),
            theta_sketch_agg(
                when(col("engagement_score") > 0, id_hash), log2_entries
            ).alias("engaged"),
        )
    )
    window = (
        Window.partitionBy("partner_id")
        .orderBy(unix_date("sent_date"))
        .rangeBetween(1 - window_days, 0)
    )

    def estimate_distinct(sketch: str) -> Column:
        return theta_sketch_estimate(
            theta_union_agg(sketch, log2_entries).over(window)
        ).alias(sketch)

    sent_count = F.sum("emails").over(window).alias("emails")
    return daily.select(
        "partner_id",
        "sent_date",
        sent_count,
        estimate_distinct("reached"),
        estimate_distinct("engaged"),
    )


def heavy_recipients(emails: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find accounts that receive at least ``min_share`` of a partner's emails, in one pass without sorting.

    Uses a frequent-items sketch per partner, with a frequency error below a tenth of ``min_share``.
    There are no false negatives, but accounts slightly below the threshold may be included.
    """
    top_k = round(2 / min_share)
    max_tracked = round(40 / min_share)
    top_items = call_function(
        "approx_top_k", col("subscriber_id"), lit(top_k), lit(max_tracked)
    )
    return (
        emails.filter(col("subscriber_id").isNotNull())
        .groupBy("partner_id")
        .agg(top_items.alias("frequent"), F.count("*").alias("partner_emails"))
        .select("partner_id", inline("frequent"), "partner_emails")
        .withColumnsRenamed({"item": "subscriber_id", "count": "estimated_emails"})
        .filter(col("estimated_emails") >= 0.9 * min_share * col("partner_emails"))
    )
