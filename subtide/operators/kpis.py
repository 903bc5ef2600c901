"""Load monitoring metrics and headline KPIs computed from the gold tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from subtide.functions import text
from subtide.functions.arithmetic import (
    exact_difference,
    exact_sum,
    flag_to_int,
    money_total,
    round_half_up,
    rounded_ratio,
)
from subtide.operators.joins import union_by_name
from subtide.operators.ranking import with_rank

SEGMENTS = ("premium", "standard", "basic")
TOP_PARTNERS = 3


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine DataFrames of at most one row into exactly one row. Columns from empty inputs are null."""
    unioned = union_by_name(dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def row_counts(
    tables: Mapping[str, DataFrame],
    extra_aggs: Mapping[str, Sequence[Column]] | None = None,
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table.

    ``extra_aggs`` maps table names to additional aggregates to compute in the same scan.
    """
    extra_aggs = extra_aggs or {}
    return union_by_name(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            *extra_aggs.get(name, ()),
        )
        for name, table in tables.items()
    )


def segment_distribution(subscribers: DataFrame) -> DataFrame:
    """Count rows per value segment, including leads."""
    return (
        subscribers.groupBy("segment")
        .agg(count("*").alias("subscribers"))
        .orderBy("segment")
    )


def status_distribution(subscribers: DataFrame) -> DataFrame:
    """Count rows per recorded status, most frequent first. Status is free text, so cardinality is unbounded."""
    counts = (
        subscribers.dropna(subset="status")
        .groupBy("status")
        .agg(count("*").alias("subscribers"))
    )
    ranked = with_rank(counts, [desc("subscribers"), "status"])
    return ranked.select(
        *counts.columns, col("rank").cast("int").alias("position")
    ).orderBy("position")


def _mean_engagement() -> Column:
    return rounded_ratio(F.sum("engagement_score"), count("*"), 3).alias(
        "avg_engagement_score"
    )


def _failure_rate() -> Column:
    failures = F.sum(flag_to_int("is_failed"))
    return rounded_ratio(failures, count("*"), 2, scale=100).alias("failure_rate_pct")


def average_engagement(emails: DataFrame) -> DataFrame:
    """Return the mean engagement score across all emails."""
    return emails.agg(_mean_engagement())


def payment_failure_rate(payments: DataFrame) -> DataFrame:
    """Return failed payments as a percentage of all attempts, or null if no payment has a status."""
    return payments.agg(_failure_rate())


def successful_amount(payments: DataFrame) -> DataFrame:
    """Sum payments whose status is exactly ``success``, as a stricter cross-check of total revenue."""
    successful_payments = payments.filter(col("status") == "success")
    return successful_payments.agg(money_total("amount").alias("successful_amount"))


def load_metrics(
    subscribers: DataFrame,
    emails: DataFrame,
    payments: DataFrame,
    extra_aggs: Mapping[str, Sequence[Column]] | None = None,
) -> DataFrame:
    """Return one row with silver table and segment row counts, mean engagement and the payment failure rate.

    ``extra_aggs`` maps ``subscribers``, ``email_events`` and ``transactions`` to additional aggregates to
    compute in the same scans.
    """
    extra_aggs = extra_aggs or {}
    segment_counts = [
        count_if(col("segment") == name).alias(f"{name}_count") for name in SEGMENTS
    ]
    metrics = combine_single_rows(
        [
            subscribers.agg(
                count("*").alias("subscribers"),
                *segment_counts,
                *extra_aggs.get("subscribers", ()),
            ),
            emails.agg(
                count("*").alias("email_events"),
                _mean_engagement(),
                *extra_aggs.get("email_events", ()),
            ),
            payments.agg(
                count("*").alias("transactions"),
                _failure_rate(),
                *extra_aggs.get("transactions", ()),
            ),
        ]
    )
    count_columns = ["subscribers", "email_events", "transactions"]
    return metrics.select(
        *count_columns, *[name for name in metrics.columns if name not in count_columns]
    )


def total_revenue(mrr: DataFrame) -> DataFrame:
    """Return all-time collected revenue."""
    return mrr.agg(round_half_up(exact_sum("mrr"), 2).alias("total_revenue"))


def latest_month_mrr(mrr: DataFrame) -> DataFrame:
    """Return the latest month, which may be incomplete, and its revenue across all partners."""
    monthly_mrr = (
        mrr.dropna(subset="month")
        .groupBy("month")
        .agg(round_half_up(exact_sum("mrr"), 2).alias("mrr"))
    )
    return monthly_mrr.orderBy(desc("month")).limit(1)


def top_partners(mrr: DataFrame, top_n: int = TOP_PARTNERS) -> DataFrame:
    """Return the ``top_n`` partners by revenue. Partners that share a name are aggregated together."""
    totals = mrr.groupBy("partner_name").agg(
        round_half_up(exact_sum("mrr"), 2).alias("total_mrr")
    )
    sort_key = struct(
        -col("total_mrr"), isnull("partner_name"), "partner_name", "total_mrr"
    )
    top_totals = (
        totals.orderBy(sort_key)
        .limit(top_n)
        .agg(sort_array(collect_list(sort_key)).alias("leaders"))
    )
    return top_totals.select(posexplode("leaders")).select(
        (col("pos") + 1).alias("position"), "col.partner_name", "col.total_mrr"
    )


def global_churn(churn: DataFrame) -> DataFrame:
    """Compute overall churn from summed segment counts rather than by averaging segment rates."""
    total = F.sum("total_subscribers")
    churned = F.sum("churned_count")
    return churn.agg(
        total.alias("converted_subscribers"),
        churned.alias("churned_subscribers"),
        rounded_ratio(churned, total, 2, scale=100).alias("churn_rate_pct"),
    )


def best_channel(ltv: DataFrame) -> DataFrame:
    """Return the channel with the highest mean lifetime value."""
    ranked = ltv.orderBy(
        desc_nulls_last("avg_ltv"), asc_nulls_last("acquisition_channel")
    )
    return ranked.limit(1).select("acquisition_channel", "avg_ltv", "subscribers")


def _value_for_key(value_col: str, key_col: str, key: int) -> Column:
    """Return an aggregate that selects ``value_col`` from the single row where ``key_col`` equals ``key``."""
    return F.max(when(col(key_col) == key, col(value_col)))


def engagement_churn_gap(correlation: DataFrame) -> DataFrame:
    """Compare churn in the bottom and top engagement quartiles. A positive gap means the top churns less."""
    q1_churn, q4_churn = (
        _value_for_key("churn_rate_pct", "open_rate_quartile", quartile)
        for quartile in (1, 4)
    )
    return correlation.agg(
        q1_churn.alias("q1_churn"),
        q4_churn.alias("q4_churn"),
        exact_difference(q1_churn, q4_churn).alias("gap_pts"),
    )


def executive_summary(gold_tables: Mapping[str, DataFrame], run_at: str) -> DataFrame:
    """Summarise the four gold tables in one row. Metrics with no source rows are null."""
    mrr = gold_tables["mrr_monthly"]
    top_partner_aggs = [
        _value_for_key(value_col, "position", position).alias(
            f"partner_{position}_{suffix}"
        )
        for position in range(1, TOP_PARTNERS + 1)
        for value_col, suffix in (("partner_name", "name"), ("total_mrr", "mrr"))
    ]
    summary = combine_single_rows(
        [
            total_revenue(mrr),
            latest_month_mrr(mrr).toDF("latest_month", "latest_month_mrr"),
            global_churn(gold_tables["churn_by_segment"]),
            best_channel(gold_tables["ltv_by_channel"]).toDF(
                "best_channel", "best_channel_avg_ltv", "best_channel_subscribers"
            ),
            engagement_churn_gap(gold_tables["email_churn_correlation"]),
            top_partners(mrr).agg(*top_partner_aggs),
        ]
    )
    return summary.withColumn("run_at", lit(run_at))


def label_columns() -> dict[str, Column]:
    """Return a label expression for each summary column that needs formatting. Null values give null labels."""
    formatters = {
        "total_revenue": text.euro_label,
        "latest_month": text.month_label,
        "latest_month_mrr": text.euro_label,
        "converted_subscribers": text.count_label,
        "churned_subscribers": text.count_label,
        "gap_pts": text.signed_label,
        **{
            f"partner_{position}_mrr": text.euro_label
            for position in range(1, TOP_PARTNERS + 1)
        },
        "run_at": text.stamp_label,
    }
    return {name: formatter(name) for name, formatter in formatters.items()}


def report_labels(summary: DataFrame) -> DataFrame:
    """Format the amounts, counts, month and timestamp from :func:`executive_summary` for display."""
    return summary.select(
        [label.alias(name) for name, label in label_columns().items()]
    )
