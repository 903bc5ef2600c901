"""Headline KPIs and load monitoring metrics."""

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import kpis
from subtide.plans.gold import GOLD_TABLES
from subtide.queries.inputs import Inputs
from subtide.session import checkpointed, run_concurrently


def executive_summary(
    spark: SparkSession, data_dir: str, ingested_at: str | None = None
) -> DataFrame:
    """Return a single-row summary of revenue, churn, best channel, engagement gap and top partners."""
    inputs = Inputs(spark, data_dir)
    gold_tables = run_concurrently(
        spark, lambda name, _: checkpointed(inputs.gold(name)), GOLD_TABLES
    )
    return kpis.executive_summary(gold_tables, ingested_at or inputs.stamp)


def summary_labels(
    spark: SparkSession, data_dir: str, ingested_at: str | None = None
) -> DataFrame:
    """Format the executive summary metrics for the monthly report."""
    return kpis.report_labels(executive_summary(spark, data_dir, ingested_at))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total of all revenue in the monthly report."""
    return kpis.total_revenue(Inputs(spark, data_dir).gold("mrr_monthly"))


def latest_month_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's revenue across all partners."""
    return kpis.latest_month_mrr(Inputs(spark, data_dir).gold("mrr_monthly"))


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three partner names by revenue."""
    return kpis.top_partners(Inputs(spark, data_dir).gold("mrr_monthly"))


def global_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate across all converted subscribers."""
    return kpis.global_churn(Inputs(spark, data_dir).gold("churn_by_segment"))


def best_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquisition channel with the highest mean lifetime value."""
    return kpis.best_channel(Inputs(spark, data_dir).gold("ltv_by_channel"))


def engagement_churn_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom engagement quartile's churn rate minus the top quartile's, in percentage points."""
    return kpis.engagement_churn_gap(
        Inputs(spark, data_dir).gold("email_churn_correlation")
    )


def silver_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load monitoring metrics: table and segment row counts, mean engagement and payment failure rate."""
    inputs = Inputs(spark, data_dir)
    return kpis.load_metrics(inputs.subscribers, inputs.emails, inputs.payments)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers per value segment, including leads."""
    return kpis.segment_distribution(Inputs(spark, data_dir).subscribers)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers per recorded status, sorted by descending count."""
    return kpis.status_distribution(Inputs(spark, data_dir).subscribers)


def average_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean engagement score across all emails."""
    return kpis.average_engagement(Inputs(spark, data_dir).emails)


def payment_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all payment attempts that failed."""
    return kpis.payment_failure_rate(Inputs(spark, data_dir).payments)


def successful_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all payments marked successful, to cross-check total revenue."""
    return kpis.successful_amount(Inputs(spark, data_dir).payments)
