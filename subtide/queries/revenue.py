"""Revenue, lifetime value (LTV) and partner report queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import billing, ltv, partners, revenue, sketches
from subtide.queries.inputs import EXPORT_DATE, Inputs
from subtide.session import new_run_folder
from subtide.sources.layers import write_partitioned_by_partner
from subtide.sources.raw import read_raw


def mrr_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and yearly MRR growth per partner, flagging partners that stall while the others grow."""
    return revenue.mrr_growth(Inputs(spark, data_dir).gold("mrr_monthly"))


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month revenue change by new, returning, changed and lapsed payers."""
    return revenue.mrr_movements(Inputs(spark, data_dir).payments)


def earned_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue recognized over each billing period, along with collected and deferred amounts."""
    return revenue.earned_revenue(Inputs(spark, data_dir).payments)


def committed_mrr_monthly(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return each partner's month-end committed MRR: the value of active subscriptions, normalized to 30 days."""
    return billing.committed_mrr(Inputs(spark, data_dir).dimension, as_of)


def net_revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return each partner's net revenue retention from existing payers over the last year."""
    return revenue.revenue_retention(Inputs(spark, data_dir).payments, as_of)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each partner's successful payments, reported revenue and lifetime value."""
    inputs = Inputs(spark, data_dir)
    return revenue.reconcile_revenue(inputs.payments, inputs.subscribers)


def partner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner names associated with each subscriber."""
    return revenue.partner_lookup(Inputs(spark, data_dir).subscribers)


def payments_with_partner_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its subscriber's partner name. These rows feed the monthly revenue report."""
    inputs = Inputs(spark, data_dir)
    return revenue.attach_partner_name(inputs.payments, inputs.subscribers).select(
        "transaction_id",
        "subscriber_id",
        "partner_id",
        "partner_name",
        "transaction_date",
        "revenue",
    )


def partner_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    partners_dir: str | None = None,
) -> DataFrame:
    """Write monthly sign-up, churn, email and payment metrics, partitioned by partner.

    Pass ``partners_dir`` if the partners table is not in ``data_dir``; a refresh does not write that table.
    """
    inputs = Inputs(spark, data_dir)
    partners_df = read_raw(spark, partners_dir or data_dir, "partners")
    reports = partners.monthly_reports(
        partners_df, inputs.subscribers, inputs.emails, inputs.payments
    )
    path = f"{root or new_run_folder(spark)}/deliveries/monthly_reports"
    # Each partner has one row per month, so its report fits in a single file.
    return write_partitioned_by_partner(reports.repartition("partner_id"), path)


def subscriber_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime revenue collected from each payer."""
    return ltv.subscriber_ltv(Inputs(spark, data_dir).payments)


def subscribers_with_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel, segment and lifetime value of each converted subscriber charged at least once."""
    inputs = Inputs(spark, data_dir)
    return ltv.subscribers_with_ltv(inputs.subscribers, inputs.payments).select(
        "subscriber_id", "acquisition_channel", "segment", "lifetime_revenue"
    )


def cohort_ltv_curve(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return revenue per subscriber for each channel's conversion cohorts, by cohort age."""
    inputs = Inputs(spark, data_dir)
    return ltv.cohort_ltv_curve(inputs.dimension, inputs.payments, as_of)


def top_accounts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts per channel and their share of channel revenue."""
    inputs = Inputs(spark, data_dir)
    return ltv.top_accounts(inputs.dimension, inputs.payments)


def approx_ltv_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and upper percentiles of lifetime value per channel."""
    inputs = Inputs(spark, data_dir)
    return sketches.ltv_percentiles(inputs.subscribers, inputs.payments)
