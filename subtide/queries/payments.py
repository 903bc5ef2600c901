"""Billing, payment failure and retry queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import billing, retries
from subtide.queries.inputs import EXPORT_DATE, Inputs


def billing_schedule(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return each subscriber's charges due to date."""
    return billing.billing_schedule(Inputs(spark, data_dir).subscribers, as_of)


def billing_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Report whether each due charge was billed and whether it is unpaid, paid once or paid multiple times."""
    inputs = Inputs(spark, data_dir)
    return billing.reconcile_billing(inputs.dimension, inputs.payments, as_of)


def revenue_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Estimate the billings lost to churn over the coming year, per partner and segment."""
    return billing.revenue_at_risk(Inputs(spark, data_dir).subscribers, as_of)


def payment_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's monthly failure rate and worst payment method, flagging rates above 5%."""
    return retries.monthly_failure_alerts(Inputs(spark, data_dir).payments)


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return initial payment attempts and the retry scheduled after each failure."""
    return retries.retry_schedule(Inputs(spark, data_dir).payments)


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed-payment revenue recovered or lost after retries, per partner and payment method."""
    return retries.retry_recovery(Inputs(spark, data_dir).payments)


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry count and final outcome of each failed payment."""
    return retries.retry_chains(Inputs(spark, data_dir).payments)


def payment_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a partner's payment failure rate was far above its baseline."""
    return retries.payment_outages(Inputs(spark, data_dir).payments)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who paid the same amount more than once on the same day."""
    return billing.find_double_charges(Inputs(spark, data_dir).payments)


def charges_after_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments collected from subscribers who had already churned."""
    inputs = Inputs(spark, data_dir)
    return billing.find_charges_after_churn(inputs.dimension, inputs.payments)
