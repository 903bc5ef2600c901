"""Subscriber lifecycle queries: conversion, retention and churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import churn, lifecycle, retention
from subtide.queries.inputs import EXPORT_DATE, Inputs
from subtide.session import checkpointed


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per subscriber with their plan, email history and payment history."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.subscriber_profile(
        inputs.dimension, inputs.emails, inputs.payments
    )


def lifecycle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and list price derived from each subscriber's dates, along with the recorded status."""
    return lifecycle.lifecycle_status(Inputs(spark, data_dir).subscribers)


def plan_change_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions, plan changes, churn and reactivations since the full export, with billing impact."""
    inputs = Inputs(spark, data_dir)
    versions = lifecycle.subscriber_versions(
        inputs.dimension, inputs.subscriber_updates
    )
    return lifecycle.plan_changes(checkpointed(versions))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sign-ups that converted, paid and made a repeat payment, by channel and sign-up month."""
    inputs = Inputs(spark, data_dir)
    return retention.conversion_funnel(inputs.subscribers, inputs.payments)


def monthly_churn_rate(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return the subscriber base and the new and churned subscriber counts per partner and month."""
    return retention.monthly_churn(Inputs(spark, data_dir).subscribers, as_of)


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return subscription and email engagement retention rates by conversion cohort and cohort age."""
    inputs = Inputs(spark, data_dir)
    return retention.cohort_retention(inputs.subscribers, inputs.emails, as_of)


def survival_by_plan(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return each plan's survival curve, treating subscribers who have not churned as right-censored."""
    return retention.survival_curve(Inputs(spark, data_dir).subscribers, as_of)


def renewal_rates(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return the renewal rate by plan and renewal number."""
    return retention.renewal_rates(Inputs(spark, data_dir).subscribers, as_of)


def churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and lifetime value over a cube of partner, channel, country and segment."""
    inputs = Inputs(spark, data_dir)
    return churn.churn_cube(inputs.subscribers, inputs.payments)


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn reasons per segment, with typical tenure and lost billing."""
    return churn.churn_reasons(Inputs(spark, data_dir).subscribers)


def churn_after_failed_payment(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compare 30-day churn after failed charges with that after successful charges."""
    inputs = Inputs(spark, data_dir)
    return churn.churn_after_payments(inputs.dimension, inputs.payments, as_of)


def churn_risk_scores(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return each subscriber's rule-based monthly and cumulative churn risk."""
    scored = lifecycle.churn_risk(Inputs(spark, data_dir).subscribers, as_of)
    return scored.select(
        "subscriber_id", "plan_type", "monthly_hazard", "cumulative_churn"
    )


def churn_risk_calibration(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compare rule-based churn risk with observed churn."""
    return churn.risk_calibration(Inputs(spark, data_dir).subscribers, as_of)
