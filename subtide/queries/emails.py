"""Email engagement and campaign queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import (
    campaigns,
    engagement,
    lifecycle,
    sketches,
    streaks,
    trials,
)
from subtide.queries.inputs import EXPORT_DATE, Inputs
from subtide.session import checkpointed, new_run_folder, sized_for
from subtide.sources.layers import write_partitioned_by_partner


def subscriber_email_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's email count, open rate, click rate and mean engagement score."""
    return engagement.email_stats(Inputs(spark, data_dir).emails)


def subscribers_with_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, plan and email statistics of each converted subscriber who was emailed."""
    inputs = Inputs(spark, data_dir)
    return engagement.subscribers_with_engagement(
        inputs.subscribers, inputs.emails
    ).select("subscriber_id", "status", "segment", "plan_type", *engagement.MEASURES)


def subscriber_engagement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an open-rate quartile to each converted subscriber who was emailed."""
    inputs = Inputs(spark, data_dir)
    return engagement.engagement_quartiles(inputs.subscribers, inputs.emails)


def partner_engagement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by open-rate quartile within each partner."""
    inputs = Inputs(spark, data_dir)
    return engagement.partner_quartiles(inputs.subscribers, inputs.emails)


def engagement_churn_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of opens, clicks, score and email volume with churn, per segment."""
    inputs = Inputs(spark, data_dir)
    return engagement.churn_coefficients(inputs.subscribers, inputs.emails)


def engagement_drift(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compare each active subscriber's recent and earlier engagement, flagging scores that have halved."""
    inputs = Inputs(spark, data_dir)
    return engagement.engagement_drift(inputs.dimension, inputs.emails, as_of)


def engagement_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly engagement of churned subscribers leading up to their churn date."""
    inputs = Inputs(spark, data_dir)
    return engagement.engagement_before_churn(inputs.dimension, inputs.emails)


def reengagement_targets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a ranked list per partner of active, disengaged subscribers who may still be emailed."""
    inputs = Inputs(spark, data_dir)
    targets = engagement.reengagement_targets(
        inputs.subscribers, inputs.dimension, inputs.emails, inputs.payments
    )
    return write_partitioned_by_partner(
        targets, f"{root or new_run_folder(spark)}/deliveries/reengagement_targets"
    )


def reengagement_trial_results(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Measure each campaign's churn reduction and retained revenue against its randomised control group."""
    inputs = Inputs(spark, data_dir)
    return trials.campaign_effects(
        inputs.raw("reengagement_trial"), inputs.dimension, inputs.payments, as_of
    )


def ignored_email_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's longest and current streak of ignored emails."""
    emails = Inputs(spark, data_dir).emails
    with sized_for(emails):
        return checkpointed(streaks.ignored_streaks(emails))


def email_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, click and opt-out rates by partner and email type."""
    return campaigns.email_type_performance(Inputs(spark, data_dir).emails)


def email_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement and opt-outs by the number of emails received in the preceding week."""
    emails = Inputs(spark, data_dir).emails
    with sized_for(emails):
        return checkpointed(campaigns.email_fatigue(emails))


def email_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each collected payment to the last email the subscriber clicked in the preceding week."""
    inputs = Inputs(spark, data_dir)
    return campaigns.attribute_revenue(inputs.payments, inputs.emails)


def contact_windows(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return the date range in which each subscriber could be emailed."""
    return lifecycle.contact_window(Inputs(spark, data_dir).subscribers, as_of)


def contact_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails sent after an opt-out, before sign-up or after churn."""
    inputs = Inputs(spark, data_dir)
    return campaigns.find_contact_violations(inputs.emails, inputs.dimension)


def approx_open_rate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate open-rate quartile thresholds and the churn in each quartile."""
    inputs = Inputs(spark, data_dir)
    return sketches.open_rate_thresholds(inputs.subscribers, inputs.emails)


def approx_email_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct recipients emailed and engaged per partner over a rolling 30-day window."""
    return sketches.rolling_reach(Inputs(spark, data_dir).emails)


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that receive about 1% or more of a partner's emails."""
    return sketches.heavy_recipients(Inputs(spark, data_dir).emails)
