"""Subscriber retention metrics: conversion funnel, monthly churn, cohorts, survival and renewals.

Metrics use conversion and churn dates rather than the recorded status. Subscribers are pre-aggregated by date
or duration, so windows and month expansions run over counts rather than individual subscriber rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    least,
    lit,
    posexplode,
    product,
    when,
)

from subtide.functions import rules
from subtide.functions.arithmetic import count_total, percentage, floor_divide
from subtide.functions.columns import is_true
from subtide.functions.dates import (
    month_start,
    calendar_months_between,
    inclusive_range,
)
from subtide.operators.joins import union_by_name
from subtide.operators.ranking import median_of, with_middle_values
from subtide.operators.series import (
    fill_missing_months,
    last_month_before,
    cumulative_month_window,
)
from subtide.operators.silver import filter_paid, filter_started_before


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated ``rows`` counts where ``condition`` is true."""
    return count_total(when(condition, col("rows")))


def _subscription_spans(subscribers: DataFrame, as_of: date, *keys: str) -> DataFrame:
    """Count subscriber ``rows`` by ``keys``, conversion month (``cohort_month``) and ``churn_month``."""
    return (
        filter_started_before(subscribers, as_of)
        .groupBy(
            *keys,
            month_start("conversion_date").alias("cohort_month"),
            month_start("churn_date").alias("churn_month"),
        )
        .agg(count("*").alias("rows"))
    )


def _explode_span_events(spans: DataFrame) -> DataFrame:
    """Explode each span into a start event and, if it ended, an ``is_leaving`` event, each with its ``month``."""
    events = spans.select(
        "*", posexplode(array("cohort_month", "churn_month")).alias("end", "month")
    )
    return events.dropna(subset="month").withColumn("is_leaving", col("end") == 1)


def monthly_churn(subscribers: DataFrame, as_of: date) -> DataFrame:
    """Compute opening, new, churned and closing subscriber counts per partner and month.

    The churn rate is the share of the opening base that churned, so it excludes subscribers who converted
    and churned in the same month.
    """
    is_churn_event = col("is_leaving")
    monthly_counts = (
        _explode_span_events(_subscription_spans(subscribers, as_of, "partner_id"))
        .groupBy("partner_id", "month")
        .agg(
            _count_rows_where(~is_churn_event).alias("joined"),
            _count_rows_where(is_churn_event).alias("churned"),
            _count_rows_where(
                is_churn_event & (col("cohort_month") < col("month"))
            ).alias("left_from_base"),
        )
    )
    net_change = col("joined") - col("churned")
    closing_count = F.sum(net_change).over(cumulative_month_window(["partner_id"]))
    return fill_missing_months(
        monthly_counts, ["partner_id"], lit(last_month_before(as_of))
    ).select(
        "partner_id",
        "month",
        (closing_count - net_change).alias("opening"),
        "joined",
        "churned",
        closing_count.alias("closing"),
        percentage("left_from_base", closing_count - net_change).alias(
            "churn_rate_pct"
        ),
    )


def cohort_retention(
    subscribers: DataFrame, emails: DataFrame, as_of: date
) -> DataFrame:
    """Count retained and email-engaged subscribers by partner, monthly cohort and cohort age."""
    cohort_keys = ["partner_id", "cohort_month"]
    month = col("month")
    engaged_months = (
        emails.filter(col("engagement_score") > 0)
        .select("subscriber_id", month_start("sent_date").alias("month"))
        .distinct()
    )
    engagement = (
        _subscription_spans(subscribers, as_of, "subscriber_id", "partner_id")
        .join(engaged_months, "subscriber_id")
        .filter((month >= col("cohort_month")) & ~is_true(month >= col("churn_month")))
        .withColumn("is_reading", lit(True))
    )
    monthly_counts = (
        union_by_name(
            [
                _explode_span_events(
                    _subscription_spans(subscribers, as_of, "partner_id")
                ),
                engagement,
            ]
        )
        .groupBy(*cohort_keys, month)
        .agg(
            _count_rows_where(~col("is_leaving")).alias("joined"),
            _count_rows_where(col("is_leaving")).alias("churned"),
            _count_rows_where(col("is_reading")).alias("engaged"),
        )
    )
    cohort_size = F.sum("joined").over(cumulative_month_window(cohort_keys))
    retained_count = cohort_size - F.sum("churned").over(
        cumulative_month_window(cohort_keys)
    )
    return fill_missing_months(
        monthly_counts, cohort_keys, lit(last_month_before(as_of))
    ).select(
        *cohort_keys,
        calendar_months_between("cohort_month", month).alias("age_months"),
        cohort_size.alias("cohort_size"),
        retained_count.alias("retained"),
        "engaged",
        percentage(retained_count, cohort_size).alias("retention_pct"),
    )


def survival_curve(
    subscribers: DataFrame, as_of: date, by: str = "plan_type"
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate by tenure. Subscribers who are still active are right-censored."""
    is_churned = ~rules.is_retained_after(lit(as_of))
    tenure = datediff(rules.subscription_end(as_of), "conversion_date")
    group_window = Window.partitionBy(by)
    at_risk = F.sum(col("churned") + col("censored")).over(
        group_window.orderBy(desc("tenure_days"))
    )
    survival = product(1 - col("churned") / col("at_risk")).over(
        group_window.orderBy("tenure_days")
    )
    return (
        filter_started_before(subscribers, as_of)
        .groupBy(by, tenure.alias("tenure_days"))
        .agg(
            count_if(is_churned).alias("churned"),
            count_if(~is_churned).alias("censored"),
        )
        .select(by, "tenure_days", at_risk.alias("at_risk"), "churned", "censored")
        .withColumn("survival", survival)
    )


def renewal_rates(
    subscribers: DataFrame, as_of: date, early_churn_days: int = 14
) -> DataFrame:
    """Count eligible and renewed subscribers per standard plan and renewal number.

    ``left_soon_after`` counts those who churned within ``early_churn_days`` of renewing.
    """
    period_days = rules.billing_period_days()
    tenure = datediff("churn_date", "conversion_date")
    renewal_number = col("renewal_number")
    last_renewed = col("last_renewed")
    renewed_count = _count_rows_where(
        last_renewed.isNull() | (renewal_number <= last_renewed)
    )
    return (
        filter_started_before(subscribers, as_of)
        .filter(col("plan_type").isin(*rules.PLAN_DAYS))
        .groupBy(
            "plan_type",
            floor_divide(datediff(lit(as_of), "conversion_date"), period_days).alias(
                "last_due"
            ),
            floor_divide(tenure, period_days).alias("last_renewed"),
            (tenure % period_days <= early_churn_days).alias("left_soon"),
        )
        .agg(count("*").alias("rows"))
        .withColumn(
            "renewal_number",
            explode(inclusive_range(1, least("last_due", last_renewed + 1))),
        )
        .groupBy("plan_type", renewal_number)
        .agg(
            F.sum("rows").alias("eligible"),
            renewed_count.alias("renewed"),
            _count_rows_where(
                (renewal_number == last_renewed) & col("left_soon")
            ).alias("left_soon_after"),
            percentage(renewed_count, F.sum("rows")).alias("renewal_rate_pct"),
        )
    )


def conversion_funnel(subscribers: DataFrame, payments: DataFrame) -> DataFrame:
    """Count sign-ups, conversions, payers and repeat payers per channel and acquisition month.

    A repeat payer has paid on at least two different dates.
    """
    cohort_keys = ["acquisition_channel", "acquisition_month"]
    is_repeat_payer = is_true(F.min("transaction_date") < F.max("transaction_date"))
    payers = (
        filter_paid(payments)
        .groupBy("subscriber_id")
        .agg(is_repeat_payer.alias("pays_again"))
    )
    is_converted = col("is_converted")
    lag_days = datediff("conversion_date", "acquisition_date")
    stages = {
        "acquired": lit(True),
        "converted": is_converted,
        "paid": is_converted & col("pays_again").isNotNull(),
        "paid_again": is_converted & col("pays_again"),
    }
    time_columns = {
        "acquisition_month": month_start("acquisition_date"),
        "days": when(lag_days >= 0, lag_days),
    }
    return (
        subscribers.withColumns(time_columns)
        .groupBy("subscriber_id", *cohort_keys, "days", is_converted)
        .agg(count("*").alias("rows"))
        .join(payers, "subscriber_id", "left")
        .groupBy(*cohort_keys, "days")
        .agg(
            *[
                count_total(when(condition, col("rows"))).alias(stage)
                for stage, condition in stages.items()
            ]
        )
        .transform(
            with_middle_values, "days", "acquired", within=cohort_keys, is_bounded=True
        )
        .groupBy(*cohort_keys)
        .agg(
            *[F.sum(stage).alias(stage) for stage in stages],
            percentage(F.sum("converted"), F.sum("acquired")).alias(
                "conversion_rate_pct"
            ),
            median_of("days").alias("median_days_to_convert"),
        )
    )
