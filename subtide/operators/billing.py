"""Billing schedules, payment reconciliation and upcoming charges.

A subscription is charged on its conversion date and then once every billing period. Charges are numbered
from zero, so the charge number for a date is computed by division and no range join is needed.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
)

from subtide.functions import rules
from subtide.functions.arithmetic import exact_sum, money_total, round_half_up
from subtide.functions.columns import case_when, coalesce_zero
from subtide.functions.dates import month_start, inclusive_range
from subtide.operators.joins import salted_join
from subtide.operators.series import (
    fill_missing_months,
    last_month_before,
    cumulative_month_window,
)
from subtide.operators.silver import (
    distinct_payments,
    filter_paid,
    filter_started_before,
)


def charge_number(day: Column) -> Column:
    """Return the index of the subscriber's last charge due on or before ``day``; negative before conversion."""
    return floor(datediff(day, "conversion_date") / rules.billing_period_days()).cast(
        "int"
    )


def charges_between(start_date: Column, end_date: Column) -> Column:
    """Return the indexes of charges due after ``start_date`` and on or before ``end_date``, or null if none."""
    return inclusive_range(
        greatest(charge_number(start_date) + 1, lit(0)), charge_number(end_date)
    )


def due_date(charge_col: str) -> Column:
    """Return the due date for the charge number in ``charge_col``."""
    return date_add("conversion_date", col(charge_col) * rules.billing_period_days())


def billing_schedule(subscribers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per charge due from conversion through churn or ``as_of``, whichever is earlier."""
    charge_numbers = inclusive_range(0, charge_number(rules.subscription_end(as_of)))
    return subscribers.withColumn("charge", explode(charge_numbers)).select(
        "subscriber_id",
        "partner_id",
        "plan_type",
        due_date("charge").alias("due_date"),
        col("monthly_amount").alias("amount"),
    )


def reconcile_billing(
    dimension: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Reconcile each charge due against the payments dated in its billing period."""
    billing_terms = dimension.select("subscriber_id", "conversion_date", "plan_type")
    payments_with_charge = salted_join(
        payments.drop("plan_type"), billing_terms, "subscriber_id"
    ).withColumn("charge", charge_number(col("transaction_date")))
    period_totals = (
        distinct_payments(
            payments_with_charge,
            "subscriber_id",
            due_date("charge").alias("due_date"),
            "revenue",
        )
        .groupBy("subscriber_id", "due_date")
        .agg(
            count("*").alias("payment_rows"),
            count_if(rules.is_paid()).alias("paid_rows"),
            money_total("revenue").alias("collected"),
        )
    )
    paid_rows = col("paid_rows")
    outcomes = [
        (paid_rows.isNull(), "unbilled"),
        (paid_rows == 0, "unpaid"),
        (paid_rows == 1, "paid"),
    ]
    return (
        billing_schedule(dimension, as_of)
        .join(period_totals, ["subscriber_id", "due_date"], "left")
        .select(
            "subscriber_id",
            "due_date",
            col("amount").alias("amount_due"),
            *[
                coalesce_zero(name).alias(name)
                for name in ("payment_rows", "paid_rows", "collected")
            ],
            case_when(outcomes, "paid_repeatedly").alias("outcome"),
        )
    )


def revenue_at_risk(
    subscribers: DataFrame,
    as_of: date,
    horizon_days: int = 365,
    rule: rules.HazardRule = rules.STANDARD_HAZARD,
) -> DataFrame:
    """Compute active subscribers' scheduled revenue and the expected loss under the churn hazard rule."""
    start_date = lit(as_of)
    end_date = lit(as_of + timedelta(days=horizon_days))
    survival_prob = rules.survival_probability(
        col("hazard"), datediff(due_date("charge"), start_date)
    )
    scheduled = money_total("monthly_amount")
    expected = F.sum(col("monthly_amount") * survival_prob)
    return (
        subscribers.filter(rules.has_status("active"))
        .withColumn("hazard", rule.monthly())
        .dropna(subset=["hazard", "monthly_amount"])
        .select(
            "*",
            posexplode(charges_between(start_date, end_date)).alias(
                "position", "charge"
            ),
        )
        .groupBy("partner_id", "segment")
        .agg(
            count_if(col("position") == 0).alias("subscribers"),
            count("*").alias("charges"),
            scheduled.alias("scheduled_revenue"),
            expected.alias("expected_revenue"),
            (scheduled - expected).alias("at_risk_revenue"),
        )
    )


def committed_mrr(dimension: DataFrame, as_of: date) -> DataFrame:
    """Compute month-end active subscriptions and committed MRR, normalized to 30 days, per partner.

    Unlike collected revenue, this changes only when a subscriber converts or churns.
    """
    partner_key = ["partner_id"]
    sign = 1 - 2 * col("end")
    monthly_deltas = (
        filter_started_before(dimension, as_of)
        .select(
            "*", posexplode(array("conversion_date", "churn_date")).alias("end", "day")
        )
        .dropna(subset="day")
        .groupBy(*partner_key, month_start("day").alias("month"))
        .agg(
            F.sum(sign).alias("subscriptions"),
            money_total(col("monthly_amount") * sign * rules.charges_per_cycle()).alias(
                "billing"
            ),
        )
    )
    mrr = exact_sum("billing", over=cumulative_month_window(partner_key)) / (
        rules.COMMON_CYCLE_DAYS // 30
    )
    return fill_missing_months(
        monthly_deltas, partner_key, lit(last_month_before(as_of))
    ).select(
        *partner_key,
        "month",
        F.sum("subscriptions")
        .over(cumulative_month_window(partner_key))
        .alias("subscriptions"),
        mrr.alias("committed_mrr"),
    )


def find_double_charges(payments: DataFrame) -> DataFrame:
    """Find same-day, same-amount payments by a subscriber under different transaction IDs, and the excess paid.

    Redelivered duplicates of a payment and retries do not count as double charges.
    """
    charge_key = ["partner_id", "subscriber_id", "transaction_date", "amount"]
    collected = filter_paid(payments.filter(rules.is_first_attempt())).dropna(
        subset=charge_key[1:3]
    )
    return (
        collected.groupBy(charge_key)
        .agg(count_distinct("transaction_id").alias("charges"))
        .filter(col("charges") > 1)
        .withColumn(
            "excess_amount", round_half_up(col("amount") * (col("charges") - 1), 9)
        )
    )


def find_charges_after_churn(dimension: DataFrame, payments: DataFrame) -> DataFrame:
    """Find payments collected after the churn date. Retries are excluded because they settle earlier charges."""
    collected = filter_paid(payments.filter(rules.is_first_attempt()))
    days_after_churn = datediff("transaction_date", "churn_date")
    payments_with_churn = salted_join(
        collected, dimension.select("subscriber_id", "churn_date"), "subscriber_id"
    )
    return distinct_payments(
        payments_with_churn.filter(days_after_churn > 0),
        "subscriber_id",
        "partner_id",
        "transaction_date",
        "revenue",
        days_after_churn.alias("days_after_churn"),
    )
