"""Subscriber lifecycle attributes and history derived from plans, dates and exported updates."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, struct, when

from subtide.functions import rules
from subtide.functions.arithmetic import exact_difference, exact_sum, true_fraction
from subtide.functions.columns import map_values, coalesce_zero
from subtide.operators.joins import (
    ROWS_PER_SALT,
    find_hot_keys,
    latest_per_key,
    union_by_name,
)
from subtide.operators.ranking import with_neighbour

VERSIONED_COLUMNS = ("status", "plan_type", "monthly_amount")


def churn_risk(
    subscribers: DataFrame, as_of: date, rule: rules.HazardRule = rules.STANDARD_HAZARD
) -> DataFrame:
    """Add ``monthly_hazard`` and ``cumulative_churn``; null where the plan or the sign-up date is unknown."""
    return subscribers.withColumns(
        {"monthly_hazard": rule.monthly(), "cumulative_churn": rule.cumulative(as_of)}
    )


def lifecycle_status(
    subscribers: DataFrame, prices: Mapping[str, float] = rules.PLAN_PRICES
) -> DataFrame:
    """Derive status, list price and churn fields from subscriber dates, keeping the recorded status alongside."""
    is_converted = col("is_converted")
    is_churned = is_converted & col("churn_date").isNotNull()
    return subscribers.select(
        "subscriber_id",
        col("status").alias("recorded_status"),
        when(is_churned, "churned")
        .when(is_converted, "active")
        .otherwise("lead")
        .alias("status"),
        when(is_converted, col("plan_type")).alias("plan_type"),
        when(is_converted, map_values("plan_type", prices))
        .otherwise(0.0)
        .alias("monthly_amount"),
        when(is_churned, col("churn_date")).alias("churn_date"),
        when(is_churned, col("churn_reason")).alias("churn_reason"),
    )


def contact_window(subscribers: DataFrame, as_of: date) -> DataFrame:
    """Return each subscriber's email eligibility period, if any, from sign-up to churn or ``as_of``."""
    end_date = rules.subscription_end(as_of)
    windows = subscribers.select(
        "subscriber_id",
        col("acquisition_date").alias("window_start"),
        end_date.alias("window_end"),
        datediff(end_date, "acquisition_date").alias("window_days"),
    )
    return windows.filter(col("window_days") > 0)


def subscriber_profile(
    subscriber_dim: DataFrame, emails: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per subscriber with email and payment metrics, both aggregated before the join."""
    email_metrics = emails.groupBy("subscriber_id").agg(
        count("*").alias("emails_received"),
        true_fraction("opened").alias("open_rate"),
        F.max(when(col("engagement_score") > 0, col("sent_date"))).alias(
            "last_engaged_date"
        ),
        bool_or("unsubscribed").alias("has_unsubscribed"),
    )
    payment_metrics = payments.groupBy("subscriber_id").agg(
        count("*").alias("payment_rows"),
        count_if("is_failed").alias("failed_payments"),
        exact_sum("revenue").alias("lifetime_revenue"),
        F.max(when(rules.is_paid(), col("transaction_date"))).alias("last_paid_date"),
    )
    return (
        subscriber_dim.select("subscriber_id", "partner_id", "status", "segment")
        .join(email_metrics, "subscriber_id", "left")
        .join(payment_metrics, "subscriber_id", "left")
        .fillna(
            {
                "emails_received": 0,
                "has_unsubscribed": False,
                "payment_rows": 0,
                "failed_payments": 0,
            }
        )
    )


def subscriber_versions(
    subscriber_dim: DataFrame,
    updates: DataFrame,
    tracked_columns: Sequence[str] = VERSIONED_COLUMNS,
    hot_key_threshold: int = ROWS_PER_SALT,
) -> DataFrame:
    """Build an SCD Type 2 history with a new version for each change to ``tracked_columns``.

    ``updates`` are cleaned subscriber rows with ``exported_at`` and ``update_id``. They are first deduplicated
    to one row per subscriber and batch. Subscribers that still have more than about ``hot_key_threshold``
    rows are distributed across tasks, which does not affect the result.
    """
    key_col, time_col = "subscriber_id", "exported_at"
    deduplicated = latest_per_key(
        updates.select(key_col, time_col, "update_id", *tracked_columns),
        [key_col, time_col],
        ["update_id"],
    )
    hot_keys = find_hot_keys(deduplicated, [key_col], hot_key_threshold)
    state = struct(*tracked_columns)
    neighbour = col("neighbour")
    return (
        # Dimension rows have a null timestamp, so they sort first.
        union_by_name([subscriber_dim.select(key_col, *tracked_columns), deduplicated])
        .transform(with_neighbour, key_col, time_col, state, -1, hot_keys)
        .filter(~state.eqNullSafe(neighbour))
        .select(key_col, time_col, *tracked_columns)
        .transform(with_neighbour, key_col, time_col, col(time_col), 1, hot_keys)
        .select(
            key_col,
            col("rank").cast("int").alias("version"),
            *tracked_columns,
            col(time_col).alias("valid_from"),
            neighbour.alias("valid_to"),
            neighbour.isNull().alias("is_current"),
        )
    )


def plan_changes(versions: DataFrame) -> DataFrame:
    """Count status and plan transitions in the output of :func:`subscriber_versions`.

    ``mrr_change`` is the change in billing per 30 days, counting only active subscribers. A transition with
    the same status and plan is a price change.
    """
    cycle_billing = when(
        rules.has_status("active"), col("monthly_amount") * rules.charges_per_cycle()
    )

    def select_join_side(prefix: str, join_key: Column) -> DataFrame:
        return versions.select(
            "subscriber_id",
            join_key.alias("move"),
            col("status").alias(f"{prefix}_status"),
            col("plan_type").alias(f"{prefix}_plan"),
            coalesce_zero(cycle_billing).alias(f"{prefix}_billing"),
        )

    cycle_billing_change = exact_difference(
        exact_sum("to_billing"), exact_sum("from_billing")
    )
    mrr_change = cycle_billing_change / (rules.COMMON_CYCLE_DAYS // 30)
    return (
        select_join_side("from", col("version"))
        .join(select_join_side("to", col("version") - 1), ["subscriber_id", "move"])
        .groupBy("from_status", "from_plan", "to_status", "to_plan")
        .agg(count("*").alias("moves"), mrr_change.alias("mrr_change"))
    )
