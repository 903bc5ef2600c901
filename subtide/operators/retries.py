"""Failed payments and their retries.

No foreign key links a retry to its failure, so they are matched on subscriber, amount and date range. A
self-join on those keys would be quadratic for high-volume accounts, so attempts are aggregated to one row
per subscriber, amount and day, and matched with forward-looking windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    lag,
    lit,
    min_by,
    pmod,
    sqrt,
    struct,
    unix_date,
    when,
)

from subtide.functions import rules
from subtide.functions.arithmetic import (
    exact_sum,
    money_total,
    percentage,
    floor_divide,
)
from subtide.functions.columns import case_when, is_true, coalesce_zero
from subtide.operators.joins import salted_join
from subtide.operators.revenue import payment_month
from subtide.operators.silver import distinct_payments

CHARGE_DAY_KEYS = ["subscriber_id", "amount", "transaction_date"]


def is_failure() -> Column:
    """Return whether a payment is a failed first attempt."""
    return col("is_failed") & rules.is_first_attempt()


def failure_alert_columns(
    failures: Column, attempts: Column, alert_pct: float
) -> list[Column]:
    """Return ``failure_rate_pct`` and ``is_alert``, which flags rates strictly above ``alert_pct``."""
    return [
        percentage(failures, attempts).alias("failure_rate_pct"),
        (100 * failures > alert_pct * attempts).alias("is_alert"),
    ]


def monthly_failure_alerts(
    payments: DataFrame, alert_pct: float = rules.FAILURE_ALERT_PCT
) -> DataFrame:
    """Aggregate failures per partner and month, with an alert flag and the top failing payment method."""
    method = col("payment_method")
    by_method = payments.groupBy("partner_id", payment_month(), method).agg(
        count("*").alias("attempts"),
        count_if("is_failed").alias("failures"),
        exact_sum(when(col("is_failed"), col("amount"))).alias("failed_amount"),
    )
    sort_key = when(
        method.isNotNull() & (col("failures") > 0), struct(-col("failures"), method)
    )
    return by_method.groupBy("partner_id", "month").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        money_total("failed_amount").alias("failed_amount"),
        *failure_alert_columns(F.sum("failures"), F.sum("attempts"), alert_pct),
        min_by(method, sort_key).alias("top_failed_method"),
    )


def payment_outages(
    payments: DataFrame,
    window_days: int = 7,
    z_threshold: int = 4,
    min_failures: int = 5,
) -> DataFrame:
    """Detect periods in which a partner's first-attempt failure rate was anomalously high.

    A rolling window of ``window_days`` is anomalous if its failures exceed the count expected from the
    partner's overall rate by more than ``z_threshold`` Poisson standard deviations. Unlike a fixed
    percentage, this allows for sampling noise at small partners. Overlapping anomalous windows are merged
    into one outage, from its first to its last failure. Redelivered payments are deduplicated.
    """
    by_partner = Window.partitionBy("partner_id")
    day = unix_date("transaction_date")
    date_window = by_partner.orderBy(day)
    trailing_window = date_window.rangeBetween(1 - window_days, 0)
    failures = F.sum("failures").over(trailing_window)
    expected = F.sum("attempts").over(trailing_window) * col("usual_rate")
    is_anomaly = (failures >= min_failures) & (
        failures > expected + z_threshold * sqrt(expected)
    )
    # Last day of the earliest anomalous window that contains the current day.
    run_end = F.min(when(col("is_unusual"), day)).over(
        date_window.rangeBetween(0, window_days - 1)
    )
    continues_outage = is_true(
        lag(day).over(date_window) > col("run_end") - window_days
    )
    failure_date = when(col("failures") > 0, col("transaction_date"))
    return (
        payments.filter(rules.is_first_attempt())
        .dropna(subset="transaction_date")
        .transform(
            distinct_payments, "partner_id", "transaction_date", "is_failed", "amount"
        )
        .groupBy("partner_id", "transaction_date")
        .agg(
            count("*").alias("attempts"),
            count_if("is_failed").alias("failures"),
            exact_sum(when(col("is_failed"), col("amount"))).alias("failed_amount"),
        )
        .withColumn(
            "usual_rate",
            F.sum("failures").over(by_partner) / F.sum("attempts").over(by_partner),
        )
        .withColumn("is_unusual", is_anomaly)
        .withColumn("run_end", run_end)
        .dropna(subset="run_end")
        .withColumn("continues", continues_outage)
        .withColumn("outage", count_if(~col("continues")).over(date_window))
        .groupBy("partner_id", "outage")
        .agg(
            F.min(failure_date).alias("first_day"),
            F.max(failure_date).alias("last_day"),
            F.sum("failures").alias("failures"),
            F.sum(col("attempts") * col("usual_rate")).alias("expected_failures"),
            money_total("failed_amount").alias("failed_amount"),
        )
        .drop("outage")
    )


def retry_schedule(
    payments: DataFrame, delay_days: int = rules.RETRY_DELAY_DAYS
) -> DataFrame:
    """Return all first attempts, plus one scheduled retry with the same transaction ID per failure."""
    retry_flags = when(col("is_failed"), lit([False, True])).otherwise(lit([False]))
    delay = col("is_planned").cast("int") * delay_days
    return (
        payments.filter(rules.is_first_attempt())
        .withColumn("is_planned", explode(retry_flags))
        .select(
            "transaction_id",
            "subscriber_id",
            "partner_id",
            date_add("transaction_date", delay).alias("attempt_date"),
            "amount",
            "payment_method",
            "plan_type",
            col("is_planned").alias("is_retry"),
        )
    )


def _aggregate_daily_attempts(payments: DataFrame) -> DataFrame:
    """Aggregate attempts into failure, retry and paid-retry flags per subscriber, amount and ``day``."""
    return (
        payments.filter(col("is_failed") | col("is_retry"))
        .dropna(subset=CHARGE_DAY_KEYS)
        .groupBy(CHARGE_DAY_KEYS)
        .agg(
            bool_or(is_true(is_failure())).alias("has_failure"),
            bool_or(is_true("is_retry")).alias("has_retry"),
            bool_or(is_true(col("is_retry") & rules.is_paid())).alias("has_paid_retry"),
        )
        .withColumn("day", unix_date("transaction_date"))
    )


def _enrich_failures(
    payments: DataFrame, outcomes: DataFrame, *columns: str
) -> DataFrame:
    """Join failures to their daily retry outcomes, select the given columns and deduplicate."""
    joined = salted_join(
        payments.filter(is_failure()),
        outcomes.filter("has_failure"),
        CHARGE_DAY_KEYS,
        "left",
    )
    return distinct_payments(joined, *CHARGE_DAY_KEYS, *columns)


def retry_recovery(payments: DataFrame, within_days: int = 14) -> DataFrame:
    """Aggregate failures, retries, recoveries, and recovered and lost amounts per partner and method."""
    day = col("day")
    forward_window = (
        Window.partitionBy("subscriber_id", "amount")
        .orderBy(day)
        .rangeBetween(1, within_days)
    )
    outcomes = _aggregate_daily_attempts(payments).withColumns(
        {
            "is_retried": F.max("has_retry").over(forward_window),
            "days_to_recover": F.min(when(col("has_paid_retry"), day)).over(
                forward_window
            )
            - day,
        }
    )
    is_recovered = col("days_to_recover").isNotNull()
    amount = col("amount")
    return (
        _enrich_failures(
            payments,
            outcomes,
            "partner_id",
            "payment_method",
            "is_retried",
            "days_to_recover",
        )
        .groupBy("partner_id", "payment_method")
        .agg(
            count("*").alias("failures"),
            count_if("is_retried").alias("retried"),
            count_if(is_recovered).alias("recovered"),
            money_total(when(is_recovered, amount)).alias("recovered_amount"),
            money_total(when(~is_recovered, amount)).alias("lost_amount"),
            avg("days_to_recover").alias("avg_days_to_recover"),
        )
    )


def retry_chains(
    payments: DataFrame, delay_days: int = rules.RETRY_DELAY_DAYS
) -> DataFrame:
    """Trace each failure through retries ``delay_days`` apart, until one is paid or none follows.

    All days in a chain are equal modulo the delay. Within that partition, the chain ends on the first later
    day that has a paid retry or no next retry, so a single pass resolves chains of any length.
    """
    day = col("day")
    is_paid = col("has_paid_retry")
    chain_window = Window.partitionBy("subscriber_id", "amount", "phase").orderBy(
        day.desc()
    )
    has_next_retry = is_true(
        lag(when(col("has_retry"), day)).over(chain_window) == day + delay_days
    )
    chain_end = when(is_paid | ~col("continues"), struct(day, is_paid))
    next_chain_end = F.min(chain_end).over(
        chain_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outcomes = (
        _aggregate_daily_attempts(payments)
        .withColumn("phase", pmod(day, lit(delay_days)))
        .withColumn("continues", has_next_retry)
        .withColumn("stop", when(col("continues"), next_chain_end))
    )
    chain_days = coalesce_zero(col("stop.day") - day)
    is_recovered = col("stop.has_paid_retry")
    outcome = case_when(
        [(chain_days == 0, "never_retried"), (is_recovered, "recovered")], "abandoned"
    )
    return _enrich_failures(payments, outcomes, "day", "stop").select(
        "transaction_id",
        "subscriber_id",
        "amount",
        floor_divide(chain_days, delay_days).cast("int").alias("rounds"),
        outcome.alias("outcome"),
        date_add("transaction_date", chain_days).alias("end_date"),
    )
