"""Recommend the retry delays that recover the most revenue from failed payments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lag,
    max_by,
    row_number,
    sqrt,
    struct,
    when,
)

from subtide.functions import rules
from subtide.functions.arithmetic import exact_sum, money_total
from subtide.functions.parsing import safe_date, safe_double, equals_ignore_case
from subtide.operators.retries import CHARGE_DAY_KEYS, is_failure
from subtide.operators.silver import distinct_payments

# Z-score for a two-sided 95% confidence interval.
_CONFIDENCE_Z = 1.96


def retry_outcomes(payments: DataFrame) -> DataFrame:
    """Count retries and recoveries by payment method, ``attempt`` number and days since the failure.

    Each retry is matched to the preceding unresolved failure, with no lookback limit. The match is the latest
    earlier day with a failure or retry for the same subscriber, amount and payment method. If there is no
    such day, or it had only retries that did not fail, the delay is unknown and the retry is excluded.
    """
    attempts = payments.filter(col("is_failed") | col("is_retry")).dropna(
        subset=CHARGE_DAY_KEYS
    )
    daily_attempts = (
        distinct_payments(
            attempts,
            *CHARGE_DAY_KEYS,
            "payment_method",
            "is_failed",
            "is_retry",
            "revenue",
        )
        .groupBy(*CHARGE_DAY_KEYS, "payment_method")
        .agg(
            bool_or("is_failed").alias("has_failed"),
            bool_or(is_failure()).alias("starts_chain"),
            count_if("is_retry").alias("retries"),
            count_if(col("is_retry") & rules.is_paid()).alias("recoveries"),
        )
    )
    return _outcomes_by_delay(
        daily_attempts, ["subscriber_id", "amount", "payment_method"]
    )


def trial_outcomes(raw_attempts: DataFrame) -> DataFrame:
    """Compute the :func:`retry_outcomes` metrics from a randomised trial's raw rows, linked by ``charge_id``.

    Delays were randomly assigned, so differences in recovery rate reflect the delay rather than selection
    bias. Charges with an unparseable date are excluded because their attempts cannot be ordered.
    """
    attempts = raw_attempts.select(
        "attempt_id",
        "charge_id",
        "payment_method",
        safe_date("transaction_date").alias("transaction_date"),
        safe_double("amount").alias("amount"),
        equals_ignore_case("status", "success").alias("is_paid"),
    )
    charge_window = Window.partitionBy("charge_id")
    is_first = col("transaction_date") == F.min("transaction_date").over(charge_window)
    daily_attempts = (
        attempts.distinct()
        .groupBy("charge_id", "transaction_date")
        .agg(
            *[F.max(name).alias(name) for name in ("payment_method", "amount")],
            count("*").alias("retries"),
            count_if("is_paid").alias("recoveries"),
        )
        .withColumns(
            {
                "starts_chain": is_first,
                "is_undated": F.max(isnull("transaction_date")).over(charge_window),
            }
        )
        .withColumn("has_failed", col("recoveries") == 0)
    )
    return _outcomes_by_delay(daily_attempts.filter(~col("is_undated")), ["charge_id"])


def _outcomes_by_delay(daily_attempts: DataFrame, charge_keys: list[str]) -> DataFrame:
    """Aggregate retry outcomes by payment method, attempt number and delay.

    ``daily_attempts`` has one row per ``charge_keys`` and day, which bounds the size of each window partition.
    """
    charge_window = Window.partitionBy(*charge_keys).orderBy("transaction_date")
    preceding_window = charge_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_failure_date = lag(when(col("has_failed"), col("transaction_date"))).over(
        charge_window
    )
    chain_start = F.max(when(col("starts_chain"), col("step"))).over(preceding_window)
    return (
        daily_attempts.withColumn("step", row_number().over(charge_window))
        .withColumn("attempt", col("step") - chain_start)
        .withColumn("delay_days", datediff("transaction_date", previous_failure_date))
        .filter(col("retries") > 0)
        .dropna(subset=["attempt", "delay_days"])
        .groupBy("payment_method", "attempt", "delay_days")
        .agg(
            F.sum("retries").alias("retries"),
            F.sum("recoveries").alias("recoveries"),
            exact_sum(col("amount") * col("retries")).alias("amount"),
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the success rate."""
    z_squared = _CONFIDENCE_Z**2
    margin = _CONFIDENCE_Z * sqrt(successes * (1 - successes / trials) + z_squared / 4)
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def recommend_delays(outcomes: DataFrame, min_trials: int = 30) -> DataFrame:
    """Build a backoff schedule with the usual and recommended delay for each payment method and attempt.

    ``outcomes`` is the output of :func:`retry_outcomes` or :func:`trial_outcomes`.

    To guard against noise, an alternative replaces the usual (most frequent) delay only if it was tried at
    least ``min_trials`` times and the lower confidence bound of its recovery rate exceeds the usual delay's
    rate. ``expected_gain`` is a lower bound on the extra revenue it would have recovered on past retries.
    """
    window = Window.partitionBy("payment_method", "attempt").orderBy(
        desc("retries"), "delay_days"
    )
    retries = col("retries")
    recoveries = col("recoveries")
    is_usual = col("is_usual")
    rate_lower_bound = when(
        retries >= min_trials, _wilson_lower_bound(recoveries, retries)
    )
    credible_rate = when(is_usual, col("rate")).otherwise(rate_lower_bound)
    ranking_key = struct("credible_rate", is_usual, -col("delay_days"))
    usual_rate = F.max(when(is_usual, col("rate")))
    return (
        outcomes.withColumns(
            {"rate": recoveries / retries, "is_usual": row_number().over(window) == 1}
        )
        .withColumn("credible_rate", credible_rate)
        .groupBy("payment_method", "attempt")
        .agg(
            F.sum(retries).alias("retries"),
            money_total("amount").alias("retried_amount"),
            F.max(when(is_usual, col("delay_days"))).alias("usual_delay_days"),
            usual_rate.alias("usual_recovery_rate"),
            max_by("delay_days", ranking_key).alias("recommended_delay_days"),
            max_by("rate", ranking_key).alias("recommended_recovery_rate"),
            ((F.max("credible_rate") - usual_rate) * money_total("amount")).alias(
                "expected_gain"
            ),
        )
    )
