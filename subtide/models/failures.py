"""Predict which charges are likely to fail.

Historical features capture two signals: a payer's previous failures and an ongoing outage at a partner.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, struct, unix_date

from subtide.functions import rules
from subtide.functions.columns import is_true, coalesce_zero
from subtide.models.training import ModelArtifactStore, as_features, train_and_score
from subtide.operators.joins import salted_join
from subtide.operators.silver import distinct_payments
from subtide.session import checkpointed

# Failure counts are compared with this baseline rate and smoothed with a pseudocount of 0.5.
_BASELINE_FAILURE_RATE = 0.04
_PRIOR_FAILURES = 0.5

# Lookback window in days for each payer-level and group-level feature. None means all history.
_PAYER_LOOKBACK_DAYS = {"payer_ever": None, "payer_quarter": 100}
_GROUP_LOOKBACK_DAYS = {
    ("payment_method",): {"method_ever": None},
    ("partner_id",): {"partner_days": 3, "partner_fortnight": 14},
    ("partner_id", "payment_method"): {"partner_method_week": 7},
}


def _failure_history_features(
    charges: DataFrame, keys: tuple[str, ...], lookbacks: Mapping[str, int | None]
) -> DataFrame:
    """Compute the smoothed log ratio of observed to baseline failures on preceding days, per key and day.

    Charges are pre-aggregated by day, so the window over a hot key has at most one row per calendar day.
    """
    window = Window.partitionBy(*keys).orderBy(unix_date("transaction_date"))

    def log_ratio(lookback_days: int | None) -> Column:
        frame = window.rangeBetween(
            Window.unboundedPreceding if lookback_days is None else -lookback_days, -1
        )
        failures, attempts = (
            coalesce_zero(F.sum(name).over(frame)) for name in ("failures", "attempts")
        )
        return log(
            (failures + _PRIOR_FAILURES)
            / (attempts * _BASELINE_FAILURE_RATE + _PRIOR_FAILURES)
        )

    return (
        charges.groupBy(*keys, "transaction_date")
        .agg(count("*").alias("attempts"), count_if("failed").alias("failures"))
        .select(
            *keys,
            "transaction_date",
            *[log_ratio(days).alias(name) for name, days in lookbacks.items()]
        )
    )


def charge_features(payments: DataFrame) -> DataFrame:
    """Build features and the ``failed`` label for deduplicated first attempts with a non-null date.

    Historical features use only days strictly before the charge.
    """
    charges = checkpointed(
        distinct_payments(
            payments.filter(rules.is_first_attempt()).dropna(subset="transaction_date"),
            "subscriber_id",
            "partner_id",
            "payment_method",
            "transaction_date",
            (col("amount") < 0).alias("is_refund"),
            is_true("is_failed").alias("failed"),
        )
    )
    payer_features = _failure_history_features(
        charges, ("subscriber_id",), _PAYER_LOOKBACK_DAYS
    )
    # Combine the group-level features into one small table so that the charges need only one more join.
    group_keys = ["partner_id", "payment_method", "transaction_date"]
    groups = charges.select(group_keys).distinct()
    feature_names = ["is_refund", *_PAYER_LOOKBACK_DAYS]
    for keys, lookbacks in _GROUP_LOOKBACK_DAYS.items():
        groups = groups.join(
            _failure_history_features(charges, keys, lookbacks),
            [*keys, "transaction_date"],
            "left",
        )
        feature_names.extend(lookbacks)
    # A struct join key is null-safe, so a charge without a partner still gets its payment method features.
    join_key = {"group_day": struct(*group_keys)}
    enriched = salted_join(
        charges, payer_features, ["subscriber_id", "transaction_date"], "left"
    ).withColumns(join_key)
    enriched = salted_join(
        checkpointed(enriched),
        groups.withColumns(join_key).drop(*group_keys),
        [*join_key],
        "left",
    )
    features = as_features({name: col(name) for name in feature_names})
    return enriched.select("transaction_id", "transaction_date", "failed", *features)


def predict_failures(
    payments: DataFrame, start_date: date, store: ModelArtifactStore
) -> DataFrame:
    """Predict ``failure_probability`` for charges on or after ``start_date``, training on earlier ones."""
    charges = checkpointed(charge_features(payments))
    is_training = col("transaction_date") < start_date
    training_df = charges.filter(is_training)
    scoring_df = charges.filter(~is_training)
    return train_and_score(
        training_df,
        scoring_df,
        "transaction_id",
        "failed",
        "failure_probability",
        store,
    )
