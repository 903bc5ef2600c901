"""Single source of truth for the platform's business rules."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, least, lit, when

from subtide.functions.columns import ColumnOrName, as_column, is_true, map_values
from subtide.functions.parsing import is_missing, equals_ignore_case

# List price in euros and length in days of one billing period. Other plans are billed yearly.
PLAN_PRICES = {"monthly": 9.90, "quarterly": 24.90, "annual": 79.90}
PLAN_DAYS = {"monthly": 30, "quarterly": 90, "annual": 365}

# Least common multiple of the billing periods. Normalizing to this cycle keeps sums exact.
COMMON_CYCLE_DAYS = math.lcm(*PLAN_DAYS.values())

# Days between a failed charge and its scheduled retry.
RETRY_DELAY_DAYS = 3

# Partners whose payment failure rate exceeds this percentage are flagged.
FAILURE_ALERT_PCT = 5

# Expected values for acquisition channel, status and churn reason in the exports.
CHANNELS = ("organic_search", "email_campaign", "paid_social", "referral", "direct")
STATUSES = ("lead", "active", "churned")
CHURN_REASONS = ("price", "content", "competitor", "inactive", "payment_failed")

# Report labels for the open-rate quartiles. The percentages are population percentiles, not open rates.
ENGAGEMENT_TIERS = (
    "Q1 - Très faible engagement (0–25 %)",
    "Q2 - Faible engagement (25–50 %)",
    "Q3 - Bon engagement (50–75 %)",
    "Q4 - Fort engagement (75–100 %)",
)


@dataclass(frozen=True)
class HazardRule:
    """Monthly churn probability, defined as the product of a plan rate, a channel factor and a country factor."""

    plan_rates: Mapping[str, float]
    channel_factors: Mapping[str, float]
    home_country: str
    abroad_factor: float
    max_cumulative: float

    def is_abroad(self) -> Column:
        """Check whether ``country`` is null or differs from the home country."""
        return ~col("country").eqNullSafe(self.home_country)

    def monthly(self) -> Column:
        """Return the subscriber's monthly hazard rate, or null if the plan is not in ``plan_rates``."""
        return (
            map_values("plan_type", self.plan_rates)
            * map_values("acquisition_channel", self.channel_factors, 1.0)
            * when(self.is_abroad(), self.abroad_factor).otherwise(1.0)
        )

    def cumulative(self, as_of: date) -> Column:
        """Return the cumulative churn probability from acquisition to ``as_of``, over a minimum of one month."""
        hazard = self.monthly()
        days = datediff(lit(as_of), "acquisition_date")
        churn_probability = 1 - survival_probability(hazard, greatest(days, lit(30)))
        return when(
            hazard.isNotNull() & days.isNotNull(),
            least(churn_probability, lit(self.max_cumulative)),
        )


# The platform's default churn assumptions.
STANDARD_HAZARD = HazardRule(
    plan_rates={"monthly": 0.08, "quarterly": 0.04, "annual": 0.015},
    channel_factors={"paid_social": 1.4, "email_campaign": 0.8, "referral": 0.7},
    home_country="FR",
    abroad_factor=1.1,
    max_cumulative=0.85,
)


def survival_probability(monthly_hazard: Column, days: Column) -> Column:
    """Return the probability of remaining subscribed for ``days``, given a constant 30-day hazard rate."""
    return F.pow(1 - monthly_hazard, days / 30)


def value_segment(
    amount: ColumnOrName, premium_min: float = 30, standard_min: float = 15
) -> Column:
    """Classify the price per billing period as ``premium``, ``standard`` or ``basic``. Null prices are basic."""
    amount = as_column(amount)
    return (
        when(amount >= premium_min, "premium")
        .when(amount >= standard_min, "standard")
        .otherwise("basic")
    )


def is_converted(raw_conversion_date: ColumnOrName) -> Column:
    """Check whether the raw conversion date is populated, even if it is not a valid date."""
    return ~is_missing(raw_conversion_date)


def has_status(status: str) -> Column:
    """Check whether the ``status`` column exactly matches the given value. Never returns null."""
    return col("status").eqNullSafe(status)


def engagement_score(opened: ColumnOrName, clicked: ColumnOrName) -> Column:
    """Score an email: 2 if clicked (with or without a tracked open), 1 if only opened, otherwise 0."""
    return when(as_column(clicked), 2).when(as_column(opened), 1).otherwise(0)


def engagement_tier(
    quartile: ColumnOrName, labels: Sequence[str] = ENGAGEMENT_TIERS
) -> Column:
    """Return the label for a 1-based tier number, or null if it is out of range."""
    return map_values(quartile, dict(enumerate(labels, start=1)))


def is_failed(status: ColumnOrName) -> Column:
    """Check whether a payment's status is ``failed`` (case-insensitive). Nulls are preserved."""
    return equals_ignore_case(status, "failed")


def collected_revenue(status: ColumnOrName, amount: ColumnOrName) -> Column:
    """Return zero for a failed payment and the amount for any other status, including unknown ones."""
    return when(is_failed(status), 0.0).otherwise(as_column(amount))


def is_paid() -> Column:
    """Check whether a payment has positive revenue, which excludes failures, trials and refunds."""
    return col("revenue") > 0


def is_first_attempt() -> Column:
    """Check whether a payment is not marked as a retry."""
    return ~is_true("is_retry")


def billing_period_days(plan_type: ColumnOrName = "plan_type") -> Column:
    """Return the length of the plan's billing period in days."""
    return map_values(plan_type, PLAN_DAYS, PLAN_DAYS["annual"])


def charges_per_cycle(plan_type: ColumnOrName = "plan_type") -> Column:
    """Return the number of times the plan is charged in ``COMMON_CYCLE_DAYS``."""
    return (COMMON_CYCLE_DAYS / billing_period_days(plan_type)).cast("int")


def subscription_end(as_of: date) -> Column:
    """Return the last known day of the subscription: the earlier of the churn date, if any, and ``as_of``."""
    return least("churn_date", lit(as_of))


def is_retained_after(cutoff_date: Column) -> Column:
    """Check whether the subscriber's churn date is null or later than ``cutoff_date``."""
    return coalesce(col("churn_date") > cutoff_date, lit(True))
