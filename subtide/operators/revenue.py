"""Revenue by month and partner.

MRR is computed on a cash basis: an annual payment is booked in full in one month, and a subscriber is
active in the months in which they paid. :func:`earned_revenue` provides the accrual view.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from subtide.functions import rules
from subtide.functions.arithmetic import (
    exact_difference,
    exact_sum,
    money_total,
    percentage,
    rounded_amount_per_count,
)
from subtide.functions.columns import is_true, coalesce_zero
from subtide.functions.dates import (
    month_start,
    calendar_months_between,
    inclusive_range,
)
from subtide.operators.joins import salted_join
from subtide.operators.series import fill_missing_months, latest_month
from subtide.operators.silver import filter_paid
from subtide.session import checkpointed


def payment_month() -> Column:
    """Return the ``month`` that a payment is booked in, or null if its date could not be parsed."""
    return month_start("transaction_date").alias("month")


def partner_lookup(subscribers: DataFrame) -> DataFrame:
    """Return the distinct partner names for each subscriber."""
    return subscribers.select("subscriber_id", "partner_name").distinct()


def attach_partner_name(payments: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Add the partner name of each payment's subscriber.

    Unmatched payments are kept with a null name. Payments of a subscriber with two partner names appear twice.
    """
    return salted_join(payments, partner_lookup(subscribers), "subscriber_id", "left")


def payer_months(payments: DataFrame) -> DataFrame:
    """Compute the exact paid ``revenue`` per month, partner and subscriber."""
    grouped = filter_paid(payments).groupBy(
        payment_month(), "partner_id", "subscriber_id"
    )
    return grouped.agg(exact_sum("revenue").alias("revenue"))


def mrr_monthly(payments: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute collected revenue, payer count and ARPU by month and the payment's partner.

    Results match the join fan-out of :func:`attach_partner_name`: a subscriber's payments are counted once
    per partner name. :func:`reconcile_revenue` reports the overcount. Revenue is multiplied by the number
    of names, so individual payment rows are never joined or duplicated.
    """
    partner_names = (
        partner_lookup(subscribers)
        .groupBy("subscriber_id")
        .agg(F.max("partner_name").alias("partner_name"), count("*").alias("names"))
    )
    weighted_revenue = col("revenue") * coalesce("names", lit(1))
    mrr = exact_sum("mrr")
    payer_count = F.sum("payers")
    return (
        payer_months(payments)
        # Force a sort-merge join. Based on compressed file sizes, Spark would otherwise broadcast one row
        # per subscriber through the driver.
        .join(partner_names.hint("merge"), "subscriber_id", "left")
        # A string max needs a sort-based aggregate, so defer it until the row count is small.
        .groupBy("month", "partner_id", "partner_name")
        .agg(
            exact_sum(weighted_revenue).alias("mrr"),
            count("subscriber_id").alias("payers"),
        )
        .groupBy("month", "partner_id")
        .agg(
            F.max("partner_name").alias("partner_name"),
            payer_count.alias("active_subscribers"),
            mrr.alias("mrr"),
            rounded_amount_per_count(mrr, payer_count, 2).alias("arpu"),
        )
    )


def reconcile_revenue(payments: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Reconcile successful payments, reported MRR and the revenue used for LTV, per partner.

    ``reported = successful + other_status - negative + overcounted``: MRR includes payments with nonstandard
    statuses, excludes refunds, and overcounts the payments of subscribers with multiple partner names.
    """
    revenue = col("revenue")
    is_successful = rules.has_status("success")
    per_payer = payments.groupBy("partner_id", "subscriber_id").agg(
        exact_sum(when(is_successful, col("amount"))).alias("successful"),
        exact_sum(when(~is_successful, revenue)).alias("other"),
        exact_sum(when(revenue < 0, revenue)).alias("negative"),
        exact_sum(when(revenue > 0, revenue)).alias("positive"),
        exact_sum(revenue).alias("net"),
    )
    subscriber_lookup = subscribers.groupBy("subscriber_id").agg(
        # Wrap in a struct so that count_distinct includes null names.
        count_distinct(struct("partner_name")).alias("names"),
        F.max("is_converted").alias("is_converted"),
    )
    name_count = coalesce("names", lit(1))
    return (
        per_payer.join(subscriber_lookup, "subscriber_id", "left")
        .groupBy("partner_id")
        .agg(
            money_total("successful").alias("successful_amount"),
            money_total("other").alias("other_status_revenue"),
            money_total("negative").alias("negative_revenue"),
            money_total(col("positive") * (name_count - 1)).alias(
                "overcounted_revenue"
            ),
            money_total(col("positive") * name_count).alias("reported_revenue"),
            money_total(when(col("is_converted"), col("net"))).alias(
                "converted_revenue"
            ),
        )
    )


def mrr_growth(mrr: DataFrame) -> DataFrame:
    """Compute each partner's monthly growth and market share from the output of :func:`mrr_monthly`.

    ``is_stalling`` flags months in which a partner's revenue did not rise but the other partners' total did.
    """
    monthly = checkpointed(
        mrr.filter(col("month").isNotNull()).select("partner_id", "month", "mrr")
    )
    totals = monthly.groupBy("month").agg(exact_sum("mrr").alias("total"))
    window = Window.partitionBy("partner_id").orderBy("month")
    partner_mrr = col("mrr")
    peer_mrr = exact_difference("total", "mrr")

    def growth_pct(lag_months: int) -> Column:
        previous_mrr = lag(partner_mrr, lag_months).over(window)
        return percentage(exact_difference(partner_mrr, previous_mrr), previous_mrr)

    is_stalling = (partner_mrr <= lag(partner_mrr).over(window)) & (
        peer_mrr > lag(peer_mrr).over(window)
    )
    return (
        fill_missing_months(monthly, ["partner_id"], latest_month(monthly))
        .join(totals, "month", "left")
        .withColumn("total", coalesce_zero("total"))
        .select(
            "partner_id",
            "month",
            partner_mrr,
            growth_pct(1).alias("mom_growth_pct"),
            growth_pct(12).alias("yoy_growth_pct"),
            percentage(partner_mrr, "total").alias("share_pct"),
            is_true(is_stalling).alias("is_stalling"),
        )
    )


def mrr_movements(payments: DataFrame) -> DataFrame:
    """Break down each partner's month-over-month revenue change by MRR movement type.

    ``closing = opening + new + returning + expansion - contraction - lapsed``. Every payer-month is booked
    twice: into its own month as closing revenue, and into the next as opening and possibly lapsed revenue.
    """
    payer_window = Window.partitionBy("partner_id", "subscriber_id").orderBy("month")
    revenue = col("revenue")
    gap_months = calendar_months_between("previous_month", "month")
    change = when(gap_months == 1, revenue - col("previous_revenue"))
    is_lapsing = ~col("next_month").eqNullSafe(add_months("month", 1))
    monthly = checkpointed(
        payer_months(payments)
        .dropna(subset=["month", "subscriber_id"])
        .withColumns(
            {
                "previous_month": lag("month").over(payer_window),
                "previous_revenue": lag("revenue").over(payer_window),
                "next_month": lead("month").over(payer_window),
            }
        )
        .groupBy("partner_id", "month")
        .agg(
            money_total(revenue).alias("revenue"),
            money_total(when(gap_months.isNull(), revenue)).alias("new"),
            money_total(when(gap_months > 1, revenue)).alias("returning"),
            money_total(when(change > 0, change)).alias("expansion"),
            money_total(when(change < 0, -change)).alias("contraction"),
            money_total(when(is_lapsing, revenue)).alias("lapsing"),
        )
    )

    def lagged_amount(column: str, lag_months: int) -> Column:
        return coalesce_zero(
            F.max(when(col("months_later") == lag_months, col(column)))
        )

    return (
        monthly.withColumn("months_later", explode(lit([0, 1])))
        .withColumn("month", add_months("month", "months_later"))
        .filter(col("month") <= latest_month(monthly))
        .groupBy("partner_id", "month")
        .agg(
            lagged_amount("revenue", 1).alias("opening_mrr"),
            lagged_amount("new", 0).alias("new_mrr"),
            lagged_amount("returning", 0).alias("returning_mrr"),
            lagged_amount("expansion", 0).alias("expansion_mrr"),
            lagged_amount("contraction", 0).alias("contraction_mrr"),
            lagged_amount("lapsing", 1).alias("lapsed_mrr"),
            lagged_amount("revenue", 0).alias("closing_mrr"),
        )
    )


def earned_revenue(payments: DataFrame) -> DataFrame:
    """Compute monthly collected, earned and deferred revenue, prorating payments over their billing days.

    Payments are pre-aggregated per partner, day and billing period. Prorated shares are scaled to a common
    denominator across all periods, so the sums stay exact until a single final division.
    """
    period, offset = col("period"), col("offset")

    def days_left_from(day: Column) -> Column:
        return greatest(period - greatest(datediff(day, "paid_on"), lit(0)), lit(0))

    def prorate_revenue(days: Column) -> Column:
        units = days * rules.COMMON_CYCLE_DAYS / period
        return exact_sum(col("revenue") * units) / rules.COMMON_CYCLE_DAYS

    days_left_at_start = days_left_from(col("month"))
    days_left_at_end = days_left_from(add_months("month", 1))
    return (
        filter_paid(payments)
        .groupBy(
            "partner_id",
            col("transaction_date").alias("paid_on"),
            rules.billing_period_days().alias("period"),
        )
        .agg(exact_sum("revenue").alias("revenue"))
        .withColumn(
            "offset",
            explode(
                inclusive_range(
                    0,
                    calendar_months_between("paid_on", date_add("paid_on", period - 1)),
                )
            ),
        )
        .withColumn("month", add_months(month_start("paid_on"), offset))
        .groupBy("partner_id", "month")
        .agg(
            money_total(when(offset == 0, col("revenue"))).alias("collected"),
            prorate_revenue(days_left_at_start - days_left_at_end).alias("earned"),
            prorate_revenue(days_left_at_end).alias("deferred"),
        )
    )


def revenue_retention(
    payments: DataFrame, as_of: date, period_days: int = 365
) -> DataFrame:
    """Compute gross and net revenue retention per partner across the two periods before ``as_of``.

    The cohort is the payers of the prior period. Gross retention caps each payer at their prior revenue;
    net retention includes expansion. Periods default to a year to weight annual and monthly plans equally.
    """
    age_days = datediff(lit(as_of), "transaction_date")
    revenue = col("revenue")
    prior_revenue = col("earlier")
    current_revenue = col("later")
    base = money_total(prior_revenue)
    retained = money_total(least(prior_revenue, current_revenue))
    return (
        filter_paid(payments)
        .filter(col("subscriber_id").isNotNull())
        .withColumn("age", age_days)
        .groupBy("partner_id", "subscriber_id")
        .agg(
            money_total(
                when(col("age").between(period_days + 1, 2 * period_days), revenue)
            ).alias("earlier"),
            money_total(when(col("age").between(1, period_days), revenue)).alias(
                "later"
            ),
        )
        .filter(prior_revenue > 0)
        .groupBy("partner_id")
        .agg(
            count("*").alias("base_payers"),
            count_if(current_revenue > 0).alias("retained_payers"),
            base.alias("base_revenue"),
            percentage(retained, base).alias("gross_retention_pct"),
            percentage(money_total(current_revenue), base).alias("net_retention_pct"),
        )
    )
