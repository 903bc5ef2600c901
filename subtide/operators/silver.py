"""Row-level transforms from bronze strings to typed silver tables, and filters shared by reports."""

from datetime import date, datetime, timezone
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from subtide.functions import rules
from subtide.functions.parsing import parse_flag, safe_date, safe_double
from subtide.sources.schemas import INGESTED_AT_COLUMN, SUBSCRIBER_COLUMNS

# Bronze lineage columns, passed through to silver when present.
LINEAGE_COLUMNS = (
    "update_id",
    "exported_at",
    "file_id",
    "source_rows",
    INGESTED_AT_COLUMN,
)


def current_utc_timestamp() -> str:
    """Return the current UTC time as an ISO-8601 string."""
    return datetime.now(timezone.utc).isoformat()


def add_ingestion_timestamp(df: DataFrame, ingested_at: str | None = None) -> DataFrame:
    """Add the ingestion timestamp column, defaulting to the current UTC time."""
    return df.withColumn(
        INGESTED_AT_COLUMN, lit(ingested_at or current_utc_timestamp())
    )


def clean_subscribers(bronze: DataFrame) -> DataFrame:
    """Parse the dates and price, and add ``segment`` and ``is_converted``.

    Despite its name, ``monthly_amount`` is the price per billing period, so annual plans count as premium.
    """
    return _clean(bronze, _subscriber_columns())


def clean_email_events(bronze: DataFrame) -> DataFrame:
    """Parse the date and flags, and add ``engagement_score``."""
    return _clean(bronze, _email_columns())


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Parse the date, amount and retry flag, and add ``is_failed`` and the collected ``revenue``."""
    return _clean(bronze, _transaction_columns())


CLEANERS = {
    "subscribers": clean_subscribers,
    "email_events": clean_email_events,
    "transactions": clean_transactions,
}


def _clean(bronze: DataFrame, columns: tuple[Column | str, ...]) -> DataFrame:
    """Select ``columns`` and any lineage columns in one projection, so every rule reads the raw strings."""
    return bronze.select(
        *columns, *[name for name in LINEAGE_COLUMNS if name in bronze.columns]
    )


@cache
def _subscriber_columns() -> tuple[Column | str, ...]:
    price = safe_double("monthly_amount")
    return (
        *SUBSCRIBER_COLUMNS[:4],
        *[
            safe_date(name).alias(name)
            for name in ("acquisition_date", "conversion_date", "churn_date")
        ],
        "plan_type",
        price.alias("monthly_amount"),
        "status",
        "churn_reason",
        "country",
        rules.value_segment(price).alias("segment"),
        rules.is_converted("conversion_date").alias("is_converted"),
    )


@cache
def _email_columns() -> tuple[Column | str, ...]:
    flags = {name: parse_flag(name) for name in ("opened", "clicked", "unsubscribed")}
    return (
        "event_id",
        "subscriber_id",
        "partner_id",
        safe_date("sent_date").alias("sent_date"),
        "email_type",
        *[flag.alias(name) for name, flag in flags.items()],
        rules.engagement_score(flags["opened"], flags["clicked"]).alias(
            "engagement_score"
        ),
    )


@cache
def _transaction_columns() -> tuple[Column | str, ...]:
    amount = safe_double("amount")
    return (
        "transaction_id",
        "subscriber_id",
        "partner_id",
        safe_date("transaction_date").alias("transaction_date"),
        amount.alias("amount"),
        "status",
        "payment_method",
        "plan_type",
        parse_flag("is_retry").alias("is_retry"),
        rules.is_failed("status").alias("is_failed"),
        rules.collected_revenue("status", amount).alias("revenue"),
    )


def build_dimension(raw_subscribers: DataFrame) -> DataFrame:
    """Deduplicate the raw export to one typed row per subscriber.

    The export has no update timestamp, so the row furthest along the lifecycle is kept: the latest churn
    date, then the latest conversion date, then the greatest raw values as a tie-breaker. Values from
    different rows are never merged. ``source_rows`` is the row count before deduplication.
    """
    sort_key = struct(
        safe_date("churn_date").alias("_churned"),
        safe_date("conversion_date").alias("_converted"),
        *SUBSCRIBER_COLUMNS[1:],
    )
    deduplicated = (
        raw_subscribers.filter(col("subscriber_id").isNotNull())
        .groupBy("subscriber_id")
        .agg(F.max(sort_key).alias("winner"), count("*").alias("source_rows"))
    )
    return clean_subscribers(
        deduplicated.select("subscriber_id", "winner.*", "source_rows")
    )


def filter_converted(subscribers: DataFrame) -> DataFrame:
    """Exclude unconverted leads, who cannot churn and would inflate retention metrics."""
    return subscribers.filter("is_converted")


def filter_started_before(subscribers: DataFrame, as_of: date) -> DataFrame:
    """Keep subscriptions that started before ``as_of`` and have no churn date earlier than conversion."""
    conversion_date = col("conversion_date")
    churn_date = col("churn_date")
    return subscribers.filter(
        (conversion_date < as_of) & coalesce(churn_date >= conversion_date, lit(True))
    )


def filter_paid(payments: DataFrame) -> DataFrame:
    """Keep payments with positive revenue, excluding failures, trials, refunds and unparseable amounts."""
    return payments.filter(rules.is_paid())


def distinct_payments(payments: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate payments, returning ``transaction_id`` and the given columns.

    Rows that share an ID are redelivered duplicates, so ``distinct`` over the selected columns is enough.
    """
    return payments.select("transaction_id", *columns).distinct()


def addressed_emails(emails: DataFrame) -> DataFrame:
    """Keep emails with a non-null recipient and sent date, as required for per-subscriber timelines."""
    return emails.filter(
        col("subscriber_id").isNotNull() & col("sent_date").isNotNull()
    )
