"""Schemas of the raw exports. All columns sourced from CSV files are strings."""

from collections.abc import Iterable

SUBSCRIBER_COLUMNS = (
    "subscriber_id",
    "partner_id",
    "partner_name",
    "acquisition_channel",
    "acquisition_date",
    "conversion_date",
    "plan_type",
    "monthly_amount",
    "status",
    "churn_date",
    "churn_reason",
    "country",
)
EMAIL_COLUMNS = (
    "event_id",
    "subscriber_id",
    "partner_id",
    "sent_date",
    "email_type",
    "opened",
    "clicked",
    "unsubscribed",
)
TRANSACTION_COLUMNS = (
    "transaction_id",
    "subscriber_id",
    "partner_id",
    "transaction_date",
    "amount",
    "status",
    "payment_method",
    "plan_type",
    "is_retry",
)
EXPORT_COLUMNS = {
    "subscribers": SUBSCRIBER_COLUMNS,
    "email_events": EMAIL_COLUMNS,
    "transactions": TRANSACTION_COLUMNS,
}

# Audit column that links bronze and silver rows to the run that loaded them.
INGESTED_AT_COLUMN = "_ingested_at"


def text_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares every column as a string."""
    return ", ".join(f"{name} string" for name in columns)


RAW_SCHEMAS = {
    "subscribers_raw": text_schema(SUBSCRIBER_COLUMNS),
    "email_events_raw": text_schema(EMAIL_COLUMNS),
    "transactions_raw": text_schema(TRANSACTION_COLUMNS),
    "subscriber_updates": f"update_id bigint, exported_at timestamp_ntz, {text_schema(SUBSCRIBER_COLUMNS)}",
    "transaction_updates": f"update_id bigint, exported_at timestamp_ntz, {text_schema(TRANSACTION_COLUMNS)}",
    "subscriber_files": "file_id bigint, file_name string, exported_at timestamp_ntz, content string",
    "partners": "partner_id string, partner_name string, focus string",
    "reengagement_trial": f"assignment_id bigint, {text_schema(['subscriber_id', 'assigned_date', 'arm'])}",
    "retry_trial": "attempt_id bigint, charge_id bigint, "
    + text_schema(
        ["transaction_date", "amount", "status", "payment_method", "plan_type"]
    ),
}
