"""Small synthetic exports with hand-calculated expected results for each query.

They cover the boundary dates, ties and nulls in each definition. The export cutoff date is 2025-03-01.
"""

from tests.support import make_payment_row, make_subscriber_row


class Example:
    """A query's raw input tables and ``expected`` rows, with dates and timestamps as strings."""

    def __init__(
        self, *, expected: list[tuple], people=(), emails=(), payments=(), **others
    ):
        self.expected = expected
        self.tables = dict(
            others,
            subscribers_raw=people,
            email_events_raw=emails,
            transactions_raw=payments,
        )


def churned_person(
    subscriber_id: str,
    churn_date: str | None,
    converted_on: str = "2024-01-05",
    **overrides
) -> dict:
    return make_subscriber_row(
        subscriber_id,
        converted_on,
        status="churned",
        churn_date=churn_date,
        **overrides
    )


def failed_payment(
    transaction_id: str, subscriber_id: str, payment_date: str | None, **overrides
) -> dict:
    return make_payment_row(
        transaction_id, subscriber_id, payment_date, 10, status="failed", **overrides
    )


def retry_payment(
    transaction_id: str,
    subscriber_id: str,
    payment_date: str,
    status: str = "success",
    amount=10,
) -> dict:
    return make_payment_row(
        transaction_id,
        subscriber_id,
        payment_date,
        amount,
        status=status,
        is_retry="True",
    )
