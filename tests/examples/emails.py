"""Example data for engagement, email programme and KPI queries, with six shared subscribers."""

import math

from tests.examples import failed_payment, churned_person
from tests.support import make_email_row, make_payment_row, make_subscriber_row

_SIX_SUBSCRIBER_INPUTS = {
    "people": [
        *[make_subscriber_row(f"u{n}") for n in (1, 2, 3, 4, 6)],
        churned_person("u5", None),
    ],
    "emails": [
        make_email_row("e1", "u1", None),
        make_email_row("e2", "u2", None),
        make_email_row("e3", "u3", None, unsubscribed="True"),
        *[make_email_row("e4", "u4", None)] * 2,
        make_email_row("e5", "u4", None, 2),
        make_email_row("e6", "u5", None, 1),
        make_email_row("e7", "u6", None, opened=None),
    ],
    "payments": [
        make_payment_row("x1", "u2", "2024-01-05", 1234.5),
        failed_payment("x2", "u4", "2024-02-05"),
    ],
}
_QUARTILE_LABELS = {
    1: "Q1 - Très faible engagement (0–25 %)",
    2: "Q2 - Faible engagement (25–50 %)",
    3: "Q3 - Bon engagement (50–75 %)",
    4: "Q4 - Fort engagement (75–100 %)",
}


def _trial_assignments(*rows: tuple[str, str, str]) -> list[dict]:
    columns = ("subscriber_id", "assigned_date", "arm")
    return [
        dict(zip(columns, row), assignment_id=index) for index, row in enumerate(rows)
    ]
