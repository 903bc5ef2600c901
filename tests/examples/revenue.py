"""Examples for the revenue and lifetime value queries."""

from tests.examples import Example, failed_payment, churned_person
from tests.support import make_email_row, make_payment_row, make_subscriber_row

_DUPLICATE_SUBSCRIBER_INPUTS = {
    "people": [
        make_subscriber_row("u1"),
        make_subscriber_row("u1", partner_name="Beta"),
        make_subscriber_row("u2", None),
    ],
    "payments": [
        make_payment_row("x1", "u1", "2024-01-05", 10),
        make_payment_row("x2", "u1", None, -3, status="refunded"),
        make_payment_row("x3", "u9", None, 5, status=None),
        failed_payment("x4", "u2", None),
        make_payment_row("x5", None, None, "9,90"),
    ],
}

EXAMPLES = {
    "partner_lookup": Example(
        **_DUPLICATE_SUBSCRIBER_INPUTS,
        expected=[("u1", "Alpha"), ("u1", "Beta"), ("u2", "Alpha")],
    ),
    "payments_with_partner_name": Example(
        **_DUPLICATE_SUBSCRIBER_INPUTS,
        expected=[
            *[
                ("x1", "u1", "P001", name, "2024-01-05", 10.0)
                for name in ("Alpha", "Beta")
            ],
            *[("x2", "u1", "P001", name, None, -3.0) for name in ("Alpha", "Beta")],
            ("x3", "u9", "P001", None, None, 5.0),
            ("x4", "u2", "P001", "Alpha", None, 0.0),
            ("x5", None, "P001", None, None, None),
        ],
    ),
    "subscriber_ltv": Example(
        **_DUPLICATE_SUBSCRIBER_INPUTS,
        expected=[("u1", 7.0), ("u2", 0.0), ("u9", 5.0), (None, None)],
    ),
    "subscribers_with_ltv": Example(
        **_DUPLICATE_SUBSCRIBER_INPUTS, expected=[("u1", "direct", "basic", 7.0)] * 2
    ),
    "revenue_reconciliation": Example(
        **_DUPLICATE_SUBSCRIBER_INPUTS,
        expected=[("P001", 10.0, 2.0, -3.0, 10.0, 25.0, 7.0)],
    ),
    "mrr_growth": Example(
        payments=[
            make_payment_row("x1", "u1", "2024-01-31", 10),
            make_payment_row("x2", "u1", "2024-02-01", 10),
            make_payment_row("x3", "u2", "2024-01-05", 30, partner_id=None),
            make_payment_row("x4", "u2", "2024-02-05", 40, partner_id=None),
            make_payment_row("x5", "u2", "2024-03-05", 20, partner_id=None),
        ],
        expected=[
            ("P001", "2024-01-01", 10.0, None, None, 25.0, False),
            ("P001", "2024-02-01", 10.0, 0.0, None, 20.0, True),
            ("P001", "2024-03-01", 0.0, -100.0, None, 0.0, False),
            (None, "2024-01-01", 30.0, None, None, 75.0, False),
            (None, "2024-02-01", 40.0, 100 / 3, None, 80.0, False),
            (None, "2024-03-01", 20.0, -50.0, None, 100.0, False),
        ],
    ),
    "mrr_movements": Example(
        payments=[
            make_payment_row("x1", "u1", "2024-01-05", 10),
            make_payment_row("x2", "u1", "2024-02-05", 15),
            make_payment_row("x3", "u1", "2024-03-05", 12),
            make_payment_row("x4", "u2", "2024-01-05", 20),
            make_payment_row("x5", "u2", "2024-03-05", 7),
            make_payment_row("x6", None, "2024-03-05", 99),
        ],
        expected=[
            ("P001", "2024-01-01", 0.0, 30.0, 0.0, 0.0, 0.0, 0.0, 30.0),
            ("P001", "2024-02-01", 30.0, 0.0, 0.0, 5.0, 0.0, 20.0, 15.0),
            ("P001", "2024-03-01", 15.0, 0.0, 7.0, 0.0, 3.0, 0.0, 19.0),
        ],
    ),
    "earned_revenue_monthly": Example(
        payments=[
            make_payment_row("x1", "u1", "2024-01-22", 30),
            make_payment_row("x2", "u1", "2024-02-01", 90, plan_type="quarterly"),
            make_payment_row("x3", "u1", None, 99),
        ],
        expected=[
            ("P001", "2024-01-01", 30.0, 10.0, 20.0),
            ("P001", "2024-02-01", 90.0, 49.0, 61.0),
            ("P001", "2024-03-01", 0.0, 31.0, 30.0),
            ("P001", "2024-04-01", 0.0, 30.0, 0.0),
        ],
    ),
    "committed_mrr_monthly": Example(
        people=[
            churned_person("u1", "2025-01-31", "2024-12-31", monthly_amount="10"),
            make_subscriber_row(
                "u2", "2025-01-15", plan_type="quarterly", monthly_amount="60"
            ),
        ],
        expected=[
            ("P001", "2024-12-01", 1, 10.0),
            ("P001", "2025-01-01", 1, 20.0),
            ("P001", "2025-02-01", 1, 20.0),
        ],
    ),
    "net_revenue_retention": Example(
        payments=[
            make_payment_row("x1", "u1", "2024-02-29", 10),
            make_payment_row("x2", "u1", "2024-03-01", 30),
            make_payment_row("x3", "u2", "2023-03-02", 30),
            make_payment_row("x4", "u2", "2025-03-01", 99),
            make_payment_row("x5", "u3", "2023-03-01", 99),
            make_payment_row("x6", "u3", "2025-02-28", 99),
        ],
        expected=[("P001", 2, 1, 40.0, 25.0, 75.0)],
    ),
    "cohort_ltv_curve": Example(
        people=[
            make_subscriber_row("u1", "2024-12-31"),
            make_subscriber_row("u2", "2024-12-01"),
            make_subscriber_row("u3", "2025-03-01"),
        ],
        payments=[
            make_payment_row("x1", "u1", "2024-10-01", 4),
            make_payment_row("x2", "u1", "2025-02-28", 10),
            make_payment_row("x3", "u2", "2025-02-01", -2),
            make_payment_row("x4", "u1", "2025-03-01", 99),
            make_payment_row("x5", "u1", None, 99),
        ],
        expected=[
            ("direct", "2024-12-01", 0, 2, 4.0, 2.0),
            ("direct", "2024-12-01", 1, 2, 4.0, 2.0),
            ("direct", "2024-12-01", 2, 2, 12.0, 6.0),
        ],
    ),
    "top_accounts_by_channel": Example(
        people=[make_subscriber_row(f"u{n:02}") for n in range(13)],
        payments=[
            make_payment_row(f"x{n}", f"u{n:02}", None, 90 if n == 11 else 10)
            for n in range(12)
        ],
        expected=[
            ("direct", 1, "u11", 90.0, 45.0, 45.0, 10.0),
            *[
                ("direct", n + 2, f"u{n:02}", 10.0, 5.0, 50.0 + 5 * n, 10.0)
                for n in range(9)
            ],
        ],
    ),
    "partner_monthly_reports": Example(
        partners=[{"partner_id": "P001", "partner_name": "Alpha Media"}],
        people=[make_subscriber_row("u1", churn_date="2024-03-01")],
        emails=[
            make_email_row("e1", "u1", "2024-01-31", 1),
            make_email_row("e2", "u1", "2024-01-02"),
            make_email_row("e3", "u1", "2024-02-02", partner_id="p001"),
        ],
        payments=[
            make_payment_row("x1", "u1", "2024-01-05", 10),
            make_payment_row("x2", "u1", "2024-01-06", -4),
            failed_payment("x3", "u1", "2024-03-01"),
            make_payment_row("x4", "u1", None),
        ],
        expected=[
            ("P001", "2024-01-01", "Alpha Media", 1, 1, 0, 2, 0.5, 6.0, 0.0),
            ("P001", "2024-03-01", "Alpha Media", 0, 0, 1, 0, None, 0.0, 10.0),
        ],
    ),
}
