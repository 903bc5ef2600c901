"""Examples for the data quality audits. The malformed values are intentional."""

from tests.examples import Example, failed_payment, churned_person
from tests.support import make_email_row, make_payment_row, make_subscriber_row

EXAMPLES = {
    "cast_loss_audit": Example(
        people=[
            make_subscriber_row("u1", " ", monthly_amount="9,90"),
            make_subscriber_row("u2", "", acquisition_date="2024-02-30"),
        ],
        emails=[
            make_email_row("e1", "u1", "2024/3/5", opened="1"),
            make_email_row("e2", "u1", None, opened="0"),
        ],
        payments=[make_payment_row("x1", "u1", "soon", "1e1", is_retry="TRUE")],
        expected=[
            ("subscribers_raw", "acquisition_date", 1, 0, 1, "2024-02-30"),
            ("subscribers_raw", "conversion_date", 0, 1, 1, " "),
            ("subscribers_raw", "churn_date", 0, 2, 0, None),
            ("subscribers_raw", "monthly_amount", 1, 0, 1, "9,90"),
            ("email_events_raw", "sent_date", 1, 1, 0, None),
            ("email_events_raw", "opened", 0, 0, 2, "0"),
            ("email_events_raw", "clicked", 2, 0, 0, None),
            ("email_events_raw", "unsubscribed", 2, 0, 0, None),
            ("transactions_raw", "transaction_date", 0, 0, 1, "soon"),
            ("transactions_raw", "amount", 1, 0, 0, None),
            ("transactions_raw", "is_retry", 1, 0, 0, None),
        ],
    ),
    "key_integrity_audit": Example(
        partners=[{"partner_id": "P001", "partner_name": "Alpha"}],
        people=[
            make_subscriber_row("u1"),
            make_subscriber_row("u1"),
            churned_person("u1", None),
            make_subscriber_row("u2", partner_id="P009"),
        ],
        emails=[
            *[make_email_row("e1", "u1", None)] * 2,
            make_email_row("e2", None, None),
            make_email_row("e3", "u9", None),
        ],
        payments=[
            make_payment_row("x1", "u2", None),
            make_payment_row("x2", "u1", None, partner_id=None),
        ],
        expected=[
            ("subscribers_raw", 4, 1, 1, 0, 0, 1, 0),
            ("email_events_raw", 4, 1, 0, 1, 1, 0, 0),
            ("transactions_raw", 2, 0, 0, 0, 0, 1, 1),
        ],
    ),
    "subscriber_id_repair": Example(
        people=[make_subscriber_row("SUB000012")],
        emails=[
            make_email_row(f"e{n}", raw_id, None)
            for n, raw_id in enumerate(["sub12", "sub12", "SUB000012", None])
        ],
        payments=[
            make_payment_row(f"x{n}", raw_id, None)
            for n, raw_id in enumerate(["sub12", " 0012 ", "1234567", "sub 12"])
        ],
        expected=[
            ("sub12", "SUB000012", True, 2, 1),
            (" 0012 ", "SUB000012", True, 0, 1),
            ("1234567", "SUB1234567", False, 0, 1),
            ("sub 12", None, False, 0, 1),
        ],
    ),
    "subscriber_rule_violations": Example(
        people=[
            *[make_subscriber_row("u1", "2023-12-31")] * 2,
            churned_person("u2", "2024-01-04"),
            churned_person("u3", None),
            make_subscriber_row("u4", churn_date="2025-02-28"),
            make_subscriber_row("u5", churn_date="2025-03-01"),
            make_subscriber_row("u6", status="lead"),
            make_subscriber_row("u7", None, status="lead"),
            make_subscriber_row("u8", None, status="lead"),
            make_subscriber_row("u9", status=None),
        ],
        payments=[make_payment_row("x1", "u7", None), failed_payment("x2", "u8", None)],
        expected=[
            ("u1", "converted_before_acquired", 2),
            ("u2", "churned_before_converted", 1),
            ("u3", "churned_without_date", 1),
            ("u4", "active_after_churn", 1),
            ("u6", "converted_lead", 1),
            ("u7", "paying_unconverted", 1),
            ("u9", "unknown_status", 1),
        ],
    ),
}
