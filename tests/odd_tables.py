"""Small raw tables with many nulls, duplicates, ties, boundary dates and unparseable values.

All data, including the corrupted values, is synthetic.
"""

import random
from datetime import date, timedelta

from tests.support import update

_PARTNERS = [
    "P001",
    "P001",
    "P001",
    "P002",
    "P002",
    "P003",
    "p001",
    "P/4 ?",
    "007",
    "",
    None,
]
_NAMES = ["Alpha", "Alpha", "Béta", "Be\u0301ta", "\uff3a", "\U0001f600", "", None]
_CHANNELS = [
    "direct",
    "direct",
    "referral",
    "paid_social",
    "email_campaign",
    "Referral",
    "",
    None,
]
_PLANS = [
    "monthly",
    "monthly",
    "monthly",
    "quarterly",
    "annual",
    "Monthly",
    "biennial",
    None,
]
_PRICES = [
    "9.90",
    "9.9",
    "9.90",
    "15",
    "30",
    "14.995",
    "1.005",
    " 2.49e1 ",
    "0",
    "-4.90",
    "9,90",
    "NaN",
    None,
]
_STATUSES = [
    "active",
    "active",
    "active",
    "churned",
    "churned",
    "lead",
    "Churned",
    "active ",
    "",
    None,
]
_REASONS = [
    "price",
    " PRICE ",
    "content",
    "payment_failed",
    'too "dear",\nreally \\',
    " ",
    "",
    None,
]
_PAYMENT_STATUSES = ["success"] * 5 + [
    "failed",
    "failed",
    "FAILED",
    "failed ",
    "refunded",
    None,
]
_BOUNDARY_DATES = [
    "2025-03-01",
    "2025-02-28",
    "2025-03-02",
    "2024-12-01",
    "2024-12-02",
    "2025-01-30",
]
_INVALID_DATES = [None, "", " ", "2024-02-30", "05/03/2024", "2024-03", "soon"]


def generate_edge_case_tables(
    seed: int, num_subscribers: int = 120
) -> dict[str, list[dict]]:
    """Generate raw tables keyed by name. One hot subscriber has about a third of the emails and payments."""
    rng = random.Random(seed)
    ids = [f"SUB{index:06d}" for index in range(1, num_subscribers)] + ["SUB1000000"]
    unmatched_ids = [
        None,
        None,
        "",
        "sub000002",
        " 3 ",
        "0",
        "SUB0001000000",
        "SUB999999",
        "sub 4",
        "\u0663",
    ]

    def random_date(
        start_date: date | None = None, range_days: int = 500
    ) -> str | None:
        day = (start_date or date(2023, 11, 1)) + timedelta(
            days=rng.randrange(range_days)
        )
        alt_formats = [
            f"{day:%Y/%m/%d}",
            f" {day.year}-{day.month}-{day.day}T08:15:00Z",
        ]
        edge_case = rng.choice(
            [
                rng.choice(_INVALID_DATES),
                rng.choice(_BOUNDARY_DATES),
                rng.choice(alt_formats),
            ]
        )
        return edge_case if rng.random() < 0.15 else str(day)

    def random_flag(probability: float) -> str | None:
        if rng.random() < probability / 4:
            return rng.choice([None, "1", "True ", "TRUE", ""])
        return str(rng.random() < probability)

    def random_subscriber_id() -> str | None:
        return rng.choices(
            [ids[0], rng.choice(ids[:-15]), rng.choice(unmatched_ids)], [35, 60, 5]
        )[0]

    def make_subscriber(subscriber_id: str) -> dict:
        start = date(2023, 11, 1) + timedelta(days=rng.randrange(480))
        tenure = timedelta(days=rng.choice([-3, 0, 29, 30, 44, 45, 90, 200, 365]))
        return {
            "subscriber_id": subscriber_id,
            "partner_id": rng.choice(_PARTNERS),
            "partner_name": rng.choice(_NAMES),
            "acquisition_channel": rng.choice(_CHANNELS),
            "acquisition_date": random_date(start - timedelta(days=30), 33),
            "conversion_date": random_date(start, 1) if rng.random() < 0.85 else None,
            "plan_type": rng.choice(_PLANS),
            "monthly_amount": rng.choice(_PRICES),
            "status": rng.choice(_STATUSES),
            "churn_date": rng.choice(
                [
                    None,
                    None,
                    random_date(start + tenure, 1),
                    random_date(start + tenure, 1),
                    "9999-12-31",
                ]
            ),
            "churn_reason": rng.choice(_REASONS),
            "country": rng.choice(["FR", "FR", "BE", "fr", None]),
        }

    def make_email(index: int) -> dict:
        return {
            "event_id": f"EML{index}",
            "subscriber_id": random_subscriber_id(),
            "partner_id": rng.choice(_PARTNERS),
            "sent_date": rng.choice(
                [
                    random_date(),
                    random_date(date(2024, 11, 1), 130),
                    random_date(date(2025, 1, 10), 4),
                ]
            ),
            "email_type": rng.choice(
                ["welcome", "reengagement", "upsell", "Upsell ", "", None]
            ),
            "opened": random_flag(0.25),
            "clicked": random_flag(0.12),
            "unsubscribed": random_flag(0.01),
        }

    def make_attempts() -> list[dict]:
        """Generate an initial charge and zero or more retries, usually three days apart."""
        attempt_date = date(2024, 1, 1) + timedelta(
            days=rng.choice([rng.randrange(430), 370 + rng.randrange(15)])
        )
        charge = {
            "subscriber_id": random_subscriber_id(),
            "partner_id": rng.choice(_PARTNERS),
            "amount": rng.choice(_PRICES),
            "payment_method": rng.choice(["card", "card", "sepa", "Card", None]),
            "plan_type": rng.choice(_PLANS),
        }
        rows = []
        while not rows or rng.random() < (
            0.75 if rows[-1]["status"] != "success" else 0.1
        ):
            is_retry = (
                random_flag(0.97) if rows else rng.choice(["False", "False", "0", None])
            )
            status = rng.choice(_PAYMENT_STATUSES + ["failed"] * 6 * bool(rows))
            rows.append(
                {
                    **charge,
                    "transaction_date": random_date(attempt_date, 1),
                    "status": status,
                    "is_retry": is_retry,
                }
            )
            attempt_date += timedelta(days=rng.choice([3] * 10 + [0, 1, 14, 15]))
        return rows

    def make_trial_assignment(index: int) -> dict:
        return {
            "assignment_id": index,
            "subscriber_id": random_subscriber_id(),
            "assigned_date": random_date(
                date(2024, 12, 1) - timedelta(days=91 * rng.randrange(3)), 1
            ),
            "arm": rng.choice(
                ["email", "email", "email", "control", "control", "Email", None]
            ),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + rng.choices(rows, k=len(rows) // 8)
            + [rng.choice(rows)] * (len(rows) // 10)
        )
        return rng.sample(rows, len(rows))

    def make_nightly_updates(rows: list[dict]) -> list[dict]:
        return add_duplicates(
            [
                update(index, rng.choice([2, 3, 15, 16, 31]), row)
                for index, row in enumerate(rows)
            ]
        )

    subscribers = [
        make_subscriber(subscriber_id)
        for subscriber_id in ids + rng.choices(ids, k=num_subscribers // 4)
    ]
    subscribers += [
        {**row, "partner_name": rng.choice(_NAMES)}
        for row in rng.sample(subscribers, 20)
    ]
    attempts = [row for _ in range(6 * num_subscribers) for row in make_attempts()]
    payments = [
        {"transaction_id": f"TX{index}", **row} for index, row in enumerate(attempts)
    ]
    updated_subscribers = [
        make_subscriber(rng.choice([*ids[:30], "SUB700000", "SUB700001"]))
        for _ in range(num_subscribers)
    ]
    updated_txn_ids = [
        f"TX{rng.choice([rng.randrange(60), 90_000 + rng.randrange(30)])}"
        for _ in range(num_subscribers)
    ]
    return {
        "subscribers_raw": add_duplicates(subscribers),
        "email_events_raw": add_duplicates(
            [make_email(index) for index in range(30 * num_subscribers)]
        ),
        "transactions_raw": add_duplicates(payments),
        "subscriber_updates": make_nightly_updates(
            updated_subscribers + rng.sample(subscribers, 30)
        ),
        "transaction_updates": make_nightly_updates(
            [
                {"transaction_id": txn_id, **make_attempts()[0]}
                for txn_id in updated_txn_ids
            ]
        ),
        "reengagement_trial": add_duplicates(
            [make_trial_assignment(index) for index in range(4 * num_subscribers)]
        ),
        "partners": [
            {"partner_id": partner_id, "partner_name": name}
            for partner_id, name in [
                ("P001", "Alpha"),
                ("P002", "Alpha"),
                ("007", "Zed"),
                ("P/4 ?", "Odd"),
            ]
        ],
    }
