from subtide.operators import ranking
from subtide.operators.engagement import email_churn_correlation
from tests.support import (
    make_email_row,
    build_clean_emails_df,
    make_subscriber_row,
    get_physical_plan,
    rows_of,
    make_subscribers_df,
)


def test_quartile_range_sampling_does_not_recompute_join(spark, monkeypatch):
    plans = []
    original_checkpointed = ranking.checkpointed

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpointed(df)

    monkeypatch.setattr(ranking, "checkpointed", record_plan_and_checkpoint)
    email_churn_correlation(
        make_subscribers_df(spark, [make_subscriber_row("u1")]),
        build_clean_emails_df(spark, [make_email_row("e1", "u1", None)]),
    )
    (range_plan,) = [plan for plan in plans if "rangepartitioning" in plan]
    assert "Join" not in range_plan and "Aggregate" not in range_plan


def test_quartiles_count_duplicate_rows_and_exclude_null_ids(spark):
    def compute_quartiles(emails):
        quartiles_df = email_churn_correlation(
            subscribers_df, build_clean_emails_df(spark, emails)
        )
        return sorted(
            rows_of(
                quartiles_df,
                "open_rate_quartile",
                "avg_open_rate_pct",
                "avg_emails_received",
                "churned_count",
            )
        )

    subscribers_df = make_subscribers_df(
        spark,
        [
            make_subscriber_row("u1"),
            make_subscriber_row("u1"),
            make_subscriber_row("u2", status="churned"),
            make_subscriber_row(None),
        ],
    )
    opened_email = make_email_row("e1", "u1", "2024-02-01", 1)
    emails = [
        opened_email,
        opened_email,
        make_email_row("e2", "u2", None, opened=None),
        make_email_row("e3", None, "2024-02-01"),
    ]
    assert compute_quartiles(emails) == [
        (1, 100.0, 2.0, 0),
        (2, 100.0, 2.0, 0),
        (3, None, 1.0, 1),
    ]
    assert compute_quartiles([]) == []
