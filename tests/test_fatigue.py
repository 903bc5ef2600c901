import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from subtide.operators.campaigns import email_fatigue
from subtide.operators.silver import addressed_emails
from subtide.queries import emails as queries
from tests.support import (
    assert_same_rows,
    make_email_row,
    build_clean_emails_df,
    rows_of,
    get_shuffle_partition_counts,
    write_in_parts,
)


def compute_expected_fatigue(events: list[tuple[str, date, int]]) -> list[tuple]:
    groups = defaultdict(list)
    for subscriber_id, day, score in events:
        groups[
            sum(
                other_id == subscriber_id and 1 <= (day - other_day).days <= 7
                for other_id, other_day, _ in events
            )
        ].append((subscriber_id, score))
    return [
        (
            recent_count,
            len(group),
            len(dict(group)),
            sum(score for _, score in group) / len(group),
            0.0,
        )
        for recent_count, group in groups.items()
    ]


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_shuffle_partitions_scale_with_email_volume(spark, monkeypatch, tasks_per_core):
    monkeypatch.setattr("subtide.session.ROWS_PER_TASK", 10)
    rng = random.Random(3)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    days = [date(2024, 1, 1) + timedelta(n) for n in range(20)]
    events = [
        (rng.choice(["u1", "u2", "u3"]), rng.choice(days), rng.randrange(3))
        for _ in range(9 * num_tasks)
    ]
    rows = [make_email_row(f"e{n}", *event) for n, event in enumerate(events)]
    fatigue_df = email_fatigue(build_clean_emails_df(spark, rows + rows[:num_tasks]))
    assert get_shuffle_partition_counts(fatigue_df, "subscriber_id") == {num_tasks}
    assert_same_rows(rows_of(fatigue_df), compute_expected_fatigue(events))


def test_scan_tasks_scale_with_email_volume(spark, tmp_path, monkeypatch):
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    scan_observation = Observation()

    def addressed_emails_spy(emails_df):
        tagged_df = emails_df.withColumn("task", spark_partition_id() + 1)
        return addressed_emails(
            tagged_df.observe(scan_observation, F.max("task").alias("tasks"))
        )

    monkeypatch.setattr("subtide.session.ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        "subtide.operators.campaigns.addressed_emails", addressed_emails_spy
    )
    events = [
        (f"u{n % 7}", date(2024, 1, 1) + timedelta(n % 20), n % 3)
        for n in range(10 * num_tasks)
    ]
    data_dir = write_in_parts(
        tmp_path,
        10,
        email_events_raw=[
            make_email_row(f"e{n}", *event) for n, event in enumerate(events)
        ],
    )
    assert_same_rows(
        rows_of(queries.email_fatigue(spark, data_dir)),
        compute_expected_fatigue(events),
    )
    assert scan_observation.get["tasks"] == num_tasks
