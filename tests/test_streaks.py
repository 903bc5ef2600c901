import itertools
import random
from datetime import date, timedelta

import pytest

from subtide.operators.streaks import ignored_streaks
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    make_email_row,
    build_clean_emails_df,
    rows_of,
    settings,
    get_shuffle_partition_counts,
)

START_DATE = date(2024, 1, 1)


def compute_expected_streaks(timeline: list[tuple[date, int]]) -> tuple:
    streaks = [
        list(group)
        for is_ignored, group in itertools.groupby(
            timeline, lambda event: event[1] == 0
        )
        if is_ignored
    ]
    longest_streak = max(streaks, key=len, default=[])
    current_length = len(streaks[-1]) if timeline[-1][1] == 0 else 0
    return (
        len(timeline),
        len(streaks),
        len(longest_streak),
        longest_streak[0][0] if longest_streak else None,
        current_length,
    )


@pytest.mark.parametrize("long_timeline", [3, 10_000])
def test_streaks_match_reference_for_split_and_unsplit_timelines(spark, long_timeline):
    rng = random.Random(6)

    def make_timeline(length, open_probability, emails_per_day):
        return [
            (
                START_DATE + timedelta(n // emails_per_day),
                int(rng.random() < open_probability),
            )
            for n in range(length)
        ]

    timelines = {
        "never opens": make_timeline(700, 0.0, 3),
        "always opens": make_timeline(300, 1.0, 3),
        "rarely opens": make_timeline(1500, 0.004, 2),
        "all on one day": make_timeline(1000, 0.02, 1000),
        "often opens": make_timeline(1000, 0.5, 1),
        "equal streaks": [
            (START_DATE + timedelta(n), int(n % 100 == 99)) for n in range(500)
        ],
        **{f"short {n}": make_timeline(rng.randint(1, 6), 0.4, 2) for n in range(40)},
    }
    rows = [
        make_email_row(f"{subscriber_id}/{n:04d}", subscriber_id, day, score)
        for subscriber_id, timeline in timelines.items()
        for n, (day, score) in enumerate(timeline)
    ]
    rows += rng.sample(rows, 500) + [
        make_email_row("undated", "never opens", None, 1),
        make_email_row("nobody", None, START_DATE),
    ]
    rng.shuffle(rows)
    with settings(spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.shuffle.partitions": 48}):
        result = rows_of(
            ignored_streaks(build_clean_emails_df(spark, rows), long_timeline)
        )
    assert_same_rows(
        result,
        [
            (subscriber_id, *compute_expected_streaks(timeline))
            for subscriber_id, timeline in timelines.items()
        ],
    )


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_shuffle_partition_count_scales_with_email_volume(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr("subtide.session.ROWS_PER_TASK", 10)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    rows = [
        make_email_row(f"e{n}", "busy" if n % 2 else f"u{n}", START_DATE)
        for n in range(10 * num_tasks)
    ]
    streaks_df = ignored_streaks(build_clean_emails_df(spark, rows), long_timeline=3)
    assert get_shuffle_partition_counts(streaks_df, "event_id|slice") == {num_tasks}
    assert (
        "busy",
        *compute_expected_streaks([(START_DATE, 0)] * 5 * num_tasks),
    ) in rows_of(streaks_df)
