"""Compare sketch estimates with exact counts and ranks."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from subtide.operators import sketches
from subtide.queries import emails, revenue
from subtide.queries.inputs import Inputs
from tests.support import make_email_row, build_clean_emails_df, rows_of


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    ltv_by_channel = defaultdict(list)
    subscribers_df = revenue.subscribers_with_ltv(spark, data_dir).dropna(
        subset="lifetime_revenue"
    )
    for channel, ltv in rows_of(
        subscribers_df.orderBy("lifetime_revenue"),
        "acquisition_channel",
        "lifetime_revenue",
    ):
        ltv_by_channel[channel].append(ltv)
    estimates = rows_of(revenue.approx_ltv_percentiles(spark, data_dir))
    assert len(estimates) == 5 * len(ltv_by_channel)
    for channel, percentile, count, estimate in estimates:
        assert count == len(ltv_by_channel[channel])
        min_rank = max(math.floor((percentile / 100 - 0.005) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.005) * count) + 1, count)
        assert (
            ltv_by_channel[channel][min_rank - 1]
            <= estimate
            <= ltv_by_channel[channel][max_rank - 1]
        )


def test_detects_all_heavy_hitter_recipients(spark, data_dir):
    grouped_emails = (
        Inputs(spark, data_dir)
        .emails.dropna(subset="subscriber_id")
        .groupBy("partner_id", "subscriber_id")
    )
    exact_counts, partner_totals = {}, Counter()
    for partner, recipient, count in rows_of(grouped_emails.count()):
        exact_counts[partner, recipient] = count
        partner_totals[partner] += count
    heavy_hitters = {
        row[:2]: row[2:]
        for row in rows_of(emails.approx_heavy_recipients(spark, data_dir))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * partner_totals[key[0]]
    } <= set(heavy_hitters)
    for key, (estimate, total) in heavy_hitters.items():
        assert total == partner_totals[key[0]]
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def assert_reach_is_close(estimates, email_rows):
    by_partner_day = defaultdict(list)
    for partner, day, recipient, score in email_rows:
        if recipient is not None and day is not None:
            by_partner_day[partner, day].append((recipient, score))
    assert sorted(map(str, by_partner_day)) == sorted(str(row[:2]) for row in estimates)
    for partner, day, count, reached, engaged in estimates:
        window_rows = [
            row
            for days_ago in range(30)
            for row in by_partner_day.get((partner, day - timedelta(days_ago)), [])
        ]
        assert count == len(window_rows)
        assert reached == pytest.approx(
            len({subscriber_id for subscriber_id, _ in window_rows}), rel=0.05
        )
        assert engaged == pytest.approx(
            len({subscriber_id for subscriber_id, score in window_rows if score}),
            rel=0.05,
        )


REACH_INPUT_COLUMNS = ("partner_id", "sent_date", "subscriber_id", "engagement_score")


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_rolling_30_day_reach_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    email_rows = rows_of(Inputs(spark, data_dir).emails, *REACH_INPUT_COLUMNS)
    assert_reach_is_close(
        rows_of(emails.approx_email_reach(spark, data_dir)), email_rows
    )


def test_reach_above_sketch_size_is_within_tolerance_and_ignores_duplicates(spark):
    rng = random.Random(5)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in (0, 1, 2, 29, 30, 45)]
    rows = [
        make_email_row(f"e{n}", f"u{rng.randrange(40_000)}", rng.choice(days), n % 2)
        for n in range(60_000)
    ]
    emails_df = build_clean_emails_df(spark, rows).repartition(3)
    reach_df = sketches.rolling_reach(emails_df).orderBy("sent_date")
    assert_reach_is_close(rows_of(reach_df), rows_of(emails_df, *REACH_INPUT_COLUMNS))

    duplicated_df = emails_df.union(
        emails_df.filter(col("event_id") > "e3")
    ).repartition(7)
    reach_with_duplicates_df = sketches.rolling_reach(duplicated_df).orderBy(
        "sent_date"
    )
    assert rows_of(reach_with_duplicates_df, "reached", "engaged") == rows_of(
        reach_df, "reached", "engaged"
    )
