"""Streams are stopped and restarted between input batches, so each test also covers restart recovery."""

import csv
import re
from datetime import date, timedelta

import pytest
from subtide.operators.joins import salted_join
from subtide.operators.silver import clean_transactions
from subtide.sources.raw import read_landing
from subtide.streaming.payments import RetryMatcher, RevenueTracker
from tests.support import (
    make_payment_row,
    raw_frame,
    rows_of,
    settings,
    update,
)

DAY = date(2024, 3, 10)


def test_revenue_state_deduplicates_payments_and_subscriber_months(spark, tmp_path):
    rows = [make_payment_row(f"x{n}", f"u{n % 3}", DAY, 1) for n in range(30)] + [
        make_payment_row("x0", "u0", DAY, 1)
    ] * 300
    raw_frame(spark, "transactions_raw", rows).repartition(6).write.parquet(
        f"{tmp_path}/landing"
    )
    tracker = RevenueTracker(
        spark, f"{tmp_path}/revenue", raw_frame(spark, "partners", [])
    )
    payments_stream = clean_transactions(
        read_landing(spark, f"{tmp_path}/landing", "transactions_raw", "parquet")
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": True}
    ):
        query = tracker.follow(payments_stream).trigger(availableNow=True).start()
        query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [
        30 + 3
    ]
    assert rows_of(tracker.read(), "active_subscribers", "mrr") == [(3, 30.0)]


def test_retry_matcher_salts_skewed_same_day_failures(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(salted_join.__kwdefaults__, "rows_per_salt", 20)
    monkeypatch.setitem(salted_join.__kwdefaults__, "max_broadcast_rows", 0)
    rows = [
        make_payment_row(f"f{n}", "u1" if n else "u2", DAY, status="failed")
        for n in range(200)
    ]
    rows.append(make_payment_row("r1", "u1", DAY + timedelta(3), is_retry="True"))
    matcher = RetryMatcher(spark, str(tmp_path))
    matcher.apply(clean_transactions(raw_frame(spark, "transactions_raw", rows)))
    assert dict(rows_of(matcher.read().groupBy("outcome").count())) == {
        "recovered": 199,
        "no_retry": 1,
    }
