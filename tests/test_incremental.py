"""Tests for tables that are updated incrementally, without a full refresh."""

import re
from datetime import date

import pytest

from subtide import cli
from subtide.operators.silver import CLEANERS
from subtide.plans import incremental
from subtide.plans.gold import GOLD_TABLES, build_gold
from subtide.queries.inputs import Inputs
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    make_email_row,
    make_payment_row,
    build_clean_transactions_df,
    make_subscriber_row,
    get_physical_plan,
    rows_of,
    settings,
    update,
    write_tables,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def crash(*_):
    raise OSError("lost the cluster")


@pytest.fixture
def corrections(spark):
    redated_row = make_payment_row("x2", "u1", MARCH, 25)
    late_row = make_payment_row("x4", None, None, 1)
    return build_clean_transactions_df(
        spark,
        [update(1, 2, redated_row), update(2, 2, late_row)],
        "transaction_updates",
    )


RESTATED_ROWS = [
    (JANUARY, "P001", 10.0, 1),
    (MARCH, "P001", 25.0, 1),
    (None, "P001", 6.0, 1),
]


def test_loads_update_gold_and_are_resumable_and_idempotent(
    spark, tmp_path, monkeypatch
):
    def run_load(load_number: int, **tables) -> None:
        data_dir = write_tables(tmp_path / f"load{load_number}", **tables)
        cli.main(["load", str(load_number), data_dir, f"--root={tmp_path}"])

    payment_row = make_payment_row("x1", "u1", JANUARY, 10)
    email_rows = [
        make_email_row("e1", "u1", JANUARY),
        make_email_row("e2", "u2", JANUARY, 1),
    ]
    run_load(
        0,
        subscribers_raw=[make_subscriber_row("u1")] * 2,
        transactions_raw=[payment_row] * 2,
        email_events_raw=email_rows,
    )
    first_updates = {
        "subscriber_updates": [
            update(1, 9, make_subscriber_row("u1", status="churned")),
            update(2, 9, make_subscriber_row("u2")),
        ],
        "transaction_updates": [
            update(1, 9, make_payment_row("x1", "u1", FEBRUARY, 30))
        ],
    }
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental, "build_gold", crash)
        run_load(1, **first_updates)
    with pytest.raises(SystemExit, match="Load 1 .* has to finish"):
        run_load(2)
    run_load(1, **first_updates)
    run_load(
        2,
        transaction_updates=[
            update(2, 3, payment_row),
            update(3, 20, make_payment_row("x2", "u2", MARCH, 5)),
        ],
    )
    run_load(1, **first_updates)
    summaries_df = (
        incremental.IncrementalWarehouse(spark, str(tmp_path))
        .summaries()
        .orderBy("load_number")
    )
    metric_columns = (
        "total_revenue",
        "latest_month",
        "churn_rate_pct",
        "best_channel_avg_ltv",
        "q1_churn",
    )
    assert rows_of(summaries_df, *metric_columns) == [
        (10.0, JANUARY, 0.0, 10.0, 0.0),
        (30.0, FEBRUARY, 50.0, 30.0, 100.0),
        (35.0, MARCH, 50.0, 17.5, 100.0),
    ]


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_avoids_broadcast_joins_on_subscriber_id(
    spark, odd_dir, monkeypatch, name
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(
        get_physical_plan(
            build_gold(
                name,
                {table: Inputs(spark, odd_dir).silver(table) for table in CLEANERS},
            )
        )
    )
    assert not [plan for plan in plans if "BroadcastHashJoin [subscriber_id" in plan]
