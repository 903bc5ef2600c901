from datetime import date

import pytest

from subtide import cli
from subtide.queries.catalog import QUERIES
from tests.support import make_subscriber_row, rows_of, update, write_tables


def test_list_prints_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_query_accepts_as_of_date_and_writes_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        subscribers_raw=[make_subscriber_row("u1", converted="2024-01-05")],
    )
    cli.main(
        [
            "query",
            "billing_schedule",
            data_dir,
            "--as-of=2024-03-05",
            f"--output={tmp_path}/out",
        ]
    )
    due_dates = sorted(
        day for (day,) in rows_of(spark.read.parquet(f"{tmp_path}/out"), "due_date")
    )
    assert due_dates == [date(2024, 1, 5), date(2024, 2, 4), date(2024, 3, 5)]


@pytest.mark.parametrize(
    "arguments, message",
    [
        (
            ["query", "churn_cube", "{folder}", "--as-of=2024-03-05"],
            "does not take --as-of",
        ),
        (["query", "churn_cube", "{folder}"], "PATH_NOT_FOUND"),
        (["sql", "{folder}", "SELECT 1"], "No finished refresh"),
        (["table", "{folder}"], "No table"),
        (["stream", "mrr_monthly", "{folder}", "--root={folder}"], "partners.parquet"),
    ],
)
def test_invalid_usage_exits_with_error_message(spark, tmp_path, arguments, message):
    with pytest.raises(SystemExit, match=message):
        cli.main([argument.format(folder=tmp_path) for argument in arguments])
