"""Test the CSV-to-KPI refresh on synthetic exports with manually calculated expected results."""

import shutil
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from subtide import cli
from subtide.errors import IncompleteRefreshError, UnusableInput
from subtide.plans import refresh as refresh_module
from subtide.plans.refresh import ingest_bronze, open_refresh, run_refresh
from subtide.plans.report import refresh_report
from subtide.queries.revenue import partner_monthly_reports
from subtide.queries.subscribers import subscriber_profile
from subtide.queries.summary import executive_summary
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    count_scanned_rows,
    settings,
    write_tables,
)

REFRESH_TIMESTAMP = "2024-03-05T06:00:00+00:00"
LATER_REFRESH_TIMESTAMP = "2024-04-05T06:00:00+00:00"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

EXPORTS = {
    "subscribers": """\
subscriber_id,partner_id,partner_name,acquisition_channel,acquisition_date,conversion_date,plan_type,\
monthly_amount,status,churn_date,churn_reason,country,note
u1,pa,Alpha,referral,2024-01-01,2024-01-05,monthly,9.90,active,,,FR,an extra column
u2,pa,Alpha,referral,2024-01-02,2024-01-10,monthly,9.90,churned,2024-02-20,price,BE,
u3,pb,Beta,paid_social,2024-01-03,2024-01-15,quarterly,15,churned,2024-02-25,content,FR,
u4,pb,Beta,direct,2024-01-04,2024-02-01,annual,30,active,,,CH,
u5,pa,Alpha,direct,2024-01-05,,,0.0,lead,,,FR,
u6,pb,Beta,referral,2024-02-30,soon,monthly,n/a,Churned,,,CA,
""",
    "email_events": """\
subscriber_id,event_id,partner_id,sent_date,email_type,opened,clicked,unsubscribed
u1,e1,pa,2024-01-06,welcome,True,True,False
u1,e2,pa,2024-01-13,upsell,TRUE,False,False
u2,e3,pa,2024-01-11,welcome,False,False,True
u3,e4,pb,2024-01-16,welcome,True,False,False
u3,e5,pb,2024-01-23,promo_offer,False,False,False
u4,e6,pb,2024-02-02,welcome,true,False,False
u4,e7,pb,2024-02-09,upsell,1,True,False
u5,e8,pa,2024-01-06,welcome,True,False,False
u6,e9,pb,2024-02-10,welcome,,,
""",
    "transactions": """\
transaction_id,subscriber_id,partner_id,transaction_date,amount,status,payment_method,plan_type,is_retry
x1,u1,pa,2024-01-05,9.90,success,card,monthly,False
x2,u1,pa,2024-02-04,9.90,FAILED,card,monthly,False
x3,u1,pa,2024-02-07,9.90,success,card,monthly,True
x4,u2,pa,2024-01-10,9.90,success,sepa,monthly,False
x5,u2,pa,2024-01-20,-4.90,refunded,sepa,monthly,False
x6,u3,pb,2024-01-15,15,failed,wallet,quarterly,False
x7,u4,pb,2024-02-01,30,,card,annual,False
x8,u9,pc,2024-02-11,5,success,card,monthly,False
x9,u4,pb,2024-02-12,oops,success,card,annual,False
""",
}


def write_exports(folder, **overrides) -> dict[str, str]:
    folder.mkdir(exist_ok=True)
    for name, content in {**EXPORTS, **overrides}.items():
        (folder / f"{name}.csv").write_text(content)
    return {name: str(folder / f"{name}.csv") for name in EXPORTS}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("layers")


@pytest.fixture(scope="module")
def refresh(spark, root):
    return run_refresh(
        spark, write_exports(root / "exports"), str(root), REFRESH_TIMESTAMP
    )


def test_refresh_writes_all_tables(refresh, root):
    assert sorted(str(path.relative_to(root)) for path in root.glob("*/*.parquet")) == [
        "bronze/email_events_raw.parquet",
        "bronze/subscribers_raw.parquet",
        "bronze/transactions_raw.parquet",
        "gold/churn_by_segment.parquet",
        "gold/email_churn_correlation.parquet",
        "gold/ltv_by_channel.parquet",
        "gold/mrr_monthly.parquet",
        "silver/email_events.parquet",
        "silver/subscribers.parquet",
        "silver/transactions.parquet",
    ]


def test_cli_refresh_prints_report_and_is_idempotent(refresh, root, spark, capsys):
    expected_totals = rows_of(refresh.control_totals())
    export_args = [
        f"--{name.replace('_', '-')}={path}"
        for name, path in write_exports(root / "again").items()
    ]
    for _ in range(2):
        cli.main(
            [
                "refresh",
                *export_args,
                f"--root={root}/again",
                "--ingested-at=2024-03-05T08:00:00+02:00",
            ]
        )
    report = " ".join(capsys.readouterr().out.split())
    for line in (
        "silver_email_events 9",
        "failure_rate_pct 22.22",
        "total_revenue 64.70 €",
        "gap_pts +100.0",
    ):
        assert line in report
    rerun = open_refresh(spark, f"{root}/again")
    assert rerun.ingested_at == REFRESH_TIMESTAMP
    assert_same_rows(rows_of(rerun.control_totals()), expected_totals)


@pytest.mark.parametrize("resume", [False, True])
def test_failure_before_gold_is_detected_and_recovered(
    spark, tmp_path, monkeypatch, resume
):
    root = str(tmp_path)
    run_refresh(spark, write_exports(tmp_path / "exports"), root, REFRESH_TIMESTAMP)
    updated_csv = (
        EXPORTS["transactions"]
        + "x10,u1,pa,2024-03-05,9.90,success,card,monthly,False\n"
    )
    sources = write_exports(tmp_path / "exports", transactions=updated_csv)

    def simulate_failure(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh_module, "refresh_gold_table", simulate_failure)
        run_refresh(spark, sources, root, LATER_REFRESH_TIMESTAMP)
    with pytest.raises(IncompleteRefreshError):
        open_refresh(spark, root)
    with pytest.raises(IncompleteRefreshError):
        subscriber_profile(spark, root)

    silver_files = set(tmp_path.glob("silver/*/*.parquet"))
    run_refresh(spark, sources, root, LATER_REFRESH_TIMESTAMP, resume=resume)
    assert (set(tmp_path.glob("silver/*/*.parquet")) == silver_files) == resume
    recovered = open_refresh(spark, root)
    assert rows_of(recovered.summary(), "total_revenue", "latest_month") == [
        (74.6, date(2024, 3, 1))
    ]
    for table in [
        *recovered.layers["bronze"].values(),
        *recovered.layers["silver"].values(),
    ]:
        assert set(rows_of(table, "_ingested_at")) == {(LATER_REFRESH_TIMESTAMP,)}


def test_resume_with_different_exports_restarts_refresh(spark, tmp_path):
    run_refresh(
        spark,
        write_exports(tmp_path / "first"),
        str(tmp_path),
        REFRESH_TIMESTAMP,
        through="bronze",
    )
    header_only = EXPORTS["transactions"].splitlines()[0]
    new_sources = write_exports(tmp_path / "second", transactions=header_only)
    resumed = run_refresh(
        spark,
        new_sources,
        str(tmp_path),
        REFRESH_TIMESTAMP,
        through="bronze",
        resume=True,
    )
    assert resumed.tables["bronze_transactions"].count() == 0


def test_invalid_exports_leave_stored_tables_unchanged(refresh, root, spark, tmp_path):
    sources = write_exports(tmp_path, transactions="transaction_id,amount\nx1,9.90\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        run_refresh(spark, sources, str(root), LATER_REFRESH_TIMESTAMP)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_refresh(
            spark,
            {**sources, "transactions": str(tmp_path / "absent.csv")},
            str(root),
            LATER_REFRESH_TIMESTAMP,
        )
    assert open_refresh(spark, str(root)).ingested_at == REFRESH_TIMESTAMP


def test_reloading_only_bronze_leaves_refresh_incomplete(
    refresh, root, spark, tmp_path
):
    root_copy = shutil.copytree(root, tmp_path / "copy")
    ingest_bronze(
        spark,
        write_exports(tmp_path / "exports"),
        str(root_copy),
        LATER_REFRESH_TIMESTAMP,
    )
    with pytest.raises(IncompleteRefreshError):
        open_refresh(spark, str(root_copy))


def test_bronze_ingestion_timestamp_defaults_to_current_utc_time(spark, tmp_path):
    ingest_bronze(spark, write_exports(tmp_path / "exports"), str(tmp_path))
    timestamps_sql = " UNION ".join(
        f"SELECT _ingested_at FROM bronze_{name}" for name in EXPORTS
    )
    ((ingested_at,),) = rows_of(spark.sql(timestamps_sql))
    assert ingested_at.endswith("+00:00")
    assert datetime.now(timezone.utc) - datetime.fromisoformat(ingested_at) < timedelta(
        minutes=10
    )


def test_unclosed_quote_in_last_field_leaves_stored_tables_unchanged(
    refresh, root, spark, tmp_path
):
    expected_totals = rows_of(refresh.control_totals())
    malformed_csv = EXPORTS["transactions"].replace(
        "FAILED,card,monthly,False", 'FAILED,card,monthly,"False'
    )
    with pytest.raises(UnusableInput, match="transactions.csv"):
        run_refresh(
            spark,
            write_exports(tmp_path, transactions=malformed_csv),
            str(root),
            LATER_REFRESH_TIMESTAMP,
        )
    assert rows_of(open_refresh(spark, str(root)).control_totals()) == expected_totals


def test_dimension_reflects_corrected_exports_with_same_timestamp(
    refresh, root, spark, tmp_path
):
    root_copy = str(shutil.copytree(root, tmp_path / "copy"))
    corrected_csv = (
        EXPORTS["subscribers"] + "u7,pa,Alpha,direct,2024-01-05,,,0.0,lead,,,FR,\n"
    )
    run_refresh(
        spark,
        write_exports(tmp_path / "exports", subscribers=corrected_csv),
        root_copy,
        REFRESH_TIMESTAMP,
    )
    assert subscriber_profile(spark, root_copy).count() == 7


def test_partner_reports_read_refresh_output(refresh, root, spark, tmp_path):
    partners_dir = write_tables(
        tmp_path, partners=[{"partner_id": "pa", "partner_name": "Alpha"}]
    )
    reports_df = partner_monthly_reports(spark, str(root), partners_dir=partners_dir)
    assert sorted(rows_of(reports_df, "partner_name", "month")) == [
        ("Alpha", JANUARY),
        ("Alpha", FEBRUARY),
    ]


def test_stored_timestamps_are_read_without_full_scan(refresh, spark):
    timestamps_df = refresh.stored_stamps()
    with settings(spark, {"spark.sql.parquet.columnarReaderBatchSize": 1}):
        assert rows_of(timestamps_df) == [(REFRESH_TIMESTAMP,)]
    assert 0 < count_scanned_rows(timestamps_df) <= len(timestamps_df.inputFiles())


@pytest.mark.parametrize("table", ["bronze/email_events_raw", "silver/transactions"])
@pytest.mark.parametrize(
    "other", ["2023-03-05T06:00:00+00:00", LATER_REFRESH_TIMESTAMP]
)
def test_stored_timestamps_include_single_row_from_another_run(
    refresh, root, spark, tmp_path, table, other
):
    root_copy = shutil.copytree(root, tmp_path / "copy")
    path = f"{root_copy}/{table}.parquet"
    spark.read.parquet(path).limit(1).replace(REFRESH_TIMESTAMP, other).write.mode(
        "append"
    ).parquet(path)
    assert_same_rows(
        rows_of(open_refresh(spark, str(root_copy)).stored_stamps()),
        [(REFRESH_TIMESTAMP,), (other,)],
    )


def test_stored_timestamps_include_blank_duplicate_rows_and_skip_empty_tables(
    spark, tmp_path
):
    def refresh_and_get_timestamps(**exports):
        sources = write_exports(tmp_path / "exports", **{**headers, **exports})
        return rows_of(
            run_refresh(
                spark, sources, str(tmp_path), REFRESH_TIMESTAMP, through="silver"
            ).stored_stamps()
        )

    headers = {name: content.splitlines()[0] for name, content in EXPORTS.items()}
    assert refresh_and_get_timestamps(
        email_events=headers["email_events"] + "\n,,,,,,," * 2
    ) == [(REFRESH_TIMESTAMP,)]
    assert refresh_and_get_timestamps() == []


def test_report_and_control_totals_share_one_scan_per_table(
    refresh, root, spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    scanned_files = []

    def track_scans(action):
        def wrapper(df):
            scanned_files.extend(df.inputFiles())
            return action(df)

        return wrapper

    for action in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, action, track_scans(getattr(dataframe_cls, action))
        )
    reopened = open_refresh(spark, str(root))
    refresh_report(reopened)
    assert [name for name, _, _ in rows_of(reopened.control_totals())] == list(
        reopened.tables
    )
    assert "FileScan" not in get_physical_plan(reopened.control_totals())
    for table in [
        *reopened.layers["bronze"].values(),
        *reopened.layers["silver"].values(),
    ]:
        assert {scanned_files.count(path) for path in table.inputFiles()} == {1}
