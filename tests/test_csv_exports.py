"""Tests for reading and writing CSV exports. All edge-case and malformed inputs are synthetic."""

import csv
import io
import random
import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from subtide.errors import UnusableInput
from subtide.operators.silver import CLEANERS
from subtide.plans.refresh import ingest_bronze, refresh_silver
from subtide.queries.inputs import Inputs
from subtide.sources import csv_syntax, large_csv
from subtide.sources.csv_exports import read_raw_csv, write_exports, write_raw_csv
from subtide.sources.schemas import EXPORT_COLUMNS
from tests.support import (
    assert_same_rows,
    make_payment_row,
    build_clean_transactions_df,
    get_physical_plan,
    raw_frame,
    rows_of,
    settings,
)

EDGE_CASE_STRINGS = [
    '"',
    '""',
    ' "a" ',
    "a\\",
    '\\"',
    "\r",
    "a\r\nb",
    "\n",
    " ",
    "\t",
    "#x",
    '",',
    "null",
    "é🙁",
    "x" * 50_000,
]


@pytest.fixture(params=["whole files", "in blocks"])
def read(request, spark):
    """Yield a CSV reader for each mode: one task per file, or large-file splitting with small blocks."""
    split_files = request.param == "in blocks"
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": 1024} if split_files else {}
    ):
        yield partial(read_raw_csv, spark, split_files=split_files)


def write_csv_file(directory, content: str) -> str:
    (directory / "export.csv").write_bytes(content.encode())
    return str(directory / "export.csv")


def test_round_trip_preserves_edge_case_strings(spark, read, tmp_path):
    rows = [(text, text) for text in EDGE_CASE_STRINGS] + [(None, None), ("a", "b")]
    write_raw_csv(
        spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out")
    )
    assert_same_rows(rows_of(read(str(tmp_path / "out"))), rows)


def test_reads_multiline_records_across_block_boundaries(read, tmp_path):
    rng = random.Random(10)
    tokens = ["text", ",", '"', "\n", "\n\n", "a,b\n"]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.choice([1, 3, 9]))) for _ in "ab")
        for _ in range(500)
    ]
    rows.insert(250, ("longer than a block", "x,y\n" * 1000))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([("a", "b"), *rows])
    assert_same_rows(rows_of(read(write_csv_file(tmp_path, buffer.getvalue()))), rows)


def test_large_file_of_single_line_records_is_split_without_shuffle(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1024}):
        df = read_raw_csv(
            spark,
            write_csv_file(tmp_path, "a,b\n" + '1,"x,y"\n' * 2000),
            split_files=True,
        )
        assert df.groupBy(spark_partition_id()).count().count() == 16
        assert df.count() == 2000


def test_handles_bom_crlf_and_empty_fields(read, tmp_path):
    df = read(
        write_csv_file(
            tmp_path,
            '\ufeffa,b c\r\n007, z \r\n\r\n"",\r\n"two\nlines","say ""hi"""\r\n',
        )
    )
    assert df.dtypes == [("a", "string"), ("b c", "string")]
    assert_same_rows(
        rows_of(df), [("007", " z "), (None, None), ("two\nlines", 'say "hi"')]
    )


def test_supports_custom_delimiter(read, tmp_path):
    assert rows_of(read(write_csv_file(tmp_path, "a;b\n9,90;x\n"), sep=";")) == [
        ("9,90", "x")
    ]


def test_preserves_literal_quotes_and_quoted_newlines_with_mixed_line_endings(
    read, tmp_path
):
    rng = random.Random(4)
    rows = []
    content = '"a",b\r\n'

    def random_field() -> tuple[str, str]:
        if rng.random() < 0.4:
            return (rng.choice(['my 7" tablet', '7"', 'x""', "FR"]),) * 2
        value = "".join(
            rng.choices(["a", ",", '"', "\n", "\r\n", "\r"], k=rng.randint(1, 5))
        )
        return value, '"' + value.replace('"', '""') + '"'

    for _ in range(800):
        values, encoded_fields = zip(random_field(), random_field())
        rows.append(values)
        content += ",".join(encoded_fields) + rng.choice(["\n", "\r\n"])
    assert_same_rows(
        rows_of(read(write_csv_file(tmp_path, content + "a,b"))), [*rows, ("a", "b")]
    )


def test_single_line_records_preserve_literal_quotes_and_quoted_carriage_returns(
    spark, tmp_path
):
    df = read_raw_csv(
        spark, write_csv_file(tmp_path, ',b.c\nmy 7" tablet,FR\r\n"x\r",7"\n\n')
    )
    assert df.columns == ["_c0", "b.c"] and rows_of(df) == [
        ('my 7" tablet', "FR"),
        ("x\r", '7"'),
    ]


@pytest.mark.parametrize(
    "record",
    [
        "1",
        "1,2,3",
        '"1"x,2',
        '"a\nb",2,3',
        '"never closed,2',
        '1,"never closed\n3,4\n5,6',
    ],
)
def test_malformed_record_raises_error_with_file_name(read, tmp_path, record):
    with pytest.raises(UnusableInput, match="Malformed CSV record in .*export.csv"):
        read(write_csv_file(tmp_path, f"a,b\n0,0\n{record}\n"))


def test_rejects_oversized_record_caused_by_stray_quotes(read, tmp_path, monkeypatch):
    for module in (csv_syntax, large_csv):
        monkeypatch.setattr(module, "MAX_RECORD_BYTES", 1_000)
    monkeypatch.setattr(F, "collect_list", None)
    with pytest.raises(UnusableInput, match="Malformed CSV record"):
        read(write_csv_file(tmp_path, 'a,b\n1,"stray\n' + "2,3\n" * 500 + '4,7"\n'))


def test_rejects_mismatched_headers(read, tmp_path):
    (tmp_path / "one.csv").write_text('a,b\n"1\n",2\n')
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(UnusableInput, match="does not conform"):
        read(str(tmp_path))


def test_rejects_missing_header(read, tmp_path):
    with pytest.raises(ValueError, match="no header"):
        read(write_csv_file(tmp_path, ""))


def test_typed_values_are_written_in_raw_format(spark, tmp_path):
    rows = [
        make_payment_row("x1", " u1", "2024/3/5", "1.5e1", is_retry="TRUE"),
        make_payment_row("x2", None, "soon", "9,90"),
    ]
    write_exports(
        {"transactions": build_clean_transactions_df(spark, rows).coalesce(1)},
        str(tmp_path),
    )
    (part_file,) = (tmp_path / "transactions_raw.csv").glob("*.csv")
    assert part_file.read_text().splitlines() == [
        ",".join(EXPORT_COLUMNS["transactions"]),
        "x1, u1,P001,2024-03-05,15.0,success,card,monthly,True",
        "x2,,P001,,,success,card,monthly,False",
    ]


def test_cleaning_is_idempotent_across_csv_round_trip(spark, odd_dir, tmp_path):
    silver_tables = {name: Inputs(spark, odd_dir).silver(name) for name in CLEANERS}
    for name, path in write_exports(silver_tables, str(tmp_path)).items():
        dtypes = dict(silver_tables[name].dtypes)
        typed_columns = [
            column for column in EXPORT_COLUMNS[name] if dtypes[column] != "string"
        ]
        recleaned_df = CLEANERS[name](read_raw_csv(spark, path))
        key = EXPORT_COLUMNS[name][0]
        assert_same_rows(
            rows_of(recleaned_df, key, *typed_columns),
            rows_of(silver_tables[name], key, *typed_columns),
        )


@pytest.mark.parametrize("columns", EXPORT_COLUMNS.values(), ids=EXPORT_COLUMNS)
def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys, columns
):
    read_raw_csv(spark, write_csv_file(tmp_path, ",".join(columns) + "\n")).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_bronze_omits_parquet_column_statistics(spark, tmp_path):
    bronze_tables = ingest_bronze(
        spark, {"notes": write_csv_file(tmp_path, "a,b\n1,x\n")}, str(tmp_path), "now"
    )
    assert rows_of(bronze_tables["notes"]) == [("1", "x", "now")]
    (part_file,) = tmp_path.glob("bronze/*/*.parquet")
    assert not any(
        pq.read_metadata(part_file).row_group(0).column(index).is_stats_set
        for index in range(3)
    )


def test_silver_writes_parquet_statistics_for_non_string_columns_only(spark, tmp_path):
    bronze_df = raw_frame(
        spark, "transactions_raw", [make_payment_row("x1", "u1", "2024-03-05", "9.90")]
    )
    silver_df = refresh_silver({"transactions": bronze_df.coalesce(1)}, str(tmp_path))[
        "transactions"
    ]
    (part_file,) = tmp_path.glob("silver/*/*.parquet")
    row_group = pq.read_metadata(part_file).row_group(0)
    has_stats = [
        row_group.column(index).is_stats_set for index in range(row_group.num_columns)
    ]
    assert has_stats == [dtype != "string" for _, dtype in silver_df.dtypes]


def test_parser_checks_for_quotes_once_per_line(spark, tmp_path):
    assert (
        get_physical_plan(
            read_raw_csv(spark, write_csv_file(tmp_path, "a,b\n1,2\n"))
        ).count("Contains(")
        == 1
    )


@pytest.mark.parametrize("sep", [",", ";", "¦"])
def test_field_count_check_is_independent_of_field_content(spark, sep):
    rng = random.Random(5)
    lines = sorted(
        {
            "é" + "".join(rng.choices([sep, "x", "🙁", " ", "\r"], k=rng.randrange(7)))
            for _ in range(300)
        }
    )
    lines += [sep * count for count in (1, 2, 3)]
    lines_df = spark.createDataFrame([(line,) for line in lines], "text string")
    result_df = lines_df.select(
        "text", csv_syntax.CsvLayout(["a", "b", "c"], sep).is_record().alias("fits")
    )
    assert dict(rows_of(result_df)) == {line: line.count(sep) == 2 for line in lines}


@pytest.mark.parametrize("asked", [None, "2"])
def test_ingest_uses_multiple_splits_per_core_unless_overridden(spark, tmp_path, asked):
    conf_key = "spark.sql.files.minPartitionNum"
    num_cores = spark.sparkContext.defaultParallelism
    export_path = write_csv_file(tmp_path, "a,b\n" + "1,x\n" * (400 * num_cores - 1))
    with settings(
        spark,
        {"spark.sql.files.openCostInBytes": 1, **({conf_key: asked} if asked else {})},
    ):
        bronze_tables = ingest_bronze(
            spark, {"notes": export_path}, str(tmp_path), "now"
        )
        assert spark.conf.get(conf_key, None) == asked
    assert len(list(tmp_path.glob("bronze/*/*.parquet"))) == int(asked or 4 * num_cores)
    assert bronze_tables["notes"].count() == 400 * num_cores - 1
