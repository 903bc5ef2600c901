"""Compare upload parsing with Python's CSV reader. The edge-case and malformed files are synthetic."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from subtide.plans.intake import ingest_uploads
from subtide.queries.audits import file_schema_drift
from subtide.sources.schemas import SUBSCRIBER_COLUMNS
from tests.support import assert_same_rows, raw_frame, rows_of, write_tables

EDGE_CASE_CSV_CONTENTS = [
    "",
    "\ufeff",
    "\n\r\n",
    "subscriber_id,country",
    '\ufeff\n\n"country",subscriber_id\r\nFR,u1\r\n\r\n"",""\r\n,\r\nBE,u2',
    "subscriber_id,status,subscriber_id,STATUS, country,,note,note\nfirst,a,second,b,c,d,e,f\n",
    'subscriber_id\n""\n \nu1\n',
    'subscriber_id,churn_reason\nu1,"a\n\nb\r\nc, ""d"" \\"\nu2\nu3,x,y\nu4,5" disk\nu4,5" disk\n',
    'subscriber_id,churn_reason\nu1,"' + 'a"",\n' * 20_000 + '"\n',
    "subscriber_id" + ",more" * 5_000 + "\nu1" + ',""' * 5_000,
]


def generate_random_csv(rng: random.Random) -> str:
    header = rng.sample([*SUBSCRIBER_COLUMNS, "note", "Country"], rng.randint(2, 14))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(header)
    for _ in range(rng.randint(0, 8)):
        num_fields = len(header) + rng.choice([0, 0, 0, 0, 1, -1])
        tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\"]
        writer.writerow(
            [
                "".join(rng.choices(tokens, k=rng.randint(0, 4)))
                for _ in range(num_fields)
            ]
        )
    return buffer.getvalue()


def make_file_rows(contents) -> list[dict]:
    return [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]


@pytest.fixture(scope="module", params=["sample", "made up"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    rng = random.Random(4)
    files = make_file_rows(
        EDGE_CASE_CSV_CONTENTS + [generate_random_csv(rng) for _ in range(200)]
    )
    return write_tables(tmp_path_factory.mktemp("uploads"), subscriber_files=files)


def parse_subscriber_files(data_dir):
    for file in pq.read_table(f"{data_dir}/subscriber_files.parquet").to_pylist():
        rows = [
            row
            for row in csv.reader(
                io.StringIO(file["content"].removeprefix("\ufeff"), "")
            )
            if row
        ]
        yield file["file_id"], rows[0] if rows else [], rows[1:]


def test_schema_drift_report_matches_python_csv_reader(spark, data_dir):
    expected = []
    for file_id, header, records in parse_subscriber_files(data_dir):
        column_indices = [
            header.index(name) for name in SUBSCRIBER_COLUMNS if name in header
        ]
        missing_columns = ",".join(
            name for name in SUBSCRIBER_COLUMNS if name not in header
        )
        extra_columns = ",".join(
            name for name in header if name not in SUBSCRIBER_COLUMNS
        )
        ragged_count = sum(len(record) != len(header) for record in records)
        expected.append(
            (
                file_id,
                missing_columns,
                extra_columns,
                column_indices != sorted(column_indices),
                len(records),
                ragged_count,
            )
        )
    assert_same_rows(rows_of(file_schema_drift(spark, data_dir)), expected)


def test_ingestion_quarantines_ragged_records_and_tolerates_malformed_files(
    spark, tmp_path
):
    contents = [
        'subscriber_id,country\n"never closed,FR\nu0,"x"y\n',
        "subscriber_id,country\nu1,FR\nu2\nu3,BE,x",
    ]
    ingest_uploads(
        raw_frame(spark, "subscriber_files", make_file_rows(contents)),
        str(tmp_path),
        "stamp",
    )
    accepted_df = spark.read.parquet(
        f"{tmp_path}/bronze/subscriber_files_raw.parquet"
    ).filter("file_id = 1")
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/quarantine/subscriber_files.parquet"
    ).filter("file_id = 1")
    assert rows_of(accepted_df, "subscriber_id", "country", "_ingested_at") == [
        ("u1", "FR", "stamp")
    ]
    assert_same_rows(
        rows_of(quarantined_df), [(1, 2, "u2", "stamp"), (1, 3, "u3,BE,x", "stamp")]
    )
