"""Test helpers for building small inputs and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from subtide.operators.silver import (
    clean_email_events,
    clean_subscribers,
    clean_transactions,
)
from subtide.sources.schemas import RAW_SCHEMAS

# Disable partition coalescing and automatic broadcast joins so small inputs are planned like large tables.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def raw_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema. Missing columns are null."""
    fields = [field.split() for field in RAW_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in RAW_SCHEMAS:
        pq.write_table(
            raw_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_in_parts(folder: Path, rows_per_file: int, **tables: Sequence[dict]) -> str:
    """Like :func:`write_tables`, but write each table as a directory of small part files."""
    for table_name in RAW_SCHEMAS:
        rows = tables.get(table_name, [])
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True)
        for start in range(0, max(len(rows), 1), rows_per_file):
            pq.write_table(
                raw_table(table_name, rows[start : start + rows_per_file]),
                table_dir / f"{start}.parquet",
            )
    return str(folder)


def raw_frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(raw_table(table_name, rows))


def make_subscribers_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_subscribers(raw_frame(spark, "subscribers_raw", rows))


def build_clean_emails_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_email_events(raw_frame(spark, "email_events_raw", rows))


def build_clean_transactions_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "transactions_raw"
) -> DataFrame:
    return clean_transactions(raw_frame(spark, table_name, rows))


def make_subscriber_row(
    subscriber_id: str, converted: object = "2024-01-05", **overrides
) -> dict:
    """Build a raw subscriber row, defaulting to an active monthly subscriber."""
    defaults = {
        "partner_id": "P001",
        "partner_name": "Alpha",
        "acquisition_channel": "direct",
        "acquisition_date": "2024-01-01",
        "plan_type": "monthly",
        "monthly_amount": "9.90",
        "status": "active",
        "country": "FR",
    }
    return {
        "subscriber_id": subscriber_id,
        "conversion_date": _to_optional_str(converted),
        **defaults,
        **overrides,
    }


def make_email_row(
    event_id: str, subscriber_id: str | None, day: object, score: int = 0, **overrides
) -> dict:
    """Build a raw email event row. ``score`` is 0 for unopened, 1 for opened and 2 for clicked."""
    flags = {
        "opened": str(score > 0),
        "clicked": str(score > 1),
        "unsubscribed": "False",
    }
    keys = {"event_id": event_id, "subscriber_id": subscriber_id, "partner_id": "P001"}
    return {
        **keys,
        "sent_date": _to_optional_str(day),
        "email_type": "newsletter_weekly",
        **flags,
        **overrides,
    }


def make_payment_row(
    transaction_id: str,
    subscriber_id: str | None,
    day: object,
    amount="9.90",
    **overrides,
) -> dict:
    """Build a raw payment row, defaulting to a successful first attempt."""
    defaults = {
        "status": "success",
        "payment_method": "card",
        "plan_type": "monthly",
        "is_retry": "False",
    }
    keys = {
        "transaction_id": transaction_id,
        "subscriber_id": subscriber_id,
        "partner_id": "P001",
    }
    return {
        **keys,
        "transaction_date": _to_optional_str(day),
        "amount": _to_optional_str(amount),
        **defaults,
        **overrides,
    }


def update(update_id: int, export_day: int, row: dict) -> dict:
    """Return the row with an update ID and a nightly export timestamp on ``export_day`` of March 2025."""
    return {
        "update_id": update_id,
        "exported_at": datetime(2025, 3, export_day, 23, 30),
        **row,
    }


def _to_optional_str(value: object) -> str | None:
    return None if value is None else str(value)


def apply_column_function(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: Sequence,
    dtype=pa.string(),
) -> list:
    """Apply a column function to ``values`` and collect the results."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, dtype)}))
    return [row[0] for row in df.select(column_fn("value")).collect()]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df: DataFrame, key_pattern: str) -> set[int]:
    """Return the partition counts of planned shuffles whose keys match the regex ``key_pattern``."""
    shuffles = re.findall(
        r"Exchange \w+partitioning\((.*), (\d+)\)", get_physical_plan(df)
    )
    return {
        int(num_partitions)
        for keys, num_partitions in shuffles
        if re.search(key_pattern, keys)
    }


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by Parquet scans. ``df`` must already have been collected."""

    def sum_scan_rows(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(children.apply(index)) for index in range(children.size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def get_max_partition_row_count(df: DataFrame) -> int:
    """Return the number of rows in the largest partition."""
    return max(
        row_count for _, row_count in rows_of(df.groupBy(spark_partition_id()).count())
    )


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls last, rounding floats in the sort key to tolerate floating-point error."""

    def sort_key(row: tuple) -> list:
        return [
            (cell is None, float(f"{cell:.8g}") if isinstance(cell, float) else cell)
            for cell in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _cells_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the raw tables in ``data_dir`` with DuckDB and return the schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table_name in RAW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def run_queries(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Run queries concurrently. Each future holds the query's schema and rows, or its exception."""

    def run_query(query: Callable) -> tuple[list[tuple[str, str]], list[tuple]]:
        result_df = query(spark, data_dir)
        return result_df.dtypes, rows_of(result_df)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def assert_matches_sql(future: Future, statement: str, data_dir: str) -> None:
    """Assert that a :func:`run_queries` result matches the schema and rows of SQL run on the raw tables."""
    schema, rows = future.result()
    expected_schema, expected_rows = run_sql(statement, data_dir)
    assert schema == expected_schema, f"{schema} != {expected_schema}"
    assert_same_rows(rows, expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
