"""Read and write CSV exports: UTF-8, comma-delimited, with a header and embedded quotes escaped by doubling."""

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from subtide.errors import UnusableInput
from subtide.functions.columns import map_values
from subtide.session import run_concurrently, get_session, short_scans
from subtide.sources.csv_syntax import CsvLayout
from subtide.sources.large_csv import assemble_records
from subtide.sources.schemas import EXPORT_COLUMNS

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files up to this size are parsed whole, which avoids the extra passes over their lines.
_SMALL_FILE_BYTES = 8 * 2**20


def read_raw_csv(
    spark: SparkSession, path: str, sep: str = ",", split_files: bool | None = None
) -> DataFrame:
    """Read a CSV file or directory as string columns, taking column names from the header.

    Empty fields become null and all other values are preserved. The whole export is validated eagerly:
    a missing path or header, mismatched headers or a malformed record raises an error.

    If every line is a complete record, files are split across tasks without a shuffle. Otherwise
    ``split_files`` controls whether they are split; by default they are if any file is large. The option
    affects neither the returned rows nor validation.
    """
    return read_csv_with_layout(
        spark,
        [path],
        CsvLayout(_parse_header(_read_lines(spark, [path]), path, sep), sep),
        split_files,
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
        "_metadata.file_size",
    )


def read_csv_with_layout(
    spark: SparkSession,
    paths: list[str],
    layout: CsvLayout,
    split_files: bool | None = None,
) -> DataFrame:
    """Read files like :func:`read_raw_csv`, requiring every header to match ``layout``."""
    lines = _read_lines(spark, paths)
    is_line_delimited, max_file_size = _inspect_lines(lines, layout)
    if is_line_delimited:
        return layout.rows_of(lines.filter(~layout.spells_header()))
    if max_file_size > _SMALL_FILE_BYTES if split_files is None else split_files:
        records = assemble_records(lines.drop("file_size"), layout)
    else:
        records = layout.records_of(spark.read.text(paths, wholetext=True))
    if error_message := records.agg(F.min(layout.fault())).first()[0]:
        raise UnusableInput(error_message)
    return layout.rows_of(records.filter(~col("is_header")))


def _parse_header(lines: DataFrame, path: str, sep: str) -> list[str]:
    if len(sep) != 1 or sep in '"\r\n':
        raise UnusableInput(f"{sep!r} cannot separate fields.")
    (first_line,) = lines.filter(col("block") == 0).select("text").first() or [""]
    names = next(csv.reader([first_line.partition("\r")[0]], delimiter=sep))
    if not names or len(set(names)) < len(names):
        raise UnusableInput(f"The export at {path} has no header of distinct names.")
    return names


def _inspect_lines(lines: DataFrame, layout: CsvLayout) -> tuple[bool, int]:
    """Return whether the files can be parsed line by line, and the maximum file size.

    That requires every line to be a valid record, with the header on each file's first line and nowhere else.
    """
    header_line = F.max(when(layout.spells_header(), col("line")))
    first_line = F.min("line")
    is_regular = bool_and(layout.is_record()) & header_line.eqNullSafe(
        when(col("block") == 0, first_line)
    )
    # Hash the file path: grouping by the long path itself would cost as much as validating the lines.
    blocks = lines.groupBy(xxhash64("file"), "block", "file_size").agg(
        is_regular.alias("is_regular")
    )
    return blocks.agg(bool_and("is_regular"), F.max("file_size")).first()


def write_raw_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of CSV files, each with a header, formatting booleans as ``True`` and ``False``."""
    columns = [_cast_to_string(name, dtype).alias(name) for name, dtype in df.dtypes]
    df.select(columns).write.options(**WRITE_OPTIONS).mode(mode).csv(path)


def _cast_to_string(name: str, dtype: str) -> Column:
    if dtype == "boolean":
        return map_values(name, {True: "True", False: "False"})
    return col(name).cast("string")


def write_exports(
    tables: Mapping[str, DataFrame],
    folder: str,
    columns_by_table: Mapping[str, Sequence[str]] = EXPORT_COLUMNS,
) -> dict[str, str]:
    """Overwrite ``<name>_raw.csv`` with the raw columns of each table, and return the paths by table name."""

    def write_export(name: str, table: DataFrame) -> str:
        path = f"{folder}/{name}_raw.csv"
        write_raw_csv(table.select(*columns_by_table[name]), path)
        return path

    spark = get_session(tables)
    with short_scans(spark):
        return run_concurrently(spark, write_export, tables)
