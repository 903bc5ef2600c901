"""Parse partner CSV uploads, stored as text in a table with one row per file.

Each file has its own header, so Spark's CSV reader, which expects a single schema, cannot be used.
The files are split into records and fields with regular expressions instead. Malformed quoting only
affects rows from the same file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
)

from subtide.sources.csv_syntax import QUOTED_FIELD_PATTERN, split_fields, unquoted
from subtide.sources.schemas import SUBSCRIBER_COLUMNS

_FIELD_PATTERN = rf"(?>{QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _split_files(files: DataFrame) -> DataFrame:
    """Return one row per file, with its column names in ``header`` and its unparsed data rows in ``records``."""
    content = regexp_replace("content", "\\A\ufeff", "")
    lines = array_remove(regexp_extract_all(content, lit(_RECORD_PATTERN), 1), "")
    header = transform(split_fields(get("lines", 0)), unquoted)
    return files.select("file_id", lines.alias("lines")).select(
        "file_id",
        coalesce(header, array()).alias("header"),
        F.slice("lines", 2, size("lines")).alias("records"),
    )


def _header_positions(columns: Sequence[str]) -> Column:
    """Return the 1-based position of each column's first occurrence in ``header``, or 0 if it is missing."""
    return transform(
        lit(list(columns)), lambda name: array_position("header", name).cast("int")
    )


def parse_uploads(
    files: DataFrame, columns: Sequence[str] = SUBSCRIBER_COLUMNS
) -> DataFrame:
    """Return one row per record, mapping fields to ``columns`` by the names in the file's header.

    Unknown columns are ignored; missing columns and empty fields are null. A record whose field count differs
    from the header's is flagged ``is_ragged``: its fields are unreliable, and its raw text is kept in ``record``.
    """
    records = (
        _split_files(files)
        .select(
            "file_id",
            "records",
            size("header").alias("width"),
            _header_positions(columns).alias("positions"),
        )
        # posexplode_outer stops the optimizer from inferring a filter that would split every file twice.
        .select(
            "file_id",
            "width",
            "positions",
            posexplode_outer("records").alias("index", "record"),
        )
        .filter(col("record").isNotNull())
        # Repartition by record so that one very large file does not skew the remaining work.
        .repartition("file_id", "index")
        .withColumn("fields", split_fields(col("record")))
    )
    is_ragged = size("fields") != col("width")
    mapped_records = records.select(
        "file_id",
        (col("index") + 1).alias("record_number"),
        is_ragged.alias("is_ragged"),
        when(is_ragged, col("record")).alias("record"),
        *[
            get("fields", get("positions", index) - 1).alias(name)
            for index, name in enumerate(columns)
        ],
    )
    return mapped_records.withColumns(
        {name: nullif(unquoted(col(name)), lit("")) for name in columns}
    )


def schema_drift(
    files: DataFrame, columns: Sequence[str] = SUBSCRIBER_COLUMNS
) -> DataFrame:
    """Report each file's missing and extra columns, whether columns are reordered, and its ragged record count."""
    expected_columns = lit(list(columns))
    matched_positions = array_remove(_header_positions(columns), 0)
    extra_columns = F.filter(
        "header", lambda name: ~array_contains(expected_columns, name)
    )
    ragged_records = F.filter(
        "records", lambda record: size(split_fields(record)) != size("header")
    )
    return _split_files(files).select(
        "file_id",
        array_join(array_except(expected_columns, "header"), ",").alias(
            "missing_columns"
        ),
        array_join(extra_columns, ",").alias("extra_columns"),
        (matched_positions != sort_array(matched_positions)).alias("is_reordered"),
        size("records").cast("long").alias("record_count"),
        size(ragged_records).cast("long").alias("ragged_count"),
    )
