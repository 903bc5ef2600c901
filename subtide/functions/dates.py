"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    month,
    sequence,
    timestamp_add,
    translate,
    trunc,
    unix_seconds,
    when,
    year,
)

from subtide.functions.columns import ColumnOrName


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return the month number counted from year zero, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def inclusive_range(start: Column | int, end: Column | int) -> Column:
    """Return the int array ``start..end``, or null if ``end < start`` (where ``sequence`` would count down)."""
    start = lit(start).cast("int")
    end = lit(end).cast("int")
    return when(start <= end, sequence(start, end))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC, as used for ``_ingested_at``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(translate(utc_string, " ", "T"), lit("+00:00"))
