"""String expressions for normalizing identifiers and formatting display labels."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    format_number,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

from subtide.functions.arithmetic import round_half_up
from subtide.functions.columns import ColumnOrName, as_column

SUBSCRIBER_PREFIX = "SUB"
SUBSCRIBER_DIGITS = 6


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def format_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Return ``prefix`` followed by ``number`` zero-padded to ``width`` digits. Longer numbers are not truncated."""
    digits = as_column(number).cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))


def canonical_subscriber_id(raw_id: ColumnOrName) -> Column:
    """Normalize ids such as ``sub123`` or `` 000123`` to canonical form. Unrecognized formats become null."""
    digits = regexp_extract(
        raw_id, rf"\A *(?i:{SUBSCRIBER_PREFIX})?(?:0(?=\d))*+(\d++) *\z", 1
    )
    return when(digits != "", format_id(SUBSCRIBER_PREFIX, digits, SUBSCRIBER_DIGITS))


def euro_label(amount: ColumnOrName) -> Column:
    """Format an amount in euros, e.g. ``1,234.50 €``."""
    return concat(format_number(round_half_up(amount, 2), 2), lit(" €"))


def count_label(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(count, 0)


def month_label(month: ColumnOrName) -> Column:
    """Format a date as month and year, e.g. ``Mar 2025``."""
    return date_format(as_column(month).cast("timestamp_ntz"), "MMM yyyy")


def signed_label(value: ColumnOrName) -> Column:
    """Format a number with a sign and two decimals, dropping one trailing zero: ``+41.25``, ``-3.5``, ``+0.0``."""
    value = round_half_up(value, 2)
    digits = regexp_replace(format_number(F.abs(value), 2), r"0\z", "")
    return concat(when(value < 0, "-").otherwise("+"), digits)


def stamp_label(stamp: ColumnOrName) -> Column:
    """Format an ISO-8601 UTC timestamp string for display, e.g. ``2025-03-01T00:00:00 UTC``."""
    return concat(substring(stamp, 1, 19), lit(" UTC"))
