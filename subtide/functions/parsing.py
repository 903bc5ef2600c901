"""Parse raw export strings into typed values. Malformed input becomes null instead of failing the job.

Spark's casts are both too lenient (accepting ``2024-03`` as a date, ``1.5d`` as a number, ``yes`` as a boolean)
and too strict (rejecting ``2024/03/05``), so input is validated by regex and the cast only converts it.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

from subtide.functions.columns import ColumnOrName, as_column

_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_TIME_PATTERN = rf"{_HOUR_PATTERN}:[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_PATTERN}(?::?[0-5]\d)?)?"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_LENIENT_DATE_PATTERN = (
    rf"\A *(?!0000)(\d{{4}})([-/ ])(\d\d?)\2(\d\d?)(?:[ T]{_TIME_PATTERN})? *\z"
)
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,15}\.\d++\z"
_LENIENT_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def safe_date(text: ColumnOrName) -> Column:
    """Parse year, month and day separated by ``-``, ``/`` or a space. A valid trailing time is ignored."""
    text = as_column(text)
    iso_date = when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_LENIENT_DATE_PATTERN),
        regexp_replace(text, _LENIENT_DATE_PATTERN, "$1-$3-$4"),
    )
    return iso_date.try_cast("date")


def safe_double(text: ColumnOrName) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    text = as_column(text)
    value = text.try_cast("double")
    is_valid = text.rlike(_PLAIN_NUMBER_PATTERN) | (
        text.rlike(_LENIENT_NUMBER_PATTERN) & (F.abs(value) < float("inf"))
    )
    return when(is_valid, value)


def equals_ignore_case(text: ColumnOrName, word: str) -> Column:
    """Compare ``text`` to a short ASCII ``word`` case-insensitively, without trimming. Nulls are preserved.

    Unlike ``lower(text)``, matching against all case variants needs no per-row allocation and supports
    Parquet predicate pushdown.
    """
    case_variants = {
        "".join(letters) for letters in product(*zip(word.lower(), word.upper()))
    }
    return as_column(text).isin(sorted(case_variants))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean, preserving nulls. Only ``true`` (any case) is true, not ``1``, ``yes`` or padded strings."""
    return equals_ignore_case(text, "true")


def is_missing(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null or empty. Whitespace-only strings do not count as missing."""
    text = as_column(text)
    return text.isNull() | (text == "")
