"""Column expressions for CSV parsing and validation, shared by all export readers.

A field that starts with a quote ends at the next quote that is not doubled, and may contain any character. Any
other field ends at the next separator or line ending, and quotes in it are literal. Each line may end in LF or
CRLF, and empty lines between records are skipped.

Spark's CSV reader is not used because it accepts a file that ends inside a quoted field, silently losing all
records after an unclosed quote, and because it rewrites line breaks within fields.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    find_in_set,
    get,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    when,
)

# Possessive quantifiers keep the regex engine from recursing, so fields and records may be of any length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'

# Each record must fit in memory. Larger records are assumed to be caused by a stray quote and are rejected.
MAX_RECORD_BYTES = 16 * 2**20


def split_fields(
    record: Column, sep: str = ",", has_quote: Column | None = None
) -> Column:
    """Split a record into fields without unquoting them. Pass ``has_quote``, if known, to skip the quote scan."""
    has_quote = record.contains('"') if has_quote is None else has_quote
    field_and_separator = (
        rf"({QUOTED_FIELD_PATTERN}|[^{re.escape(sep)}]*+){re.escape(sep)}"
    )
    quote_aware_split = regexp_extract_all(
        concat(record, lit(sep)), lit(field_and_separator), 1
    )
    return when(has_quote, quote_aware_split).otherwise(split(record, re.escape(sep)))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes if the field is quoted."""
    return when(field.startswith('"') & field.endswith('"'), _unquote(field)).otherwise(
        field
    )


def _unquote(field: Column) -> Column:
    return replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))


@dataclass(frozen=True)
class CsvLayout:
    """The header and separator of an export. Its expressions operate on a ``text`` column with no trailing LF."""

    names: Sequence[str]
    sep: str = ","

    def is_record(self) -> Column:
        """Return whether the text is empty or one complete record with the expected field count."""
        text = col("text")
        num_bytes = octet_length("text")
        pattern = rf"\A{self._field}(?:{self._separator}{self._field}){{{len(self.names) - 1}}}\r?\z"
        matches_layout = when(text.contains('"'), text.rlike(pattern)).otherwise(
            self._field_count() == len(self.names)
        )
        return (matches_layout & (num_bytes <= MAX_RECORD_BYTES)) | _is_empty_line()

    def spells_header(self) -> Column:
        """Return whether the text matches the header, with each column name quoted or unquoted."""
        name_variants = [
            (name, '"' + name.replace('"', '""') + '"') for name in self.names
        ]
        field_patterns = [
            "(?:" + "|".join(map(re.escape, variants)) + ")"
            for variants in name_variants
        ]
        prefix_matches = col("text").startswith(self.names[0]) | col("text").startswith(
            '"'
        )
        return prefix_matches & col("text").rlike(
            rf"\A{self._separator.join(field_patterns)}\r?\z"
        )

    def opens_quote(self) -> Column:
        """Return whether the line ends inside a quoted field, assuming it starts a record."""
        pattern = rf'\A(?:{self._field}{self._separator})*+"{_QUOTED_CONTENT_PATTERN}\z'
        return col("text").contains('"') & col("text").rlike(pattern)

    def closes_quote(self) -> Column:
        """Return whether the line ends its record, assuming it starts inside a quoted field."""
        pattern = (
            rf'\A{_QUOTED_CONTENT_PATTERN}"(?:{self._separator}{self._field})*+\r?\z'
        )
        return col("text").contains('"') & col("text").rlike(pattern)

    def records_of(self, files: DataFrame) -> DataFrame:
        """Split files read with ``wholetext`` into records with columns ``file``, ``is_header`` and ``text``."""
        record_pattern = rf"{self._field}(?:{self._separator}{self._field})*+\r?"
        # Malformed input is emitted line by line and rejected during validation.
        pattern = rf'(?:\A\x{{FEFF}})?+([^"\n]*+|{record_pattern}|[^\n]*+)(?:\n|\z)'
        exploded = posexplode_outer(regexp_extract_all("value", lit(pattern), 1)).alias(
            "number", "text"
        )
        records = files.select(col("_metadata.file_path").alias("file"), exploded)
        return records.select("file", (col("number") == 0).alias("is_header"), "text")

    def fault(self) -> Column:
        """Return an error message with the file path for a record from :meth:`records_of`, or null if valid."""
        error = when(
            col("is_header") & ~self.spells_header(),
            "The CSV header does not conform in ",
        )
        error = error.when(~self.is_record(), "Malformed CSV record in ")
        return when(
            error.isNotNull(),
            concat(error, "file", lit(": "), substring("text", 1, 100)),
        )

    def rows_of(self, records: DataFrame) -> DataFrame:
        """Parse valid records into columns. Empty fields become null and unnamed columns ``_c<position>``."""
        text = col("text")
        has_quote = col("has_quote")
        stripped = when(
            text.endswith("\r"), substr(text, lit(1), length(text) - 1)
        ).otherwise(text)
        flagged = records.filter(~_is_empty_line()).select(
            stripped.alias("text"), text.contains('"').alias("has_quote")
        )
        tokenized = flagged.select(
            has_quote, _with_optimizer_barrier(split_fields(text, self.sep, has_quote))
        )
        unquoted_fields = array(
            [_content_at(index) for index in range(len(self.names))]
        )
        parsed = tokenized.select(
            _with_optimizer_barrier(
                when(has_quote, unquoted_fields).otherwise(col("all"))
            )
        )
        return parsed.select(
            [
                _value_at(index).alias(name or f"_c{index}")
                for index, name in enumerate(self.names)
            ]
        )

    def _field_count(self) -> Column:
        """Count the fields in text that has no quotes, and therefore no LF.

        For commas, the fastest method is to append a sentinel field and find its position.
        """
        text = col("text")
        if self.sep == ",":
            return find_in_set(lit("\n"), concat(text, lit(",\n"))) - 1
        return (octet_length(text) - octet_length(replace(text, lit(self.sep)))) / len(
            self.sep.encode()
        ) + 1

    @property
    def _separator(self) -> str:
        return re.escape(self.sep)

    @property
    def _field(self) -> str:
        return rf'(?>{QUOTED_FIELD_PATTERN}|(?!")[^{self._separator}\n]*+)'


def _with_optimizer_barrier(fields: Column) -> Column:
    """Wrap the fields in a generator expression aliased as ``all``.

    This stops the optimizer from recomputing them for every filter on a field. It also gives each step its own
    generated method: the JVM does not JIT-compile methods over 8,000 bytes, so they run far more slowly.
    """
    return explode(array(fields)).alias("all")


@cache
def _content_at(index: int) -> Column:
    field = get("all", index)
    return when(field.startswith('"'), _unquote(field)).otherwise(field)


@cache
def _value_at(index: int) -> Column:
    field = get("all", index)
    return when(field != "", field)


def _is_empty_line() -> Column:
    return col("text").isin("", "\r")
