"""Small helpers shared by the other expression modules."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, isnull, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, so that callers can pass either, as with Spark's functions."""
    return col(value) if isinstance(value, str) else value


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs. Null conditions count as false."""
    (condition, value), *remaining_branches = branches
    expr = when(condition, value)
    for condition, value in remaining_branches:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def map_values(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in a small constant mapping, returning ``default`` for missing or null keys."""
    if not mapping:
        return lit(default)
    key = as_column(key)
    return case_when(
        ((key == mapping_key, value) for mapping_key, value in mapping.items()), default
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def is_true(flag: ColumnOrName) -> Column:
    """Return the boolean flag, treating null as false."""
    return coalesce(flag, lit(False))


def single_partition_window(order_col: str) -> WindowSpec:
    """Return a single-partition window ordered by ``order_col``, which must not contain nulls.

    The window runs in one task, so use it only on tables of bounded size. The explicit partition key
    suppresses the warning that Spark would otherwise log on every run.
    """
    return Window.partitionBy(isnull(order_col)).orderBy(order_col)
