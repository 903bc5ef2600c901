"""Monthly time series. Each group has at most one row per calendar month, so window partitions stay small."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lead, least, when

from subtide.functions.dates import calendar_months_between, inclusive_range


def last_month_before(as_of: date) -> date:
    """Return the start of the month that contains the day before ``as_of``."""
    return (as_of - timedelta(days=1)).replace(day=1)


def latest_month(series: DataFrame) -> Column:
    """Return the maximum ``month`` as a scalar subquery."""
    return series.agg(F.max("month")).scalar()


def fill_missing_months(
    series: DataFrame, within: Sequence[str], last_month: Column
) -> DataFrame:
    """Fill gaps so that each group has a row for every month from its first through ``last_month``.

    All other columns must be numeric and are zero-filled in the added rows. Later months are dropped.
    """
    measures = [name for name in series.columns if name not in (*within, "month")]
    next_month = lead("month").over(Window.partitionBy(*within).orderBy("month"))
    max_offset = least(
        calendar_months_between("month", "_next") - 1,
        calendar_months_between("month", "_last"),
    )
    offset = col("_offset")
    return (
        series.withColumn("_next", next_month)
        .withColumn("_last", last_month)
        .withColumn("_offset", explode(inclusive_range(0, max_offset)))
        .select(
            *within,
            add_months("month", offset).alias("month"),
            *[
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in measures
            ],
        )
    )


def cumulative_month_window(within: Sequence[str]) -> WindowSpec:
    """Return a window over each group's months, up to and including the current row's month."""
    return Window.partitionBy(*within).orderBy("month")
