"""Streaks of consecutive ignored emails.

A window partitioned by recipient would send all emails of a company account to one task. To avoid this
skew, the timelines of hot keys are range-partitioned into evenly sized slices. Each slice is aggregated to
a compact summary, and each recipient's summaries (at most one per partition) are merged in order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from subtide.functions.columns import coalesce_zero
from subtide.operators.joins import ROWS_PER_SALT, find_hot_keys
from subtide.operators.silver import addressed_emails
from subtide.session import tasks_for

# Each streak is bit-packed into one integer so that summaries need only fixed-width aggregates. The high bits
# hold its length and the low 23 bits hold the days from its start to the maximum date. The largest value is
# therefore the longest streak, with ties broken by earliest start.
_DAY_BITS = 23
_MAX_DATE = date.max


def ignored_streaks(emails: DataFrame, long_timeline: int = ROWS_PER_SALT) -> DataFrame:
    """Compute each recipient's streak count, longest streak with its start date, and current streak.

    Timelines of more than about ``long_timeline`` emails are sliced, which does not affect the result.
    """
    timelines = (
        _summarise_slices(_slice_timelines(emails, long_timeline))
        .groupBy("subscriber_id")
        .agg(sort_array(collect_list(struct("slice", "summary"))).alias("slices"))
    )
    summaries = col("slices.summary")
    merged_summary = aggregate(
        F.slice(summaries, 2, size(summaries)), summaries[0], _merge_summaries
    )
    return timelines.select("subscriber_id", merged_summary.alias("whole")).select(
        "subscriber_id",
        "whole.emails",
        "whole.streaks",
        _streak_length(col("whole.longest")).alias("longest_streak"),
        _streak_start(col("whole.longest")).alias("longest_streak_start"),
        _streak_length(col("whole.closing")).alias("current_streak"),
    )


def _slice_timelines(emails: DataFrame, long_timeline: int) -> DataFrame:
    """Deduplicate emails and assign ``slice`` IDs. Non-skewed keys get one slice and are shuffled once."""
    sort_keys = ["subscriber_id", "sent_date", "event_id"]
    num_partitions = tasks_for(emails)
    hot_keys = broadcast(find_hot_keys(emails, ["subscriber_id"], long_timeline))
    events = addressed_emails(emails).select(
        *sort_keys, (col("engagement_score") == 0).alias("ignored")
    )
    non_skewed = events.join(hot_keys, "subscriber_id", "left_anti").withColumn(
        "slice", lit(0)
    )
    skewed = (
        events.join(hot_keys, "subscriber_id", "left_semi")
        .repartition(num_partitions, *sort_keys)
        .distinct()
        .repartitionByRange(num_partitions, *sort_keys)
        .withColumn("slice", spark_partition_id())
    )
    return (
        non_skewed.union(skewed)
        .repartition(num_partitions, "subscriber_id", "slice")
        .distinct()
    )


def _pack_streak(length: Column, start_date: Column) -> Column:
    """Pack a streak into one integer. An empty streak has a null start date and is encoded as zero."""
    return shiftleft(length, _DAY_BITS) + coalesce_zero(
        datediff(lit(_MAX_DATE), start_date)
    )


def _streak_length(streak: Column) -> Column:
    return shiftright(streak, _DAY_BITS)


def _streak_start(streak: Column) -> Column:
    return when(
        streak > 0, date_sub(lit(_MAX_DATE), (streak % 2**_DAY_BITS).cast("int"))
    )


def _summary_struct(
    emails: Column, streaks: Column, opening: Column, longest: Column, closing: Column
) -> Column:
    """Build a slice summary from its counts and its opening, longest and closing streaks (possibly empty)."""
    return struct(
        emails.alias("emails"),
        streaks.alias("streaks"),
        opening.alias("opening"),
        longest.alias("longest"),
        closing.alias("closing"),
    )


def _summarise_slices(sliced_emails: DataFrame) -> DataFrame:
    """Aggregate to one ``summary`` per recipient and slice. Each non-ignored email starts a new run."""
    is_ignored = col("ignored")
    cumulative_window = (
        Window.partitionBy("subscriber_id", "slice")
        .orderBy("sent_date", "event_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = (
        sliced_emails.withColumn("run", count_if(~is_ignored).over(cumulative_window))
        .groupBy("subscriber_id", "slice", "run")
        .agg(
            count("*").alias("emails"),
            _pack_streak(
                count_if(is_ignored), F.min(when(is_ignored, col("sent_date")))
            ).alias("streak"),
        )
    )
    streak = col("streak")
    summary = _summary_struct(
        emails=F.sum("emails"),
        streaks=count_if(streak > 0),
        opening=F.max(when(col("run") == 0, streak).otherwise(0)),
        longest=F.max(streak),
        closing=max_by(streak, "run"),
    )
    return runs.groupBy("subscriber_id", "slice").agg(summary.alias("summary"))


def _merge_summaries(earlier: Column, later: Column) -> Column:
    """Merge the summaries of two adjacent slices, combining any streak that spans the boundary."""
    suffix = earlier["closing"]
    prefix = later["opening"]
    combined = _pack_streak(
        _streak_length(suffix) + _streak_length(prefix),
        least(_streak_start(suffix), _streak_start(prefix)),
    )
    spans_boundary = (suffix > 0) & (prefix > 0)
    return _summary_struct(
        emails=earlier["emails"] + later["emails"],
        streaks=earlier["streaks"] + later["streaks"] - spans_boundary.cast("int"),
        opening=when(_streak_length(suffix) == earlier["emails"], combined).otherwise(
            earlier["opening"]
        ),
        longest=greatest(earlier["longest"], combined, later["longest"]),
        closing=when(_streak_length(prefix) == later["emails"], combined).otherwise(
            later["closing"]
        ),
    )
