"""Exact ranks, quantile buckets and medians computed without moving a whole group into one task.

``row_number`` and ``ntile`` sort each group in a single task, and ``median`` holds a group's values in one
task's memory. That does not scale to large groups such as all subscribers or an entire channel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from subtide.functions.arithmetic import exact_sum, safe_ratio, floor_divide
from subtide.functions.columns import ColumnOrName
from subtide.operators.joins import broadcast_if_small
from subtide.session import checkpointed


def with_rank(
    df: DataFrame, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` (the 1-based row number by ``order``) and ``group_size`` for each ``within`` group.

    The rank is the row's position in its group within a range partition, plus the group's row count in
    preceding partitions.
    """
    partitioned, offsets = _range_partition(df, order, within, lit(1))
    # Ungrouped data has one offset row per shuffle partition. Grouped data needs a size check before broadcasting.
    offsets = (
        broadcast_if_small(checkpointed(offsets)) if within else broadcast(offsets)
    )
    rank = col("_before") + col("_row") - col("_first_row") + 1
    return partitioned.join(offsets, "_slice").select(
        *df.columns, rank.alias("rank"), "group_size"
    )


def _range_partition(
    df: DataFrame, order: Sequence[ColumnOrName], within: Sequence[str], size: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the sorted rows tagged with ``_slice`` (group and partition ID), and a table of slice offsets.

    The offsets sum ``size`` over the whole group (``group_size``) and its preceding slices (``_before``).

    Range partitioning splits large groups evenly, so the window only processes one summary row per slice.
    Partition boundaries are sampled, so the sorted rows are checkpointed: all downstream steps must see the
    same slices, even after an executor is lost.
    """
    group_key = struct(*within) if within else lit("all")
    partitioned = checkpointed(
        # Use the input partition ID as the last range key so identical rows can be split across partitions.
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*within, *order, "_origin")
        .sortWithinPartitions(*within, *order)
        .select(
            *df.columns,
            struct(
                group_key.alias("group"), spark_partition_id().alias("number")
            ).alias("_slice"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    group_window = Window.partitionBy("_slice.group")
    offset = F.sum("_size").over(group_window.orderBy("_slice.number")) - col("_size")
    slice_stats = partitioned.groupBy("_slice").agg(
        F.min("_row").alias("_first_row"), F.sum(size).alias("_size")
    )
    return partitioned, slice_stats.withColumns(
        {"_before": offset, "group_size": F.sum("_size").over(group_window)}
    )


def with_neighbour(
    df: DataFrame, key: str, order: str, value: Column, step: int, busy: DataFrame
) -> DataFrame:
    """Add each row's ``rank`` within its ``key``, and ``neighbour``, the ``value`` at row offset ``step``.

    Equivalent to ``row_number`` and ``lead``. To handle skew, the hot keys in ``busy`` (from
    :func:`subtide.operators.joins.find_hot_keys`) use range-partitioned ranking and a self-join instead.
    """
    key_window = Window.partitionBy(key).orderBy(order)
    window_columns = {
        "rank": row_number().over(key_window),
        "neighbour": lead(value, step).over(key_window),
    }
    if busy.isEmpty():
        return df.withColumns(window_columns)
    df, busy = checkpointed(df), broadcast(busy)
    skewed_rows = with_rank(df.join(busy, key, "left_semi"), [order], [key]).drop(
        "group_size"
    )
    neighbours = skewed_rows.select(
        key, (col("rank") - step).alias("rank"), value.alias("neighbour")
    )
    non_skewed_rows = df.join(busy, key, "left_anti").withColumns(window_columns)
    return non_skewed_rows.unionByName(
        skewed_rows.join(neighbours, [key, "rank"], "left")
    )


def assign_quantile(
    df: DataFrame,
    order: Sequence[str],
    num_buckets: int,
    out: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column ``out``, equivalent to ``ntile(num_buckets)`` over ``order``, ascending with nulls last.

    Bucket sizes differ by at most one, with larger buckets first. Equal values can span a bucket boundary;
    subsequent ``order`` columns break ties.
    """
    row_index = col("rank") - 1
    size = col("group_size")
    base_size = floor_divide(size, num_buckets)
    num_large_buckets = size % num_buckets
    large_bucket_index = floor_divide(row_index, base_size + 1)
    bucket_index = when(
        large_bucket_index < num_large_buckets, large_bucket_index
    ).otherwise(
        floor_divide(row_index - num_large_buckets, greatest(base_size, lit(1)))
    )
    ranked = with_rank(df, [asc_nulls_last(name) for name in order], within)
    return ranked.select(*df.columns, (bucket_index + 1).alias(out))


def with_middle_values(
    histogram: DataFrame,
    value: str,
    count: str,
    within: Sequence[str],
    is_bounded: bool = False,
) -> DataFrame:
    """Add ``is_middle`` to flag the histogram values that determine each group's median. Nulls are ignored.

    Values with bounded cardinality (``is_bounded``), such as day counts, need only one window per group.
    Other values are range-partitioned first.
    """
    frequency = when(col(value).isNotNull(), col(count))
    if is_bounded:
        group_window = Window.partitionBy(*within)
        with_group_size = histogram.withColumn(
            "group_size", F.sum(frequency).over(group_window)
        )
        last_rank = F.sum(frequency).over(group_window.orderBy(value))
    else:
        partitioned, offsets = _range_partition(histogram, [value], within, frequency)
        # Force a sort-merge join: the values materialise before the offsets, so Spark would broadcast the values.
        with_group_size = partitioned.join(offsets.hint("merge"), "_slice")
        last_rank = col("_before") + F.sum(frequency).over(
            Window.partitionBy("_slice").orderBy(value)
        )
    is_middle = col("group_size").between(2 * (last_rank - frequency), 2 * last_rank)
    return with_group_size.select(*histogram.columns, is_middle.alias("is_middle"))


def median_of(value: str) -> Column:
    """Return an aggregate that computes the exact median from the output of :func:`with_middle_values`."""
    middle_value = when(col("is_middle"), col(value))
    return safe_ratio(exact_sum(middle_value), F.count(middle_value))
