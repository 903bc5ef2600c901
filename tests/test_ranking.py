import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from subtide.operators import ranking
from subtide.operators.lifecycle import subscriber_versions
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    rows_of,
    settings,
)


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="module")
def scores(spark):
    """Build groups of sizes 1 to 9, a large group and a null-key group, with many ties and null values."""
    rng = random.Random(3)
    groups = (
        [f"g{size}" for size in range(1, 10) for _ in range(size)]
        + ["large"] * 401
        + [None] * 50
    )
    values = [rng.choice([None, 0.0, 0.0, 0.0, rng.randint(0, 40) / 8]) for _ in groups]
    return spark.createDataFrame(
        pa.table({"group": groups, "value": values})
    ).repartition(5)


@pytest.mark.parametrize("within", [[], ["group"]])
def test_ranks_equal_row_number(scores, within):
    window = Window.partitionBy(*within)
    order_by = [desc("value"), "group"]
    expected_df = scores.select(
        "*", row_number().over(window.orderBy(order_by)), count("*").over(window)
    )
    assert_same_rows(
        rows_of(ranking.with_rank(scores, order_by, within)), rows_of(expected_df)
    )


@pytest.mark.parametrize(
    "buckets, within", [(4, []), (4, ["group"]), (7, ["group"]), (1, [])]
)
def test_buckets_equal_ntile(scores, buckets, within):
    order_by = ["value", "group"]
    ntile = F.ntile(buckets).over(
        Window.partitionBy(*within).orderBy(*map(asc_nulls_last, order_by))
    )
    bucketed_df = ranking.assign_quantile(scores, order_by, buckets, "bucket", within)
    assert_same_rows(rows_of(bucketed_df), rows_of(scores.select("*", ntile)))


def test_identical_rows_are_split_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        lit("same").alias("value")
    )
    ranked_df = ranking.with_rank(duplicates_df, ["value"])
    partition_sizes = [
        size for _, size in rows_of(ranked_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) <= 2000
    assert sorted(rank for (rank,) in rows_of(ranked_df, "rank")) == list(
        range(1, 8001)
    )


@pytest.mark.parametrize("is_bounded", [False, True])
def test_medians_are_exact_and_skip_nulls(scores, is_bounded):
    values_by_group = {}
    for group, value in rows_of(scores):
        values_by_group.setdefault(group, []).extend([] if value is None else [value])
    expected = [
        (group, float(statistics.median(values)) if values else None)
        for group, values in values_by_group.items()
    ]

    histogram_df = scores.groupBy("group", "value").count()
    middle_values_df = ranking.with_middle_values(
        histogram_df, "value", "count", ["group"], is_bounded
    )
    medians_df = middle_values_df.groupBy("group").agg(ranking.median_of("value"))
    assert_same_rows(rows_of(medians_df), expected)


def test_median_values_are_not_broadcast(spark):
    values_df = spark.range(1001).select(
        (col("id") % 2).alias("group"), col("id").cast("double").alias("value")
    )
    middle_values_df = ranking.with_middle_values(
        values_df.groupBy("group", "value").count(), "value", "count", ["group"]
    )
    medians_df = middle_values_df.groupBy("group").agg(ranking.median_of("value"))
    assert_same_rows(rows_of(medians_df), [(0, 500.0), (1, 500.0)])
    assert "Broadcast" not in get_physical_plan(medians_df)
    # Without a hint, the join strategy depends on input sizes and on which side happens to finish first.
    assert (
        "strategy=merge" in medians_df._jdf.queryExecution().optimizedPlan().toString()
    )
