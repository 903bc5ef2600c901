from itertools import product

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, struct, when

from subtide.operators import joins
from subtide.operators.joins import (
    fits_broadcast,
    null_safe_join,
    latest_per_key,
    upsert_by_key,
    salted_join,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    get_max_partition_row_count,
    rows_of,
    settings,
    get_shuffle_partition_counts,
)

SALTED_JOIN_OPTIONS = {"rows_per_salt": 100, "max_broadcast_rows": 0}


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: half the keys are ``hot``, a quarter are null, and the rest are uniform."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 4 == 1, (row_id % 500).cast("string")
    )
    return spark.range(6400, numPartitions=32).select(key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("1", "c"),
        ("5", "d"),
        ("unused", "e"),
        (None, "f"),
    ]
    return spark.createDataFrame(rows, "key string, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limits",
    [{}, {"rows_per_salt": 100}, SALTED_JOIN_OPTIONS],
    ids=["no hot key", "broadcast", "salted"],
)
def test_all_strategies_match_plain_join(skewed, lookup, how, limits):
    joined_df = salted_join(skewed, lookup, "key", how, **limits)
    assert_same_rows(rows_of(joined_df), rows_of(skewed.join(lookup, "key", how)))


def test_salting_reduces_skew_from_hot_and_null_keys(skewed, lookup):
    def get_max_partition_fraction(df):
        partition_sizes = [
            size for _, size in rows_of(df.groupBy(spark_partition_id()).count())
        ]
        return max(partition_sizes) / sum(partition_sizes)

    assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.6
    assert (
        get_max_partition_fraction(
            salted_join(skewed, lookup, "key", "left", **SALTED_JOIN_OPTIONS)
        )
        < 0.25
    )


def test_fits_broadcast_enforces_byte_and_row_limits(spark):
    df = spark.range(10).select("id", struct(repeat(lit("é"), 100)).alias("note"))
    assert fits_broadcast(df, max_rows=10, max_bytes=2_100)
    assert not fits_broadcast(df, max_rows=10, max_bytes=1_900) and not fits_broadcast(
        df, max_rows=9
    )


def test_null_safe_join_and_upsert_match_null_keys(spark):
    left_df = spark.createDataFrame(
        [("a", 1), (None, 2), ("", 3)], "key string, value int"
    )
    right_df = spark.createDataFrame([(None, 20), ("b", 40)], "key string, value int")
    assert rows_of(null_safe_join(left_df, right_df.toDF("key", "other"), ["key"])) == [
        (None, 2, 20)
    ]
    assert_same_rows(
        rows_of(upsert_by_key(left_df, right_df, ["key"])),
        [("a", 1), (None, 20), ("", 3), ("b", 40)],
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, "old", "kept?"),
        ("a", 2, "new", None),
        ("b", None, "only", None),
        ("a", None, "z", "z"),
    ]
    versions_df = spark.createDataFrame(
        rows, "key string, version int, state string, note string"
    )
    latest_df = latest_per_key(versions_df, ["key"], ["version"])
    assert_same_rows(
        rows_of(latest_df), [("a", 2, "new", None), ("b", None, "only", None)]
    )


@pytest.mark.parametrize(
    "limits", [{}, SALTED_JOIN_OPTIONS], ids=["no hot key", "salted"]
)
def test_shuffle_join_uses_requested_partition_count(skewed, lookup, limits):
    joined_df = salted_join(skewed, lookup, "key", "left", tasks=13, **limits)
    assert get_shuffle_partition_counts(joined_df, "key") == {13}
    assert_same_rows(rows_of(joined_df), rows_of(skewed.join(lookup, "key", "left")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limits", [{}, {**SALTED_JOIN_OPTIONS, "tasks": 5}], ids=["no hot key", "salted"]
)
def test_join_with_deduplication_matches_plain_join_of_distinct_rows(
    spark, lookup, how, limits
):
    edge_case_rows = (
        list(
            product(
                ["a", None], ["hot", "1", "", None], [0.0, -0.0, 0.3, 0.1 + 0.2, None]
            )
        )
        * 2
    )
    hot_key_rows = [
        (str(index), key, 1.0) for index in range(300) for key in ("hot", None)
    ] * 2
    df = spark.createDataFrame(
        [*edge_case_rows, *hot_key_rows, *[("b", "5", 2.0)] * 300],
        "id string, key string, value double",
    )
    joined_df = salted_join(df, lookup, "key", how, drop_copies_of="id", **limits)
    distinct_df = df.distinct()
    assert_same_rows(rows_of(joined_df), rows_of(distinct_df.join(lookup, "key", how)))


def test_deduplication_avoids_skew_from_hot_keys_and_heavily_duplicated_rows(
    spark, lookup, monkeypatch
):
    max_partition_sizes = []
    original_sorted_distinct = joins._sorted_distinct

    def sorted_distinct_spy(input_df, *args):
        max_partition_sizes.append(get_max_partition_row_count(input_df))
        return original_sorted_distinct(input_df, *args)

    monkeypatch.setattr(joins, "_sorted_distinct", sorted_distinct_spy)
    hot_key_rows = [
        (f"{key}{index}", key) for index in range(2000) for key in ("hot", None)
    ]
    df = spark.createDataFrame(
        [*hot_key_rows, *[("again", "1")] * 2000], "id string, key string"
    )
    joined_df = salted_join(
        df, lookup, "key", "left", tasks=16, drop_copies_of="id", **SALTED_JOIN_OPTIONS
    )
    assert joined_df.count() == df.distinct().join(lookup, "key", "left").count()
    assert max(max_partition_sizes) < 1000
