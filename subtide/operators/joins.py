"""Join and deduplication helpers that handle data skew."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from subtide.session import checkpointed

# Each key gets one salt per this many rows, up to a cap that exceeds what any cluster needs.
ROWS_PER_SALT = 10_000
MAX_SALTS = 10_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.1% of the rows and is
# joined without salting, which gives the same result.
MAX_HOT_KEYS = 1_000

# Maximum row count and bytes of variable-width data for a broadcast table.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Batch keys have a lower limit because they pass through the driver again on every read of their table.
MAX_BROADCAST_KEYS = 100_000


def fits_broadcast(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Check that a materialized table's row count and variable-width bytes (as strings) are within the limits."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if re.search("string|binary|array|map", dtype)
    ]
    row_bytes = octet_length(
        concat_ws("", *[col(name).cast("string") for name in variable_width_cols])
    )
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return row_count <= max_rows and (total_bytes or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough; otherwise leave it to be shuffled.

    Spark does not know a checkpoint's size at planning time, and by the time adaptive query execution
    replans the join, the large side has already been shuffled.
    """
    return broadcast(df) if fits_broadcast(df, max_rows) else df


def hint_batch_keys(batch_keys: DataFrame) -> DataFrame:
    """Hint a broadcast join for a small key set and a sort-merge join otherwise, overriding Spark's estimate."""
    return batch_keys.hint(
        "broadcast" if fits_broadcast(batch_keys, MAX_BROADCAST_KEYS) else "merge"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    rows_per_salt: int = ROWS_PER_SALT,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    tasks: int | None = None,
    drop_copies_of: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup`` with few rows per key, spreading hot keys across tasks.

    Equivalent to ``rows.join(lookup, on, how)`` for inner, left, semi and anti joins. The join keys are scanned
    eagerly for hot keys, including null. If any are found, a small lookup is broadcast; for a large lookup,
    only the hot-key rows are replicated, once per salt. The salt is derived from a row's input partition ID
    rather than its content, so even identical rows are distributed and a retried task routes its rows the
    same way. ``tasks`` overrides the session's shuffle partition count if the join requires a shuffle.

    ``drop_copies_of`` names the ID column of ``rows`` and deduplicates them as ``rows.distinct()`` would. Both steps
    then share one shuffle, so the lookup is never broadcast, and the salt is a row hash to co-locate duplicates.
    """

    def shuffle_join(
        left: DataFrame, right: DataFrame, columns: list[str]
    ) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *columns)
            right = right.repartition(tasks, *columns)
        if drop_copies_of:
            left = _sorted_distinct(left, columns, drop_copies_of)
            right = right.hint("merge")
        return left.join(right, columns, how)

    join_keys = [on] if isinstance(on, str) else list(on)
    if drop_copies_of:
        rows, hot_keys = _deduplicate_and_find_hot_keys(
            rows, join_keys, drop_copies_of, rows_per_salt
        )
    else:
        hot_keys = find_hot_keys(rows, join_keys, rows_per_salt)
    if hot_keys.isEmpty():
        return shuffle_join(rows, lookup, join_keys)
    if not drop_copies_of:
        lookup = checkpointed(lookup)
        if fits_broadcast(lookup, max_broadcast_rows):
            return rows.join(broadcast(lookup), join_keys, how)
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = null_safe_join(df, broadcast(hot_keys), join_keys, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    salt_source = xxhash64(*rows.columns) if drop_copies_of else spark_partition_id()
    salted_rows = with_salt(rows, pmod(salt_source, num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return shuffle_join(salted_rows, replicated_lookup, [*join_keys, "_salt"]).drop(
        "_salt"
    )


def _deduplicate_and_find_hot_keys(
    rows: DataFrame, key: Sequence[str], row_id: str, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate IDs with too many duplicates for one task, and return the resulting rows and the hot keys.

    A single scan detects both: each row is counted once under its own ID and once, with a null ID, for its key.
    """
    exploded = rows.select(*key, explode(array(lit(None), row_id)).alias(row_id))
    hot_keys_and_ids = find_hot_keys(exploded, [*key, row_id], rows_per_salt)
    hot_ids = hot_keys_and_ids.select(row_id).dropna()
    if not hot_ids.isEmpty():
        hot_id_rows, other_rows = (
            rows.join(broadcast(hot_ids), row_id, how)
            for how in ("left_semi", "left_anti")
        )
        rows = union_by_name([other_rows, hot_id_rows.distinct()]).select(rows.columns)
    return rows, hot_keys_and_ids.filter(isnull(row_id)).drop(row_id)


def _sorted_distinct(rows: DataFrame, key: Sequence[str], row_id: str) -> DataFrame:
    """Return ``rows.distinct()`` sorted by ``key``, so a sort-merge join on that key needs no extra sort.

    ``distinct`` holds a task's rows in two hash tables; taking the max of a string ID forces a sort aggregate instead.
    Grouping by a double would sort twice, so doubles are compared as strings; adding zero normalizes -0.0 to 0.0.
    """
    double_cols = [
        name for name, dtype in rows.drop(*key, row_id).dtypes if dtype == "double"
    ]
    doubles_as_strings = [(col(name) + 0.0).cast("string") for name in double_cols]
    grouped = rows.groupBy(
        *key,
        col(row_id).alias("_id"),
        *rows.drop(*key, row_id, *double_cols).columns,
        *doubles_as_strings,
    )
    return grouped.agg(
        *[F.max(name).alias(name) for name in (row_id, *double_cols)]
    ).select(rows.columns)


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys that need more than one salt, with their salt count in ``_salts``.

    Key sizes are estimated from a sample of about 100 rows per salt. The estimate affects only partitioning,
    never correctness. It is collected to the driver so that every use sees the same estimate without another job.
    """
    sample_fraction = min(100 / rows_per_salt, 1.0)
    num_salts = least(
        ceil(count("*") / (sample_fraction * rows_per_salt)), lit(MAX_SALTS)
    )
    salt_counts = (
        rows.select(*key)
        .sample(sample_fraction, seed=0)
        .groupBy(*key)
        .agg(num_salts.alias("_salts"))
    )
    hot_keys = (
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    return rows.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    join_conditions = [col(key).eqNullSafe(col(f"_right_{key}")) for key in keys]
    return left.join(renamed, join_conditions, how).drop(
        *[f"_right_{key}" for key in keys]
    )


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key. A small set of updates does not shuffle ``target``."""
    return null_safe_join(
        target, hint_batch_keys(updates.select(*keys)), keys, "left_anti"
    ).unionByName(updates)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``version_cols``, treating nulls as oldest.

    Uses an aggregate instead of a window so that each task reduces a hot key to one row before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*version_cols, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
