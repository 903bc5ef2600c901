"""Star schema for BI tools, linking payment and email facts to the subscriber version in effect on their date."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    struct,
    to_date,
)

from subtide.functions.arithmetic import money_total
from subtide.functions.dates import month_start
from subtide.operators.joins import find_hot_keys, salted_join, union_by_name
from subtide.session import (
    checkpointed,
    is_wide_shuffle,
    run_concurrently,
    sized_for,
    tasks_for,
)
from subtide.sources.layers import write_parquet

DIMENSION = "dim_subscriber"
UNKNOWN_MEMBER = "unknown"

# Fact table name -> (ID column, date column, measure column).
_FACTS = {
    "fact_transactions": ("transaction_id", "transaction_date", "revenue"),
    "fact_email_events": ("event_id", "sent_date", "engagement_score"),
}


def publish_star(
    versions: DataFrame, payments: DataFrame, emails: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Overwrite the three tables under ``<root>/star``, register them as temp views and return them by name.

    The dimension holds the ``versions`` from :func:`subtide.operators.lifecycle.subscriber_versions` and one
    unknown member. Each fact gets the ``member_key`` of the latest subscriber version starting on or before its
    date, ignoring time of day. Facts with no subscriber ID, date or matching version map to the unknown member.
    Keys are derived from subscriber ID and version, so they are stable across runs. Facts are deduplicated.
    """

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        stored_df = write_parquet(df, f"{root}/star/{name}.parquet")
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def publish_facts(name: str, facts: DataFrame) -> DataFrame:
        id_col, date_col, _ = _FACTS[name]
        num_partitions = max(tasks_for(facts), tasks_for(dimension))
        return publish_table(
            name,
            _with_member_key(facts, id_col, timelines, col(date_col), num_partitions),
        )

    known_members = versions.select(
        _member_key(col("version")).alias("member_key"), "*"
    )
    unknown_member = versions.sparkSession.range(1).select(
        lit(UNKNOWN_MEMBER).alias("member_key")
    )
    dimension = publish_table(DIMENSION, union_by_name([known_members, unknown_member]))
    timelines = checkpointed(_build_version_timelines(dimension))
    fact_tables = run_concurrently(
        versions.sparkSession, publish_facts, dict(zip(_FACTS, (payments, emails)))
    )
    return {DIMENSION: dimension, **fact_tables}


def star_totals(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts, member counts and measure totals by fact table, month, member status and plan.

    Facts are pre-aggregated to one row per member and month to avoid skew in the join. Totals for large inputs
    are computed eagerly, since size-based splits of their highly compressed files would contain too many rows.
    """
    num_partitions = max(tasks_for(table) for table in star.values())
    facts = union_by_name(_monthly_facts(star[name], name) for name in _FACTS)
    member_totals = _aggregate_by_member(
        facts.repartition(num_partitions, "member_key")
    )
    is_known = (col("member_key") != UNKNOWN_MEMBER).alias("is_known")
    totals = (
        member_totals.join(
            star[DIMENSION].repartition(num_partitions, "member_key"), "member_key"
        )
        .groupBy("fact_table", "month", is_known, "status", "plan_type")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count("*").alias("members"),
            money_total("measure").alias("measure_total"),
        )
    )
    if not is_wide_shuffle(totals.sparkSession, num_partitions):
        return totals
    with sized_for(*star.values()):
        return checkpointed(totals)


def _monthly_facts(facts: DataFrame, name: str) -> DataFrame:
    """Project facts for monthly aggregation by member, pre-aggregating hot keys before the shuffle."""
    _, date_col, measure_col = _FACTS[name]
    hot_keys = broadcast(find_hot_keys(facts, ["member_key"]))
    df = facts.select(
        lit(name).alias("fact_table"),
        month_start(date_col).alias("month"),
        "member_key",
        lit(1).alias("fact_rows"),
        col(measure_col).cast("double").alias("measure"),
    )
    return union_by_name(
        [
            df.join(hot_keys, "member_key", "left_anti"),
            _aggregate_by_member(df.join(hot_keys, "member_key", "left_semi")),
        ]
    )


def _aggregate_by_member(df: DataFrame) -> DataFrame:
    return df.groupBy("fact_table", "month", "member_key").agg(
        F.sum("fact_rows").alias("fact_rows"), money_total("measure").alias("measure")
    )


def _member_key(version: Column) -> Column:
    return concat("subscriber_id", lit("#"), version.cast("string"))


def _build_version_timelines(dimension: DataFrame) -> DataFrame:
    """Collect each subscriber's latest ``version`` per start ``day``. One entry per day bounds the array size."""
    by_day = dimension.dropna(subset="version").groupBy(
        "subscriber_id", to_date("valid_from").alias("day")
    )
    by_subscriber = by_day.agg(F.max("version").alias("version")).groupBy(
        "subscriber_id"
    )
    return by_subscriber.agg(collect_list(struct("day", "version")).alias("timeline"))


def _with_member_key(
    facts: DataFrame,
    id_col: str,
    timelines: DataFrame,
    fact_date: Column,
    num_partitions: int,
) -> DataFrame:
    """Add ``member_key`` using an as-of join against one timeline row per subscriber, which avoids fan-out.

    Duplicate facts share a join key, so the same shuffle also deduplicates them. It co-locates each subscriber's
    facts too, which improves compression in the output files and in later shuffles.
    """
    started_versions = F.filter(
        "timeline", lambda entry: coalesce(entry["day"], fact_date) <= fact_date
    )
    member_key = coalesce(
        _member_key(array_max(started_versions["version"])), lit(UNKNOWN_MEMBER)
    )
    joined = salted_join(
        facts,
        timelines,
        "subscriber_id",
        "left",
        tasks=num_partitions,
        drop_copies_of=id_col,
    )
    return joined.select(*facts.columns, member_key.alias("member_key"))
