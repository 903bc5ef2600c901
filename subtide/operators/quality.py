"""Data quality checks on the raw exports: silent cast failures and key integrity issues that distort reports."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    min_by,
    split,
    struct,
    when,
    xxhash64,
)

from subtide.functions import rules
from subtide.functions.arithmetic import count_total
from subtide.functions.columns import is_true
from subtide.functions.parsing import (
    is_missing,
    safe_date,
    safe_double,
    equals_ignore_case,
)
from subtide.functions.text import canonical_subscriber_id
from subtide.operators.joins import salted_join, union_by_name
from subtide.operators.silver import filter_paid
from subtide.session import checkpointed
from subtide.sources.schemas import INGESTED_AT_COLUMN


def _is_date(name: str) -> Column:
    return safe_date(name).isNotNull()


def _is_number(name: str) -> Column:
    return safe_double(name).isNotNull()


def _is_flag(name: str) -> Column:
    return equals_ignore_case(name, "false") | equals_ignore_case(name, "true")


# Columns cast during cleaning, each mapped to a predicate that checks whether the raw value can be parsed.
TYPED_COLUMNS: Mapping[str, Mapping[str, Callable[[str], Column]]] = {
    "subscribers": {
        "acquisition_date": _is_date,
        "conversion_date": _is_date,
        "churn_date": _is_date,
        "monthly_amount": _is_number,
    },
    "email_events": {
        "sent_date": _is_date,
        "opened": _is_flag,
        "clicked": _is_flag,
        "unsubscribed": _is_flag,
    },
    "transactions": {
        "transaction_date": _is_date,
        "amount": _is_number,
        "is_retry": _is_flag,
    },
}


def _join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def rows_with_lost_values(raw: DataFrame, export: str) -> DataFrame:
    """Return raw rows with unparseable values, listing the affected columns in ``lost_columns``."""
    failures = {
        name: ~is_missing(name) & ~is_valid(name)
        for name, is_valid in TYPED_COLUMNS[export].items()
    }
    return raw.filter(_join_matching_names(failures) != "").withColumn(
        "lost_columns", split(_join_matching_names(failures), ",")
    )


def cast_losses(raw: DataFrame, invalid_rows: DataFrame, export: str) -> DataFrame:
    """Count valid, missing and unparseable values per typed column, and find the most frequent unparseable value.

    ``invalid_rows`` is the output of :func:`rows_with_lost_values`, which avoids parsing the full export again.
    """
    columns = list(TYPED_COLUMNS[export])
    missing_counts = raw.agg(
        count("*").alias("row_count"),
        *[count_if(is_missing(name)).alias(name) for name in columns],
    ).unpivot("row_count", columns, "column_name", "missing_count")
    invalid_counts = (
        invalid_rows.unpivot("lost_columns", columns, "column_name", "text")
        .filter(array_contains("lost_columns", col("column_name")))
        .groupBy("column_name", "text")
        .agg(count("*").alias("lost_count"))
    )
    most_frequent_first = when(
        col("text").isNotNull(), struct(-col("lost_count"), "text")
    )
    return (
        union_by_name([missing_counts, invalid_counts])
        .groupBy(lit(f"{export}_raw").alias("table_name"), "column_name")
        .agg(
            (
                F.sum("row_count") - F.sum("missing_count") - count_total("lost_count")
            ).alias("valid_count"),
            F.sum("missing_count").alias("missing_count"),
            count_total("lost_count").alias("lost_count"),
            min_by("text", most_frequent_first).alias("top_lost_value"),
        )
    )


def _distinct_keys_with_flag(df: DataFrame, flag_col: str, *keys: str) -> DataFrame:
    """Return the distinct keys with ``flag_col`` set to true, to identify matches after a left join."""
    return df.select(*keys).distinct().withColumn(flag_col, lit(True))


def key_integrity(
    raw: DataFrame, export: str, raw_subscribers: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return one row counting an export's duplicates, conflicting keys, orphan rows and partner mismatches."""
    metrics = union_by_name(
        [
            _count_duplicates(raw),
            _count_foreign_key_violations(raw, raw_subscribers, partners),
        ]
    )
    return metrics.agg(
        lit(f"{export}_raw").alias("table_name"),
        *[count_total(name).alias(name) for name in metrics.columns],
    )


def _count_duplicates(raw: DataFrame) -> DataFrame:
    """Return partial counts of rows, exact duplicates and keys with conflicting rows. The first column is the key.

    Only each key's row count and min/max 64-bit row hash are shuffled. Full rows are compared only for keys
    whose hashes differ, and a valid export has none.
    """
    key_col = raw.columns[0]
    row_hash = xxhash64(*raw.columns, *map(isnull, raw.columns))
    key_stats = raw.groupBy(struct(key_col).alias("_key")).agg(
        count("*").alias("rows"), (F.min(row_hash) != F.max(row_hash)).alias("differs")
    )
    # Aggregate to one row per conflicting key, plus a single row for all other keys.
    summary = checkpointed(
        key_stats.groupBy(
            "differs", when(col("differs"), col("_key")).alias("_key")
        ).agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - 1).alias("repeated_rows"),
            count_if("differs").alias("conflicting_keys"),
        )
    )
    counts = summary.drop("differs", "_key")
    conflicting_keys = summary.filter("differs").select("_key")
    if conflicting_keys.isEmpty():
        return counts
    versions = salted_join(
        raw.withColumn("_key", struct(key_col)), conflicting_keys, "_key", "left_semi"
    ).distinct()
    duplicate_adjustment = versions.agg(
        (count_distinct("_key") - count("*")).alias("repeated_rows")
    )
    return union_by_name([counts, duplicate_adjustment])


def _count_foreign_key_violations(
    raw: DataFrame, raw_subscribers: DataFrame, partners: DataFrame
) -> DataFrame:
    """Count rows with invalid subscriber or partner references per partner, aggregating before the joins."""
    join_keys = ["subscriber_id", "partner_id"]
    has_id = col("subscriber_id").isNotNull()
    is_known = is_true("is_subscriber")
    is_partner_mismatch = is_known & col("partner_id").isNotNull() & ~is_true("is_pair")
    row_count = col("rows")
    return (
        raw.groupBy(join_keys)
        .agg(count("*").alias("rows"))
        .join(
            _distinct_keys_with_flag(raw_subscribers, "is_pair", *join_keys),
            join_keys,
            "left",
        )
        .join(
            _distinct_keys_with_flag(raw_subscribers, "is_subscriber", "subscriber_id"),
            "subscriber_id",
            "left",
        )
        .groupBy("partner_id")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(when(~has_id, row_count)).alias("null_subscriber_rows"),
            F.sum(when(has_id & ~is_known, row_count)).alias("orphan_rows"),
            F.sum(when(is_partner_mismatch, row_count)).alias("partner_mismatch_rows"),
        )
        .join(
            _distinct_keys_with_flag(partners, "is_partner", "partner_id"),
            "partner_id",
            "left",
        )
        .select(
            "null_subscriber_rows",
            "orphan_rows",
            when(~is_true("is_partner"), row_count).alias("unknown_partner_rows"),
            "partner_mismatch_rows",
        )
    )


def repair_subscriber_ids(
    emails: DataFrame, payments: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Map unmatched subscriber IDs in emails and payments to canonical IDs, flagging those that then match."""
    known_ids = _distinct_keys_with_flag(subscribers, "is_known", "subscriber_id")
    referenced_ids = union_by_name(
        [
            emails.select("subscriber_id", lit(True).alias("on_email")),
            payments.select("subscriber_id", lit(False).alias("on_email")),
        ]
    )
    return (
        referenced_ids.filter(col("subscriber_id").isNotNull())
        .groupBy("subscriber_id")
        .agg(
            count_if("on_email").alias("email_rows"),
            count_if(~col("on_email")).alias("payment_rows"),
        )
        .join(known_ids, "subscriber_id", "left")
        # An anti join would be pushed below the aggregation and shuffle every email row for a hot key.
        .filter(col("is_known").isNull())
        .drop("is_known")
        .withColumn("canonical_id", canonical_subscriber_id("subscriber_id"))
        .withColumn("lookup_id", coalesce("canonical_id", "subscriber_id"))
        .join(
            known_ids.withColumnRenamed("subscriber_id", "lookup_id"),
            "lookup_id",
            "left",
        )
        .select(
            col("subscriber_id").alias("raw_id"),
            "canonical_id",
            is_true("is_known").alias("is_known"),
            "email_rows",
            "payment_rows",
        )
    )


def rule_violations(
    subscribers: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Find subscribers with inconsistent status, dates or payments, returning one row per ID and violated rule."""
    acquired_on = col("acquisition_date")
    converted_on = col("conversion_date")
    churned_on = col("churn_date")
    violations = {
        "converted_before_acquired": converted_on < acquired_on,
        "churned_before_converted": churned_on < converted_on,
        "churned_without_date": rules.has_status("churned") & churned_on.isNull(),
        "active_after_churn": rules.has_status("active") & (churned_on < as_of),
        "converted_lead": rules.has_status("lead") & col("is_converted"),
        "paying_unconverted": ~col("is_converted"),
        "unknown_status": ~is_true(col("status").isin(*rules.STATUSES)),
    }
    return (
        subscribers.select(
            "subscriber_id",
            *[condition.alias(name) for name, condition in violations.items()],
        )
        .unpivot("subscriber_id", list(violations), "violation", "is_broken")
        .filter("is_broken")
        .groupBy("subscriber_id", "violation")
        .agg(count("*").alias("source_rows"))
        # Join payments after aggregating, when each ID has at most one row per rule.
        .join(
            _distinct_keys_with_flag(
                filter_paid(payments), "has_paid", "subscriber_id"
            ),
            "subscriber_id",
            "left",
        )
        .filter(col("has_paid") | (col("violation") != "paying_unconverted"))
        .drop("has_paid")
    )


def profile_columns(bronze: DataFrame, table_name: str) -> DataFrame:
    """Profile each string column of a bronze table in one scan: null count, total length and maximum value."""
    columns = [name for name in bronze.columns if name != INGESTED_AT_COLUMN]
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_total(length(name)).alias("total_chars"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    return bronze.agg(
        array(*profiles).alias("profiles"),
        F.max(INGESTED_AT_COLUMN).alias(INGESTED_AT_COLUMN),
    ).select(
        lit(table_name).alias("table_name"), inline("profiles"), INGESTED_AT_COLUMN
    )
