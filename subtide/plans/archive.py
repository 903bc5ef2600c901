"""Bronze audit trail: each nightly batch is stored once, unchanged, with its ingestion timestamp."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from subtide.operators.joins import salted_join, union_by_name
from subtide.operators.silver import current_utc_timestamp, add_ingestion_timestamp
from subtide.session import run_concurrently
from subtide.sources.schemas import INGESTED_AT_COLUMN
from subtide.sources.tables import AppendOnlyTable

# Business key column of each nightly export.
UPDATE_KEYS = {
    "subscriber_updates": "subscriber_id",
    "transaction_updates": "transaction_id",
}


def archive_updates(
    spark: SparkSession,
    exports: Mapping[str, DataFrame],
    root: str,
    ingested_at: str | None = None,
) -> None:
    """Append the new batches of each nightly export to ``bronze/<name>`` with one ingestion timestamp."""
    timestamp = ingested_at or current_utc_timestamp()
    run_concurrently(
        spark,
        lambda name, df: archive_batches(
            _open_archive(spark, root, name), df, timestamp
        ),
        exports,
    )


def archive_history(spark: SparkSession, root: str) -> DataFrame:
    """Return the combined :func:`batch_history` of all archived nightly exports."""
    return union_by_name(
        batch_history(_open_archive(spark, root, name).read(), key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in UPDATE_KEYS.items()
    )


def _open_archive(spark: SparkSession, root: str, name: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{root}/bronze/{name}")


def archive_batches(
    archive: AppendOnlyTable, incoming: DataFrame, ingested_at: str | None = None
) -> None:
    """Append the batches, identified by ``exported_at``, that are not yet in the archive.

    Appends are atomic, so a load is idempotent and can be rerun or restarted without duplicating rows.
    """
    if archive.exists():
        existing = archive.read().select("exported_at").distinct()
        incoming = salted_join(incoming, existing, "exported_at", "left_anti").select(
            incoming.columns
        )
    archive.append(add_ingestion_timestamp(incoming, ingested_at))


def batch_history(archived: DataFrame, key: str) -> DataFrame:
    """Return each archived batch's ingestion timestamp, row count and number of first-seen ``key`` values."""
    batch = struct("exported_at", INGESTED_AT_COLUMN)
    row_counts = archived.groupBy(batch.alias("batch")).agg(count("*").alias("rows"))
    first_seen = archived.groupBy(key).agg(F.min(batch).alias("batch"))
    return (
        union_by_name([row_counts, first_seen])
        .groupBy("batch.exported_at", f"batch.{INGESTED_AT_COLUMN}")
        .agg(F.sum("rows").alias("row_count"), count(key).alias("first_seen_keys"))
    )
