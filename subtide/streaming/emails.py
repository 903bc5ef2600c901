"""Streaming ingestion of email exports, and re-engagement triggers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    desc,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from subtide.functions.columns import is_true
from subtide.functions.dates import format_utc_timestamp
from subtide.operators.silver import addressed_emails, clean_email_events
from subtide.session import checkpointed
from subtide.sources.layers import PARQUET_OPTIONS
from subtide.sources.schemas import EMAIL_COLUMNS, INGESTED_AT_COLUMN, text_schema
from subtide.sources.tables import KeyedTable
from subtide.streaming.sinks import foreach_batch


def _append_to(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append the stream to ``path`` as Parquet. The file sink's commit log makes appends exactly-once."""
    writer = stream.writeStream.format("parquet").options(**PARQUET_OPTIONS)
    return writer.options(path=path, checkpointLocation=f"{path}/_checkpoint")


def load_bronze(raw_stream: DataFrame, bronze_path: str) -> DataStreamWriter:
    """Append raw rows to bronze as strings, adding the micro-batch's UTC timestamp as the ingestion time."""
    return _append_to(
        raw_stream.withColumn(
            INGESTED_AT_COLUMN, format_utc_timestamp(current_timestamp())
        ),
        bronze_path,
    )


def load_silver(
    spark: SparkSession, bronze_path: str, silver_path: str
) -> DataStreamWriter:
    """Stream the output of :func:`load_bronze`, cast and score its rows, and append them to silver."""
    bronze = spark.readStream.schema(
        text_schema([*EMAIL_COLUMNS, INGESTED_AT_COLUMN])
    ).parquet(bronze_path)
    return _append_to(clean_email_events(bronze), silver_path)


class EngagementTracker:
    """Track each recipient's latest emails and whether they are due for a re-engagement sequence.

    A recipient is due when a full window of emails has a mean score below ``threshold`` and they have never
    unsubscribed. Only the emails in the window are stored, so state per recipient is bounded. Emails are
    deduplicated and ordered by date and id, so late, duplicate and replayed events are handled correctly.
    """

    def __init__(
        self, spark: SparkSession, path: str, window: int = 10, threshold: float = 0.2
    ):
        self.table = KeyedTable(spark, path, ["subscriber_id"])
        self.window = window
        self.threshold = threshold

    def follow(self, emails: DataFrame) -> DataStreamWriter:
        """Return a writer that calls :meth:`apply` on each micro-batch of silver emails."""
        return foreach_batch(emails, self.table.path, self.apply)

    def apply(self, emails: DataFrame) -> None:
        """Merge emails into the stored windows and upsert the recipients whose state changed."""
        states = self._latest(emails)
        if self.table.exists():
            states = self._merged_with_stored(checkpointed(states))
        email_count = size("recent")
        has_unsubscribed = col("has_unsubscribed")
        mean_score = (
            aggregate("recent.engagement_score", lit(0), lambda acc, score: acc + score)
            / email_count
        )
        self.table.upsert(
            states.select(
                "subscriber_id",
                email_count.alias("recent_emails"),
                mean_score.alias("recent_score"),
                array_max("recent.sent_date").alias("last_sent_date"),
                has_unsubscribed,
                (
                    (email_count == self.window)
                    & (mean_score < self.threshold)
                    & ~has_unsubscribed
                ).alias("is_triggered"),
                "recent",
            )
        )

    def read(self) -> DataFrame:
        """Return the current engagement metrics for each recipient."""
        return self.table.read().drop("recent")

    def _latest(self, emails: DataFrame) -> DataFrame:
        """Return each recipient's latest emails and unsubscribe flag within one batch.

        Spark applies the per-recipient limit in each task, before the shuffle.
        """
        email_columns = ["sent_date", "event_id", "engagement_score"]
        recency_window = Window.partitionBy("subscriber_id").orderBy(
            desc("sent_date"), desc("event_id")
        )
        unsubscribes = addressed_emails(emails.filter("unsubscribed")).select(
            "subscriber_id", "unsubscribed"
        )
        return (
            addressed_emails(emails)
            .select("subscriber_id", *email_columns)
            .distinct()
            .withColumn("recency", row_number().over(recency_window))
            .filter(col("recency") <= self.window)
            .groupBy("subscriber_id")
            .agg(
                sort_array(collect_list(struct(*email_columns)), asc=False).alias(
                    "recent"
                )
            )
            .join(unsubscribes.distinct(), "subscriber_id", "left")
            .select(
                "subscriber_id",
                "recent",
                is_true("unsubscribed").alias("has_unsubscribed"),
            )
        )

    def _merged_with_stored(self, batch_states: DataFrame) -> DataFrame:
        state = struct("recent", "has_unsubscribed")
        stored_states = self.table.rows_matching(batch_states)
        combined_emails = array_union("recent", coalesce("stored.recent", "recent"))
        merged_columns = {
            "recent": F.slice(sort_array(combined_emails, asc=False), 1, self.window),
            "has_unsubscribed": greatest("has_unsubscribed", "stored.has_unsubscribed"),
        }
        return (
            batch_states.join(
                stored_states.select("subscriber_id", state.alias("stored")),
                "subscriber_id",
                "left",
            )
            .withColumns(merged_columns)
            .filter(~state.eqNullSafe(col("stored")))
        )
