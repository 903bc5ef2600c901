"""Streaming payment jobs: running revenue, failure alerts, retry outcomes and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_add,
    date_sub,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from subtide.functions import rules
from subtide.functions.arithmetic import exact_sum, rounded_amount_per_count
from subtide.functions.columns import case_when, is_true
from subtide.functions.dates import inclusive_range
from subtide.operators.joins import salted_join, union_by_name
from subtide.operators.retries import CHARGE_DAY_KEYS, failure_alert_columns
from subtide.operators.revenue import payment_month
from subtide.operators.silver import distinct_payments, filter_paid
from subtide.plans.merge import merge_updates
from subtide.session import checkpointed
from subtide.sources.tables import KeyedTable
from subtide.streaming.sinks import foreach_batch, upsert_into

_GROUP_KEYS = ["month", "partner_id"]


class RevenueTracker:
    """Track revenue, exact payer count and revenue per payer by month and partner, counting each payment once."""

    def __init__(self, spark: SparkSession, path: str, partners: DataFrame):
        self.table = KeyedTable(spark, path, _GROUP_KEYS)
        self.partners = partners

    def follow(self, payments: DataFrame) -> DataStreamWriter:
        """Return a writer that incrementally updates the table from a stream of silver payments.

        Streaming queries do not support distinct counts, so each payment is exploded into two facts: one for
        the transaction and one for the payer in that month. Facts are deduplicated in the state store, and only
        those new to a batch are added to the table. Deduplicating with an aggregation lets each task partially
        aggregate hot keys before the shuffle.
        """
        is_payer = col("is_payer")
        new_facts = (
            filter_paid(payments)
            .withColumn("is_payer", explode(lit([False, True])))
            .select(
                payment_month(),
                "partner_id",
                is_payer,
                when(is_payer, col("subscriber_id"))
                .otherwise(col("transaction_id"))
                .alias("id"),
                when(~is_payer, col("revenue")).alias("revenue"),
                # The timestamp identifies the micro-batch and is unchanged on replay.
                current_timestamp().alias("batch"),
            )
            .dropna(subset="id")
            .groupBy(*_GROUP_KEYS, "is_payer", "id")
            .agg(
                *[F.max(name).alias(name) for name in ("revenue", "batch")],
                F.min("batch").alias("first"),
            )
            .filter(col("first") == col("batch"))
        )
        return foreach_batch(new_facts, self.table.path, self._add)

    def read(self) -> DataFrame:
        """Return the current revenue table."""
        return self.table.read().drop("updated_at")

    def _add(self, facts: DataFrame) -> None:
        """Add new facts to the stored totals. Each row records the last batch applied, so replays are idempotent."""
        partial_totals = facts.groupBy(_GROUP_KEYS).agg(
            count_if("is_payer").alias("active_subscribers"),
            exact_sum("revenue").alias("mrr"),
            F.max("batch").alias("batch"),
            lit(None).cast("timestamp_ltz").alias("updated_at"),
        )
        if self.table.exists():
            partial_totals = checkpointed(partial_totals)
            partial_totals = union_by_name(
                [partial_totals, self.table.rows_matching(partial_totals)]
            )
        totals = partial_totals.groupBy(_GROUP_KEYS).agg(
            F.sum("active_subscribers").alias("active_subscribers"),
            exact_sum("mrr").alias("mrr"),
            *[F.max(name).alias(name) for name in ("batch", "updated_at")],
        )
        pending_updates = totals.filter(~col("batch").eqNullSafe(col("updated_at")))
        self.table.upsert(
            pending_updates.join(self.partners, "partner_id", "left").select(
                *_GROUP_KEYS,
                "partner_name",
                "active_subscribers",
                "mrr",
                rounded_amount_per_count("mrr", "active_subscribers", 2).alias("arpu"),
                col("batch").alias("updated_at"),
            )
        )


class FailureMonitor:
    """Track each partner's payment failure rate over a window of calendar days that slides by one day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days: int = 7,
        alert_pct: float = rules.FAILURE_ALERT_PCT,
    ):
        self.table = KeyedTable(spark, path, ["partner_id", "window_start"])
        self.days = days
        self.alert_pct = alert_pct

    def follow(self, payments: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the windows changed by each micro-batch of silver payments.

        Windows use date arithmetic rather than ``F.window``, whose boundaries would shift with the time zone.
        """
        attempts = col("attempts")
        failures = col("failures")
        window_metrics = (
            payments.dropna(subset="transaction_date")
            .withColumn("day_in_window", explode(inclusive_range(0, self.days - 1)))
            .groupBy(
                "partner_id",
                date_sub("transaction_date", "day_in_window").alias("window_start"),
            )
            .agg(count("*").alias("attempts"), count_if("is_failed").alias("failures"))
            .select(
                "partner_id",
                "window_start",
                date_add("window_start", self.days - 1).alias("window_end"),
                attempts,
                failures,
                *failure_alert_columns(failures, attempts, self.alert_pct),
            )
        )
        return upsert_into(window_metrics, self.table)

    def read(self) -> DataFrame:
        """Return the current failure metrics for each partner and window."""
        return self.table.read()


class RetryMatcher:
    """Match each failed payment to the outcome of its scheduled retry, regardless of arrival order.

    A stream-stream join could emit an unmatched failure only after the watermark had passed, and would produce
    a Cartesian product of a high-volume account's attempts. Instead, the preferred retry for each charge-day key
    is stored (paid first, then lowest transaction id), and each batch recomputes only the keys it contains.
    """

    def __init__(
        self, spark: SparkSession, root: str, delay_days: int = rules.RETRY_DELAY_DAYS
    ):
        self.root = root
        self.outcomes = KeyedTable(
            spark, f"{root}/outcomes", ["transaction_id"], bucket_by=CHARGE_DAY_KEYS
        )
        self.retries = KeyedTable(spark, f"{root}/retries", CHARGE_DAY_KEYS)
        self.delay_days = delay_days

    def follow(self, payments: DataFrame) -> DataStreamWriter:
        """Return a writer that calls :meth:`apply` on each micro-batch of silver payments."""
        return foreach_batch(payments, self.root, self.apply)

    def apply(self, payments: DataFrame) -> None:
        """Upsert the retries in ``payments``, then update failure outcomes for the affected charge days."""
        retry_sort_key = struct(
            (~is_true(rules.is_paid())).alias("is_unpaid"), "transaction_id"
        )
        offset_days = when(col("is_retry"), self.delay_days).otherwise(0)
        # Shift each retry back to the expected date of its failure so that the two share a join key.
        attempts = checkpointed(
            distinct_payments(
                payments.filter(col("is_failed") | col("is_retry")),
                "subscriber_id",
                date_sub("transaction_date", offset_days).alias("transaction_date"),
                "amount",
                when(col("is_retry"), retry_sort_key).alias("retry"),
            )
        )

        def union_with_stored(df: DataFrame, table: KeyedTable) -> DataFrame:
            if not table.exists():
                return df
            return df.union(table.rows_matching(attempts).select(df.columns))

        retries = union_with_stored(
            attempts.select(*CHARGE_DAY_KEYS, "retry").dropna(), self.retries
        )
        preferred_retries = checkpointed(
            retries.groupBy(CHARGE_DAY_KEYS).agg(F.min("retry").alias("retry"))
        )
        self.retries.upsert(preferred_retries)

        failures = union_with_stored(
            attempts.filter(isnull("retry")).drop("retry"), self.outcomes
        )
        failures = checkpointed(failures.distinct())
        is_unpaid = col("retry.is_unpaid")
        outcome = case_when(
            [(is_unpaid, "not_recovered"), (~is_unpaid, "recovered")], "no_retry"
        )
        self.outcomes.upsert(
            salted_join(failures, preferred_retries, CHARGE_DAY_KEYS, "left").select(
                *failures.columns,
                col("retry.transaction_id").alias("retry_id"),
                outcome.alias("outcome"),
            )
        )

    def read(self) -> DataFrame:
        """Return every failed payment processed so far with its retry outcome."""
        return self.outcomes.read()


def merge_update_stream(updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Merge a stream of cleaned updates into a table initialized by :func:`subtide.plans.merge.start_table`."""
    return foreach_batch(updates, table.path, lambda batch: merge_updates(table, batch))
