"""Incrementally apply nightly updates to the silver tables, then refresh the gold tables and KPIs.

Loads are numbered sequentially, and load 0 is the initial full load. A load's KPI summary is written last and
acts as its commit marker. All earlier steps are idempotent, so an interrupted load can be retried, and
rerunning a completed load is a no-op.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from subtide.errors import IncompleteRefreshError
from subtide.operators.engagement import churn_by_quartile, email_stats
from subtide.operators.kpis import executive_summary
from subtide.plans.gold import GOLD_TABLES, build_gold, sort_for_report
from subtide.plans.merge import merge_updates, start_table
from subtide.session import run_concurrently
from subtide.sources.layers import register_tables, write_parquet, table_path
from subtide.sources.tables import AppendOnlyTable, KeyedTable


class IncrementalWarehouse:
    """Manage the silver tables, gold tables and per-load KPI summaries under ``<root>/incremental``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root}/incremental"
        self.subscribers = KeyedTable(
            spark, f"{self.root}/silver/subscribers", ["subscriber_id"]
        )
        self.payments = KeyedTable(
            spark, f"{self.root}/silver/transactions", ["transaction_id"]
        )
        self.emails = AppendOnlyTable(spark, f"{self.root}/silver/email_events")
        # Updates never modify emails, so persist per-subscriber stats to avoid rescanning the largest table.
        self._email_stats = AppendOnlyTable(spark, f"{self.root}/silver/email_stats")
        self._summaries = AppendOnlyTable(spark, f"{self.root}/summaries")

    def start(
        self, dimension: DataFrame, emails: DataFrame, payments: DataFrame
    ) -> None:
        """Run load 0: write subscribers, email events (including duplicates) and deduplicated payments."""

        def init_keyed_table(table: KeyedTable, df: DataFrame) -> None:
            if not table.exists():
                start_table(table, df)

        def init_email_tables() -> None:
            if not self.emails.exists():
                self.emails.append(emails)
            if not self._email_stats.exists():
                self._email_stats.append(email_stats(self.emails.read()))

        if self._is_due(0):
            jobs = {
                "subscribers": partial(init_keyed_table, self.subscribers, dimension),
                "payments": partial(
                    init_keyed_table, self.payments, payments.distinct()
                ),
                "emails": init_email_tables,
            }
            run_concurrently(self.spark, lambda _, job: job(), jobs)
            self._publish(0)

    def load(
        self, number: int, subscriber_updates: DataFrame, payment_updates: DataFrame
    ) -> None:
        """Upsert cleaned full-row updates into the silver tables and refresh the gold tables."""
        if self._is_due(number):
            merges = {
                "people": (self.subscribers, subscriber_updates),
                "payments": (self.payments, payment_updates),
            }
            run_concurrently(
                self.spark, lambda _, merge_args: merge_updates(*merge_args), merges
            )
            self._publish(number)

    def summaries(self) -> DataFrame:
        """Return the KPI summary of every completed load, keyed by ``load_number``."""
        return self._summaries.read()

    def _is_due(self, number: int) -> bool:
        next_load = self.summaries().count() if self._summaries.exists() else 0
        if number > next_load:
            raise IncompleteRefreshError(
                f"Load {next_load} under {self.root} has to finish before load {number}."
            )
        return number == next_load

    def _publish(self, number: int) -> None:
        silver = {
            "subscribers": self.subscribers.read(),
            "transactions": self.payments.read(),
        }

        def refresh_table(name: str, _: object) -> DataFrame:
            if name == "email_churn_correlation":
                df = churn_by_quartile(silver["subscribers"], self._email_stats.read())
            else:
                df = build_gold(name, silver)
            return write_parquet(
                sort_for_report(df, name), table_path(self.root, "gold", name)
            )

        gold = run_concurrently(self.spark, refresh_table, GOLD_TABLES)
        register_tables(gold, "gold")
        summary = executive_summary(gold, run_at="").drop("run_at")
        self._summaries.append(summary.select(lit(number).alias("load_number"), "*"))
