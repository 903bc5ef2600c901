"""Registry of streaming jobs. Each reads a landing directory and writes its tables under a root path."""

from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from subtide.errors import UnusableInput
from subtide.operators.silver import clean_email_events, clean_transactions
from subtide.plans.merge import start_table
from subtide.sources import files
from subtide.sources.raw import read_landing, read_raw
from subtide.sources.tables import KeyedTable
from subtide.streaming.emails import EngagementTracker, load_bronze, load_silver
from subtide.streaming.landing import CsvLanding
from subtide.streaming.payments import (
    FailureMonitor,
    RetryMatcher,
    RevenueTracker,
    merge_update_stream,
)


@dataclass(frozen=True)
class StreamConfig:
    """Input and output locations for a job. ``data_dir`` holds the raw tables that some jobs also need."""

    spark: SparkSession
    landing: str
    root: str
    file_format: str = "csv"
    data_dir: str | None = None

    def landed(
        self, schema_name: str, target_table: str
    ) -> Generator[DataStreamWriter, None, DataFrame]:
        """Return the input stream for ``target_table``, using the raw schema ``schema_name``.

        For CSV input, first yield the writer that stages the files as Parquet.
        """
        if self.file_format != "csv":
            return read_landing(self.spark, self.landing, schema_name, self.file_format)
        landing = CsvLanding(
            self.spark,
            self.landing,
            schema_name,
            f"{self.root}/unpacked/{target_table}",
        )
        if files.exists(
            self.spark, f"{self.path(target_table)}/_checkpoint"
        ) and not files.exists(self.spark, landing.path):
            raise UnusableInput(
                f"Without {landing.path}, the files that {self.path(target_table)} holds would be loaded again. "
                "Move them out of the landing folder and create that folder, or use a new root."
            )
        yield landing.unpack()
        return landing.rows()

    def raw(self, name: str) -> DataFrame:
        """Read a raw table from ``data_dir``."""
        if not self.data_dir:
            raise UnusableInput(f"This job needs the folder that holds {name}.parquet.")
        return read_raw(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        """Return the directory of one of the job's output tables."""
        return f"{self.root}/live/{name}"


def _email_ingest(setup: StreamConfig) -> Iterator[DataStreamWriter]:
    bronze_path = setup.path("bronze_email_events")
    raw_stream = yield from setup.landed("email_events_raw", "bronze_email_events")
    yield load_bronze(raw_stream, bronze_path)
    yield load_silver(setup.spark, bronze_path, setup.path("silver_email_events"))


def _reengagement_triggers(setup: StreamConfig) -> Iterator[DataStreamWriter]:
    tracker = EngagementTracker(setup.spark, setup.path("reengagement_triggers"))
    raw_stream = yield from setup.landed("email_events_raw", "reengagement_triggers")
    yield tracker.follow(clean_email_events(raw_stream))


def _mrr_monthly(setup: StreamConfig) -> Iterator[DataStreamWriter]:
    tracker = RevenueTracker(
        setup.spark, setup.path("mrr_monthly"), setup.raw("partners")
    )
    raw_stream = yield from setup.landed("transactions_raw", "mrr_monthly")
    yield tracker.follow(clean_transactions(raw_stream))


def _failure_alerts(setup: StreamConfig) -> Iterator[DataStreamWriter]:
    monitor = FailureMonitor(setup.spark, setup.path("failure_alerts"))
    raw_stream = yield from setup.landed("transactions_raw", "failure_alerts")
    yield monitor.follow(clean_transactions(raw_stream))


def _retry_matching(setup: StreamConfig) -> Iterator[DataStreamWriter]:
    matcher = RetryMatcher(setup.spark, setup.path("retry_matching"))
    raw_stream = yield from setup.landed("transactions_raw", "retry_matching")
    yield matcher.follow(clean_transactions(raw_stream))


def _payment_upsert(setup: StreamConfig) -> Iterator[DataStreamWriter]:
    table = KeyedTable(setup.spark, setup.path("payments"), ["transaction_id"])
    if not table.exists():
        start_table(table, clean_transactions(setup.raw("transactions_raw")).distinct())
    raw_stream = yield from setup.landed("transaction_updates", "payments")
    yield merge_update_stream(clean_transactions(raw_stream), table)


STREAM_JOBS: dict[str, Callable[[StreamConfig], Iterator[DataStreamWriter]]] = {
    "email_ingest": _email_ingest,
    "reengagement_triggers": _reengagement_triggers,
    "mrr_monthly": _mrr_monthly,
    "failure_alerts": _failure_alerts,
    "retry_matching": _retry_matching,
    "payment_upsert": _payment_upsert,
}
