"""Input tables for the queries."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from subtide.operators.silver import CLEANERS, build_dimension
from subtide.plans.dimension import read_dimension
from subtide.plans.gold import GOLD_TABLES, build_gold
from subtide.plans.refresh import read_finished_run, is_refresh_root
from subtide.sources.layers import read_table
from subtide.sources.raw import read_raw
from subtide.sources.schemas import INGESTED_AT_COLUMN

# Snapshot date and ingestion timestamp of the full exports. Queries accept overrides as arguments.
EXPORT_DATE = date(2025, 3, 1)
EXPORT_TIMESTAMP = "2025-03-01T00:00:00+00:00"


@dataclass(frozen=True)
class Inputs:
    """Lazy views of the tables in ``data_dir``.

    If ``data_dir`` holds raw tables, a query cleans only the columns it uses. If it is the root of a completed
    refresh, the persisted tables are read instead.
    """

    spark: SparkSession
    data_dir: str

    @cached_property
    def refresh(self) -> dict | None:
        """The run metadata of the refresh under ``data_dir``, or ``None`` for a directory of raw tables."""
        is_root = is_refresh_root(self.spark, self.data_dir)
        return read_finished_run(self.spark, self.data_dir) if is_root else None

    @property
    def stamp(self) -> str:
        """The ingestion timestamp of the load that produced the tables."""
        return self.refresh["ingested_at"] if self.refresh else EXPORT_TIMESTAMP

    @property
    def run_id(self) -> str | None:
        """The ID of the refresh that produced the tables, if any."""
        return self.refresh.get("run_id") if self.refresh else None

    def raw(self, name: str) -> DataFrame:
        """Read the named raw table."""
        in_bronze = name.endswith("_raw") and self.refresh
        return read_raw(
            self.spark, f"{self.data_dir}/bronze" if in_bronze else self.data_dir, name
        )

    def silver(self, export: str) -> DataFrame:
        """Return the silver table for one of the three full exports."""
        if self.refresh:
            return read_table(self.spark, self.data_dir, "silver", export).drop(
                INGESTED_AT_COLUMN
            )
        return CLEANERS[export](self.raw(f"{export}_raw"))

    def gold(self, name: str) -> DataFrame:
        """Return the named gold table."""
        if self.refresh:
            return read_table(self.spark, self.data_dir, "gold", name)
        return build_gold(
            name, {export: self.silver(export) for export in GOLD_TABLES[name].inputs}
        )

    @cached_property
    def exports(self) -> dict[str, DataFrame]:
        """The three full exports as raw tables, keyed by name."""
        return {export: self.raw(f"{export}_raw") for export in CLEANERS}

    @cached_property
    def subscribers(self) -> DataFrame:
        """Silver subscribers."""
        return self.silver("subscribers")

    @cached_property
    def emails(self) -> DataFrame:
        """Silver emails."""
        return self.silver("email_events")

    @cached_property
    def payments(self) -> DataFrame:
        """Silver payments."""
        return self.silver("transactions")

    @cached_property
    def dimension(self) -> DataFrame:
        """The subscriber dimension (one row per subscriber), read from storage if up to date and otherwise rebuilt."""
        stored_df = (
            read_dimension(self.spark, self.data_dir, self.run_id)
            if self.run_id
            else None
        )
        return (
            build_dimension(self.raw("subscribers_raw"))
            if stored_df is None
            else stored_df
        )

    @cached_property
    def subscriber_updates(self) -> DataFrame:
        """Cleaned nightly subscriber updates."""
        return CLEANERS["subscribers"](self.raw("subscriber_updates"))

    @cached_property
    def payment_updates(self) -> DataFrame:
        """Cleaned nightly payment updates."""
        return CLEANERS["transactions"](self.raw("transaction_updates"))
