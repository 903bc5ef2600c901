"""Full refresh: build ten bronze, silver and gold tables and a KPI summary from three CSV exports.

Each layer is built from the persisted upstream layer and overwrites the previous run's output. A metadata
file in the root tracks which layers the latest run completed, so an interrupted refresh can be detected.
Rerunning it restores consistency across the layers.
"""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from subtide.errors import IncompleteRefreshError, UnusableInput
from subtide.functions.arithmetic import count_total, money_total
from subtide.operators import kpis
from subtide.operators.joins import union_by_name
from subtide.operators.silver import (
    CLEANERS,
    current_utc_timestamp,
    add_ingestion_timestamp,
)
from subtide.plans.dimension import store_dimension
from subtide.plans.gold import GOLD_TABLES, build_gold, sort_for_report
from subtide.session import run_concurrently, get_session, short_scans
from subtide.sources import files
from subtide.sources.csv_exports import read_raw_csv
from subtide.sources.layers import (
    LAYERS,
    read_table,
    register_tables,
    write_parquet,
    table_path,
    write_layer,
)
from subtide.sources.schemas import EXPORT_COLUMNS, INGESTED_AT_COLUMN

log = logging.getLogger(__name__)

_RUN_METADATA_FILE = "_refresh.json"
_TABLE_NAMES = {"bronze": EXPORT_COLUMNS, "silver": CLEANERS, "gold": GOLD_TABLES}

# Aggregate function and column for each table's control total, used to reconcile runs.
_CONTROL_TOTALS = {
    "silver_subscribers": (money_total, "monthly_amount"),
    "silver_email_events": (count_total, "engagement_score"),
    "silver_transactions": (money_total, "revenue"),
    "gold_mrr_monthly": (money_total, "mrr"),
    "gold_churn_by_segment": (count_total, "churned_count"),
    "gold_ltv_by_channel": (count_total, "subscribers"),
    "gold_email_churn_correlation": (count_total, "churned_count"),
}


@dataclass(frozen=True)
class RefreshResult:
    """The persisted tables of one run, keyed by layer and name.

    Row counts, control totals and load metrics are computed on first access and share one scan of each table.
    """

    ingested_at: str
    layers: Mapping[str, Mapping[str, DataFrame]]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The tables keyed by SQL name, ``<layer>_<name>``."""
        return {
            f"{layer}_{name}": table
            for layer, tables in self.layers.items()
            for name, table in tables.items()
        }

    def stored_stamps(self) -> DataFrame:
        """Return the distinct bronze and silver ingestion timestamps: only this run's, unless stale rows remain.

        One row is enough to confirm this run's timestamp. Other values are found with range predicates, which let
        Parquet skip row groups by dictionary filtering alone; ``!=`` would also require column statistics.
        """
        timestamps = union_by_name(
            df.select(INGESTED_AT_COLUMN)
            for df in self.tables.values()
            if INGESTED_AT_COLUMN in df.columns
        )
        ts_col = col(INGESTED_AT_COLUMN)
        run_ts = self.ingested_at
        return union_by_name(
            [
                timestamps.filter(ts_col == run_ts).limit(1),
                timestamps.filter((ts_col < run_ts) | (ts_col > run_ts)),
            ]
        ).distinct()

    def control_totals(self) -> DataFrame:
        """Return each table's ``row_count`` and, for silver and gold, the ``control_total`` of one column."""
        return self._totals

    def load_metrics(self) -> DataFrame:
        """Return the monitoring metrics for the silver load."""
        return self._silver_figures.drop(*self.tables)

    def summary(self) -> DataFrame:
        """Return the single-row KPI summary."""
        return kpis.executive_summary(self.layers["gold"], self.ingested_at)

    @cached_property
    def _silver_figures(self) -> DataFrame:
        """The load metrics, plus each silver table's control total aliased to the table's SQL name."""
        silver = self.layers["silver"]
        totals = {
            name: [_control_total(f"silver_{name}").alias(f"silver_{name}")]
            for name in silver
        }
        metrics = kpis.load_metrics(
            silver["subscribers"],
            silver["email_events"],
            silver["transactions"],
            totals,
        )
        return _materialize(metrics)

    @cached_property
    def _totals(self) -> DataFrame:
        def compute_totals(name: str, table: DataFrame) -> DataFrame:
            if name.startswith("silver_"):
                totals_df = self._silver_figures.select(
                    lit(name), name.removeprefix("silver_"), name
                )
            else:
                totals_df = kpis.row_counts(
                    {name: table}, {name: [_control_total(name)]}
                )
            return totals_df.toDF("table_name", "row_count", "control_total")

        return _materialize(
            union_by_name(
                compute_totals(name, table) for name, table in self.tables.items()
            )
        )


def _control_total(table_name: str) -> Column:
    agg_func, column = _CONTROL_TOTALS.get(table_name, (lit, None))
    return agg_func(column).cast("double")


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize a small, fixed-size DataFrame on the driver so later actions do not rescan its sources."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def ingest_bronze(
    spark: SparkSession,
    sources: Mapping[str, str],
    root: str,
    ingested_at: str | None = None,
    **csv_options,
) -> dict[str, DataFrame]:
    """Write each CSV export as raw strings with a shared ingestion timestamp, and register ``bronze_<name>``.

    All exports are validated before any write, so a missing or malformed export leaves the existing tables
    unchanged. After ingestion, silver and gold tables under the same root are considered stale.
    """
    bronze = _write_bronze(
        _open_exports(spark, sources, csv_options),
        root,
        _new_run_metadata(sources, ingested_at),
    )
    register_tables(bronze, "bronze")
    return bronze


def _open_exports(
    spark: SparkSession, sources: Mapping[str, str], csv_options: Mapping[str, Any]
) -> dict[str, DataFrame]:
    with short_scans(spark):
        return run_concurrently(
            spark, lambda _, path: read_raw_csv(spark, path, **csv_options), sources
        )


def _require_columns(exports: Mapping[str, DataFrame]) -> None:
    if set(exports) != set(EXPORT_COLUMNS):
        raise UnusableInput(
            f"Expected the exports {sorted(EXPORT_COLUMNS)}, got {sorted(exports)}."
        )
    for name, export in exports.items():
        missing = [
            column for column in EXPORT_COLUMNS[name] if column not in export.columns
        ]
        if missing:
            raise UnusableInput(f"The {name} export lacks the columns {missing}.")


def _new_run_metadata(
    sources: Mapping[str, str], ingested_at: str | None
) -> dict[str, Any]:
    """Create metadata for a run with no completed layers. Run IDs are unique even when timestamps match."""
    run_ts = ingested_at or current_utc_timestamp()
    return {
        "run_id": uuid.uuid4().hex,
        "ingested_at": run_ts,
        "sources": dict(sources),
        "done": [],
    }


def _write_bronze(
    exports: Mapping[str, DataFrame], root: str, run: dict[str, Any]
) -> dict[str, DataFrame]:
    """Write the bronze layer. Run metadata is replaced first because the write invalidates the previous run."""
    timestamped = {
        name: add_ingestion_timestamp(df, run["ingested_at"])
        for name, df in exports.items()
    }
    files.write_json(get_session(timestamped), f"{root}/{_RUN_METADATA_FILE}", run)
    return write_layer(timestamped, root, "bronze")


def refresh_silver(bronze: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Clean the given bronze tables and overwrite their silver tables."""
    return write_layer(
        {name: CLEANERS[name](table) for name, table in bronze.items()}, root, "silver"
    )


def refresh_gold_table(
    name: str, silver: Mapping[str, DataFrame], root: str
) -> DataFrame:
    """Overwrite one gold table, sorted in report order, and return the persisted table."""
    return write_parquet(
        sort_for_report(build_gold(name, silver), name), table_path(root, "gold", name)
    )


def run_refresh(
    spark: SparkSession,
    sources: Mapping[str, str],
    root: str,
    ingested_at: str | None = None,
    *,
    through: str = "gold",
    resume: bool = False,
    csv_options: Mapping[str, Any] | None = None,
) -> RefreshResult:
    """Rebuild the layers under ``root`` and make their tables queryable in SQL as ``<layer>_<name>``.

    ``sources`` maps ``subscribers``, ``email_events`` and ``transactions`` to their CSV exports.
    ``ingested_at`` defaults to the current UTC time, and ``through`` names the last layer to build.
    With ``resume``, an interrupted run over the same exports continues after its last completed layer.
    The subscriber dimension is written with the gold layer so queries over ``root`` do not have to rebuild it.
    """
    resumable_run = (
        _find_resumable_run(spark, root, sources, ingested_at) if resume else None
    )
    metadata = resumable_run or _new_run_metadata(sources, ingested_at)
    run_ts, layers = metadata["ingested_at"], {}

    def build_layer(layer: str) -> dict[str, DataFrame]:
        if layer == "bronze":
            exports = _open_exports(spark, sources, csv_options or {})
            _require_columns(exports)
            return _write_bronze(exports, root, metadata)
        if layer == "silver":
            return refresh_silver(layers["bronze"], root)
        jobs = {
            name: partial(refresh_gold_table, name, layers["silver"], root)
            for name in GOLD_TABLES
        }
        jobs["dimension"] = partial(
            store_dimension, layers["bronze"]["subscribers"], root, metadata["run_id"]
        )
        results = run_concurrently(spark, lambda _, job: job(), jobs)
        return {name: results[name] for name in GOLD_TABLES}

    for layer in LAYERS[: LAYERS.index(through) + 1]:
        if layer in metadata["done"]:
            log.info("Keeping the %s layer of run %s", layer, run_ts)
            layers[layer] = _read_layer(spark, root, layer)
        else:
            layers[layer] = build_layer(layer)
            metadata["done"].append(layer)
            files.write_json(spark, f"{root}/{_RUN_METADATA_FILE}", metadata)
            log.info("Wrote the %s layer of run %s", layer, run_ts)
        register_tables(layers[layer], layer)
    return RefreshResult(run_ts, layers)


def is_refresh_root(spark: SparkSession, folder: str) -> bool:
    """Return whether a refresh has ever been started with ``folder`` as its root."""
    return files.exists(spark, f"{folder}/{_RUN_METADATA_FILE}")


def read_finished_run(spark: SparkSession, root: str) -> dict[str, Any]:
    """Read the run metadata under ``root``, including ``run_id`` and ``ingested_at``. Raise if the run is incomplete."""
    metadata = files.read_json(spark, f"{root}/{_RUN_METADATA_FILE}")
    if not metadata or tuple(metadata["done"]) != LAYERS:
        raise IncompleteRefreshError(f"No finished refresh under {root}; run it again.")
    return metadata


def open_refresh(spark: SparkSession, root: str) -> RefreshResult:
    """Read the ten tables of a completed refresh and register them as SQL views."""
    run_ts = read_finished_run(spark, root)["ingested_at"]
    layers = {layer: _read_layer(spark, root, layer) for layer in LAYERS}
    for layer, tables in layers.items():
        register_tables(tables, layer)
    return RefreshResult(run_ts, layers)


def _read_layer(spark: SparkSession, root: str, layer: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, layer, name) for name in _TABLE_NAMES[layer]}


def _find_resumable_run(
    spark: SparkSession, root: str, sources: Mapping[str, str], ingested_at: str | None
) -> dict[str, Any] | None:
    """Return the metadata of an incomplete run matching ``sources`` and, if given, ``ingested_at``."""
    metadata = files.read_json(spark, f"{root}/{_RUN_METADATA_FILE}")
    if not metadata or tuple(metadata["done"]) == LAYERS:
        return None
    is_same_run = metadata["sources"] == dict(sources) and ingested_at in (
        None,
        metadata["ingested_at"],
    )
    return metadata if is_same_run else None
