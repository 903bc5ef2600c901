"""Paths, readers and writers for the bronze, silver and gold tables under a root directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from subtide.session import run_concurrently, get_session, short_scans
from subtide.sources.schemas import INGESTED_AT_COLUMN

_FILE_NAMES = {"bronze": "{}_raw.parquet", "silver": "{}.parquet", "gold": "{}.parquet"}
LAYERS = tuple(_FILE_NAMES)

# IDs rarely repeat within a file. Disabling dictionary encoding for them cuts write time by a fifth.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": False
    for name in ("event_id", "transaction_id", "subscriber_id")
}


def table_path(root: str, layer: str, name: str) -> str:
    """Return ``bronze/<name>_raw.parquet``, ``silver/<name>.parquet`` or ``gold/<name>.parquet`` under ``root``."""
    return f"{root}/{layer}/{_FILE_NAMES[layer].format(name)}"


def write_parquet(df: DataFrame, path: str, **options) -> DataFrame:
    """Overwrite a Parquet table and read it back, so that downstream steps do not recompute it."""
    df.write.options(**PARQUET_OPTIONS, **options).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_by_partner(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table partitioned into ``partner=<id>`` directories and read it back.

    The files keep their ``partner_id`` column, so each partition is self-contained and can be delivered alone.
    """
    writer = df.withColumn("partner", col("partner_id")).write.partitionBy("partner")
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def write_layer(
    tables: Mapping[str, DataFrame], root: str, layer: str
) -> dict[str, DataFrame]:
    """Overwrite the given tables of a layer concurrently and return the stored tables."""

    def write_table(name: str, table: DataFrame) -> DataFrame:
        return write_parquet(
            table, table_path(root, layer, name), **_layer_options(table, layer)
        )

    spark = get_session(tables)
    with short_scans(spark):
        return run_concurrently(spark, write_table, tables)


def _layer_options(table: DataFrame, layer: str) -> dict[str, bool]:
    """Return Parquet writer options that disable the statistics and encodings a layer does not need.

    Min/max statistics cost two comparisons per value, and data skipping uses dates and amounts, not strings.
    Bronze is read about as often as it is written, so dictionary encoding costs more time than it saves. The
    ingestion timestamp keeps its dictionary, which lets readers identify the run for a whole row group.
    """
    string_stats_options = [
        f"column.statistics.enabled#{name}"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    disabled_by_layer = {
        "bronze": [
            "column.statistics.enabled",
            "size.statistics.enabled",
            "enable.dictionary",
        ],
        "silver": [*string_stats_options, "size.statistics.enabled"],
    }
    options = {
        f"parquet.{option}": False for option in disabled_by_layer.get(layer, [])
    }
    return {**options, f"parquet.enable.dictionary#{INGESTED_AT_COLUMN}": True}


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Read a table written by a previous run."""
    return spark.read.parquet(table_path(root, layer, name))


def register_tables(tables: Mapping[str, DataFrame], layer: str) -> None:
    """Register each table as a temporary view named ``<layer>_<name>``."""
    for name, table in tables.items():
        table.createOrReplaceTempView(f"{layer}_{name}")
