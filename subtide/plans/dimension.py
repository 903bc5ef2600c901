"""The subscriber dimension, materialised so that downstream jobs can join it without rebuilding it."""

from pyspark.sql import DataFrame, SparkSession

from subtide.operators.silver import build_dimension
from subtide.sources import files
from subtide.sources.layers import write_parquet

_SOURCE_METADATA_FILE = "_source.json"


def _dimension_path(root: str) -> str:
    return f"{root}/dimensions/subscribers"


def store_dimension(
    raw_subscribers: DataFrame, root: str, run_id: str | None
) -> DataFrame:
    """Overwrite the dimension, record the source refresh's ``run_id``, if any, and return the stored table."""
    dimension = write_parquet(build_dimension(raw_subscribers), _dimension_path(root))
    files.write_json(
        dimension.sparkSession,
        f"{_dimension_path(root)}/{_SOURCE_METADATA_FILE}",
        {"run_id": run_id},
    )
    return dimension


def read_dimension(spark: SparkSession, root: str, run_id: str) -> DataFrame | None:
    """Read the stored dimension, or return ``None`` if it is missing, incomplete or not from ``run_id``."""
    is_current = files.read_json(
        spark, f"{_dimension_path(root)}/{_SOURCE_METADATA_FILE}"
    ) == {"run_id": run_id}
    return spark.read.parquet(_dimension_path(root)) if is_current else None
