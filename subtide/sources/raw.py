"""Readers for raw exports stored as Parquet and for new exports arriving in landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from subtide.sources.csv_syntax import CsvLayout
from subtide.sources.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with an explicit schema, so no file is opened for schema inference."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_landing(
    spark: SparkSession, folder: str, name: str, file_format: str = "csv", **options
) -> DataFrame:
    """Stream the files that land in ``folder``, using the schema of the raw table ``name``.

    CSV files are validated by the same rules as the exports in a refresh. A malformed file fails its micro-batch,
    and nothing from that batch is written. Each CSV file must fit in a task's memory;
    :class:`subtide.streaming.landing.CsvLanding` supports files of any size.

    ``options`` are passed to Spark's reader, for example ``maxFilesPerTrigger`` to limit the batch size.
    """
    reader = spark.readStream.options(**options)
    if file_format != "csv":
        return reader.format(file_format).schema(RAW_SCHEMAS[name]).load(folder)
    schema = StructType.fromDDL(RAW_SCHEMAS[name])
    layout = CsvLayout(schema.names)
    error_message = layout.fault()
    is_data_row = when(error_message.isNotNull(), raise_error(error_message)).otherwise(
        ~col("is_header")
    )
    rows = layout.rows_of(
        layout.records_of(reader.text(folder, wholetext=True)).filter(is_data_row)
    )
    return rows.select([col(field.name).cast(field.dataType) for field in schema])
