"""Streaming ingestion of arbitrarily large CSV files from a landing directory.

Fields may contain line breaks, so a streaming reader would have to load a whole file to split it into records.
Instead, only file paths are streamed, and each micro-batch is read with the batch reader used for refreshes,
which splits large files across tasks. Validated rows are staged as Parquet for downstream jobs to stream.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from subtide.sources import files
from subtide.sources.csv_exports import read_csv_with_layout
from subtide.sources.csv_syntax import CsvLayout
from subtide.sources.layers import PARQUET_OPTIONS
from subtide.sources.raw import read_landing
from subtide.sources.schemas import RAW_SCHEMAS

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class CsvLanding:
    """Stage CSV files from ``folder`` as Parquet under ``path``, using the schema of the raw table ``name``."""

    def __init__(self, spark: SparkSession, folder: str, name: str, path: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.path = path

    def unpack(self, **options) -> DataStreamWriter:
        """Stage each new file exactly once. A malformed file fails its batch, and none of the batch is committed.

        ``options`` are passed to Spark's reader, for example ``maxFilesPerTrigger`` to limit the batch size.
        """
        path_stream = self.spark.readStream.load(
            self.folder, "binaryFile", _FILE_SCHEMA, **options
        ).select("path")
        return path_stream.writeStream.option(
            "checkpointLocation", f"{self.path}/_checkpoint"
        ).foreachBatch(self._store)

    def rows(self) -> DataFrame:
        """Return a stream of the staged rows."""
        return read_landing(self.spark, f"{self.path}/batch-*", self.name, "parquet")

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch to a temporary directory and commit it by renaming, so replays never duplicate rows."""
        batch_dir = f"{self.path}/batch-{batch_id:09d}"
        temp_dir = f"{self.path}/pending-{uuid.uuid4().hex}"
        paths = [_escape_glob(path) for (path,) in batch.collect()]
        if not paths or files.exists(self.spark, batch_dir):
            return
        schema = StructType.fromDDL(RAW_SCHEMAS[self.name])
        raw_df = read_csv_with_layout(self.spark, paths, CsvLayout(schema.names))
        typed_df = raw_df.select(
            [col(field.name).cast(field.dataType) for field in schema]
        )
        typed_df.write.options(**PARQUET_OPTIONS).parquet(temp_dir)
        files.rename(self.spark, temp_dir, batch_dir)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
