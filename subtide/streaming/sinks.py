"""Helpers for writing streams to keyed tables and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from subtide.sources.tables import KeyedTable


def foreach_batch(
    stream: DataFrame, output_dir: str, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``process_batch``, checkpointing under ``output_dir``.

    The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    return writer.foreachBatch(lambda batch, _: process_batch(batch))


def upsert_into(stream: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch into ``table``."""
    return foreach_batch(stream, table.path, table.upsert)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
