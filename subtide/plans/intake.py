"""Ingestion steps that quarantine invalid rows for review instead of failing or dropping them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from subtide.operators.joins import union_by_name
from subtide.operators.quality import cast_losses, rows_with_lost_values
from subtide.operators.silver import add_ingestion_timestamp
from subtide.session import checkpointed, run_concurrently, get_session
from subtide.sources.layers import write_parquet, table_path
from subtide.sources.schemas import INGESTED_AT_COLUMN, SUBSCRIBER_COLUMNS
from subtide.sources.uploads import parse_uploads


def ingest_uploads(
    files: DataFrame, root: str, ingested_at: str | None = None
) -> dict[str, DataFrame]:
    """Ingest uploaded subscriber files and return the persisted ``accepted`` and ``quarantined`` records.

    Accepted records overwrite the bronze table ``subscriber_files``. Records with the wrong field count are
    written to ``quarantine/subscriber_files.parquet`` with their file ID, record number and raw text.
    """
    records = add_ingestion_timestamp(checkpointed(parse_uploads(files)), ingested_at)
    outputs = {
        "accepted": (
            records.filter(~col("is_ragged")).select(
                "file_id", *SUBSCRIBER_COLUMNS, INGESTED_AT_COLUMN
            ),
            table_path(root, "bronze", "subscriber_files"),
        ),
        "quarantined": (
            records.filter("is_ragged").select(
                "file_id", "record_number", "record", INGESTED_AT_COLUMN
            ),
            f"{root}/quarantine/subscriber_files.parquet",
        ),
    }
    return run_concurrently(
        files.sparkSession, lambda _, output: write_parquet(*output), outputs
    )


def audit_cast_losses(exports: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Count the values lost to casting in each typed column and write the affected rows to ``review/``."""

    def audit_export(name: str, raw_df: DataFrame) -> DataFrame:
        invalid_df = write_parquet(
            rows_with_lost_values(raw_df, name), f"{root}/review/{name}_raw.parquet"
        )
        return cast_losses(raw_df, invalid_df, name)

    return union_by_name(
        run_concurrently(get_session(exports), audit_export, exports).values()
    )
