"""Data quality checks for the exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import quality
from subtide.operators.joins import union_by_name
from subtide.plans.intake import audit_cast_losses
from subtide.queries.inputs import EXPORT_DATE, Inputs
from subtide.session import new_run_folder, run_concurrently
from subtide.sources.uploads import schema_drift


def cast_loss_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count unparseable dates, amounts and flags, and write the affected rows for review."""
    return audit_cast_losses(
        Inputs(spark, data_dir).exports, root or new_run_folder(spark)
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export for duplicates, key conflicts, orphan records and partner mismatches."""
    inputs = Inputs(spark, data_dir)
    subscribers = inputs.raw("subscribers_raw")
    partners = inputs.raw("partners")

    def audit_export(name: str, raw_df: DataFrame) -> DataFrame:
        return quality.key_integrity(raw_df, name, subscribers, partners)

    return union_by_name(run_concurrently(spark, audit_export, inputs.exports).values())


def subscriber_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map malformed subscriber IDs in emails and payments to their canonical IDs."""
    inputs = Inputs(spark, data_dir)
    return quality.repair_subscriber_ids(
        inputs.emails, inputs.payments, inputs.subscribers
    )


def subscriber_rule_violations(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Find subscribers whose status, dates and payments are inconsistent."""
    inputs = Inputs(spark, data_dir)
    return quality.rule_violations(inputs.subscribers, inputs.payments, as_of)


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each uploaded file differs from the expected subscriber schema."""
    return schema_drift(Inputs(spark, data_dir).raw("subscriber_files"))
