"""Gold table definitions: operators, silver inputs and report sort order."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from subtide.operators.churn import churn_by_segment
from subtide.operators.engagement import email_churn_correlation
from subtide.operators.ltv import ltv_by_channel
from subtide.operators.revenue import mrr_monthly


@dataclass(frozen=True)
class GoldTable:
    """A gold table's operator, silver input tables, key columns and optional ranking metric."""

    operator: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    keys: tuple[str, ...]
    ranked_by: str | None = None


GOLD_TABLES = {
    "mrr_monthly": GoldTable(
        mrr_monthly, ("transactions", "subscribers"), ("month", "partner_id")
    ),
    "churn_by_segment": GoldTable(
        churn_by_segment,
        ("subscribers",),
        ("segment", "plan_type"),
        ranked_by="churn_rate_pct",
    ),
    "ltv_by_channel": GoldTable(
        ltv_by_channel,
        ("subscribers", "transactions"),
        ("acquisition_channel",),
        ranked_by="avg_ltv",
    ),
    "email_churn_correlation": GoldTable(
        email_churn_correlation,
        ("subscribers", "email_events"),
        ("open_rate_quartile",),
    ),
}


def build_gold(name: str, silver: Mapping[str, DataFrame]) -> DataFrame:
    """Build the named gold table from its silver inputs."""
    table = GOLD_TABLES[name]
    return table.operator(*[silver[source] for source in table.inputs])


def sort_for_report(df: DataFrame, name: str) -> DataFrame:
    """Sort a gold table by its ranking metric descending, then by its keys ascending, with nulls last."""
    table = GOLD_TABLES[name]
    ranking = [desc_nulls_last(table.ranked_by)] if table.ranked_by else []
    return df.orderBy(*ranking, *[asc_nulls_last(key) for key in table.keys])
