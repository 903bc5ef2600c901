"""Plain-text refresh report with row counts, load metrics and the KPI summary."""

from subtide.operators import kpis
from subtide.plans.refresh import RefreshResult
from subtide.session import run_concurrently


def refresh_report(refresh: RefreshResult) -> str:
    """Return a plain-text report on the layers built by a refresh. Collects at most twelve rows."""
    sections = {
        "Rows": lambda: dict(
            refresh.control_totals().select("table_name", "row_count").collect()
        )
    }
    if "silver" in refresh.layers:
        # Compute these before the row counts, which would otherwise run the same scans concurrently.
        load_metrics = refresh.load_metrics()
        sections["Load figures"] = lambda: load_metrics.first().asDict()
    if "gold" in refresh.layers:
        sections["Summary"] = (
            lambda: refresh.summary().withColumns(kpis.label_columns()).first().asDict()
        )
    spark = refresh.tables["bronze_subscribers"].sparkSession
    section_values = run_concurrently(spark, lambda _, fetch: fetch(), sections)
    return "\n\n".join(
        _format_section(title, values) for title, values in section_values.items()
    )


def _format_section(title: str, values: dict[str, object]) -> str:
    return "\n".join(
        [
            title,
            *[
                f"  {name:<30}{_format_value(value):>34}"
                for name, value in values.items()
            ],
        ]
    )


def _format_value(value: object) -> str:
    if value is None:
        return "-"
    return f"{value:,}" if isinstance(value, int) else str(value)
