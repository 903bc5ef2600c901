"""Example data for the subscriber lifecycle, churn and retention queries."""

from tests.support import update


def _cube_row(grouping_id: int, country: str | None, *metrics) -> tuple:
    dimensions_by_bit = {8: "P001", 4: "direct", 2: country, 1: "basic"}
    return (
        grouping_id,
        *[
            None if grouping_id & bit else value
            for bit, value in dimensions_by_bit.items()
        ],
        *metrics,
    )
