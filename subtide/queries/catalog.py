"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from subtide.queries import (
    audits,
    emails,
    payments,
    predictions,
    revenue,
    subscribers,
    summary,
    warehouse,
)

TOPICS = (
    warehouse,
    summary,
    revenue,
    payments,
    subscribers,
    emails,
    audits,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
