"""Refit the churn rule's plan, channel and country factors from observed churn."""

from collections.abc import Sequence
from datetime import date
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when

from subtide.functions import rules
from subtide.functions.columns import map_values
from subtide.session import checkpointed

# Each factor's source column, and the reference level at which the factor is normalised to 1.
_FACTORS = {
    "plan_factor": "plan_type",
    "channel_factor": "channel_group",
    "country_factor": "is_abroad",
}
_BASELINES = {"channel_factor": "other", "country_factor": False}

_MAX_ITERATIONS = 100_000
_TOLERANCE = 1e-7


def exposure_cells(
    subscribers: DataFrame, as_of: date, rule: rules.HazardRule
) -> DataFrame:
    """Aggregate exposure months and churn counts for each combination of the rule's factor levels."""
    channel = col("acquisition_channel")
    return (
        subscribers.withColumn(
            "days", datediff(rules.subscription_end(as_of), "conversion_date")
        )
        .filter(col("plan_type").isin(*rule.plan_rates) & (col("days") > 0))
        .groupBy(
            "plan_type",
            when(channel.isin(*rule.channel_factors), channel)
            .otherwise("other")
            .alias("channel_group"),
            rule.is_abroad().alias("is_abroad"),
        )
        .agg(
            (F.sum("days") / 30).alias("exposure_months"),
            count_if(col("churn_date") <= as_of).alias("churned"),
        )
    )


def fit_hazard_factors(
    subscribers: DataFrame, as_of: date, rule: rules.HazardRule = rules.STANDARD_HAZARD
) -> DataFrame:
    """Fit a Poisson model of churn per exposure month and add the maximum-likelihood factors to each cell.

    Factors are normalised like the rule's: ``plan_factor`` is the monthly churn rate of domestic subscribers
    in the "other" channel group. Only the cells are collected to the driver, and the rule bounds their
    number (24 for the standard rule).
    """
    cells = checkpointed(exposure_cells(subscribers, as_of, rule))
    factors = _iterative_proportional_fit(cells.collect())
    fitted = cells.withColumns(
        {
            name: map_values(column, factors[name]).cast("double")
            for name, column in _FACTORS.items()
        }
    )
    return fitted.withColumn(
        "fitted_rate",
        col("plan_factor") * col("channel_factor") * col("country_factor"),
    )


def _iterative_proportional_fit(cells: Sequence[Row]) -> dict[str, dict[Any, float]]:
    """Rescale each factor in turn until expected churn matches observed churn at every level."""
    observed = np.array([cell.churned for cell in cells], dtype=float)
    expected = np.array([cell.exposure_months for cell in cells], dtype=float)
    levels = {
        name: np.unique([cell[column] for cell in cells], return_inverse=True)
        for name, column in _FACTORS.items()
    }
    factors = {name: np.ones(len(values)) for name, (values, _) in levels.items()}
    for _ in range(_MAX_ITERATIONS):
        converged = True
        for name, (_, level_index) in levels.items():
            observed_sums = np.bincount(level_index, observed)
            expected_sums = np.bincount(level_index, expected)
            converged &= np.allclose(
                expected_sums, observed_sums, rtol=_TOLERANCE, atol=1e-3
            )
            ratio = np.divide(
                observed_sums,
                expected_sums,
                out=np.ones(len(expected_sums)),
                where=expected_sums > 0,
            )
            factors[name] *= ratio
            expected *= ratio[level_index]
        if converged:
            break
    for name, baseline in _BASELINES.items():
        scale = dict(zip(levels[name][0].tolist(), factors[name])).get(baseline) or 1.0
        factors[name] /= scale
        factors["plan_factor"] *= scale
    return {
        name: dict(zip(values.tolist(), factors[name].tolist()))
        for name, (values, _) in levels.items()
    }
