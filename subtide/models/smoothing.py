"""Empirical Bayes smoothing of open rates: recipients with fewer emails shrink more towards the overall rate.

The beta prior is fitted by maximising the beta-binomial likelihood of all recipients' opens. That likelihood
depends only on the histograms of opened, unopened and total emails per recipient, so Spark aggregates those
three histograms and the two parameters are fitted on the driver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, lit, log

from subtide.session import checkpointed

PRIOR_RANGE = (0.01, 1000.0)

# Histogram bins per unit of log count. Each count below this value gets its own bin and larger counts share
# bins 0.05% wide, so no histogram can exceed 90,000 bins.
_BIN_DENSITY = 2048


def smooth_open_rates(emails: DataFrame) -> DataFrame:
    """Return tracked emails, opens, the fitted prior and the ``smoothed_open_rate`` for each recipient."""
    tracked_emails = col("tracked_emails")
    opens = col("opens")
    recipients = checkpointed(
        emails.filter(col("subscriber_id").isNotNull())
        .groupBy("subscriber_id")
        .agg(
            F.count("opened").alias("tracked_emails"), count_if("opened").alias("opens")
        )
        .filter(tracked_emails > 0)
    )
    alpha, beta = fit_beta_prior(recipients)
    return recipients.withColumns(
        {
            "prior_alpha": lit(alpha),
            "prior_beta": lit(beta),
            "smoothed_open_rate": (opens + alpha) / (tracked_emails + alpha + beta),
        }
    )


@dataclass(frozen=True)
class _Histogram:
    """Histogram of positive ``counts``, with the number of recipients per bin in ``people``."""

    counts: np.ndarray
    people: np.ndarray

    def log_rising(self, x: float) -> float:
        """Sum the log rising factorial ``log(x * (x + 1) * ... * (x + count - 1))`` over all recipients."""
        log_terms = np.array(
            [math.lgamma(x + count) for count in self.counts]
        ) - math.lgamma(x)
        return float(self.people @ log_terms)

    def slope(self, x: float) -> float:
        """Return the derivative of :meth:`log_rising` at ``x``."""
        digammas = _digamma(x + np.append(self.counts, 0.0))
        return float(self.people @ (digammas[:-1] - digammas[-1]))


def fit_beta_prior(recipients: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood ``(alpha, beta)`` for rows of ``opens`` out of ``tracked_emails``."""
    bins = (
        recipients.withColumn("misses", col("tracked_emails") - col("opens"))
        .unpivot([], ["opens", "misses", "tracked_emails"], "kind", "value")
        .filter(col("value") > 0)
        .groupBy("kind", floor(log("value") * _BIN_DENSITY))
        .agg(avg("value").alias("value"), F.count("*").alias("people"))
        .collect()
    )

    def build_histogram(kind: str) -> _Histogram:
        pairs = sorted((row.value, row.people) for row in bins if row.kind == kind)
        return _Histogram(*np.array(pairs, dtype=float).reshape(-1, 2).T)

    opens = build_histogram("opens")
    unopened = build_histogram("misses")
    emails = build_histogram("tracked_emails")

    def fit_alpha(beta: float) -> float:
        return _maximise_by_bisection(
            lambda alpha: opens.slope(alpha) - emails.slope(alpha + beta), *PRIOR_RANGE
        )

    def profile_log_likelihood(beta: float) -> float:
        alpha = fit_alpha(beta)
        return (
            opens.log_rising(alpha)
            + unopened.log_rising(beta)
            - emails.log_rising(alpha + beta)
        )

    # Bracket the global maximum with a coarse grid search, then refine it by bisection on the derivative.
    grid = np.geomspace(*PRIOR_RANGE, 21).tolist()
    best_index = max(
        range(len(grid)), key=lambda index: profile_log_likelihood(grid[index])
    )
    low = grid[max(best_index - 1, 0)]
    high = grid[min(best_index + 1, len(grid) - 1)]
    beta = _maximise_by_bisection(
        lambda beta: unopened.slope(beta) - emails.slope(fit_alpha(beta) + beta),
        low,
        high,
    )
    return fit_alpha(beta), beta


def _maximise_by_bisection(
    derivative: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function within positive bounds by bisection on its derivative."""
    if derivative(low) <= 0:
        return low
    while high / low > 1 + 1e-10:
        midpoint = math.sqrt(low * high)
        low, high = (midpoint, high) if derivative(midpoint) > 0 else (low, midpoint)
    return high


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the derivative of ``lgamma`` using ten recurrence steps and the asymptotic series."""
    shifted = x + 10
    inv_square = shifted**-2.0
    tail = inv_square * (
        1 / 12 - inv_square * (1 / 120 - inv_square * (1 / 252 - inv_square / 240))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - tail
        - (1 / np.add.outer(x, np.arange(10))).sum(axis=1)
    )
