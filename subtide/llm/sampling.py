"""Bounded sampling for model fitting that is independent of partitioning and limits data sent to a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def sample_by_hash(df: DataFrame, max_rows: int, *tie_breakers: str) -> DataFrame:
    """Return the first ``max_rows`` rows ordered by ``draw`` (a 64-bit hash), then by ``tie_breakers``.

    A plain top-k would collect ``max_rows`` from every partition. Since hashes are uniformly distributed, the
    row count gives a threshold on ``draw`` that prefilters the input to about twice the sample size.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(col("draw") < (fraction - 0.5) * 2**64)
        .orderBy("draw", *tie_breakers)
        .limit(max_rows)
    )
