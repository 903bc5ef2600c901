"""Segment email recipients with k-means on open rate, click rate and email volume.

Many recipients have identical feature values, so k-means runs on the distinct feature vectors, weighted by
recipient count. That makes it cheap to try several initialisations and keep the best.
"""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
)

from subtide.operators.engagement import email_stats
from subtide.session import checkpointed, run_concurrently
from subtide.sources import files

_FEATURE_COLUMNS = ("emails_received", "open_rate", "click_rate")

# Initialisation can miss rare points and leave a cluster empty. If so, retry with a larger initSteps.
_SEEDING_STEPS = (2, 8, 32)


def _feature_expressions() -> list[Column]:
    return [col("open_rate"), col("click_rate"), log("emails_received")]


@dataclass(frozen=True)
class Clustering:
    """Fitted k-means model: per-feature means and standard deviations, and the standardised centroids."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        """Read a saved model."""
        return cls(**files.read_json(spark, path))

    def standardised(self) -> list[Column]:
        """Return the features scaled to zero mean and unit variance. Constant features become 0."""
        return [
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(
                _feature_expressions(), self.means, self.deviations
            )
        ]

    def assign(self, recipients: DataFrame) -> DataFrame:
        """Add the nearest centroid's index as ``cluster`` to the output of :func:`recipient_features`."""
        scaled_features = self.standardised()
        distances = array(
            *[
                sum((x - c) * (x - c) for x, c in zip(scaled_features, centre))
                for centre in self.centres
            ]
        )
        nearest_index = array_position(distances, array_min(distances)) - 1
        return recipients.withColumn("cluster", nearest_index.cast("int"))


def recipient_features(emails: DataFrame) -> DataFrame:
    """Return the clustering features for each recipient, dropping rows with nulls."""
    return email_stats(emails).select("subscriber_id", *_FEATURE_COLUMNS).dropna()


def fit_clustering(recipients: DataFrame, k: int = 5, num_inits: int = 3) -> Clustering:
    """Fit the feature scaling and centroids. Clusters are numbered by ascending open rate."""
    moments = recipients.agg(
        array(*map(avg, _feature_expressions())),
        array(*map(stddev_pop, _feature_expressions())),
    ).first()
    weighted_points = checkpointed(
        recipients.groupBy(*_FEATURE_COLUMNS)
        .count()
        .select(
            array_to_vector(array(*Clustering(*moments, []).standardised())).alias(
                "features"
            ),
            "count",
        )
    )
    sample = weighted_points.take(k + 1)
    if len(sample) <= k:
        return Clustering(
            *moments,
            sorted(row.features.tolist() for row in sample)
            or [[0.0] * len(_FEATURE_COLUMNS)],
        )

    def fit_candidate(_: str, kmeans: KMeans) -> tuple[int, float, KMeansModel]:
        model = kmeans.fit(weighted_points)
        num_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        return num_empty_clusters, model.summary.trainingCost, model

    for init_steps in _SEEDING_STEPS:
        candidates = {
            f"start {seed}": KMeans(
                k=k, seed=seed, initSteps=init_steps, tol=0.01, weightCol="count"
            )
            for seed in range(num_inits)
        }
        results = run_concurrently(
            recipients.sparkSession, fit_candidate, candidates
        ).values()
        num_empty_clusters, _, best_model = min(results, key=lambda result: result[:2])
        if not num_empty_clusters:
            break
    return Clustering(
        *moments, sorted(centre.tolist() for centre in best_model.clusterCenters())
    )


def cluster_recipients(emails: DataFrame, model_path: str) -> DataFrame:
    """Assign each recipient a ``cluster`` and save the model so that new recipients can be assigned later."""
    recipients = checkpointed(recipient_features(emails))
    clustering = fit_clustering(recipients)
    clustering.save(emails.sparkSession, model_path)
    return clustering.assign(recipients)
