"""Train, save and evaluate the generalised linear models used for all predictions.

With a few dozen features, iteratively reweighted least squares needs under ten passes over the training
data, and produces the same model regardless of partitioning.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from subtide.functions.arithmetic import safe_ratio
from subtide.functions.columns import single_partition_window, coalesce_zero
from subtide.sources import files
from subtide.sources.layers import write_parquet

log = logging.getLogger(__name__)

FEATURE_PREFIX = "x_"


def as_features(columns: Mapping[str, Column]) -> list[Column]:
    """Cast columns to double, fill nulls with zero and add the feature prefix. Values should be near unit scale."""
    return [
        coalesce_zero(column.cast("double")).alias(FEATURE_PREFIX + name)
        for name, column in columns.items()
    ]


def one_hot_encode(column: str, categories: Iterable[str]) -> dict[str, Column]:
    """Return an indicator column for each listed category. All other values share the model's baseline."""
    return {f"{column}_{value}": col(column) == value for value in categories}


def fit(
    training_df: DataFrame, label: Column, prediction_col: str, family: str = "binomial"
) -> PipelineModel:
    """Fit a GLM of ``label`` on all columns created by :func:`as_features`. The model adds ``prediction_col``.

    Two low-weight pseudo-observations with all-zero features, labelled 0 and 1, act as a prior. They keep the
    fit well defined for a new platform whose training data is empty or contains only one class.
    """
    prior_df = training_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"),
        lit(0.01),
        *[lit(0.0) for _ in _feature_names(training_df)],
    )
    regression = GeneralizedLinearRegression(
        family=family, predictionCol=prediction_col, regParam=1e-3, tol=1e-3
    )
    return _fit_with_prior(regression, training_df, label, lit(1.0), prior_df)


def fit_ridge_regression(
    training_df: DataFrame,
    label: Column,
    weight: Column,
    prediction_col: str,
    prior_weight: float,
) -> PipelineModel:
    """Fit weighted least squares, shrinking each coefficient towards zero with strength ``prior_weight``.

    The prior is two pseudo-observations per feature, at large positive and negative values, so it barely
    affects the intercept. Unlike a fixed penalty, its influence decreases as the training data grows.
    """
    num_features = len(_feature_names(training_df))
    magnitude = 100.0
    row_id = col("id")
    prior_df = training_df.sparkSession.range(2 * num_features, numPartitions=1).select(
        lit(0.0),
        lit(prior_weight / (2 * magnitude**2)),
        *[
            when(row_id == i, magnitude)
            .when(row_id == i + num_features, -magnitude)
            .otherwise(0.0)
            for i in range(num_features)
        ],
    )
    regression = GeneralizedLinearRegression(predictionCol=prediction_col)
    return _fit_with_prior(regression, training_df, label, weight, prior_df)


def _feature_names(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(FEATURE_PREFIX)]


def _fit_with_prior(
    regression: GeneralizedLinearRegression,
    training_df: DataFrame,
    label: Column,
    weight: Column,
    prior_df: DataFrame,
) -> PipelineModel:
    """Fit on the training rows plus ``prior_df``, whose columns must be label, weight and features, in order."""
    feature_cols = _feature_names(training_df)
    labelled_df = training_df.select(
        label.cast("double").alias("label"), weight.alias("weight"), *feature_cols
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[assembler, regression.setWeightCol("weight")]).fit(
        labelled_df.dropna().union(prior_df)
    )


@dataclass(frozen=True)
class ModelArtifactStore:
    """Directory that stores a job's models, scores and evaluation metrics."""

    path: str

    def save(self, model: PipelineModel, name: str = "model") -> PipelineModel:
        """Save a model and return the reloaded copy, so that scoring uses exactly what was saved."""
        model.write().overwrite().save(f"{self.path}/{name}")
        return self.load(name)

    def load(self, name: str = "model") -> PipelineModel:
        """Load a previously saved model."""
        return PipelineModel.load(f"{self.path}/{name}")

    def store_scores(self, scores: DataFrame) -> DataFrame:
        """Overwrite ``scores.parquet`` and return the stored scores."""
        return write_parquet(scores, f"{self.path}/scores.parquet")

    def report(self, metrics_df: DataFrame) -> dict[str, Any]:
        """Write a one-row assessment to ``quality.json`` and to the log."""
        metrics = metrics_df.first().asDict()
        files.write_json(metrics_df.sparkSession, f"{self.path}/quality.json", metrics)
        log.info("Quality of %s: %s", self.path, metrics)
        return metrics


def evaluate_classifier(
    scores: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row with the ROC AUC, the Brier score and the predicted and observed positive rates.

    Rows with a null label (outcome not yet known) are excluded. Probabilities are binned to four decimal
    places, so the cumulative sum runs over at most 10,001 rows.
    """
    label = col(label_col)
    binned = scores.dropna(subset=label_col).withColumn(
        "bin", F.round(probability_col, 4)
    )
    bins = binned.groupBy("bin").agg(
        count_if(label).alias("positives"),
        count_if(~label).alias("negatives"),
        F.sum(probability_col).alias("expected"),
        F.sum(F.pow(col(probability_col) - label.cast("int"), 2)).alias(
            "squared_error"
        ),
    )
    negatives_below = (
        F.sum("negatives").over(single_partition_window("bin")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return bins.withColumn("ordered_pairs", col("positives") * negatives_below).agg(
        coalesce_zero(positives + negatives).alias("rows"),
        safe_ratio(F.sum("ordered_pairs"), positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        safe_ratio(F.sum("squared_error"), positives + negatives).alias("brier_score"),
        safe_ratio(F.sum("expected"), positives + negatives).alias("predicted_rate"),
        safe_ratio(positives, positives + negatives).alias("observed_rate"),
    )


def train_and_score(
    training_df: DataFrame,
    scoring_df: DataFrame,
    key_col: str,
    label_col: str,
    probability_col: str,
    store: ModelArtifactStore,
) -> DataFrame:
    """Train a binary classifier, score ``scoring_df`` with the saved model, and report evaluation metrics."""
    model = store.save(fit(training_df, col(label_col), probability_col))
    scores = store.store_scores(
        model.transform(scoring_df).select(key_col, probability_col, label_col)
    )
    store.report(evaluate_classifier(scores, probability_col, label_col))
    return scores
