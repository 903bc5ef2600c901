"""Shared utilities for the quality models: holdout split, bounded training sample and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from subtide.functions.columns import ColumnOrName, as_column
from subtide.llm.sampling import sample_by_hash
from subtide.llm.workers import sanitise_text

MAX_TRAINING_ROWS = 10_000


def is_held_out(doc_id: ColumnOrName) -> Column:
    """Return true for the 25% of ids that are held out from training for model evaluation."""
    return coalesce(crc32(as_column(doc_id).cast("string")) % 4 == 2, lit(False))


def sample_training_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Sample up to ``max_rows`` untruncated texts from the training split, as ``draw``, ``label`` and ``text``.

    ``draw`` is a hash of the id. The smallest hashes are selected, so the sample is independent of partitioning.
    Labels other than 0 and 1, and labels without a matching document, are ignored. Rows are deduplicated by id
    and label.
    """
    doc_id = col(id_col).alias("id")
    label = col(label_col).cast("int").alias("label")
    train_labels = (
        labels.select(doc_id, label)
        .filter(col("label").isin(0, 1) & ~is_held_out("id"))
        .dropna()
        .distinct()
    )
    sampled_labels = sample_by_hash(
        train_labels.withColumn("draw", xxhash64("id")), max_rows, "label"
    )
    texts = docs.select(doc_id, col(text_col).alias("text")).join(
        broadcast(sampled_labels), "id"
    )
    return texts.groupBy("draw", "label").agg(
        F.max(sanitise_text("text")).alias("text")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float, max_iter: int = 50
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights.

    Minimises the mean log loss plus ``l2_penalty / 2`` times the squared norm of the weights, using Newton's
    method with a backtracking line search.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.mean(np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(max_iter):
        probabilities = sigmoid(features @ weights)
        gradient = (
            features.T @ (probabilities - targets) / len(features)
            + l2_penalty * weights
        )
        hessian = (
            (features.T * (probabilities * (1 - probabilities)))
            @ features
            / len(features)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights
