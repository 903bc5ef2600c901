"""A Bradley-Terry quality classifier, trained on pairwise preferences and thresholded at a corpus quantile.

Text a is preferred to text b with probability ``sigmoid(strength(a) - strength(b))``. Strength is a linear
function of the full text's style features only, so the weights are fitted by logistic regression on feature
differences.

Null text is treated as empty, and empty text is scored normally. Identical texts have the same strength and are
kept or rejected together. Scoring uses only the text column, and empty input returns an empty DataFrame.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, xxhash64

from subtide.functions.columns import ColumnOrName
from subtide.llm.labelled import fit_logistic, sigmoid
from subtide.llm.sampling import sample_by_hash
from subtide.llm.text_measures import N_FEATURES, extract_style_features
from subtide.llm.words import to_list_array, lengths_to_offsets
from subtide.llm.workers import map_texts
from subtide.session import checkpointed

MAX_PAIRS = 50_000
L2_PENALTY = 1e-4

# Score of a text whose strength equals the threshold.
PASS_SCORE = 0.7

# Strengths are log-odds, clipped to this magnitude and rounded to two decimals. An exact histogram therefore
# has at most 20,001 rows, regardless of corpus size.
MAX_STRENGTH = 100.0


@dataclass(frozen=True)
class Ranker:
    """Fitted Bradley-Terry weights, with the strengths of the winning and losing training texts."""

    centre: np.ndarray
    weights: np.ndarray
    winners: np.ndarray
    losers: np.ndarray

    @classmethod
    def from_pairs(
        cls,
        pairs: DataFrame,
        better_col: str = "better",
        worse_col: str = "worse",
        max_pairs: int = MAX_PAIRS,
    ) -> "Ranker":
        """Fit on up to ``max_pairs`` preference pairs, sampled by hash. With no pairs, all texts score equally."""
        texts = pairs.select(
            col(better_col).alias("better"), col(worse_col).alias("worse")
        )
        sample = sample_by_hash(
            texts.withColumn("draw", xxhash64(*texts.columns)), max_pairs
        )
        feature_cols = [_extract_features(name).alias(name) for name in texts.columns]
        training_data = (
            sample.repartition("draw")
            .select("draw", *feature_cols)
            .toArrow()
            .sort_by("draw")
        )
        winners = _to_matrix(training_data["better"])
        losers = _to_matrix(training_data["worse"])
        return cls._fit(winners, losers, winners - losers)

    @classmethod
    def from_labels(cls, sample: DataFrame, n_pairs: int = MAX_PAIRS) -> "Ranker":
        """Fit on ``n_pairs`` random pairs, each preferring a text with label 1 to one with label 0.

        Features are collected to the driver, so ``sample`` must be bounded, like the output of
        :func:`subtide.llm.labelled.sample_training_docs`. If either label is missing, all texts score equally.
        """
        features_df = sample.select(
            "draw", "label", _extract_features("text").alias("features")
        )
        training_data = features_df.toArrow().sort_by(
            [("draw", "ascending"), ("label", "ascending")]
        )
        features = _to_matrix(training_data["features"])
        is_positive = training_data["label"].to_numpy() == 1
        winners = features[is_positive]
        losers = features[~is_positive]
        if not (len(winners) and len(losers)):
            return cls._indifferent()
        sample_rows = np.random.default_rng(0).choice
        return cls._fit(
            winners,
            losers,
            sample_rows(winners, n_pairs) - sample_rows(losers, n_pairs),
        )

    @classmethod
    def _fit(
        cls, winners: np.ndarray, losers: np.ndarray, differences: np.ndarray
    ) -> "Ranker":
        if not len(differences):
            return cls._indifferent()
        weights = fit_logistic(differences, np.ones(len(differences)), L2_PENALTY)
        centre = (winners.mean(axis=0) + losers.mean(axis=0)) / 2
        return cls(
            centre,
            weights,
            *(
                _compute_strengths(features, centre, weights)
                for features in (winners, losers)
            ),
        )

    @classmethod
    def _indifferent(cls) -> "Ranker":
        return cls(np.zeros(N_FEATURES), np.zeros(N_FEATURES), np.empty(0), np.empty(0))

    def strength(self, text: ColumnOrName) -> Column:
        """Return the log-odds that the text is preferred to an average text."""
        centre, weights = self.centre, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _compute_strengths(extract_style_features(texts), centre, weights)
            )

        return map_texts(score_batch, text, "double")

    def quantile_cut(
        self, strengths: DataFrame, reject_fraction: float | None = None
    ) -> float:
        """Return the ``strength`` threshold that rejects at most ``reject_fraction`` of the rows.

        The default is the fraction of texts that are closer to the training losers than to the winners, so
        very little of a clean corpus is rejected. The threshold is the midpoint between adjacent strengths.
        """
        if reject_fraction is not None and not 0 <= reject_fraction <= 1:
            raise ValueError("The share to reject must lie between 0 and 1.")
        histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
        values = histogram["strength"].to_numpy()
        counts = histogram["count"].to_numpy()
        if not len(values):
            return 0.0
        thresholds = np.concatenate(
            [values[:1] - 1, (values[1:] + values[:-1]) / 2, values[-1:] + 1]
        )
        cdf = lengths_to_offsets(counts) / counts.sum()
        if reject_fraction is None:
            reject_fraction = cdf[np.searchsorted(values, self._neutral_strength())]
        return float(
            thresholds[np.searchsorted(cdf, reject_fraction, side="right") - 1]
        )

    def _neutral_strength(self) -> float:
        """Return the maximum-likelihood strength of a text ranked below every winner and above every loser."""

        def log_loss_gradient(strength: float) -> float:
            return (
                sigmoid(strength - self.winners).sum()
                - sigmoid(self.losers - strength).sum()
            )

        candidates = np.arange(-MAX_STRENGTH, MAX_STRENGTH, 0.01)
        return candidates[
            bisect_left(candidates, 0, hi=len(candidates) - 1, key=log_loss_gradient)
        ]


def classify(
    docs: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id (even if null), ``score`` between 0 and 1, ``predicted`` and ``strength``.

    The score is the probability of being preferred to a fixed reference, calibrated so that a text at the
    threshold scores ``PASS_SCORE``. ``predicted`` is 1 at or above that score, and 0 otherwise.
    """
    strengths = checkpointed(
        docs.select(id_col, ranker.strength(text_col).alias("strength"))
    )
    shortfall = ranker.quantile_cut(strengths, reject_fraction) - col("strength")
    score = PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * exp(shortfall))
    predicted = (score >= PASS_SCORE).cast("int")
    return strengths.select(
        id_col, score.alias("score"), predicted.alias("predicted"), "strength"
    )


def filter_by_quality_score(
    docs: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows for which :func:`classify` predicts 1, unchanged.

    Texts are read twice, once for the threshold and once for the filter, to avoid shuffling or persisting them.
    """
    strength = ranker.strength(text_col)
    return docs.filter(
        strength
        >= ranker.quantile_cut(docs.select(strength.alias("strength")), reject_fraction)
    )


def _extract_features(text: ColumnOrName) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_style_features(texts).ravel(), np.full(len(texts), N_FEATURES)
        )

    return map_texts(extract_batch, text, "array<double>")


def _to_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)


def _compute_strengths(
    features: np.ndarray, centre: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return (
        ((features - centre) * weights)
        .sum(axis=1)
        .clip(-MAX_STRENGTH, MAX_STRENGTH)
        .round(2)
    )
