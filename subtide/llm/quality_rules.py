"""Quality filtering with two heuristic rules and a calibrated logistic regression on hashed n-grams.

Word unigrams, word bigrams and character n-grams are hashed into a fixed number of buckets, so model size is
independent of the corpus. Scoring is a single pass over Arrow batches and requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from subtide.llm.labelled import fit_logistic, sigmoid
from subtide.llm.text_measures import compute_base_counts
from subtide.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    flatten_utf8_bytes,
    lengths_to_offsets,
    segment_sums,
)
from subtide.llm.workers import map_texts, prepare_workers, iter_text_slices
from subtide.session import checkpointed

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_PROBABILITY = 0.5

BUCKET_BITS = 18
CHARACTER_NGRAM = 3

ROWS_PER_LEARNER = 2_000
EPOCHS = 8
LEARNING_RATE = 8.0
CALIBRATION_FOLDS = 4

# 2^32 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_METRICS_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
    " probability: double>"
)


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression that predicts the probability of good quality as ``sigmoid(weights . features + bias)``."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, sample: DataFrame, rows_per_learner: int = ROWS_PER_LEARNER
    ) -> "NgramModel":
        """Train on a sample from :func:`subtide.llm.labelled.sample_training_docs`.

        Three quarters of the sample are partitioned across learners on the executors, and their weights are
        averaged (Zinkevich et al., 2010). The rest is held out for probability calibration (Platt, 1999).
        If the training split lacks either class, the model predicts 0.5 for every text.
        """
        prepare_workers()
        sample = checkpointed(sample)
        is_calibration = pmod("draw", lit(CALIBRATION_FOLDS)) == 0
        class_counts = [
            row["count"]
            for row in sample.filter(~is_calibration).groupBy("label").count().collect()
        ]
        if len(class_counts) < 2:
            return cls(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
        n_learners = math.ceil(sum(class_counts) / rows_per_learner)
        training = sample.filter(~is_calibration).withColumn(
            "learner", pmod(F.hash("draw"), lit(n_learners))
        )
        by_learner = training.repartitionById(n_learners, "learner").groupBy("learner")
        models = sorted(
            by_learner.applyInArrow(
                _fit_averaged_sgd, "weights binary, bias double"
            ).collect()
        )
        weights = np.mean(
            [np.frombuffer(row.weights, np.float32) for row in models], axis=0
        )
        return cls(weights, np.mean([row.bias for row in models]))._calibrated(
            sample.filter(is_calibration)
        )

    def margins(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the log-odds of good quality for each text."""
        buckets, values, lengths = _extract_features(texts, words)
        return segment_sums(self.weights.take(buckets) * values, lengths) + self.bias

    def _calibrated(self, holdout: DataFrame) -> "NgramModel":
        margin = map_texts(
            lambda texts: pa.array(self.margins(texts, Words.of(texts))),
            "text",
            "double",
        )
        scored = (
            holdout.select(margin.alias("margin"), "label").toArrow().sort_by("margin")
        )
        margins = scored["margin"].to_numpy()
        is_positive = scored["label"].to_numpy() == 1
        n_positive = is_positive.sum()
        n_negative = (~is_positive).sum()
        if not (n_positive and n_negative):
            return self
        # Smooth the targets to avoid overconfidence on a small, well-separated sample.
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        slope, intercept = fit_logistic(
            np.column_stack([margins, np.ones(len(margins))]), targets, 1e-6
        ).tolist()
        return (
            NgramModel(self.weights * slope, self.bias * slope + intercept)
            if slope > 0
            else self
        )


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    min_probability: float = MIN_PROBABILITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and quality metrics for its full text, splitting words on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` of them repeated;
    - ``kept``: the base rules pass and the model's ``probability`` is at least ``min_probability``.

    Null or empty text has no words and fails. Rows are evaluated independently, so duplicates get identical
    results and null ids are preserved. Other columns are ignored, and empty input yields empty output.
    """
    with_metrics = docs.select(
        id_col, _compute_metrics(text_col, model).alias("measures")
    )
    metrics = col("measures")
    count_fields = [
        name
        for name in with_metrics.schema["measures"].dataType.names
        if name != "probability"
    ]
    return with_metrics.select(
        id_col,
        *(metrics[name].alias(name) for name in count_fields),
        _fails_base_rules(metrics).alias("base_failed"),
        _passes_quality_checks(metrics, min_probability).alias("kept"),
        metrics["probability"].alias("probability"),
    )


def filter_by_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    min_probability: float = MIN_PROBABILITY,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    return docs.filter(
        _passes_quality_checks(_compute_metrics(text_col, model), min_probability)
    )


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _passes_quality_checks(metrics: Column, min_probability: float) -> Column:
    return ~_fails_base_rules(metrics) & (metrics["probability"] >= min_probability)


def _compute_metrics(text_col: str, model: NgramModel) -> Column:
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        metrics = {
            **compute_base_counts(texts, words),
            "probability": sigmoid(model.margins(texts, words)),
        }
        return pa.record_batch(metrics).to_struct_array()

    return map_texts(compute_batch_metrics, text_col, _METRICS_SCHEMA)


def _fit_averaged_sgd(share: pa.Table) -> pa.Table:
    """Fit logistic regression to one learner's partition using averaged stochastic gradient descent."""
    share = share.sort_by([("draw", "ascending"), ("label", "ascending")])
    examples = list(
        zip(
            _iter_sparse_features(share["text"].combine_chunks()),
            share["label"].to_pylist(),
        )
    )
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    bias = 0.0
    epoch_params = []
    shuffle = np.random.default_rng(0).permutation
    for epoch in range(1, EPOCHS + 1):
        for index in shuffle(len(examples)):
            (buckets, values), label = examples[index]
            active_weights = weights.take(buckets)
            step = (
                LEARNING_RATE
                / math.sqrt(epoch)
                * float(label - sigmoid(active_weights @ values + bias))
            )
            weights.put(buckets, active_weights + step * values)
            bias += step / LEARNING_RATE
        epoch_params.append((weights.copy(), bias))
    tail_weights, tail_biases = zip(*epoch_params[EPOCHS // 2 :])
    return pa.table(
        {
            "weights": [np.mean(tail_weights, axis=0).tobytes()],
            "bias": [np.mean(tail_biases)],
        }
    )


def _iter_sparse_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row_slice in iter_text_slices(texts):
        buckets, values, lengths = _extract_features(
            texts[row_slice], Words.of(texts[row_slice])
        )
        split_points = lengths_to_offsets(lengths)[1:-1]
        yield from zip(np.split(buckets, split_points), np.split(values, split_points))


def _extract_features(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unit-norm sparse vectors as (buckets, square roots of relative frequencies, non-zeros per text)."""
    # Each key packs a text index and a bucket. Use the narrowest dtype because it sorts fastest.
    base_keys = (
        np.arange(len(texts) + 1, dtype=np.min_scalar_type(len(texts) << BUCKET_BITS))
        << BUCKET_BITS
    )
    character_buckets, ngram_counts = _character_ngrams(texts)
    keys = [np.repeat(base_keys[:-1], ngram_counts) | character_buckets]
    unigrams, bigrams = words.ngram_hashes(2)
    # All bigrams of two identical words share a bucket, so repetition is learned once rather than per word.
    for hashes in (unigrams, np.where(words.follows_itself, GOLDEN_RATIO_64, bigrams)):
        word_buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)
        keys.append(np.repeat(base_keys[:-1], words.lengths) | word_buckets)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    lengths = np.diff(np.searchsorted(keys, base_keys))
    totals = (ngram_counts + 2 * words.lengths).astype(np.float32)
    values = np.sqrt(counts.astype(np.float32) / np.repeat(totals, lengths))
    return (keys % (1 << BUCKET_BITS)).astype(np.int32), values, lengths


def _character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each n-gram of ``CHARACTER_NGRAM`` code points and the n-gram count per text."""
    code_points = np.frombuffer(
        flatten_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(texts).to_numpy()
    hashes = code_points * _HASH_MULTIPLIER
    is_complete = np.ones(len(code_points), bool)
    for offset in range(1, CHARACTER_NGRAM):
        hashes = (hashes + np.roll(code_points, -offset)) * _HASH_MULTIPLIER
        is_complete[lengths_to_offsets(lengths)[1:][lengths >= offset] - offset] = False
    return hashes[is_complete] >> np.uint32(32 - BUCKET_BITS), np.maximum(
        lengths - CHARACTER_NGRAM + 1, 0
    )
