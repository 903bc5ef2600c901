import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when, xxhash64

from subtide.llm.labelled import (
    fit_logistic,
    is_held_out,
    sigmoid,
    sample_training_docs,
)
from subtide.llm.pairwise_quality import Ranker, classify, filter_by_quality_score
from subtide.llm.queries import quality_scores, read
from subtide.llm.sampling import sample_by_hash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    labelled_corpus,
    prose,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def corpus(spark):
    return labelled_corpus(spark, 200)


@pytest.fixture(scope="module")
def ranker(corpus):
    return Ranker.from_labels(sample_training_docs(*corpus))


def test_predicts_held_out_sample_labels(spark, sample_dir):
    scores = quality_scores(spark, sample_dir)
    assert [dtype for _, dtype in scores.dtypes[:4]] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = scores.collect()
    labels = dict(rows_of(read(spark, sample_dir, "labels"), "doc_id", "quality"))
    assert len(rows) == read(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(corpus, ranker):
    docs, labels = corpus
    flipped = when(is_held_out("doc_id"), 1 - col("quality")).otherwise(col("quality"))
    retrained = Ranker.from_labels(
        sample_training_docs(docs.repartition(3), labels.withColumn("quality", flipped))
    )
    assert retrained.weights.tolist() == ranker.weights.tolist()


def test_training_sample_respects_max_rows_and_skips_invalid_labels(spark):
    docs = make_documents(spark, ["a", "a", "b", None, "d", "e"], [0, 0, 1, 2, 3, None])
    labels = spark.createDataFrame(
        pa.table({"doc_id": [0, 0, 1, 2, 3, None], "quality": [1, 1, None, 0, 7, 1]})
    )
    assert sorted(rows_of(sample_training_docs(docs, labels), "label", "text")) == [
        (0, ""),
        (1, "a"),
    ]
    assert sample_training_docs(docs, labels, max_rows=1).count() == 1


def test_sample_by_hash_returns_rows_with_smallest_hashes(spark):
    df = spark.range(50_000).select(xxhash64("id").alias("draw"))
    assert sample_by_hash(df, 40).collect() == df.orderBy("draw").limit(40).collect()


def test_logistic_fit_recovers_true_weights_from_pairs():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.5, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ true_weights)
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert fit_logistic(
        winner_minus_loser, np.ones(len(differences)), 1e-6
    ) == pytest.approx(true_weights, abs=0.06)


def test_ranker_learns_from_preference_pairs(spark, corpus):
    rng = random.Random(2)
    pairs = {
        "better": [prose(rng, 60) for _ in range(40)],
        "worse": [junk(rng, 60) for _ in range(39)] + [None],
    }
    trained_ranker = Ranker.from_pairs(spark.createDataFrame(pa.table(pairs)))
    assert all(
        row.predicted == (row.doc_id % 5 > 0)
        for row in classify(corpus[0], trained_ranker).collect()
    )


@pytest.mark.parametrize(
    "share, rejected", [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (0.99, 9), (1, 10)]
)
def test_quantile_threshold_does_not_split_ties(spark, ranker, share, rejected):
    strengths = [-3.0, -1.0, 0.5, 0.5, 0.5, 1.0, 2.0, 3.0, 4.0, 9.0]
    threshold = ranker.quantile_cut(
        spark.createDataFrame(pa.table({"strength": strengths})), share
    )
    assert sum(strength < threshold for strength in strengths) == rejected


def test_filter_returns_only_high_quality_rows_unchanged(corpus, ranker):
    docs, _ = corpus
    assert sorted(rows_of(filter_by_quality_score(docs, ranker))) == sorted(
        rows_of(docs.filter("doc_id % 5 > 0"))
    )


def test_scores_all_edge_case_rows(spark, ranker):
    rng = random.Random(3)
    clean_text, noisy_tail_text = prose(rng, 150_000), prose(rng, 5_000) + " ### ".join(
        prose(rng, 50_000).split()
    )
    texts = [*EDGE_CASE_TEXTS, clean_text, noisy_tail_text, "twice", "twice"]
    rows = classify(
        make_documents(spark, texts, [*range(len(texts) - 2), None, None]), ranker
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) and all(
        0 <= row.score == scores[row.doc_id] <= 1 for row in rows
    )
    assert scores[0] == scores[1]
    assert scores[texts.index(clean_text)] >= 0.7 > scores[texts.index(noisy_tail_text)]


def test_keeps_all_rows_when_a_label_class_is_missing(spark, corpus):
    docs, labels = corpus
    neutral_ranker = Ranker.from_labels(
        sample_training_docs(docs, labels.filter("quality = 1"))
    )
    assert filter_by_quality_score(docs, neutral_ranker).count() == docs.count()
    empty_docs = make_documents(spark, [])
    assert (
        classify(
            empty_docs,
            Ranker.from_labels(sample_training_docs(empty_docs, labels.limit(0))),
        ).collect()
        == []
    )
