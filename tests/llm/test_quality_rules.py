import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, unhex

from subtide.llm.labelled import is_held_out, sample_training_docs
from subtide.llm.quality_rules import (
    NgramModel,
    evaluate_quality,
    filter_by_quality_rules,
)
from subtide.llm.queries import quality_verdicts, read
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    labelled_corpus,
    prose,
    sample_texts,
    tokenize_words,
)
from tests.support import get_physical_plan, rows_of


def expected_base_metrics(text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return labelled_corpus(spark, 400)


@pytest.fixture(scope="module")
def model(corpus):
    return NgramModel.fit(sample_training_docs(*corpus), rows_per_learner=120)


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return {row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()}


def test_sample_metrics_match_brute_force(spark, sample_dir, on_sample):
    expected = {
        doc_id: expected_base_metrics(text)
        for doc_id, text in sample_texts(spark, sample_dir).items()
    }
    assert {doc_id: row[1:7] for doc_id, row in on_sample.items()} == expected
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5)
        for row in on_sample.values()
    )


def test_probabilities_are_accurate_and_calibrated_on_held_out_labels(
    spark, sample_dir, on_sample
):
    labels = rows_of(
        read(spark, sample_dir, "labels").filter(is_held_out("doc_id")),
        "doc_id",
        "quality",
    )
    y_prob, y_true = np.array(
        [(on_sample[doc_id].probability, label) for doc_id, label in labels]
    ).T
    assert np.mean((y_prob >= 0.5) == y_true) >= 0.96
    assert (
        abs(y_prob.mean() - y_true.mean()) < 0.04
        and np.mean((y_prob - y_true) ** 2) < 0.03
    )


def test_base_rules_handle_edge_cases_and_threshold_boundaries(spark, model):
    def numbered_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    boundary_texts = [
        numbered_words(9),
        numbered_words(10),
        *(f"a b c d e {numbered_words(n)} a b c d e" for n in (39, 40)),
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        "<a> & #1 | 5% *$",
        prose(random.Random(0), 150_000),
        "x" * 700_000,
    ]
    rows = evaluate_quality(
        make_documents(spark, texts * 2, [*range(len(texts)), *[None] * len(texts)]),
        model,
    ).collect()
    assert [row[1:7] for row in rows] == [
        expected_base_metrics(text) for text in texts
    ] * 2
    assert [row.base_failed for row in rows[:4]] == [True, False, True, False]
    assert [row[1:] for row in rows[: len(texts)]] == [
        row[1:] for row in rows[len(texts) :]
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_invalid_utf8_byte_counts_as_one_character(spark, model):
    malformed_docs = make_documents(spark, [""]).withColumn(
        "text", unhex(lit("61FF2062")).cast("string")
    )
    assert rows_of(
        evaluate_quality(malformed_docs, model), "n_words", "word_chars"
    ) == [(2, 3)]


def test_filter_returns_passing_rows_unchanged_in_one_pass(corpus, model):
    docs, _ = corpus
    filtered = filter_by_quality_rules(docs, model)
    assert get_physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered)
    assert sorted(rows_of(filtered)) == sorted(rows_of(docs.filter("doc_id % 5 > 0")))


def test_only_base_rules_apply_without_training_labels(spark, corpus):
    docs, labels = corpus
    neutral_model = NgramModel.fit(sample_training_docs(docs, labels.limit(0)))
    assert all(
        row.kept != row.base_failed
        for row in evaluate_quality(docs, neutral_model).collect()
    )
    assert evaluate_quality(make_documents(spark, []), neutral_model).collect() == []
