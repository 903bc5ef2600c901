import random

import pytest

import corpus_pipeline
from subtide.llm.queries import read
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    labelled_corpus,
    prose,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return its input followed by each stage's output.

    The input is a labelled corpus with added duplicates, a long text, a repeated phrase and edge-case rows.
    """
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("corpus")
    original = prose(rng, 200)
    repeated_phrase = prose(rng, 12)
    extra_texts = {
        1000: original,
        1001: original,
        1002: replace_random_words(rng, original, 2),
        1003: prose(rng, 3_000),
        1004: f"{repeated_phrase} {prose(rng, 80)} {repeated_phrase}",
        **dict(enumerate(EDGE_CASE_TEXTS, start=2000)),
    }
    docs, labels = labelled_corpus(spark, 300)
    extra_docs = make_documents(
        spark, [*extra_texts.values(), original], [*extra_texts, 1000]
    )
    docs.union(extra_docs).coalesce(3).write.parquet(f"{data_dir}/documents.parquet")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), str(data_dir))
    return [
        read(spark, str(data_dir), name)
        for name in ("documents", *dict(corpus_pipeline.FILTER_STAGES))
    ]


def collect_doc_ids(df) -> list[int]:
    return sorted(doc_id for (doc_id,) in rows_of(df, "doc_id"))


def test_each_filter_returns_a_subset_of_its_input_rows(stages):
    for before, after in zip(stages, stages[1:4]):
        assert after.dtypes == before.dtypes and set(rows_of(after)) < set(
            rows_of(before)
        )


def test_removes_only_low_quality_and_duplicate_documents(stages):
    clean_ids = [doc_id for doc_id in range(300) if doc_id % 5]
    assert [
        doc_id for doc_id in collect_doc_ids(stages[1]) if doc_id < 300
    ] == clean_ids
    assert collect_doc_ids(stages[2]) == [*clean_ids, 1000, 1000, 1001, 1002, 1003]
    assert collect_doc_ids(stages[3]) == [*clean_ids, 1000, 1003]


def test_packed_documents_match_filter_output(stages):
    assert collect_doc_ids(stages[4].filter("piece = 0")) == collect_doc_ids(stages[3])
    assert set(collect_doc_ids(stages[4].filter("piece > 0"))) == {1003}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    for name, df in zip(("documents", "labels"), labelled_corpus(spark, 1)):
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
