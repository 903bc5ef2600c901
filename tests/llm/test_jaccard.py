import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtide.llm.components import connected_components
from subtide.llm.counting import PartitionConfig
from subtide.llm.jaccard import JaccardJoin, suffix_bound
from subtide.llm.queries import near_duplicate_groups
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    tokenize_lowercase_words,
    prose,
    sample_texts,
)
from tests.support import assert_same_rows, rows_of


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = tokenize_lowercase_words(text)
    return frozenset(
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def brute_force_similar_pairs(sets: dict[int, frozenset], percent: int) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    candidates = (
        (a, b, shared, len(sets[a]) + len(sets[b]) - shared)
        for a, b, shared in overlaps
        if shared
    )
    return [
        (a, b, shared / union)
        for a, b, shared, union in candidates
        if 100 * shared >= percent * union
    ]


def expected_components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def expected_groups(
    texts: dict[int, str | None], n: int = 5, percent: int = 75
) -> list[tuple]:
    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    roots = expected_components(sets, brute_force_similar_pairs(sets, percent))
    return [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets]


def near_threshold_texts(seed: int) -> list[str]:
    """Generate short texts from a small vocabulary so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("abcdefghijklmnopqr", k=rng.randint(1, 16)))
        for _ in range(300)
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = expected_groups(sample_texts(spark, sample_dir))
    assert_same_rows(rows_of(near_duplicate_groups(spark, sample_dir)), expected)


@pytest.mark.parametrize("n, percent", [(1, 75), (2, 25)])
def test_finds_edges_missed_by_hubs(spark, n, percent):
    texts = near_threshold_texts(percent)
    config = PartitionConfig(block_bytes=300, words_per_bucket=400, fan_out=4 * n)
    with support.settings(spark, support.CLUSTER_LIKE_SETTINGS):
        actual = rows_of(
            JaccardJoin(n, percent, sizes=config).groups(make_documents(spark, texts))
        )
    assert_same_rows(actual, expected_groups(dict(enumerate(texts)), n, percent))


def test_pairs_returns_each_edge_between_distinct_sets_once(spark):
    texts = near_threshold_texts(0)
    first_ids = {}
    duplicate_pairs = []
    for doc_id, text in enumerate(texts):
        if (first_id := first_ids.setdefault(shingles(text, 1), doc_id)) != doc_id:
            duplicate_pairs.append((first_id, doc_id, 1.0))
    expected = (
        brute_force_similar_pairs(
            {doc_id: ngrams for ngrams, doc_id in first_ids.items()}, 60
        )
        + duplicate_pairs
    )
    assert_same_rows(
        rows_of(JaccardJoin(1, 60).pairs(make_documents(spark, texts))), expected
    )


def test_groups_handle_edge_cases_chains_and_threshold_boundary(spark):
    def numbered_words(prefix: str, start: int, end: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(start, end + 4))

    rng = random.Random(0)
    long_text = prose(rng, 60_000)
    chain = [numbered_words("c", start, start + 40) for start in range(0, 100, 5)]
    boundary_texts = [
        numbered_words("a", 0, 75),
        numbered_words("a", 0, 100),
        numbered_words("b", 0, 74),
        numbered_words("b", 0, 100),
    ]
    same_prefix_text = long_text[: len(long_text) // 2] + prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        *chain,
        *boundary_texts,
        long_text,
        replace_random_words(rng, long_text, 500),
        same_prefix_text,
    ]
    ids = rng.sample(range(-50, 1_000), len(texts))
    groups = JaccardJoin().groups(make_documents(spark, texts, ids))
    assert_same_rows(rows_of(groups), expected_groups(dict(zip(ids, texts))))


def test_verified_pair_count_is_linear_for_large_groups(spark, monkeypatch):
    verified, verify = [], JaccardJoin._verify
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda *args: verified.extend(args[1].collect()) or verify(*args),
    )
    rng = random.Random(0)
    original = prose(rng, 200)
    passage = prose(rng, 60)
    near_duplicates = [replace_random_words(rng, original, 2) for _ in range(1_000)]
    texts = [
        *near_duplicates,
        *[prose(rng, 50)] * 1_000,
        *(f"{passage} {prose(rng, 14)}" for _ in range(1_000)),
    ]
    roots = dict(
        rows_of(
            JaccardJoin().groups(make_documents(spark, texts)), "doc_id", "component_id"
        )
    )
    assert [roots[doc_id] for doc_id in range(3_000)] == [0] * 1_000 + [
        1_000
    ] * 1_000 + [*range(2_000, 3_000)]
    assert len({(pair.left, pair.right) for pair in verified}) == len(verified) < 5_000


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(0)
    first, second, third = (prose(rng, 100) for _ in range(3))
    rows = [
        (5, first),
        (3, replace_random_words(rng, first, 1)),
        (7, second),
        (7, second),
        (8, second),
        (9, third),
    ]
    rows += [(None, third), (10, None), (11, None)]
    docs = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated = JaccardJoin().keep_one_of_each_group(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        rows_of(deduplicated, "doc_id", "text"), [rows[1], rows[2], *rows[5:]]
    )


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(make_documents(spark, [])).collect() == []


@settings(max_examples=200, deadline=None, database=None)
@given(st.sets(st.integers(0, 80)), st.sets(st.integers(0, 80)), st.integers(0, 80))
def test_suffix_bound_never_underestimates_overlap(left, right, shingle):
    left, right = left | {shingle}, right | {shingle}
    bound = suffix_bound(np.array(sorted(left)), np.array(sorted(right)), shingle)
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_suffix_bound_is_small_for_disjoint_suffixes():
    assert suffix_bound(np.r_[0, 100:200], np.r_[0, 300:400], 0) < 10


def test_connected_components_of_chain_and_star_across_partitions(spark):
    nodes = random.Random(0).sample(range(1_000), 60)
    edges = [
        *zip(nodes, nodes[1:]),
        *((5_000, leaf) for leaf in range(2_000, 2_040)),
        (7_000, 7_000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    ).repartition(4)
    roots = expected_components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        rows_of(connected_components(edges_df, edges_per_task=25)), expected
    )
