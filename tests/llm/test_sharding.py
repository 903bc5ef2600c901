import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from subtide.errors import UnusableInput
from subtide.llm.queries import shard_assignment
from subtide.llm.sharding import Sharder, SlotMap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_SETTINGS, rows_of, settings

KEY_SHARDER = Sharder(key="id", size="bytes")


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(20_000).selectExpr("id", "pmod(hash(id), 1000) AS bytes")


def shard_loads(rows, size_col: str = "bytes") -> list[int]:
    load_by_shard = Counter()
    for row in rows:
        load_by_shard[row.shard] += row[size_col]
    return [load_by_shard[shard] for shard in range(max(load_by_shard) + 1)]


def assert_contiguous_positions(assignments: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_sample_shards_are_balanced_and_colocate_duplicates(
    spark, sample_dir, tmp_path
):
    rows = shard_assignment(spark, sample_dir, str(tmp_path)).collect()
    texts = sample_texts(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    loads = shard_loads(rows, "size")
    assert len(loads) == 24 and max(loads) < 1.01 * min(loads)
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    saved_map = SlotMap.load(spark, f"{tmp_path}/slot_map")
    assert all(
        saved_map.shards[row.virtual_slot] == row.shard and row.grown_shard is None
        for row in rows
    )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "é" * 500_000]]
)
def test_assigns_all_edge_case_documents(spark, tmp_path, texts):
    ids = [i % len(EDGE_CASE_TEXTS) or None for i in range(len(texts))]
    make_documents(spark, texts, ids).write.parquet(f"{tmp_path}/documents.parquet")
    rows = shard_assignment(spark, str(tmp_path)).collect()
    encoded = [(text or "").encode() for text in texts]
    assert sorted(row[1:3] for row in rows) == sorted(
        (len(data) + 8, zlib.crc32(data)) for data in encoded
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])


def test_skewed_group_is_spread_across_shards(spark, records):
    sharder = Sharder(key="id", size="bytes", group="family")
    skewed = records.selectExpr("*", "if(id % 3 = 0, NULL, id div 10) AS family")
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        rows = sharder.number(
            sharder.assign(skewed, sharder.plan(skewed, 10))
        ).collect()
    shards_by_group = defaultdict(set)
    for row in rows:
        shards_by_group[row.family].add(row.shard)
    assert len(shards_by_group.pop(None)) == 10 and all(
        len(shards) == 1 for shards in shards_by_group.values()
    )
    assert max(shard_loads(rows)) < 1.001 * min(shard_loads(rows))
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


def test_rebalance_spreads_newly_skewed_group(records):
    sharder = Sharder(key="id", size="bytes", group="family")
    skewed = records.selectExpr("*", "least(id, 10000) AS family")
    rebalanced_map = sharder.rebalance(
        skewed, sharder.plan(skewed.filter("id <= 10000"), 10)
    )
    loads = shard_loads(sharder.assign(skewed, rebalanced_map).collect())
    assert len(rebalanced_map.spread) == 1 and max(loads) < 1.005 * min(loads)


@pytest.mark.parametrize("n_shards, least_share", [(10, 0), (11, 1 / 11), (8, 2 / 10)])
def test_rebalance_has_near_minimal_data_movement(records, n_shards, least_share):
    initial_map = KEY_SHARDER.plan(records, 10)
    rebalanced_map = KEY_SHARDER.rebalance(records, initial_map, n_shards)
    rows = KEY_SHARDER.assign(records, rebalanced_map).collect()
    moved_bytes = sum(
        row.bytes for row in rows if row.shard != initial_map.shards[row.virtual_slot]
    )
    assert (
        rebalanced_map.version == 2
        and len(shard_loads(rows)) == n_shards
        and max(shard_loads(rows)) < 1.005 * min(shard_loads(rows))
    )
    assert moved_bytes / sum(shard_loads(rows)) == pytest.approx(least_share, abs=0.002)


def test_persists_slot_map_versions_and_writes_shards(spark, records, tmp_path):
    maps_dir = str(tmp_path / "maps")
    initial_map = KEY_SHARDER.plan(records.filter("id < 100"), 4, n_slots=512)
    rebalanced_map = KEY_SHARDER.rebalance(records, initial_map)
    initial_map.save(spark, maps_dir)
    rebalanced_map.save(spark, maps_dir)
    assert (SlotMap.load(spark, maps_dir, 1), SlotMap.load(spark, maps_dir)) == (
        initial_map,
        rebalanced_map,
    )
    with pytest.raises(AnalysisException):
        initial_map.save(spark, maps_dir)
    with pytest.raises(UnusableInput):
        SlotMap.load(spark, maps_dir, 3)
    KEY_SHARDER.write(records, rebalanced_map, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(rows_of(written)) == rows_of(
        KEY_SHARDER.assign(records, rebalanced_map)
    )


def test_handles_null_sizes_and_conflicting_column_names(spark):
    df = with_conflicting_columns(
        spark.createDataFrame(
            pa.table({"name": ["a", "a", None], "bytes": [None, -5, 3]})
        )
    )
    sharder = Sharder(key="name", size="bytes")
    numbered = sharder.number(sharder.assign(df, sharder.plan(df, 1)), out="rank")
    assert sorted(rows_of(numbered, "shard", "rank", "row")) == [
        (0, position, "extra") for position in range(3)
    ]
