"""Approximate nearest neighbours by cosine similarity, with adaptive dimension sampling (Gao and Long, 2023).

Vectors are L2-normalised, randomly rotated and assigned to inverted lists by their nearest cluster centre. A
query probes its nearest lists and reads their vectors one block of columns at a time. After rotation, the first
d of D columns account for about d / D of a squared distance, so a candidate is pruned once its partial distance
shows it to be significantly farther than the query's k-th best. The remaining candidates are scored exactly.

Rows are dropped if the id or vector is null, or if the vector is zero, contains a null or non-finite value, or
does not have the most common dimension. Rows are deduplicated by id, keeping the lexicographically greatest
vector. Other columns are ignored, and empty input returns an empty DataFrame.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from subtide.llm.sampling import sample_by_hash
from subtide.llm.words import to_list_array
from subtide.llm.workers import prepare_workers
from subtide.session import checkpointed

MAX_TRAINING_VECTORS = 20_000
MAX_AUDITED_QUERIES = 200
TARGET_RECALL = 0.97

BLOCK_COLUMNS = 16
# Controls how far a partial distance must exceed its share of the limit to be pruned; epsilon in the paper.
SIGNIFICANCE = 2.1

# Each task compares about this many vectors of a list with as many queries, one chunk of each at a time.
ROWS_PER_TASK = 2_048
_CHUNK_SIZE = 256
# Allows for float32 rounding error in distances, so that tied candidates reach exact scoring.
_TOLERANCE = 1e-5
_NEIGHBOUR_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: each valid vector with its list and rotated form, plus query routing data."""

    entries: DataFrame
    rotation: np.ndarray
    centres: np.ndarray
    list_sizes: np.ndarray
    id_col: str
    vector_col: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        max_training: int = MAX_TRAINING_VECTORS,
    ) -> "VectorIndex":
        """Index all n valid vectors into about sqrt(n) inverted lists.

        Sampling is used only to fit the cluster centres, on at most ``max_training`` vectors.
        """
        prepare_workers()
        vectors = checkpointed(_get_valid_vectors(df, id_col, vector_col))
        dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
        dimension, n_vectors = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.filter(size("vector") == dimension)
        rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimension, dimension))
        )[0]
        # Deduplicate the sample, or a frequent vector would seed many centres and fill only one of their lists.
        sample = np.unique(
            _normalise_and_rotate(
                _sample_vectors(vectors, max_training)["vector"], rotation
            ),
            axis=0,
        )
        centres = _fit_spherical_kmeans(
            sample, max(min(math.isqrt(n_vectors), len(sample) // 8), 1)
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _split_batches(batches):
                rotated = _normalise_and_rotate(chunk["vector"], rotation)
                chunk = chunk.append_column(
                    "list", pa.array((rotated @ centres.T).argmax(axis=1))
                )
                yield chunk.append_column(
                    "rotated", to_list_array(rotated.ravel(), [dimension] * len(chunk))
                )

        schema = f"{vectors.schema.toDDL()}, list long, rotated array<float>"
        entries = checkpointed(vectors.mapInArrow(assign_lists, schema))
        return cls(
            entries,
            rotation,
            centres,
            _rows_per_list(entries, len(centres)),
            id_col,
            vector_col,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int | None = None,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, the neighbour's id and ``score``.

        The score is the cosine similarity of the original vectors in double precision, and ties go to the
        smaller id. A query's own id is excluded. Each query probes ``n_probes`` lists (by default from
        :meth:`probes_for_recall`), or more if those hold too few vectors. Its nearest list is scanned first to
        set an initial pruning threshold for the other lists, which are scanned in parallel.
        """
        n_probes = n_probes or self.probes_for_recall(queries, k)
        routed = checkpointed(self._route(self._queries(queries), n_probes, k))
        initial_probes = routed.select(
            "id", "vector", col("lists")[0].alias("list"), lit(-1.0).alias("to_beat")
        )
        initial_results = checkpointed(
            _rank_top_k(self._scan(initial_probes, k, rows_per_task), k)
        )

        thresholds = (
            initial_results.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "to_beat")
        )
        remaining_lists = explode(F.slice("lists", 2, size("lists"))).alias("list")
        with_thresholds = routed.join(thresholds, "id", "left").fillna(
            {"to_beat": -1.0}
        )
        remaining_results = self._scan(
            with_thresholds.select("id", "vector", remaining_lists, "to_beat"),
            k,
            rows_per_task,
        )
        return _rank_top_k(
            remaining_results.unionByName(initial_results.drop("rank")), k
        ).withColumnRenamed("id", self.id_col)

    def probes_for_recall(
        self,
        queries: DataFrame,
        k: int,
        target: float = TARGET_RECALL,
        max_queries: int = MAX_AUDITED_QUERIES,
    ) -> int:
        """Return the minimum probe count for ``target`` recall on a sample of up to ``max_queries`` queries."""
        sample = _sample_vectors(self._queries(queries), max_queries)
        ground_truth = self._brute_force(sample, k).toArrow()
        if not len(ground_truth):
            return 1
        query_idx = pc.index_in(ground_truth["query_id"], sample["id"]).to_numpy()
        similarities = (
            _normalise_and_rotate(sample["vector"], self.rotation) @ self.centres.T
        )[query_idx]
        probes_needed = (
            similarities
            >= np.take_along_axis(
                similarities, ground_truth["list"].to_numpy()[:, None], 1
            )
        ).sum(axis=1)
        return int(np.quantile(probes_needed, target, method="higher"))

    def recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int,
        max_queries: int = MAX_AUDITED_QUERIES,
    ) -> float:
        """Compute recall@k on up to ``max_queries`` queries, counting ties with true neighbours as hits."""
        ground_truth = self._brute_force(
            _sample_vectors(self._queries(queries), max_queries), k
        ).groupBy("query_id")
        expected = checkpointed(
            ground_truth.agg(F.min("score").alias("least"), count("*").alias("due"))
        )
        hits = results.join(broadcast(expected), "query_id").filter(
            col("score") >= col("least") - 1e-12
        )
        n_expected = expected.agg(F.sum("due")).first()[0]
        return hits.count() / n_expected if n_expected else 1.0

    def _queries(self, df: DataFrame) -> DataFrame:
        return _get_valid_vectors(df, self.id_col, self.vector_col).filter(
            size("vector") == len(self.rotation)
        )

    def _route(self, queries: DataFrame, n_probes: int, k: int) -> DataFrame:
        """Add the ``lists`` to probe, nearest first."""
        rotation = self.rotation
        centres = self.centres
        list_sizes = self.list_sizes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _split_batches(batches):
                order = np.argsort(
                    -_normalise_and_rotate(chunk["vector"], rotation) @ centres.T,
                    axis=1,
                    kind="stable",
                )
                preceding_rows = list_sizes[order].cumsum(axis=1) - list_sizes[order]
                is_probed = (np.arange(len(centres)) < n_probes) | (preceding_rows <= k)
                yield chunk.append_column(
                    "lists", to_list_array(order[is_probed], is_probed.sum(axis=1))
                )

        return queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, lists array<long>"
        )

    def _scan(self, probes: DataFrame, k: int, rows_per_task: int) -> DataFrame:
        """Find the top candidates in each probed list, salting large or hot lists into parts * batches tasks."""
        rotation = self.rotation
        n_lists = len(self.centres)
        task_grid = {
            "list": np.arange(n_lists),
            "parts": -(-self.list_sizes // rows_per_task),
            "batches": -(-_rows_per_list(probes, n_lists) // rows_per_task),
        }
        task_grid = broadcast(
            probes.sparkSession.createDataFrame(pa.table(task_grid)).filter(
                "parts * batches > 0"
            )
        )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salted = df.join(task_grid, "list").withColumn(
                salt_col, pmod(xxhash64("id"), salt_col)
            )
            return salted.withColumn(
                replica_col, explode(sequence(lit(0), col(replica_col) - 1))
            )

        def scan_group(entries: pa.Table, queries: pa.Table) -> pa.Table:
            entries, starts = entries.sort_by("id"), range(
                0, max(len(queries), 1), _CHUNK_SIZE
            )
            return pa.concat_tables(
                _search_top_k(entries, queries.slice(start, _CHUNK_SIZE), rotation, k)
                for start in starts
            )

        group_keys = ["list", "parts", "batches"]
        entries = salt_and_replicate(self.entries, "parts", "batches")
        queries = salt_and_replicate(probes, "batches", "parts")
        return (
            entries.groupBy(*group_keys)
            .cogroup(queries.groupBy(*group_keys))
            .applyInArrow(scan_group, _NEIGHBOUR_SCHEMA)
        )

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Scan all entries for the exact neighbours of a small query set, including each neighbour's ``list``."""
        dimension = len(self.rotation)
        query_ids = queries["id"].to_numpy()
        query_vectors = _to_unit_vectors(queries["vector"], dimension)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = query_vectors @ _to_unit_vectors(batch["vector"], dimension).T
                top_idx = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
                    :, : k + 1
                ]
                candidates = batch.select(["id", "list"]).take(top_idx.ravel())
                candidates = candidates.append_column(
                    "query_id", pa.array(np.repeat(query_ids, top_idx.shape[1]))
                )
                yield candidates.append_column(
                    "score", pa.array(np.take_along_axis(scores, top_idx, 1).ravel())
                )

        entries = self.entries.select("id", "list", "vector")
        candidates = entries.mapInArrow(
            score_batches, "id long, list long, query_id long, score double"
        )
        return _rank_top_k(candidates.filter(col("id") != col("query_id")), k)


def adaptive_distances(
    queries: list[np.ndarray], candidates: list[np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Compute pairwise squared distances from column blocks, returning infinity for pruned pairs.

    After d of D columns, the hypothesis that a pair lies within its query's limit is rejected if the partial
    distance exceeds ``limit * d / D * (1 + SIGNIFICANCE / sqrt(d)) ** 2``. Later blocks are read only for the
    pairs that remain.
    """
    partial = (queries[0] ** 2).sum(axis=1)[:, None] + (candidates[0] ** 2).sum(axis=1)
    partial -= 2 * queries[0] @ candidates[0].T
    distances = np.full(partial.shape, np.inf, partial.dtype)
    (query_idx, candidate_idx), partial = (
        np.indices(partial.shape).reshape(2, -1),
        partial.ravel(),
    )
    cumulative_dims = np.cumsum([block.shape[1] for block in queries])
    for n_dims, query_block, candidate_block in zip(
        cumulative_dims, queries[1:], candidates[1:]
    ):
        thresholds = limits * (
            n_dims / cumulative_dims[-1] * (1 + SIGNIFICANCE / math.sqrt(n_dims)) ** 2
        )
        active_idx = np.flatnonzero(partial <= thresholds[query_idx] + _TOLERANCE)
        query_idx = query_idx[active_idx]
        candidate_idx = candidate_idx[active_idx]
        diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        partial = partial[active_idx] + np.einsum("ij,ij->i", diffs, diffs)
    distances[query_idx, candidate_idx] = partial
    return distances


def _search_top_k(
    entries: pa.Table, queries: pa.Table, rotation: np.ndarray, k: int
) -> pa.Table:
    """Return up to ``k`` nearest entries per query that meet its score threshold, ``to_beat``."""
    ids = entries["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    entry_blocks = _column_blocks(_to_matrix(entries["rotated"], len(rotation)))
    query_blocks = _column_blocks(_normalise_and_rotate(queries["vector"], rotation))
    top_distances = np.repeat(2 - 2 * queries["to_beat"].to_numpy()[:, None], k, axis=1)
    distances = np.empty((len(query_ids), len(ids)), np.float32)
    for start in range(0, len(ids), _CHUNK_SIZE):
        rows = slice(start, start + _CHUNK_SIZE)
        chunk_distances = adaptive_distances(
            query_blocks,
            [block[rows] for block in entry_blocks],
            top_distances.max(axis=1),
        )
        distances[:, rows] = np.where(
            query_ids[:, None] == ids[rows], np.inf, chunk_distances
        )
        top_distances = np.partition(
            np.hstack([top_distances, distances[:, rows]]), k - 1, axis=1
        )[:, :k]

    entry_vectors = _to_unit_vectors(entries["vector"], len(rotation))
    query_vectors = _to_unit_vectors(queries["vector"], len(rotation))
    results = {"query_id": [], "id": [], "score": []}
    for query_id, vector, is_candidate in zip(
        query_ids,
        query_vectors,
        distances <= top_distances.max(axis=1)[:, None] + _TOLERANCE,
    ):
        scores = (entry_vectors[is_candidate] * vector).sum(axis=1)
        top_idx = np.lexsort((ids[is_candidate], -scores))[:k]
        results["query_id"].extend([query_id] * len(top_idx))
        results["id"].extend(ids[is_candidate][top_idx])
        results["score"].extend(scores[top_idx])
    return pa.table(
        results,
        pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}),
    )


def _get_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample rows by id hash. Ids are sampled first and joined back to minimise the vector data transferred."""
    sampled_ids = sample_by_hash(
        vectors.select("id", xxhash64("id").alias("draw")), max_rows
    ).drop("draw")
    return vectors.join(broadcast(sampled_ids), "id").toArrow().sort_by("id")


def _rows_per_list(df: DataFrame, n_lists: int) -> np.ndarray:
    counts = dict(df.groupBy("list").count().collect())
    return np.array([counts.get(list_id, 0) for list_id in range(n_lists)])


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    other_cols = [name for name in candidates.columns if name != "query_id"]
    return candidates.select("query_id", rank.alias("rank"), *other_cols).filter(
        col("rank") <= k
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, ROWS_PER_TASK)
            for start in range(0, len(batch), ROWS_PER_TASK)
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """L2-normalise vectors in float64. Exact prescaling keeps their squares from overflowing or underflowing."""
    matrix = _to_matrix(vectors, dimension).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _normalise_and_rotate(
    vectors: pa.Array | pa.ChunkedArray, rotation: np.ndarray
) -> np.ndarray:
    return (_to_unit_vectors(vectors, len(rotation)) @ rotation).astype(np.float32)


def _column_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return [
        matrix[:, start : start + BLOCK_COLUMNS].copy()
        for start in range(0, matrix.shape[1], BLOCK_COLUMNS)
    ]


def _fit_spherical_kmeans(
    sample: np.ndarray, n_lists: int, n_iterations: int = 10
) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]), np.float32)
    centres = np.random.default_rng(0).choice(sample, n_lists, replace=False)
    for _ in range(n_iterations):
        # Start from a small multiple of the previous centre, so that an empty cluster keeps its position.
        sums = centres * 1e-3
        for chunk in np.array_split(sample, len(sample) // ROWS_PER_TASK + 1):
            np.add.at(sums, (chunk @ centres.T).argmax(axis=1), chunk)
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres
