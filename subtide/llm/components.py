"""Distributed connected components that never collect the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from subtide.llm.workers import prepare_workers
from subtide.session import checkpointed

EDGES_PER_TASK = 250_000

_EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given pairs of non-null ids.

    Root nodes get no row of their own. ``edges`` is read twice, so it should be materialised.

    Two steps alternate until every component is a star. First, edges are partitioned by their larger endpoint and
    each task contracts its subgraph into stars. Then pointer jumping redirects each edge to its root's root, which
    halves long chains. To handle skew, each batch is also contracted before the shuffle, so even a node with a
    third of all edges emits only one per batch, and both join inputs are materialised so Spark can split a hot key.
    """
    prepare_workers()
    task_id = pmod(xxhash64("node"), lit(edges.count() // edges_per_task + 1))
    edges = edges.toDF("node", "root")
    while True:
        edges_by_task = (
            edges.mapInArrow(_contract_batches, _EDGE_SCHEMA)
            .withColumn("task", task_id)
            .groupBy("task")
        )
        stars = checkpointed(edges_by_task.applyInArrow(_contract, _EDGE_SCHEMA))
        unresolved = checkpointed(_find_unresolved_roots(stars))
        if not unresolved.count():
            return stars
        redirected = stars.join(unresolved, "root", "left").select(
            "node", coalesce("next", "root").alias("root")
        )
        # Sort so that a task retried after executor loss contracts exactly the same batches.
        edges = redirected.sortWithinPartitions("root", "node")


def _find_unresolved_roots(stars: DataFrame) -> DataFrame:
    """Find ids that have multiple roots or appear as both a node and a root.

    Returns each id as ``root`` and its smallest root as ``next``.
    """
    as_node = struct(col("node").alias("id"), col("root").alias("next"))
    as_root = struct(col("root").alias("id"), lit(None).cast("long").alias("next"))
    by_id = stars.select(inline(array(as_node, as_root))).groupBy(
        col("id").alias("root")
    )
    node_stats = by_id.agg(F.min("next").alias("next"), count("*").alias("edges"))
    return node_stats.filter(col("next").isNotNull() & (col("edges") > 1)).drop("edges")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract(pa.table(batch)).to_batches()


def _contract(edges: pa.Table) -> pa.Table:
    """Contract each connected component of ``edges`` into a star rooted at its smallest id."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    while np.not_equal(
        *(endpoint_roots := roots[endpoint_indices].reshape(2, -1))
    ).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    is_leaf = roots != np.arange(len(ids))
    return pa.table({"node": ids[is_leaf], "root": ids[roots[is_leaf]]})
