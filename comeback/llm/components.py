"""Distributed connected components for graphs with 64-bit integer node IDs.

In each pass, every task contracts its local edges into stars. If stars from different tasks still overlap, a
large-star and a small-star step follow (Kiveris et al., "Connected Components in MapReduce and Beyond"). Neither
step adds edges or collects a node's neighbours in one task, so the algorithm scales to a single giant component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from comeback.llm.batches import coalesce_batches
from comeback.operators.lookups import Lookup
from comeback.sources.workspace import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000
MAX_PASSES = 100

_EDGE_BYTES = 16


class DisjointSets:
    """Vectorized union-find over ``range(size)``. ``root`` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.root[left] != self.root[right]).any():
            left = self.root[left[unmerged]]
            right = self.root[right[unmerged]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def stars(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root element to its root, mapping indices to ``node_ids``."""
        non_roots = np.flatnonzero(self.root != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids[non_roots], "root": node_ids[self.root[non_roots]]}
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return every ``node`` connected to another, with the smallest node in its component as ``root``.

    ``edges`` has non-null ``node`` and ``root`` columns. Edge direction and duplicates are ignored.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, 2 * edges_per_task * _EDGE_BYTES):
            node_ids, endpoints = np.unique(
                np.concatenate([chunk["node"], chunk["root"]]), return_inverse=True
            )
            union_find = DisjointSets(len(node_ids))
            union_find.join(endpoints[: len(chunk)], endpoints[len(chunk) :])
            yield union_find.stars(node_ids)

    for _ in range(MAX_PASSES):
        edges = materialize(edges.select("node", "root"))
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        stars = materialize(
            edges.coalesce(num_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _are_stars_disjoint(stars):
            return stars.unionByName(
                stars.select(col("root").alias("node"), "root").distinct()
            )
        edges = _small_star(materialize(_large_star(stars)))
    raise RuntimeError(f"the components did not settle in {MAX_PASSES} passes")


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_first``, the minimum ``first`` in each node's component. ``nodes`` must be unique by ``node``."""
    components = materialize(
        connected_components(edges).join(nodes.select("node", "first"), "node")
    )
    component_mins = Lookup(
        components.groupBy("root").agg(F.min("first").alias("group_first")), ["root"]
    )
    joined = nodes.join(
        component_mins.join(components).select("node", "group_first"), "node", "left"
    )
    return joined.withColumn("group_first", coalesce("group_first", "first"))


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a root and a leaf."""
    endpoints = stars.select(posexplode(array("node", "root")).alias("role", "member"))
    degrees = endpoints.groupBy("member").agg(
        count("*").alias("links"), F.min("role").alias("role")
    )
    return degrees.filter((col("role") == 0) & (col("links") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one. ``root`` is the smaller endpoint of every edge."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return (
        Lookup(min_neighbours, ["root"])
        .join(edges)
        .select("node", coalesce("smallest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = Lookup(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), ["node"]
    )
    source = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        min_neighbours.join(edges)
        .select(source.alias("node"), col("smallest").alias("root"))
        .distinct()
    )
