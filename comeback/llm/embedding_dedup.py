"""Exact near-duplicate vector detection by cosine similarity, using tiled int8 matrix products.

A unit vector ``u`` is quantised as ``scale * codes + e``, with int8 codes and a measured error ``|e|``. By the
Cauchy-Schwarz inequality, the dot product of two quantised vectors is within ``|e| + |f| + |e||f|`` of their cosine
similarity. Only pairs this bound cannot prune are recomputed in double precision, with no false positives or negatives.

Identical vectors are deduplicated first. Distinct vectors are partitioned into blocks, and each tile (a pair of
blocks) is a bounded unit of work, regardless of data skew. A tile emits edge counts and a spanning forest instead
of its matching pairs. Because the search is exact, the tile count is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
)

from comeback.functions.shapes import named
from comeback.llm.components import DisjointSets, with_component_min
from comeback.operators.lookups import Lookup
from comeback.session import get_shuffle_partitions
from comeback.sources.workspace import materialize

BLOCK_VALUES = 1 << 22

_QUANTISATION_LEVELS = 127
# Blocks are shrunk to increase parallelism, but not below this many values.
_SMALL_BLOCK_VALUES = 1 << 19
_TILES_PER_CORE = 2
# Sized so that each strip of the product matrix fits in the CPU cache.
_STRIP_ROWS, _STRIP_COLUMNS = 128, 8192
# Well above the accumulated rounding error of the scales and norms.
_ROUNDING_TOLERANCE = 1e-5


class QuantisedBlock:
    """Finite, non-zero, equal-length vectors, with the int8 ``codes``, ``scale`` and ``error`` of each unit vector."""

    def __init__(self, vectors: np.ndarray) -> None:
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self.vectors = np.ldexp(vectors, -exponents)
        self.norm = np.linalg.norm(self.vectors, axis=1)
        unit_vectors = self.vectors / self.norm[:, None]
        self.scale = np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS
        self.codes = np.rint(unit_vectors / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(
            unit_vectors - self.codes * self.scale[:, None], axis=1
        )

    def close_pairs(
        self, rows: range, columns: range, threshold: float
    ) -> Iterator[np.ndarray]:
        """Yield index pairs (row < column) with cosine similarity of at least ``threshold``, one strip at a time.

        Near-duplicates share the same candidates, so their similarities are recomputed in one matrix product.
        """
        for start in range(0, len(columns), _STRIP_COLUMNS):
            candidates = self.possible_pairs(
                rows, columns[start : start + _STRIP_COLUMNS], threshold
            )
            while batch := dict(islice(candidates, _STRIP_ROWS)):
                row_groups = defaultdict(list)
                for row, candidate_columns in batch.items():
                    row_groups[candidate_columns.tobytes()].append(row)
                yield np.hstack(
                    [
                        self._confirmed(group, batch[group[0]], threshold)
                        for group in row_groups.values()
                    ]
                )

    def possible_pairs(
        self, rows: range, columns: range, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield rows with the candidate columns (row < column) that the quantisation error bound cannot prune."""
        # Sums of int8 products are integers that the chosen float type represents exactly, so BLAS can be used.
        codes = self.codes.astype(
            np.float32
            if self.codes.shape[1] * _QUANTISATION_LEVELS**2 < 1 << 24
            else np.float64
        )
        cutoff = threshold - _ROUNDING_TOLERANCE - self.error
        min_product = (cutoff - (1 + self.error) * self.error.max()) / self.scale
        for top in rows[::_STRIP_ROWS]:
            strip = np.arange(top, min(top + _STRIP_ROWS, rows.stop))
            first_col = max(columns.start, top + 1)
            products = codes[strip] @ codes[first_col : columns.stop].T
            products *= self.scale[first_col : columns.stop].astype(codes.dtype)
            overlap = products[:, : max(strip[-1] + 1 - first_col, 0)]
            overlap[strip[:, None] >= first_col + np.arange(overlap.shape[1])] = -np.inf
            for row in strip[
                products.max(axis=1, initial=-np.inf) >= min_product[strip]
            ]:
                margin = (1 + self.error[row]) * self.error[first_col : columns.stop]
                yield row, first_col + np.flatnonzero(
                    products[row - top] * self.scale[row] + margin >= cutoff[row]
                )

    def _confirmed(
        self, rows: list[int], columns: np.ndarray, threshold: float
    ) -> np.ndarray:
        cosines = (
            self.vectors[rows]
            @ self.vectors[columns].T
            / np.outer(self.norm[rows], self.norm[columns])
        )
        left, right = np.nonzero(cosines >= threshold)
        return np.stack([np.take(rows, left), columns[right]])


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_values: int = BLOCK_VALUES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster rows by linking all pairs whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (the smallest ID in its
    connected component) and ``kept`` (whether the two IDs are equal). A block has up to about ``block_values`` values.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements or of different lengths.
    Duplicate rows match each other and are all returned. Null IDs are ignored when choosing the smallest ID.
    Empty input produces empty output. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    df = vectors.select(
        named(id_column).alias("vec_id"), named(vector_column).alias("vector")
    )
    is_valid = _is_finite_nonzero(col("vector"))
    valid = df.filter(is_valid)
    distinct = valid.groupBy("vector").agg(
        F.min("vec_id").alias("first"), count("*").alias("copies")
    )
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))
    edges = materialize(_search_tiles(nodes, threshold, block_values))
    match_counts = edges.groupBy("node").agg(F.sum("n_links").alias("outside"))
    groups = with_component_min(nodes, edges).join(match_counts, "node", "left")
    n_links = (coalesce("outside", lit(0)) + col("copies") - 1).alias("n_links")
    # Keep the vector only where it is needed as the join key for exact duplicates.
    groups = materialize(
        groups.select(
            "first",
            n_links,
            "group_first",
            when(col("copies") > 1, col("vector")).alias("vector"),
        )
    )
    unique = groups.filter(col("vector").isNull()).select(
        "first", "n_links", "group_first"
    )
    duplicates = Lookup(groups.filter(col("vector").isNotNull()), ["vector"]).join(
        valid, "inner"
    )
    invalid = df.filter(~is_valid).select(
        "vec_id", lit(0).cast("long"), col("vec_id").alias("group_first")
    )
    result = unique.union(duplicates.select("vec_id", "n_links", "group_first")).union(
        invalid
    )
    is_canonical = col("vec_id").eqNullSafe(col("component_id"))
    return result.toDF("vec_id", "n_links", "component_id").withColumn(
        "kept", is_canonical
    )


def block_count(
    n_values: Column, cores: int, block_values: int = BLOCK_VALUES
) -> Column:
    """Return the fewest blocks that fit in memory and use all cores, since each vector is shuffled once per block."""
    target_blocks = lit(math.ceil(math.sqrt(2 * _TILES_PER_CORE * cores)))
    return greatest(
        ceil(n_values / block_values),
        least(ceil(n_values / _SMALL_BLOCK_VALUES), target_blocks),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _search_tiles(nodes: DataFrame, threshold: float, block_values: int) -> DataFrame:
    """Return each tile's matched nodes, with their matching row count and spanning tree root within that tile."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_upper", "ascending"), ("node", "ascending")])
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        values = (
            tile["vector"].combine_chunks().flatten().cast(pa.float64(), safe=False)
        )
        block = QuantisedBlock(values.to_numpy().reshape(len(tile), -1))
        lower_size = len(tile) - np.count_nonzero(tile["is_upper"].to_numpy())
        columns = range(
            0 if tile["lower"][0] == tile["upper"][0] else lower_size, len(tile)
        )
        n_links = np.zeros(len(tile), np.int64)
        union_find = DisjointSets(len(tile))
        for left, right in block.close_pairs(range(lower_size), columns, threshold):
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            union_find.join(left, right)
        return pa.table(
            {"node": node_ids, "root": node_ids[union_find.root], "n_links": n_links}
        ).filter(n_links > 0)

    vectors = nodes.select("node", "copies", "vector", size("vector").alias("length"))
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    block_counts = vectors.groupBy("length").agg(
        block_count(F.sum("length"), cores, block_values).alias("blocks")
    )
    df = Lookup(block_counts, ["length"]).join(vectors, "inner")
    df = df.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    own = pmod(xxhash64("node"), col("blocks"))
    other = col("other")
    tiles = df.withColumns(
        {
            "lower": least(own, other),
            "upper": greatest(own, other),
            "is_upper": own > other,
        }
    )
    # Assign tiles to partitions round-robin. Hash partitioning or size-based coalescing would leave cores idle.
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    upper = col("upper")
    tile_index = shiftright(upper * (upper + 1), 1) + col("lower") + col("length")
    tiles = tiles.drop("blocks", "other").withColumn(
        "task", (tile_index % num_partitions).cast("int")
    )
    grouped = tiles.repartitionById(num_partitions, "task").groupBy(
        "task", "length", "lower", "upper"
    )
    return grouped.applyInArrow(search_tile, "node long, root long, n_links long")
