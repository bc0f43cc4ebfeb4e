"""Pack documents into few training sequences using hierarchical residual packing.

Each task tokenizes its partition and packs it with best-fit decreasing. Nearly full bins are finalized, and their
tokens are never shuffled. Underfull bins go through a merge tree: each node treats its children's bins as items,
repacks them, and passes those still underfull to its parent. Only bin sizes are shuffled through the tree.
The root discards earlier merges of its bins if repacking from scratch yields fewer sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
)

from comeback.functions.shapes import named
from comeback.llm.batches import (
    ARROW_BATCH_CONFIG,
    to_list_array,
    lengths_to_offsets,
    coalesce_batches,
    split_batches,
)
from comeback.llm.frames import stored, sanitize_text
from comeback.llm.tokenizing import broadcast_encoder
from comeback.session import default_settings
from comeback.sources.workspace import materialize

# A bin id stores the partition id in its upper bits and a counter in this many lower bits.
_COUNTER_BITS = 32
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]
_PLACED_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids array<int>, bin long, offset long, is_open boolean"
_MERGED_BINS_SCHEMA = "leaf long, length long, bin long, offset long, is_open boolean"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and merge tree settings.

    A bin is finalized once its fill ratio reaches ``nearly_full``. All others move up the tree, where each node has
    ``fan_in`` children. A node left with more than ``carried_bins`` open bins finalizes those that no later merge
    of whole bins could use. A task packs about ``window_bytes`` of pieces at a time.
    """

    capacity: int = 2048
    nearly_full: float = 0.995
    fan_in: int = 16
    carried_bins: int = 256
    window_bytes: int = 48 << 20

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError(
                "packing needs a capacity of at least 1 and a fan-in of at least 2"
            )

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's bin, its offset in that bin, and whether the bin is underfull."""
        bins, offsets = best_fit_decreasing(lengths, self.capacity)
        bin_sizes = np.bincount(bins, lengths)
        return bins, offsets, bin_sizes[bins] < self.nearly_full * self.capacity

    def carried(
        self, bin_sizes: np.ndarray, num_small_bins: int, min_bin_size: int
    ) -> np.ndarray:
        """Return a mask of the bins that a node passes to its parent.

        ``num_small_bins`` (bins at most half full) and ``min_bin_size`` are computed across all nodes. Two bins over
        half full never fit together, so every merge consumes a small bin. A bin therefore needs room for the
        smallest one, and best fit can use at most ``num_small_bins`` bins of any given size.
        """
        is_open = bin_sizes < self.nearly_full * self.capacity
        if is_open.sum() <= self.carried_bins:
            return is_open
        order = np.argsort(bin_sizes, kind="stable")
        rank_within_size = np.empty(len(bin_sizes), np.int64)
        rank_within_size[order] = np.arange(len(bin_sizes)) - np.searchsorted(
            bin_sizes[order], bin_sizes[order]
        )
        return (
            is_open
            & (bin_sizes + min_bin_size <= self.capacity)
            & (rank_within_size < num_small_bins)
        )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first into the fullest bin that has room."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, num_bins)
        )
        num_bins = max(num_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text without truncation, append ``eos_id``, and assign its pieces to sequences.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids``, ``sequence_id`` and ``offset`` (contiguous from 0). Only documents longer than a sequence
    are split, into full-length pieces and a remainder. Null or empty text yields only ``eos_id``. Rows with null or
    duplicate ids are packed too; pieces of equal length are placed in input order. Empty input yields empty output.
    Other columns are ignored.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            _split_into_pieces(
                batch["doc_id"],
                *encoder.get().encode(batch["text"], eos_id),
                config.capacity,
            )
            for batch in split_batches(batches)
        )
        first_bin_id = TaskContext.get().partitionId() << _COUNTER_BITS
        for window in coalesce_batches(pieces, config.window_bytes):
            bins, offsets, is_open = config.place(window["length"].to_numpy())
            columns = [*window.columns, first_bin_id + bins, offsets, is_open]
            yield from pa.table(
                columns, names=[*_PIECE_COLUMNS, "bin", "offset", "is_open"]
            ).to_batches()
            first_bin_id += int(bins.max()) + 1

    texts = documents.select(
        named(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    with default_settings(documents.sparkSession, ARROW_BATCH_CONFIG):
        packed = stored(texts.mapInArrow(pack_partition, _PLACED_PIECES_SCHEMA))
    residual = packed.filter("is_open").withColumnsRenamed(
        {"bin": "leaf", "offset": "leaf_offset"}
    )
    merged_bins = _merge_bins(
        residual.groupBy("leaf").agg(F.sum("length").alias("length")), config
    )
    repacked = residual.join(merged_bins, "leaf").withColumn(
        "offset", col("offset") + col("leaf_offset")
    )
    columns = *_PIECE_COLUMNS, col("bin").alias("sequence_id"), "offset"
    return (
        packed.filter(~col("is_open"))
        .select(*columns)
        .unionByName(repacked.select(*columns))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_parts)
    return sequences.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (np.diff(doc_offsets) + capacity - 1) // capacity
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece = np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    offsets = np.append(doc_offsets[doc_index] + piece * capacity, len(ids))
    columns = [
        doc_ids.take(doc_index),
        piece.astype(np.int32),
        piece * capacity,
        np.diff(offsets),
        to_list_array(ids, offsets),
    ]
    return pa.record_batch(columns, names=_PIECE_COLUMNS)


def _merge_bins(leaves: DataFrame, config: PackingConfig) -> DataFrame:
    """Return each underfull ``leaf`` bin's final ``bin`` and ``offset``. A merged bin takes its first item's id."""
    pending = materialize(
        leaves.withColumns({"bin": col("leaf"), "offset": lit(0).cast("long")})
    )
    partition_id = shiftright("bin", _COUNTER_BITS)
    max_partition_id = pending.agg(F.max(partition_id)).first()[0] or 0
    finalized, partitions_per_node = [], config.fan_in
    while True:
        is_root = partitions_per_node > max_partition_id
        level = _merge_level(
            pending.withColumn("node", floor(partition_id / partitions_per_node)),
            config,
            is_root,
        )
        if is_root:
            return reduce(DataFrame.unionByName, finalized, level).select(
                "leaf", "bin", "offset"
            )
        finalized.append(level.filter(~col("is_open")))
        pending = level.filter("is_open")
        partitions_per_node = partitions_per_node * config.fan_in


def _merge_level(leaves: DataFrame, config: PackingConfig, is_root: bool) -> DataFrame:
    """Pack the bins of each ``node`` with best-fit decreasing and flag those that move to the next level."""
    bin_sizes = leaves.groupBy("bin").agg(F.sum("length").alias("fill"))
    small_bins = bin_sizes.filter(2 * col("fill") <= config.capacity)
    num_small_bins, min_bin_size = small_bins.agg(
        count("fill"), coalesce(F.min("fill"), lit(config.capacity))
    ).first()

    def merge_node(table: pa.Table) -> pa.Table:
        item_ids, item_index = np.unique(table["bin"].to_numpy(), return_inverse=True)
        lengths = np.bincount(item_index, table["length"].to_numpy()).astype(np.int64)
        bins, offsets = best_fit_decreasing(lengths, config.capacity)
        is_open = config.carried(
            np.bincount(bins, lengths), num_small_bins, min_bin_size
        )[bins]
        bin_ids = np.empty(bins.max() + 1, np.int64)
        bin_ids[bins[offsets == 0]] = item_ids[offsets == 0]
        placement = {
            "bin": bin_ids[bins[item_index]],
            "offset": table["offset"].to_numpy() + offsets[item_index],
        }
        return pa.table(
            {
                "leaf": table["leaf"],
                "length": table["length"],
                **placement,
                "is_open": is_open[item_index],
            }
        )

    def merge_root(table: pa.Table) -> pa.Table:
        leaf_placement = {
            "bin": table["leaf"],
            "offset": np.zeros(len(table), np.int64),
        }
        unmerged = pa.table(
            {"leaf": table["leaf"], "length": table["length"], **leaf_placement}
        )
        return min(
            merge_node(table),
            merge_node(unmerged),
            key=lambda merged: len(merged["bin"].unique()),
        )

    return materialize(
        leaves.groupBy("node").applyInArrow(
            merge_root if is_root else merge_node, _MERGED_BINS_SCHEMA
        )
    )
