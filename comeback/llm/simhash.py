"""Detect near-duplicate texts with SimHash and the pigeonring principle (Qin and Xiao, VLDB 2018).

The 64 bits form a ring of ``max_distance + 1`` segments. If two fingerprints are within that Hamming distance,
there is a starting segment from which every chain of consecutive segments stays within its proportional share of
the distance: for a distance of 3, at most 0, 1 and 2 bits differ in the first one, two and three segments.

The chain's prefix is the shuffle key, the remainder prunes candidates within each task, and only the remaining
candidates get the full Hamming check. There are no false negatives. Fingerprints are deduplicated before the
search, skewed buckets are split into tiles across tasks, and each task emits a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from comeback.functions.shapes import named
from comeback.llm.components import EDGE_SCHEMA, DisjointSets, with_component_min
from comeback.llm.frames import sanitize_text
from comeback.operators.lookups import Lookup
from comeback.sources.workspace import materialize

FINGERPRINT_BITS = 64
SEED = 42

# Keys are lengthened until the expected number of random fingerprints per bucket is at most this.
_EXPECTED_BUCKET_SIZE = 16
# Unpacking takes one byte per bit, so a long text's hashes are processed in batches.
_HASH_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for near-duplicate detection.

    Texts match when their fingerprints, built from shingles of ``shingle_words`` words, differ in at most
    ``max_distance`` bits. Buckets with more than ``block_rows`` fingerprints are split into blocks, which affects
    the execution plan but not the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < FINGERPRINT_BITS // 4:
            raise ValueError(
                f"a shingle needs a word, and the distance must be from 0 to {FINGERPRINT_BITS // 4 - 1}"
            )


class SegmentMasks:
    """Bit masks for fingerprint segments and chains of consecutive segments."""

    def __init__(self, max_distance: int) -> None:
        self.max_distance = max_distance
        self.segments = max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of bits that may differ in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def halves(self, start: int, length: int) -> list[int]:
        """Return the masks of a chain's half-segments, in order."""
        num_halves = 2 * self.segments
        indices = (half % num_halves for half in range(2 * start, 2 * (start + length)))
        return [
            (1 << FINGERPRINT_BITS * (i + 1) // num_halves)
            - (1 << FINGERPRINT_BITS * i // num_halves)
            for i in indices
        ]

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` pairs for chains of ``length`` segments.

        Fingerprints with a chain within budget match under at least one mask. Each differing bit affects one
        half-segment, so there is a mask for every combination of excluded half-segments that the budgets allow.
        """
        exclusions = [
            excluded
            for excluded in combinations(range(2 * length), self.budget(length))
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(excluded, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    mask
                    for half, mask in enumerate(self.halves(start, length))
                    if half not in excluded
                ),
            )
            for start in range(self.segments)
            for excluded in exclusions
        ]

    def key_masks_for(self, num_fingerprints: int) -> list[tuple[int, int]]:
        """Return the masks of the shortest chain (two to four segments) that keeps the expected bucket size small."""
        for length in (2, 3, 4):
            masks = self.key_masks(min(length, self.segments))
            if num_fingerprints <= _EXPECTED_BUCKET_SIZE << min(
                mask.bit_count() for _, mask in masks
            ):
                break
        return masks


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a signed long. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(FINGERPRINT_BITS, np.uint32)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(hash_text(encoded.as_py() or b"") for encoded in texts), "<i8"
            )
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null, empty and blank texts have fingerprint 0 and are matched like any other; long texts are not truncated.
    All rows are returned, including duplicates. The minimum ignores null ids, so ``component_id`` is null only when
    every id in the group is null. Empty input yields empty output. Other columns are ignored.
    """
    fingerprints, groups = _fingerprint_and_group(
        documents, named(id_column), sanitize_text(text_column), config
    )
    joined = Lookup(groups, ["node"]).join(fingerprints)
    component_id = coalesce("group_first", "key").alias("component_id")
    return joined.select(
        col("key").alias("doc_id"), col("node").alias("fingerprint"), component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving all columns regardless of name.

    The row with the smallest id is kept, with nulls last and ties broken by text hash. Among rows with the same
    id and text, an arbitrary one is kept.
    """
    doc_id = named(id_column)
    key = struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(named(text_column)).alias("hash"),
    )
    fingerprints, groups = _fingerprint_and_group(
        documents, key, sanitize_text(text_column), config
    )
    is_canonical = (col("key") == col("group_first")).alias("stays")
    key_counts = (
        Lookup(groups, ["node"])
        .join(fingerprints, "inner")
        .groupBy("key", is_canonical)
        .count()
    )
    duplicate_keys = Lookup(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count"), ["key"]
    )
    keyed = documents.select(struct("*").alias("row"), key.alias("key"))
    deduplicated = duplicate_keys.join(keyed, "left_anti")
    tied_keys = duplicate_keys.rows.filter("stays")
    if tied_keys.count():
        deduplicated = deduplicated.unionByName(
            Lookup(tied_keys, ["key"]).matching(keyed).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def build_hamming_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges that connect the distinct fingerprints in ``node`` into the same components as all matching pairs."""
    ring = SegmentMasks(config.max_distance)
    bucket_keys = [
        struct(
            lit(start).alias("start"),
            xxhash64(mask, col("node").bitwiseAND(mask)).alias("bucket"),
        )
        for start, bits in ring.key_masks_for(fingerprints.count())
        for mask in [lit(int(np.uint64(bits).astype(np.int64))).cast("long")]
    ]
    entries = fingerprints.select("node", inline(array(*bucket_keys)))
    block_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / config.block_rows).alias("blocks")
    )
    entries = (
        Lookup(block_counts.filter(col("blocks") > 1), ["bucket"])
        .join(entries)
        .fillna({"blocks": 1})
    )
    entries = entries.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    block_id = pmod(xxhash64("node"), col("blocks"))
    tile = xxhash64(
        "bucket", least(block_id, "other"), greatest(block_id, "other")
    ).alias("tile")
    tiles = (
        entries.select(tile, "start", "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return tiles.mapInArrow(
        lambda batches: (
            _find_tile_edges(batch, ring) for batch in _align_batches_to_tiles(batches)
        ),
        EDGE_SCHEMA,
    )


def _fingerprint_and_group(
    documents: DataFrame, key: Column, text: Column, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and fingerprint ``node``, and a lookup from ``node`` to ``group_first``.

    ``group_first`` is the group's minimum key. The lookup omits nodes whose only row already has that key.
    """
    fingerprints = materialize(
        documents.select(
            key.alias("key"), fingerprint(text, config.shingle_words).alias("node")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )
    groups = with_component_min(nodes, build_hamming_edges(nodes, config))
    is_unique_canonical = (col("copies") == 1) & col("first").eqNullSafe(
        col("group_first")
    )
    return fingerprints, groups.filter(~is_unique_canonical).select(
        "node", "group_first"
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no tile spans a batch boundary."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield combined[:last_tile_start]
        remainder = [combined[last_tile_start:]]
    yield from remainder


def _find_tile_edges(batch: pa.RecordBatch, ring: SegmentMasks) -> pa.RecordBatch:
    """Find edges by comparing each row with those 1, 2, ... positions later in its tile, vectorized across tiles."""
    tiles, starts, nodes = (
        batch[name].to_numpy() for name in ("tile", "start", "node")
    )
    bits = nodes.view(np.uint64)
    components = DisjointSets(len(nodes))
    chain_masks = {
        length: np.array(
            [sum(ring.halves(start, length)) for start in range(ring.segments)],
            np.uint64,
        )
        for length in range(2, ring.segments)
    }
    active_rows = np.arange(len(nodes))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - active_rows - 1
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        candidates = active_rows = active_rows[remaining_in_tile[active_rows] >= offset]
        diff_bits = bits[candidates] ^ bits[candidates + offset]
        for length, masks in chain_masks.items():
            within_budget = np.bitwise_count(
                diff_bits & masks[starts[candidates]]
            ) <= ring.budget(length)
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        components.join(matches, matches + offset)
    return components.stars(nodes)
