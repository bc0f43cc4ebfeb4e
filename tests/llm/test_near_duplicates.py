"""Tests for connected components and SimHash and embedding deduplication against brute-force references."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array, col, randn, when
from xxhash import xxh64_intdigest

from comeback.llm.components import EDGE_SCHEMA, connected_components
from comeback.llm.embedding_dedup import (
    QuantisedBlock,
    block_count,
    find_near_duplicate_vectors,
)
from comeback.llm.simhash import (
    SegmentMasks,
    SimHashConfig,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from comeback.session import create_small_df
from tests.compare import settings, collect_tuples
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_handles_long_path_star_and_redundant_edges(
    spark, links_per_task
):
    rng = random.Random(0)
    path = rng.sample(range(-60, 60), 120)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(400, 460)),
        (7000, 7001),
        (7001, 7000),
        (7001, 7001),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, EDGE_SCHEMA).repartition(5), links_per_task
    )
    assert collect_tuples(components_df) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def cluster_by_hamming_distance(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, int]:
    edges = (
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def texts():
    words = generate_text(7, 600).split(" ")
    near_duplicates = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 500, 20)
    ]
    duplicates = [generate_text(8)] * 12 + [
        generate_text(8).upper(),
        generate_text(8).replace(" ", "\t\n"),
    ]
    return [
        *make_edge_case_rows(),
        *enumerate(near_duplicates + duplicates, 200),
        (None, generate_text(8)),
        (200, near_duplicates[0]),
    ]


def expected_groups(texts) -> list[tuple]:
    """Return (doc_id, fingerprint, group, minimum doc_id in the group) for each row."""
    fingerprints = [reference_simhash(text) for _, text in texts]
    clusters = cluster_by_hamming_distance(set(fingerprints))
    rows = [
        (doc_id, fingerprint, clusters[fingerprint])
        for (doc_id, _), fingerprint in zip(texts, fingerprints)
    ]
    memberships = [(doc_id, group) for doc_id, _, group in rows if doc_id is not None]
    return [
        (
            *row,
            min(
                (doc_id for doc_id, group in memberships if group == row[2]),
                default=None,
            ),
        )
        for row in rows
    ]


def test_simhash_groups_match_brute_force(spark, texts):
    expected = expected_groups(texts)
    actual = collect_tuples(find_near_duplicate_groups(documents(spark, texts)))
    assert sort_rows(actual) == sort_rows(
        (doc_id, to_signed_int64(fingerprint), min_id)
        for doc_id, fingerprint, _, min_id in expected
    )
    assert (
        len({fingerprint for _, fingerprint, _, min_id in expected if min_id == 200})
        > 5
    )


def test_simhash_dedup_keeps_first_row_per_group_and_preserves_columns(
    spark, texts, as_if_huge
):
    docs_df = documents(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df, SimHashConfig(block_rows=4))
    min_id_by_group = {
        group: (min_id,) for _, _, group, min_id in expected_groups(texts)
    }
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(collect_tuples(deduplicated_df.select("doc_id"))) == sort_rows(
        min_id_by_group.values()
    )
    assert deduplicated_df.exceptAll(docs_df).isEmpty()


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_every_three_bit_difference_matches_a_key_and_passes_its_chain_filter(length):
    segment_masks = SegmentMasks(3)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    is_candidate = np.zeros(len(differences), bool)
    for start, mask in segment_masks.key_masks(length):
        chain_checks = [
            np.bitwise_count(differences & sum(segment_masks.halves(start, n)))
            <= segment_masks.budget(n)
            for n in (1, 2, 3)
        ]
        is_candidate |= (differences & mask == 0) & np.all(chain_checks, axis=0)
    assert is_candidate.all()
    assert {mask.bit_count() for _, mask in segment_masks.key_masks(length)} == {
        8 + 8 * length
    }


def test_key_mask_count_grows_with_corpus_size():
    assert [
        len(SegmentMasks(3).key_masks_for(size)) for size in (10**6, 10**10, 10**12)
    ] == [8, 20, 56]


@pytest.mark.parametrize("distance, block_rows", [(0, 8), (3, 8), (3, 1024), (6, 50)])
def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, distance, block_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 3))
        for centre in centres * 80
    }
    nodes_df = create_small_df(
        spark,
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "node long",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        signed_edges = collect_tuples(
            build_hamming_edges(nodes_df, SimHashConfig(3, distance, block_rows))
        )
    edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    assert reference_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)
    assert block_rows < len(fingerprints) or len(edges) < 8 * len(fingerprints)


def test_simhash_dedup_handles_empty_input(spark):
    assert collect_tuples(find_near_duplicate_groups(documents(spark, []))) == []
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []


def cosine_similarity(left: list | None, right: list | None) -> float:
    def is_valid(vector: list | None) -> bool:
        return any(vector or []) and all(
            x is not None and math.isfinite(x) for x in vector
        )

    if not is_valid(left) or not is_valid(right) or len(left) != len(right):
        return -math.inf
    return math.fsum(
        x / math.hypot(*left) * (y / math.hypot(*right)) for x, y in zip(left, right)
    )


@pytest.mark.parametrize("block_values", [16 * 30, 1 << 19])
def test_vector_groups_match_brute_force(spark, block_values):
    rng = np.random.default_rng(0)
    clustered = (
        (rng.normal(size=(3, 1, 16)) + 0.33 * rng.normal(size=(3, 50, 16)))
        .reshape(-1, 16)
        .tolist()
    )
    scaled = [
        [x * factor for x in clustered[0]] for factor in (1e200, 1e-200, -1, 1, 1, 1)
    ]
    invalid = [
        None,
        [],
        [0.0] * 16,
        [-0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = list(
        enumerate(
            [*invalid, *clustered, *scaled, [1.0, 0.0], [2.0, 0.1], [1.0, 0.0, 0.0]]
        )
    )
    rows.append(rows[20])
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j) for i, j in pairs if cosine_similarity(rows[i][1], rows[j][1]) >= 0.9
    ]
    component_ids = reference_connected_components(range(len(rows)), edges)
    expected = [
        (
            vec_id,
            sum(i in edge for edge in edges),
            component_ids[i],
            vec_id == component_ids[i],
        )
        for i, (vec_id, _) in enumerate(rows)
    ]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )
    assert collect_tuples(
        find_near_duplicate_vectors(vectors_df, 0.9, block_values)
    ) == sorted(expected)


def test_pairs_at_threshold_are_compared_in_full_precision(spark, as_if_huge):
    rows = [
        (1, [1.0, 0, 0, 0]),
        (2, [9.0, 3, 3, 1]),
        (3, [9.0, -3, -3, -1.000001]),
        (None, [0, 0, 0, 1.0]),
    ]
    vectors_df = create_small_df(spark, rows, "vec_id long, embedding array<float>")
    actual = collect_tuples(find_near_duplicate_vectors(vectors_df))
    assert actual == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]


@pytest.mark.parametrize("length", [2, 64, 1100])
def test_quantisation_error_bound_holds_for_all_pairs(length):
    block = QuantisedBlock(np.random.default_rng(length).standard_cauchy((200, length)))
    unit_vectors = block.vectors / block.norm[:, None]
    dequantised = block.codes * block.scale[:, None]
    assert block.codes.dtype == np.int8
    bounds = np.outer(1 + block.error, 1 + block.error) - 1
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= bounds + 1e-12
    ).all()


def test_dissimilar_vectors_produce_no_candidate_pairs():
    block = QuantisedBlock(np.random.default_rng(0).normal(size=(3000, 64)))
    assert list(block.possible_pairs(range(3000), range(3000), 0.9)) == []


def test_multi_tile_block_emits_each_near_duplicate_pair_once():
    vectors = np.random.default_rng(0).normal(size=(9000, 64))
    duplicate_indices = range(0, 9000, 30)
    vectors[duplicate_indices] = vectors[0] + 0.1 * vectors[duplicate_indices]
    pairs = np.hstack(
        list(QuantisedBlock(vectors).close_pairs(range(9000), range(9000), 0.9))
    )
    assert sorted(zip(*pairs.tolist())) == list(combinations(duplicate_indices, 2))


def test_block_size_reaches_limit_before_block_count_grows(spark):
    sizes_df = create_small_df(
        spark, [(100,), (1 << 21,), (1 << 24,), (1 << 30,)], "size long"
    )
    assert collect_tuples(sizes_df.select(block_count(col("size"), cores=9))) == [
        (1,),
        (4,),
        (6,),
        (256,),
    ]


def test_vector_dedup_handles_heavily_duplicated_vector(spark):
    vector = array(
        *(
            when(col("id") % 3 == 0, 1.0).otherwise(randn(seed))
            for seed in range(0, 6400, 100)
        )
    )
    groups_df = find_near_duplicate_vectors(
        spark.range(3000).select(col("id").alias("vec_id"), vector.alias("embedding"))
    )
    assert collect_tuples(groups_df.groupBy("n_links", "kept").count()) == [
        (0, True, 2000),
        (999, False, 999),
        (999, True, 1),
    ]


def test_vector_dedup_handles_empty_input(spark):
    assert (
        collect_tuples(
            find_near_duplicate_vectors(
                create_small_df(spark, [], "vec_id long, embedding array<float>")
            )
        )
        == []
    )
