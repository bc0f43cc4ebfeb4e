"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comeback.session import create_small_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row key node count label counts cell draw score ids piece bin verdict scan _salt _pieces a.b`c".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "  Ünïcode ÉCOLE İstanbul ΣΟΦΟΣ straße é ́ 漢字 🙂🙂 a b c\x1fd\x85e ",
    "it's DON'T 'll l'été 3.14 x2 µ ª ÿ <|endoftext|> a<|startoftext|>b --- word!!! ...and ▁ ▁▁x <unk> <0x41>",
    "nul\x00byte﻿�",
    "x" * 5000,
]


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate deterministic text from random pseudo-words, punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

    def generate_word() -> str:
        stem = (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=3))
        )
        return stem + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, an ID collision, a negative ID and two null IDs."""
    extra_rows = [
        (100, generate_text(0, 20_000)),
        (101, generate_text(1)),
        (101, generate_text(1)),
        (102, generate_text(2)),
        (102, generate_text(3)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (-5, generate_text(4)),
        (None, generate_text(5)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").repartition(
            num_partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute connected components by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
