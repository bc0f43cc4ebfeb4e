"""Tests for raking against a dense NumPy reference, and for sampling against the target marginals."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from comeback.llm import mixing
from comeback.llm.mixing import (
    Marginal,
    MixtureConfig,
    keyword_topic,
    sample_mixture,
    rake_probabilities,
    word_count,
)
from comeback.session import create_small_df
from comeback.sources.workspace import materialize
from tests.compare import collect_records, collect_tuples
from tests.llm.corpora import with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_tokens long"


@pytest.mark.parametrize("cells_per_task", [6, 1000])
def test_raking_matches_dense_iterative_proportional_fitting(spark, cells_per_task):
    tokens = np.random.default_rng(0).integers(500, 1500, (3, 2, 2))
    topic_weights = np.sqrt(tokens.sum(axis=(0, 1)))
    targets = [
        np.array([0.5, 0.3, 0.2]),
        np.array([0.5, 0.5]),
        topic_weights / topic_weights.sum(),
    ]
    fitted = tokens.astype(float)
    for _, axis in product(range(200), range(3)):
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= np.expand_dims(
            0.2 * tokens.sum() * targets[axis], other_axes
        ) / fitted.sum(axis=other_axes, keepdims=True)
    rows = [
        ("abc"[source], lang, topic, int(token_count))
        for (source, lang, topic), token_count in np.ndenumerate(tokens)
    ]
    marginals = (
        Marginal("source", {"a": 5, "b": 3, "c": 2}),
        Marginal("lang", power=0),
        Marginal("topic", power=0.5),
    )
    df = create_small_df(
        spark, rows, "source string, lang int, topic int, n_tokens long"
    )
    cells = collect_tuples(
        rake_probabilities(
            df, MixtureConfig(marginals, 0.2, cells_per_task=cells_per_task)
        ).select("cell.*", "probability")
    )
    assert [cell[-1] for cell in cells] == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-4
    )


def test_sample_meets_targets_with_skewed_sources(spark, plan):
    source = when(col("id") % 2 == 0, "hot").otherwise((col("id") % 6).cast("string"))
    lang = when(pmod(F.hash("id"), 10) < 6 + col("id") % 2, "en").otherwise("de")
    n_tokens = (1 + col("id") % 97).alias("n_tokens")
    corpus_df = spark.range(60_000).select(
        col("id").alias("doc_id"), source.alias("source"), lang.alias("lang"), n_tokens
    )
    config = MixtureConfig(
        [Marginal("source", power=0), Marginal("lang", {"en": 0.55, "de": 0.45})],
        budget=0.3,
    )
    mixed_df = sample_mixture(corpus_df, config)
    sample_df = mixed_df.filter("sampled")
    token_budget = 0.3 * corpus_df.agg(F.sum("n_tokens")).first()[0]
    for column, target_fractions in (("source", [0.25] * 4), ("lang", [0.45, 0.55])):
        actual_fractions = [
            token_count / token_budget
            for _, token_count in collect_tuples(
                sample_df.groupBy(column).sum("n_tokens")
            )
        ]
        assert actual_fractions == pytest.approx(target_fractions, rel=0.04)
    assert collect_tuples(
        sample_mixture(corpus_df.repartition(3), config)
        .filter("sampled")
        .select("doc_id")
    ) == collect_tuples(sample_df[["doc_id"]])
    assert not re.search("Python|Arrow|hashpartitioning", plan(mixed_df))


def test_raking_avoids_skewed_window_with_one_language_and_many_sources(
    spark, plan, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(plan(df))
        return materialize(df)

    monkeypatch.setattr(mixing, "materialize", materialize_spy)
    corpus_df = create_small_df(
        spark, [(i, str(i), None, 100 + i) for i in range(101)], DOCUMENT_SCHEMA
    )
    cells_df = rake_probabilities(
        corpus_df,
        MixtureConfig(
            [Marginal("source", power=0), Marginal("lang")], 0.2, cells_per_task=30
        ),
    )
    assert [
        cell["tokens"] * cell["probability"] for cell in collect_records(cells_df)
    ] == pytest.approx([30] * 101)
    assert plans and not any("Window" in query_plan for query_plan in plans)


def test_treats_null_as_category_and_preserves_rows_and_columns(spark, as_if_huge):
    rows = [
        (1, None, None, 10),
        (1, None, None, 10),
        (None, "a", None, 80),
        (2, "a", None, None),
        (3, "b", "en", -4),
    ]
    corpus_df = with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENT_SCHEMA)
    ).withColumn("probability", lit("replaced"))
    mixed_df = sample_mixture(
        corpus_df,
        MixtureConfig([Marginal("source", power=0), Marginal("lang")], budget=0.2),
    )
    assert mixed_df.columns == [*corpus_df.columns, "sampled"]
    probabilities = [
        probability
        for _, probability in collect_tuples(mixed_df.select("doc_id", "probability"))
    ]
    assert probabilities == pytest.approx([0.5, 0.5, 0.125, 0, 0.125])
    assert (
        len({row["sampled"] for row in collect_records(mixed_df) if row["doc_id"] == 1})
        == 1
    )


def test_keeps_rare_source_drops_zero_weight_source_and_ignores_missing_source(
    spark, caplog
):
    corpus_df = create_small_df(
        spark,
        [(1, "scarce", "en", 10), (2, "rich", "en", 890), (3, "unwanted", "en", 100)],
        DOCUMENT_SCHEMA,
    )
    weights = {"scarce": 1, "rich": 1, "unwanted": 0, "absent": 5}
    actual = collect_tuples(
        sample_mixture(corpus_df, MixtureConfig([Marginal("source", weights)])).select(
            "doc_id", "probability", "sampled"
        )
    )
    assert [row[1] for row in actual] == pytest.approx([1, 250 / 890, 0])
    assert (actual[0][2], actual[2][2]) == (True, False)
    assert "missed by 96.0%" in caplog.text


def test_sampling_handles_empty_input(spark):
    assert (
        collect_tuples(
            sample_mixture(
                create_small_df(spark, [], DOCUMENT_SCHEMA),
                MixtureConfig([Marginal("source", {"a": 1})]),
            )
        )
        == []
    )


def test_keyword_topic_uses_most_frequent_long_word(spark):
    texts = ["gardening", "Gardening, the the the cookery GARDENING", "cookery"]
    texts += ["cookery gardening", "gardening cookery", "a b", ""]
    df = create_small_df(spark, zip(texts), "text string")
    topics, word_counts = zip(
        *collect_tuples(
            df.select(keyword_topic(col("text"), 1000), word_count(col("text"))), True
        )
    )
    assert topics[0] == topics[1] != topics[2]
    assert topics[3] == topics[4]
    assert (topics[5:], word_counts) == ((0, 0), (1, 6, 1, 2, 2, 2, 0))
