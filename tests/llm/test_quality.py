"""Test text statistics against a pure Python reference, and rule learning by its accuracy on held-out data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col, struct

from comeback.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from comeback.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from comeback.session import create_small_df
from tests.compare import collect_tuples
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text


def reference_quality_check(doc_id, text) -> tuple:
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return doc_id, *counts, len(repeated_positions), failed, not failed, None


def make_numbered_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_counts_and_fixed_rules_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        make_numbered_words(19),
        make_numbered_words(20),
        f"{make_numbered_words(9)} {make_numbered_words(42, 'x')} {make_numbered_words(9)}",
        f"{make_numbered_words(9)} {make_numbered_words(41, 'x')}\n{make_numbered_words(9)}",
        f"{make_numbered_words(7)} between {make_numbered_words(7)} {make_numbered_words(20, 'x')}",
        "a " * 8,
        "a " * 9,
        "same\nsame\n \n \nsame \nsame\r\nSame\n#*$%&|<>@\n#*$%&|<>@",
        *(
            " ".join(rng.choices(["a", "b", "a\n", "ab"], [6, 3, 1, 1], k=60))
            for _ in range(40)
        ),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 200)]
    actual = collect_tuples(evaluate_quality(documents(spark, rows), DecisionList()))
    assert sort_rows(actual) == sort_rows(reference_quality_check(*row) for row in rows)
    assert [row[6] for row in actual if row[0] in range(200, 204)] == [
        True,
        False,
        False,
        True,
    ]


def make_labeled_examples(spark, seed: int, noise: float):
    """Generate points that are positive in a corner and a band of the x-y plane. z is irrelevant and often null or NaN."""
    rng = random.Random(seed)
    points = [
        (rng.random(), rng.random(), rng.choice([rng.gauss(), None, math.nan]))
        for _ in range(1500)
    ]
    rows = [
        (
            x,
            y,
            z,
            (x > 0.6 and y <= 0.3 or x <= 0.1) != (rng.random() < noise),
            i % 3 == 0,
        )
        for i, (x, y, z) in enumerate(points)
    ]
    df = create_small_df(
        spark,
        rows,
        "x double, y double, z double, is_positive boolean, is_for_pruning boolean",
    )
    return df.withColumn("values", struct("x", "y", "z"))


def test_sequential_covering_learns_both_rules_despite_label_noise(spark):
    train_df = make_labeled_examples(spark, 0, noise=0.03)
    model = learn_decision_list(train_df)
    is_correct = model.first_match(col("values")).isNotNull() == col("is_positive")
    assert (
        make_labeled_examples(spark, 1, noise=0)
        .agg(avg(is_correct.cast("int")))
        .first()[0]
        > 0.98
    )
    assert [
        {condition.statistic for condition in rule.conditions}
        for rule in model.rules[:2]
    ] == [{"x"}, {"x", "y"}]
    assert max(len(rule.conditions) for rule in model.rules[:2]) <= 3
    assert learn_decision_list(train_df.repartition(7)) == model


def test_first_match_returns_first_matching_rule_and_never_matches_null_or_nan(spark):
    high_x = Condition("x", True, 1.0)
    low_y = Condition("y", False, 0.5)
    df = create_small_df(
        spark, [(2, 0), (2, 1), (1, 0), (None, 0), (math.nan, 0)], "x double, y double"
    )
    matched_rule = DecisionList((Rule((high_x, low_y)), Rule((high_x,)))).first_match(
        struct("x", "y")
    )
    assert collect_tuples(df.select(matched_rule), True) == [
        ("x > 1.0 AND y <= 0.5",),
        ("x > 1.0",),
        *[(None,)] * 3,
    ]


def test_learned_rules_drop_unseen_low_quality_texts_and_keep_clean_texts_of_any_length(
    spark, plan
):
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [
        (doc_id, transforms[doc_id % 5](generate_text(doc_id, 30 + doc_id)))
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 < 3)) for doc_id in range(100)),
        (0, 0),
        (1, 1),
        (2, None),
        (None, 0),
        (150, 7),
    ]
    corpus_df = documents(spark, [*rows, (1000, generate_text(0, 20_000))])
    rules = learn_quality_rules(
        corpus_df, create_small_df(spark, labels, "doc_id long, quality int")
    )
    clean_ids = [(doc_id,) for doc_id in [*range(200), 1000] if doc_id % 5 < 3]
    filtered_df = drop_low_quality(corpus_df, rules)
    assert (
        collect_tuples(
            evaluate_quality(corpus_df, rules).filter("kept").select("doc_id")
        )
        == collect_tuples(filtered_df.select("doc_id"))
        == clean_ids
    )
    assert filtered_df.columns == corpus_df.columns
    assert not re.search("Python|Arrow|Join|Aggregate", plan(filtered_df))


def test_no_rules_are_learned_without_both_label_classes(spark):
    for rows, labels in (
        ([], [(1, 0)]),
        (make_edge_case_rows(), []),
        (make_edge_case_rows(), [(doc_id, 0) for doc_id in range(200)]),
    ):
        labels_df = create_small_df(spark, labels, "doc_id long, quality int")
        assert learn_quality_rules(documents(spark, rows), labels_df) == DecisionList()
    assert collect_tuples(evaluate_quality(documents(spark, []), DecisionList())) == []
