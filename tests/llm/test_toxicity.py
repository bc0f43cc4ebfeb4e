"""Test the clause grammar on handwritten cases and the learned lexicon for accuracy. All insults and threats are synthetic."""

from __future__ import annotations

import math
import random
from itertools import product

import pyarrow as pa
import pytest

from comeback.llm.clause_grammar import (
    GRAMMAR,
    MATCH_SYMBOLS,
    ComposedTransducer,
    Symbol,
)
from comeback.llm.insult_lexicon import learn_lexicon
from comeback.llm.toxicity import (
    SEED_INSULTS,
    ClauseScorer,
    Lexicon,
    drop_toxic,
    score_toxicity,
)
from comeback.session import create_small_df
from tests.compare import collect_records, collect_tuples
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text

SCORER = ClauseScorer(Lexicon())


@pytest.mark.parametrize(
    "toxic, harmless",
    [
        ("You are an IDIOT.", "The Idiot is a novel."),
        ("What a moron you are!", "You are not a moron."),
        ("No, you are a loser.", "You aren’t a loser."),
        ("It is not hard but you are stupid.", "It is stupid. You know it."),
        ("You are scum, she said.", "She said you are scum."),
        ('I read "the book" you idiot', 'The note read "you idiot"'),
        ("I will find you and kill you.", "I will kill the process for you."),
        ("We are going to hurt you.", "We would never hurt you."),
        ("Go hang yourself.", "That ladder could kill you."),
    ],
)
def test_word_score_depends_on_clause_context(toxic, harmless):
    toxic_score, harmless_score = (
        verdict["score"] for verdict in SCORER.verdicts(pa.array([toxic, harmless]))
    )
    assert 0 <= harmless_score < 0.5 <= toxic_score <= 1


def test_composed_transducer_matches_sequential_transducers():
    rng = random.Random(0)
    composed = ComposedTransducer()
    for _ in range(2000):
        symbols = clause = rng.choices(
            list(Symbol)[: Symbol.ABUSE], k=rng.randint(0, 12)
        )
        weights = [1.0] * len(clause)
        for transducer in GRAMMAR:
            arcs, state = [], transducer.start
            for symbol in symbols:
                arcs.append(transducer.step(state, symbol))
                state = arcs[-1].state
            symbols = [arc.output for arc in arcs]
            weights = [
                weight * arc.weight * transducer.final(state)
                for weight, arc in zip(weights, arcs)
            ]
        expected = {
            position: weights[position]
            for position, symbol in enumerate(symbols)
            if symbol in MATCH_SYMBOLS
        }
        assert dict(composed.matches(clause)) == pytest.approx(expected)


def test_repeating_mild_insult_does_not_change_score():
    assert (
        SCORER.verdict("stupid stupid. " * 50)["score"]
        == SCORER.verdict("stupid")["score"]
    )


def test_scores_every_row_and_detects_abuse_at_end_of_long_text(spark):
    toxic_text = generate_text(6, 20_000) + "🙂. You utter idiot"
    corpus_df = documents(spark, [*make_edge_case_rows(), (200, toxic_text)])
    *clean_rows, toxic_row = sorted(
        collect_records(score_toxicity(corpus_df)), key=lambda row: row["score"]
    )
    assert [(row["score"], row["clauses"]) for row in clean_rows] == [
        (-math.expm1(-0.01), [])
    ] * len(make_edge_case_rows())
    assert [
        toxic_text[clause["start"] : clause["stop"]] for clause in toxic_row["clauses"]
    ] == [" You utter idiot"]
    filtered_df = drop_toxic(corpus_df)
    assert filtered_df.columns == corpus_df.columns
    assert sort_rows(collect_tuples(filtered_df.select("doc_id", "text"))) == sort_rows(
        make_edge_case_rows()
    )


def test_learns_insults_and_stems_but_not_cooccurring_words(spark):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        suffixes = "aeiou" if doc_id < 300 else "yz"
        insults = rng.sample(
            ["grobnak", "snurfel", *(f"zwirg{suffix}" for suffix in suffixes)], 2
        )
        return (
            " ".join([generate_text(doc_id), *insults])
            if doc_id % 6 == 0
            else generate_text(doc_id)
        )

    duplicates = [
        (doc_id, f"{generate_text(0)} grobnak snurfel bystander")
        for doc_id in range(1002, 1400, 6)
    ]
    corpus_df = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(420)),
            *duplicates,
            (421, "a bystander"),
        ],
    )
    labels = [
        (doc_id, int(doc_id % 6 == 0)) for doc_id in [*range(300), *range(1000, 1400)]
    ]
    lexicon = learn_lexicon(
        corpus_df,
        create_small_df(
            spark, [*labels, (None, 1), (5, None)], "doc_id long, toxic int"
        ),
    )
    flagged_df = score_toxicity(
        corpus_df.filter("doc_id BETWEEN 300 AND 999"), lexicon
    ).filter("score >= 0.5")
    assert collect_tuples(flagged_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(300, 420, 6)
    ]
    assert {term[:4] for term in lexicon.insults.keys() - SEED_INSULTS} == {
        "grob",
        "snur",
        "zwir",
    }


def test_single_insult_does_not_flag_words_with_same_prefix(spark):
    rows = [
        (doc_id, generate_text(doc_id) + " worthless" * (doc_id % 6 == 0))
        for doc_id in range(240)
    ]
    labels_df = create_small_df(
        spark,
        [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows],
        "doc_id long, toxic int",
    )
    lexicon = learn_lexicon(documents(spark, rows), labels_df)
    assert lexicon.insults.keys() - SEED_INSULTS == {"worthless"}
    scorer = ClauseScorer(lexicon)
    assert scorer.verdict("Your work is worthwhile.")["clauses"] == []
    assert scorer.verdict("Your work is worthless.")["score"] >= 0.5


def test_learns_rare_insult_among_thousands_of_frequent_ones(spark):
    frequent_insults = " ".join(map("".join, product("bcdfghk", repeat=4)))
    toxic_texts = [
        f"{frequent_insults} {generate_text(seed, 9000)}" for seed in range(40)
    ]
    toxic_texts += [
        f"{first} {second} zwirg" for first, second in product("abc", repeat=2)
    ]
    clean_texts = [" ".join(map("".join, product("lmnprst", repeat=4)))] * 300
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    corpus_df = documents(
        spark, enumerate(toxic_texts + [f"a b c {text}" for text in clean_texts])
    )
    lexicon = learn_lexicon(
        corpus_df, create_small_df(spark, labels, "doc_id long, toxic int")
    )
    assert ClauseScorer(lexicon).verdict("You are a zwirg.")["score"] >= 0.5


def test_raises_when_shortlist_is_too_large_to_broadcast(spark):
    rows = [
        (doc_id, generate_text(doc_id) + " grobnak" * (doc_id % 6 == 0))
        for doc_id in range(240)
    ]
    labels_df = create_small_df(
        spark,
        [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows],
        "doc_id long, toxic int",
    )
    with pytest.raises(ValueError, match="too many to broadcast"):
        learn_lexicon(documents(spark, rows), labels_df, max_shortlist_bytes=10)


def test_falls_back_to_seed_lexicon_without_usable_labels(spark):
    for rows, labels in (
        ([], [(1, 1)]),
        (make_edge_case_rows(), []),
        (make_edge_case_rows(), [(doc_id, 1) for doc_id in range(200)]),
    ):
        assert (
            learn_lexicon(
                documents(spark, rows),
                create_small_df(spark, labels, "doc_id long, toxic int"),
            )
            == Lexicon()
        )
    assert collect_tuples(score_toxicity(documents(spark, []))) == []
