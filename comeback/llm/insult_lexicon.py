"""Learn a lexicon of insulting words and stems, in any language, from documents labelled toxic or non-toxic.

Spark counts the words in the labelled texts and selects candidate terms that are significantly overrepresented in
toxic texts. A noisy-OR model then weights the candidates. A term keeps its weight only if it explains toxic texts
that no other term explains, so the weights of words that merely co-occur with insults decay towards zero.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    left,
    lit,
    log,
    lower,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from comeback.llm.frames import (
    map_sliding_windows,
    find_all,
    sample_labelled_texts,
    let,
)
from comeback.llm.toxicity import (
    SEED_INSULTS,
    STEM_LENGTHS,
    STEM_MARK,
    WORD_PATTERN,
    Lexicon,
)
from comeback.session import create_small_df
from comeback.sources.workspace import materialize

MAX_TRAINING_ROWS = 50_000
MAX_CANDIDATE_BYTES = 64 << 20

# Approximate size of an indexed term in a broadcast hash table, excluding the string itself.
_TERM_OVERHEAD_BYTES = 48
_SIGNATURE_WORDS = 5
# Log-likelihood ratio at which about one word in 10,000 becomes a candidate by chance.
_MIN_SIGNIFICANCE = 7.0
# Smoothing pseudo-count per term. It counts as non-toxic, except for seeds, where the seed weight sets the split.
_PRIOR_COUNT = 2.0
_EM_ITERATIONS = 100
_MIN_EVIDENCE = 0.02


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seeds: Mapping[str, float] = SEED_INSULTS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_shortlist_bytes: int = MAX_CANDIDATE_BYTES,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Lexicon:
    """Fit weights for the candidate terms and ``seeds`` on the full texts of up to ``max_training_rows`` ids.

    Duplicates and most near duplicates of a toxic text count once. A seed that appears in no labelled text keeps its
    weight, so only the seeds are returned if there are no usable labels. The candidates are broadcast, so a
    ``ValueError`` is raised if their estimated size exceeds ``max_shortlist_bytes``.
    """
    texts = sample_labelled_texts(
        documents, labels, label_column, max_training_rows, id_column, text_column
    )
    bags = texts.select("label", _bag_of_words(col("text")).alias("bag"))
    occurrences = bags.select(
        "label", "bag.signature", explode("bag.words").alias("word")
    )
    terms = sorted({*_select_candidate_terms(occurrences, max_shortlist_bytes), *seeds})
    term_index = broadcast(
        create_small_df(
            documents.sparkSession, enumerate(terms), "number int, term string"
        )
    )
    matches = (
        occurrences.withColumn("term", explode(_word_and_stems(col("word"))))
        .join(term_index, "term")
        .distinct()
    )
    examples = matches.groupBy("label", "signature").agg(
        sort_array(collect_list("number")).alias("numbers")
    )
    patterns = examples.groupBy("label", "numbers").count().toArrow()
    priors = -np.expm1(-np.array([seeds.get(term, 0.0) for term in terms]))
    weights = -np.log1p(-_fit_term_probabilities(patterns, priors, Lexicon.background))
    term_weights = {
        term: round(float(weight), 6)
        for term, weight in zip(terms, weights)
        if weight >= _MIN_EVIDENCE
    }
    return Lexicon(term_weights)


def _bag_of_words(text: Column) -> Column:
    """Return the distinct ``words`` and a MinHash ``signature`` of the shingles, usually shared by near duplicates."""

    def build_bag(words: Column) -> Column:
        min_hash = array_min(
            map_sliding_windows(
                words, _SIGNATURE_WORDS, lambda window, _: xxhash64(window)
            )
        )
        return struct(
            coalesce(min_hash, xxhash64(words)).alias("signature"),
            array_distinct(words).alias("words"),
        )

    return let(
        find_all(replace(lower(text), lit("’"), lit("'")), WORD_PATTERN), build_bag
    )


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word and its stems, with null wherever the word is too short for a stem."""
    stems = (
        when(F.length(word) > length, concat(word.substr(1, length), lit(STEM_MARK)))
        for length in STEM_LENGTHS
    )
    return array(word, *stems)


def _select_candidate_terms(occurrences: DataFrame, max_bytes: int) -> list[str]:
    """Return the terms that occur mostly in toxic texts and are significantly overrepresented there.

    A stem needs several distinct continuations in toxic texts, so that "worthless" alone does not flag "worthy".
    """
    toxic_signature = when(col("label"), col("signature")).alias("source")
    by_word = occurrences.groupBy("word", toxic_signature).count().groupBy("word")
    clean_count = F.sum(when(col("source").isNull(), col("count")).otherwise(0))
    word_counts = materialize(
        by_word.agg(count("source").alias("toxic"), clean_count.alias("clean"))
    )
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    total_toxic, total_clean = word_counts.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return []
    toxic, clean = col("toxic"), col("clean")

    def log_ratio(observed: Column, class_total: int) -> Column:
        return coalesce(
            observed
            * log(
                observed / (toxic + clean) * ((total_toxic + total_clean) / class_total)
            ),
            lit(0.0),
        )

    word, term = col("word"), col("term")
    # Maximum-length stems also represent longer prefixes, so their words may diverge at any later character.
    continuation = when(
        toxic > 0,
        when(F.length(term) > max(STEM_LENGTHS), word).otherwise(
            left(word, F.length(term))
        ),
    )
    terms = word_counts.select(
        explode(_word_and_stems(word)).alias("term"), word, toxic, clean
    ).dropna()
    terms = terms.groupBy(term).agg(
        *sum_exprs,
        (F.min(crc32(continuation)) < F.max(crc32(continuation))).alias("forks"),
    )
    terms = terms.filter(~term.endswith(STEM_MARK) | col("forks"))
    significance = log_ratio(toxic, total_toxic) + log_ratio(clean, total_clean)
    toxic_terms = terms.filter(
        (toxic > clean * max(total_toxic / total_clean, 1.0))
        & (significance >= _MIN_SIGNIFICANCE)
    )
    candidates = materialize(toxic_terms.select(term))
    size_bytes = (
        candidates.agg(F.sum(octet_length(term) + _TERM_OVERHEAD_BYTES)).first()[0] or 0
    )
    if size_bytes > max_bytes:
        raise ValueError(
            f"the candidate insults are too many to broadcast ({size_bytes} bytes); raise max_shortlist_bytes"
        )
    return [row.term for row in candidates.collect()]


def _fit_term_probabilities(
    patterns: pa.Table, priors: np.ndarray, background: float
) -> np.ndarray:
    """Use expectation-maximisation to estimate the probability that one occurrence of each term makes a text toxic."""
    term_id_lists = patterns["numbers"].combine_chunks()
    term_ids = term_id_lists.flatten().to_numpy()
    pattern_ids = term_id_lists.value_parent_indices().to_numpy()
    text_counts = patterns["count"].to_numpy()
    toxic_counts = text_counts * patterns["label"].to_numpy()
    smoothed_counts = (
        np.bincount(term_ids, text_counts[pattern_ids], len(priors)) + _PRIOR_COUNT
    )
    probs = np.full(len(priors), 0.5)
    for _ in range(_EM_ITERATIONS):
        log_prob_clean = (
            np.bincount(pattern_ids, np.log1p(-probs)[term_ids], len(patterns))
            - background
        )
        expected_counts = probs * np.bincount(
            term_ids,
            (toxic_counts / -np.expm1(log_prob_clean))[pattern_ids],
            len(priors),
        )
        probs = (expected_counts + _PRIOR_COUNT * priors) / smoothed_counts
    return probs
