"""Evaluate text quality with a decision list learned from text statistics, using only Spark SQL.

Two fixed base rules first reject texts that are too short or too repetitive. The remaining rules are learned
from labelled documents. All statistics are computed per row, so evaluation needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from comeback.functions.shapes import named
from comeback.llm.decision_list import CoveringConfig, DecisionList, learn_decision_list
from comeback.llm.frames import (
    WORD_PATTERN,
    map_sliding_windows,
    find_all,
    sample_labelled_texts,
    let,
    sanitize_text,
)
from comeback.sources.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SEGMENT_WORDS = 50
MAX_TRAINING_ROWS = 50_000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` occurrences of ``#*$%&|<>``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words in any 8-gram that occurs more than once.
    Also includes ``n_lines``, ``n_fresh_words``, ``n_short_words``, ``n_capitals`` and ``n_non_letters``.
    """

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        joined = parts["joined"]
        metrics = {
            "n_words": size(words),
            "word_chars": F.length(joined),
            "n_symbols": regexp_count(joined, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_fresh_words": _count_segment_distinct_words(words),
            "n_short_words": size(F.filter(words, lambda word: F.length(word) <= 3)),
            "n_capitals": regexp_count(joined, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(joined, lit(r"\P{L}")),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    def build_text_parts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return struct(
            words.alias("words"),
            lines.alias("lines"),
            array_join(words, "").alias("joined"),
        )

    return let(let(find_all(text), build_text_parts), compute_counts)


def statistics(counts: Column) -> Column:
    """Return the rule features: the word count, plus ratios so that one threshold suits all text lengths."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "mean_word_length": ("word_chars", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "non_letter_share": ("n_non_letters", "word_chars"),
        "short_word_share": ("n_short_words", "n_words"),
        "fresh_word_share": ("n_fresh_words", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    features = (
        try_divide(counts[num], counts[denom]).alias(name)
        for name, (num, denom) in ratios.items()
    )
    return struct(*features, counts["n_words"].alias("n_words"))


def fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    config: CoveringConfig = CoveringConfig(),
    max_training_rows: int = MAX_TRAINING_ROWS,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DecisionList:
    """Learn rules that reject the documents labelled 0 among those that pass the base rules.

    At most ``max_training_rows`` labelled ids are used, and duplicate texts count once. Without usable labels for
    both classes, the decision list is empty and only the base rules apply.
    """
    texts = sample_labelled_texts(
        documents, labels, label_column, max_training_rows, id_column, text_column
    )
    counts_df = texts.select(
        xxhash64("text").alias("hash"),
        "label",
        text_counts(col("text")).alias("counts"),
    )
    # The training set is small and scanned repeatedly, so coalesce it to at most one partition per core.
    counts_df = materialize(
        counts_df.distinct().coalesce(
            documents.sparkSession.sparkContext.defaultParallelism
        )
    )
    examples = counts_df.filter(~fails_base_rules(col("counts"))).select(
        statistics(col("counts")).alias("values"),
        (~col("label")).alias("is_positive"),
        (pmod("hash", lit(3)) == 0).alias("is_for_pruning"),
    )
    return learn_decision_list(examples, config)


def evaluate_quality(
    documents: DataFrame,
    rules: DecisionList,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``rule``.

    ``rule`` is the learned rule that rejected the row, if any. Null or empty text has no words and fails the base
    rules; long texts are not truncated. Rows are evaluated independently, including those with null or duplicate
    ids. Empty input yields empty output. Other columns are ignored.
    """
    counts_df = documents.select(
        named(id_column).alias("doc_id"),
        text_counts(sanitize_text(text_column)).alias("counts"),
    )
    counts = col("counts")
    return counts_df.select(
        "doc_id",
        *(counts[name].alias(name) for name in COUNT_COLUMNS),
        fails_base_rules(counts).alias("base_failed"),
        _passes_quality_rules(counts, rules).alias("kept"),
        when(~fails_base_rules(counts), rules.first_match(statistics(counts))).alias(
            "rule"
        ),
    )


def drop_low_quality(
    documents: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, preserving all columns regardless of name."""
    return documents.filter(
        let(
            text_counts(sanitize_text(text_column)),
            lambda counts: _passes_quality_rules(counts, rules),
        )
    )


def _passes_quality_rules(counts: Column, rules: DecisionList) -> Column:
    return ~fails_base_rules(counts) & rules.first_match(statistics(counts)).isNull()


def _count_segment_distinct_words(words: Column) -> Column:
    """Sum the distinct word counts per segment. Over a whole text, the distinct ratio would fall with length."""
    starts = sequence(lit(1), greatest(size(words), lit(1)), lit(SEGMENT_WORDS))
    distinct_counts = transform(
        starts, lambda start: size(array_distinct(F.slice(words, start, SEGMENT_WORDS)))
    )
    return aggregate(distinct_counts, lit(0), lambda acc, count: acc + count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, the n-grams themselves are sorted and compared, so hash
    collisions do not affect the count.
    """

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(ngrams, i - 1)["text"], get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def build_ngram(window: Column, start: Column) -> Column:
        return struct(array_join(window, " ").alias("text"), start.alias("start"))

    may_repeat = let(
        _window_hashes(words, REPEAT_WINDOW),
        lambda hashes: size(array_distinct(hashes)) < size(hashes),
    )
    exact_count = let(
        let(
            sort_array(map_sliding_windows(words, REPEAT_WINDOW, build_ngram)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )
    return when(may_repeat, exact_count).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash the ``width``-word window starting at each word, combining half-window hashes to hash each word once."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))

    def combine_hashes(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, width // 2 + 1, size(half_hashes))
        return zip_with(half_hashes, shifted, lambda left, right: xxhash64(left, right))

    return let(_window_hashes(words, width - width // 2), combine_hashes)
