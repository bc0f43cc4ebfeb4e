"""Detect license notices with an exact set-containment join of text blocks and templates, in pure Spark SQL.

Words are ranked by the number of blocks in the corpus that contain them, rarest first. If a block and a template
share ``needed`` words, their rarest shared word is followed by ``needed - 1`` more in both. This allows three
filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"):

* prefix: index only a template's rarest ``size - needed + 1`` words, so common words produce no candidates;
* length: drop blocks with fewer than ``needed`` template words;
* position: drop candidates with too few words remaining after the join key.

The exact overlap is computed for the remaining candidates. The index is broadcast and the text is never shuffled.

A notice can also span several blocks. The same join finds overlapping word windows that could contain one. Every
start position in those windows is then checked, so results do not depend on window boundaries.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrays_overlap,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from comeback.functions.shapes import array_literal, named
from comeback.llm.frames import (
    ascii_lower,
    map_sliding_windows,
    find_all,
    let,
    stored,
    sanitize_text,
)
from comeback.llm.license_templates import PHRASES, TEMPLATES, Template

# Matches a sequence of ASCII letters, ASCII digits and non-ASCII characters. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_INDEX_WORDS = 10_000_000

# A cross-block match may span twice the template's length, or this many extra words for a short template.
_INSERTED_WORDS = 16

_PHRASE_POSITIONS_TYPE = "array<struct<word: long, label: string>>"
_MATCHES_TYPE = "array<struct<block: int, label: string, template: int, containment: double, is_specific: boolean>>"
_CROSS_BLOCK_MATCHES_TYPE = (
    "array<struct<block: int, last_block: int, label: string, template: int, containment: double, "
    "is_specific: boolean>>"
)
_INDEX_ENTRY_TYPE = "struct<template: int, label: string, needed: int, template_ranks: array<int>, wording: array<string>, reach: int>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    block_separator: str = r"\n",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text for licenses, splitting it on the regex ``block_separator``, which should not match words.

    Returns each row's ``doc_id``, ``n_words`` and three sorted arrays. ``places`` holds the 0-based ``word`` offset
    and ``label`` of every phrase occurrence, including across blocks. ``matches`` holds every 0-based ``block`` and
    ``template`` pair that meets the template's threshold, with its ``label`` and ``containment``. A match
    ``is_specific`` unless another match in its block covers a strict superset of its words, as CC BY-NC does for
    CC BY. Tied matches are all specific.

    ``wrapped`` holds the matches that span from ``block`` to a later ``last_block``. Their specificity is checked
    against the other matches in all of those blocks. Such a match may be up to twice as long as its template or 16
    words longer, whichever is greater. If a template requires all its words, they must appear in order, each adjacent
    to at least one other, so that an isolated "mit" or "3" on the next line does not cause a false positive.

    Null or empty text yields zero words and empty arrays. Rows are scanned independently, even if their ids are null
    or duplicated. Empty input yields an empty result. Other columns are ignored.
    """
    vocabulary = _vocabulary(templates)

    def summarize_blocks(blocks: Column) -> Column:
        def extract_template_words(words: Column) -> Column:
            return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

        block_ids = transform(
            blocks, lambda words, block_id: array_repeat(block_id, F.size(words))
        )
        return let(
            flatten(blocks),
            lambda words: struct(
                F.size(words).cast("long").alias("n_words"),
                _find_phrase_positions(words, phrases).alias("places"),
                transform(blocks, extract_template_words).alias("blocks"),
                transform(words, lambda word: when(word.isin(vocabulary), word)).alias(
                    "known_words"
                ),
                flatten(block_ids).alias("word_blocks"),
            ),
        )

    block_texts = split(ascii_lower(sanitize_text(text_column)), block_separator)
    summary = let(
        transform(block_texts, lambda text: find_all(text, WORD_PATTERN)),
        summarize_blocks,
    )
    summaries = documents.select(
        named(id_column).alias("doc_id"), summary.alias("scan")
    )
    summaries = stored(
        summaries.select(monotonically_increasing_id().alias("row"), "doc_id", "scan.*")
    )
    blocks = summaries.select("row", posexplode("blocks").alias("block", "words"))
    word_order = _order_words_by_rarity(blocks, vocabulary)
    single_block_pairs = _containment_join(blocks, templates, word_order).withColumn(
        "last_block", col("block")
    )
    cross_block_pairs = _find_cross_block_runs(
        _containment_join(
            _build_cross_block_windows(
                summaries, max(map(_max_match_length, templates))
            ),
            templates,
            word_order,
        )
    )
    matches_by_row = _group_matches_by_row(
        _to_match_structs(single_block_pairs).unionByName(
            _to_match_structs(cross_block_pairs)
        )
    )
    matches = coalesce("matches", array().cast(_MATCHES_TYPE)).alias("matches")
    cross_block_matches = coalesce(
        "wrapped", array().cast(_CROSS_BLOCK_MATCHES_TYPE)
    ).alias("wrapped")
    return summaries.join(matches_by_row, "row", "left").select(
        "doc_id", "n_words", "places", matches, cross_block_matches
    )


def extract_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def needed_words(template: Template) -> int:
    """Return how many distinct template words a block must contain, treating the threshold as an exact decimal."""
    return math.ceil(
        Fraction(str(template.threshold)) * len(set(extract_words(template.text)))
    )


def _max_match_length(template: Template) -> int:
    length = len(extract_words(template.text))
    return length + max(length, _INSERTED_WORDS)


def _vocabulary(templates: Sequence[Template]) -> list[str]:
    """Return the distinct template words. Other words cannot affect an overlap, so blocks are filtered early."""
    word_sets = [set(extract_words(template.text)) for template in templates]
    if (
        not word_sets
        or not all(word_sets)
        or not all(0 < template.threshold <= 1 for template in templates)
    ):
        raise ValueError(
            "a scan needs templates, each with a word and a threshold above 0 and at most 1"
        )
    index_size = sum(
        len(words) * (len(words) - needed_words(template) + 1)
        for words, template in zip(word_sets, templates)
    )
    if index_size > MAX_INDEX_WORDS:
        raise ValueError(
            "these templates are too many to broadcast; scan for them in several sets"
        )
    return sorted(set().union(*word_sets))


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        def match_window(window: Column, start: Column) -> Column:
            return when(window == lit(phrase), struct(start, lit(label)))

        positions = array_compact(
            map_sliding_windows(words, len(phrase), match_window)
        ).cast(_PHRASE_POSITIONS_TYPE)
        return when(array_contains(words, max(phrase, key=len)), positions).otherwise(
            empty_array
        )

    empty_array = array().cast(_PHRASE_POSITIONS_TYPE)
    return sort_array(
        concat(
            empty_array,
            *(
                find_phrase(extract_words(phrase), label)
                for phrase, label in phrases.items()
            ),
        )
    )


def _build_cross_block_windows(summaries: DataFrame, stride: int) -> DataFrame:
    """Build windows that span blocks. Each covers any run of up to ``stride`` words that starts in its first half."""

    def slice_window(start: Column) -> Column:
        return struct(
            *(
                F.slice(name, start + 1, 2 * stride).alias(name)
                for name in ("known_words", "word_blocks")
            )
        )

    starts = sequence(lit(0), F.size("known_words"), lit(stride))
    windows = summaries.select(
        "row", inline(transform(starts, slice_window)), lit(stride).alias("stride")
    )
    cross_block_windows = windows.filter(
        array_min("word_blocks") < array_max("word_blocks")
    )
    return cross_block_windows.withColumn(
        "words", array_compact(array_distinct("known_words"))
    )


def _order_words_by_rarity(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by ascending block frequency. Collects at most one count per template word to the driver."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession, templates: Sequence[Template], word_order: list[str]
) -> DataFrame:
    rank_by_word = {word: rank for rank, word in enumerate(word_order, 1)}
    entries = [
        {
            "template": template_id,
            "label": template.label,
            "needed": needed_words(template),
            "template_ranks": sorted(
                {rank_by_word[word] for word in extract_words(template.text)}
            ),
            "wording": extract_words(template.text),
            "reach": _max_match_length(template),
        }
        for template_id, template in enumerate(templates)
    ]
    prefix = F.slice("template_ranks", 1, F.size("template_ranks") - col("needed") + 1)
    return spark.tvf.inline(array_literal(entries, _INDEX_ENTRY_TYPE)).withColumn(
        "rank", explode(prefix)
    )


def _containment_join(
    blocks: DataFrame, templates: Sequence[Template], word_order: list[str]
) -> DataFrame:
    min_needed = min(map(needed_words, templates))
    words_by_rarity = array_literal(word_order, "string")
    ranks = sort_array(
        transform("words", lambda word: array_position(words_by_rarity, word))
    )
    eligible_blocks = blocks.filter(F.size("words") >= min_needed)
    ranked_blocks = eligible_blocks.withColumn("ranks", ranks.cast("array<int>"))
    size, needed = F.size("ranks"), col("needed")
    probes = ranked_blocks.select(
        "*",
        posexplode(F.slice("ranks", 1, size - min_needed + 1)).alias(
            "position", "rank"
        ),
    )
    candidates = probes.join(
        broadcast(_build_prefix_index(blocks.sparkSession, templates, word_order)),
        "rank",
    )
    candidates = candidates.filter(
        (size >= needed) & (size - col("position") >= needed)
    )
    # A pair can join on several words. Keep only the row for its rarest shared word to deduplicate without a shuffle.
    overlaps = candidates.withColumn(
        "shared", array_intersect("ranks", "template_ranks")
    )
    return overlaps.filter(
        (F.size("shared") >= needed) & (array_min("shared") == col("rank"))
    )


def _find_cross_block_runs(pairs: DataFrame) -> DataFrame:
    """Extract the word runs that meet the threshold and span blocks from candidate (window, template) pairs."""
    known_words = col("known_words")
    template_words = col("wording")
    positions = col("spots")
    start = col("start")
    matched_positions = array_compact(
        transform(
            known_words,
            lambda word, pos: when(array_contains(template_words, word), pos),
        )
    )
    starts = explode(F.filter("own", lambda pos: pos < col("stride")))
    positions_in_range = F.filter(
        "own", lambda pos: pos.between(start, start + col("reach") - 1)
    )
    needs_all_words = col("needed") == F.size("template_ranks")
    runs = pairs.withColumn("own", matched_positions).withColumn("start", starts)
    runs = runs.withColumn(
        "spots",
        when(
            needs_all_words, F.slice(positions_in_range, 1, F.size(template_words))
        ).otherwise(positions_in_range),
    )
    runs = runs.withColumn("run", transform(positions, lambda pos: known_words[pos]))
    runs = runs.withColumn("words", array_distinct("run"))
    no_isolated_words = forall(
        positions, lambda pos: arrays_overlap(positions, array(pos - 1, pos + 1))
    )
    is_full_match = (col("run") == template_words) & no_isolated_words
    runs = runs.filter(
        when(needs_all_words, is_full_match).otherwise(F.size("words") >= col("needed"))
    )
    # A run ends at the last word that increases its overlap.
    end = array_max(
        transform("words", lambda word: positions[array_position("run", word) - 1])
    )
    runs = runs.withColumns(
        {"block": col("word_blocks")[start], "last_block": col("word_blocks")[end]}
    )
    return runs.filter(col("block") < col("last_block"))


def _to_match_structs(pairs: DataFrame) -> DataFrame:
    shared_words = array_intersect("wording", "words")
    containment = (F.size(shared_words) / F.size("template_ranks")).alias("containment")
    match = struct(
        "block",
        "last_block",
        "label",
        "template",
        containment,
        shared_words.alias("shared"),
    )
    return pairs.select("row", match.alias("match"))


def _group_matches_by_row(pairs: DataFrame) -> DataFrame:
    def flag_specificity(match: Column) -> Column:
        def is_strict_superset(other: Column) -> Column:
            is_covered = F.size(array_except(match["shared"], other["shared"])) == 0
            return is_covered & (F.size(other["shared"]) > F.size(match["shared"]))

        return struct(
            match.alias("match"),
            (~exists("rivals", is_strict_superset)).alias("is_specific"),
        )

    def is_cross_block(match: Column) -> Column:
        return match["block"] < match["last_block"]

    exploded = pairs.repartition("row").withColumn(
        "block", explode(sequence("match.block", "match.last_block"))
    )
    matches_by_block = exploded.groupBy("row", "block").agg(
        collect_set("match").alias("rivals")
    )
    flagged_matches = matches_by_block.select(
        "row", inline(transform("rivals", flag_specificity))
    )
    flagged_matches = flagged_matches.groupBy("row", "match").agg(
        bool_and("is_specific").alias("is_specific")
    )
    match = (
        col("match").withField("is_specific", col("is_specific")).dropFields("shared")
    )
    matches_by_row = flagged_matches.groupBy("row").agg(
        sort_array(collect_set(match)).alias("found")
    )
    single_block_matches = F.filter("found", lambda match: ~is_cross_block(match))
    matches = transform(
        single_block_matches, lambda match: match.dropFields("last_block")
    )
    return matches_by_row.select(
        "row",
        matches.alias("matches"),
        F.filter("found", is_cross_block).alias("wrapped"),
    )
