"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. A Viterbi pass then tracks the best score and
that path's piece count at each position, so no backtracking or id lookup is needed.
The counts exactly match the ``tokenizers`` library's Unigram model with the Metaspace pre-tokenizer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from comeback.functions.shapes import named
from comeback.llm.batches import WorkerSingleton, WordCache, split_batches, sum_by_list
from comeback.llm.frames import sanitize_text
from comeback.llm.tokenizing import read_vocabulary

# The marker for a space in a piece, and the penalty subtracted from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their log-probabilities. With ``byte_fallback``, unknown text counts as one token per UTF-8 byte."""

    scores: dict[str, float]
    unknown_piece: str = "<unk>"
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary of a SentencePiece model. Its normalization rules are not applied.

        A BPE model stores merge ranks instead of log-probabilities. Its pieces are scored by rank using Zipf's law,
        so counts are those of a unigram tokenizer over the same pieces and only approximate the BPE counts.
        """
        model = SentencePieceProcessor(model_proto=read_vocabulary(path))
        ids = range(model.get_piece_size())
        scores = [model.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / (rank + 1) for rank in ids)
            scores = [-math.log((rank + 1) * harmonic_sum) for rank in ids]
        piece_scores = dict(zip(map(model.id_to_piece, ids), scores))
        return cls(
            piece_scores,
            model.id_to_piece(model.unk_id()),
            any(map(model.is_byte, ids)),
        )


class PieceCounter:
    """Counts the pieces in the highest-scoring segmentation of words and texts."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._vocabulary = vocabulary
        self._unknown_character = (
            1,
            min(vocabulary.scores.values()) - UNKNOWN_PENALTY,
            True,
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(
                piece, (len(piece), score, piece == vocabulary.unknown_piece)
            )
        self._automaton.make_automaton()
        self._memo = WordCache(pa.int32())

    def in_texts(self, texts: pa.Array) -> np.ndarray:
        """Count the pieces in each text. Every space starts a word, as does a leading non-space character."""
        words = pc.split_pattern(pc.replace_substring(texts, SPACE_MARK, " "), " ")
        is_first_word_empty = np.asarray(pc.equal(pc.list_element(words, 0), ""))
        counts = self._memo.apply(
            lambda word: self.in_word(SPACE_MARK + word), words.flatten()
        )
        return sum_by_list(counts, words) - is_first_word_empty * self.in_word(
            SPACE_MARK
        )

    def in_word(self, word: str) -> int:
        """Count the pieces in a word. Ties prefer the longer last piece, and consecutive unknowns are fused."""
        matches_by_end: list[list[tuple]] = [[] for _ in word]
        for last_index, match in self._automaton.iter(word):
            matches_by_end[last_index].append(match)
        # For the best path to each position: its score, its count, and where its last known piece ends.
        scores, counts, known_ends = [0.0], [0], [0]
        for end, longest_first in enumerate(matches_by_end, 1):
            if not longest_first or longest_first[-1][0] > 1:
                longest_first.append(self._unknown_character)
            best_score = None
            for length, score, is_unknown in longest_first:
                path_score = scores[end - length] + score
                if best_score is None or path_score > best_score:
                    best_score = path_score
                    start = end - length
                    ends_with_unknown = is_unknown
            scores.append(best_score)
            if ends_with_unknown:
                known_ends.append(known_ends[start])
                counts.append(counts[start])
            else:
                known_ends.append(end)
                unknown_count = (
                    self._in_unknown(word[known_ends[start] : start])
                    if known_ends[start] < start
                    else 0
                )
                counts.append(counts[start] + unknown_count + 1)
        return counts[-1] + self._in_unknown(word[known_ends[-1] :])

    def _in_unknown(self, text: str) -> int:
        if self._vocabulary.byte_fallback and text not in self._vocabulary.scores:
            return len(text.encode())
        return 1 if text else 0


def count_tokens(
    documents: DataFrame,
    vocabulary: UnigramVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``n_bytes`` for each full text, in one pass and without a shuffle.

    Null or empty text has no tokens, and runtime is linear in text length. Rows with null or duplicate ids are
    counted too. Empty input yields empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    counter = WorkerSingleton(
        spark,
        lambda fields: PieceCounter(UnigramVocabulary(**fields)),
        asdict(vocabulary),
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            n_tokens = counter.get().in_texts(batch["text"])
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "n_bytes": n_bytes}
            )

    texts = documents.select(
        named(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_tokens long, n_bytes long"
    )
