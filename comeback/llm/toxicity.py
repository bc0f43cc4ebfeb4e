"""Clause-level toxicity scoring with a weighted finite-state grammar and a learned lexicon of insults.

The lexicon maps words to grammar symbols and assigns each insult an evidence value, which the grammar weights by
the surrounding clause. Any clause can make a text toxic, so the score is ``1 - exp(-evidence)`` over all matched
clauses and is not diluted by document length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from comeback.functions.shapes import named
from comeback.llm.batches import (
    WorkerSingleton,
    WordCache,
    sum_by_list,
    iter_text_slices,
)
from comeback.llm.clause_grammar import WORDS_BY_SYMBOL, ComposedTransducer, Symbol
from comeback.llm.frames import sanitize_text

THRESHOLD = 0.5
WORD_PATTERN = r"\p{L}+(?:'\p{L}+)?"
# A lexicon entry with this suffix is a stem: it matches any longer word that starts with it.
STEM_MARK = "*"
STEM_LENGTHS = range(4, 9)

# Common English insults, for use before any labels exist. A single untargeted insult scores below the threshold.
SEED_INSULTS = dict.fromkeys(
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser moron morons scum scumbag stupid".split(),
    0.5,
)

_SYMBOL_BY_WORD = {
    word: symbol for symbol, words in WORDS_BY_SYMBOL.items() for word in words.split()
}
_CLAUSE_PATTERN = r"[^.!?;\n]+"
_TOKEN_PATTERN = rf'{WORD_PATTERN}|[,"“”„«»]'
_TOXICITY_SCHEMA = (
    "score double, clauses array<struct<start: int, stop: int, evidence: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Evidence values for insult words and stems, plus the ``background`` evidence added to every text."""

    insults: Mapping[str, float] = field(default_factory=SEED_INSULTS.copy)
    background: float = 0.01


class ClauseScorer:
    """Scores texts by matching each clause against the grammar."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._machine = ComposedTransducer()
        self._clause = regex.compile(_CLAUSE_PATTERN)
        self._token = regex.compile(_TOKEN_PATTERN)
        self._read = lru_cache(1 << 17)(partial(_classify_token, lexicon))
        self._triggers = WordCache(pa.bool_())

    def verdicts(self, texts: pa.Array) -> Iterator[dict]:
        """Yield a result per text. A vectorised prefilter skips matching for texts with no insult or violent verb."""
        for row_slice in iter_text_slices(texts):
            chunks = pc.ascii_split_whitespace(texts[row_slice])
            triggers = sum_by_list(
                self._triggers.apply(self._can_match, chunks.flatten()), chunks
            )
            yield from (
                self.verdict(text.as_py() if count else "")
                for text, count in zip(texts[row_slice], triggers)
            )

    def verdict(self, text: str) -> dict:
        """Return the score and matched clauses. Clauses matching the same words count once, at their max evidence."""
        clauses, max_evidence = [], {}
        for clause in self._clause.finditer(text):
            tokens = self._tokens(clause.group())
            classified = list(map(self._read, tokens))
            matched: dict[str, float] = {}
            for position, weight in self._machine.matches(
                symbol for symbol, _ in classified
            ):
                matched[tokens[position]] = max(
                    weight * classified[position][1], matched.get(tokens[position], 0.0)
                )
            if matched:
                words = frozenset(matched)
                evidence = sum(matched.values())
                max_evidence[words] = max(evidence, max_evidence.get(words, 0.0))
                clauses.append(
                    {
                        "start": clause.start(),
                        "stop": clause.end(),
                        "evidence": evidence,
                    }
                )
        return {
            "score": -math.expm1(
                -self._lexicon.background - sum(max_evidence.values())
            ),
            "clauses": clauses,
        }

    def _tokens(self, text: str) -> list[str]:
        return self._token.findall(text.lower().replace("’", "'"))

    def _can_match(self, chunk: str) -> bool:
        return any(
            self._read(token)[0] in (Symbol.INSULT, Symbol.VIOLENCE)
            for token in self._tokens(chunk)
        )


def score_toxicity(
    documents: DataFrame,
    lexicon: Lexicon = Lexicon(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and matched ``clauses`` (``start``, ``stop``, ``evidence``).

    Positions are zero-based code point offsets. The score depends only on the row's full text; null or empty text
    gets the background score. Every row is scored, including rows with null or duplicate ids. Empty input returns
    an empty DataFrame. Other columns are ignored.
    """
    toxicity = _toxicity_column(
        documents.sparkSession, lexicon, sanitize_text(text_column)
    )
    return documents.select(
        named(id_column).alias("doc_id"), toxicity.alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame,
    lexicon: Lexicon = Lexicon(),
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all input columns regardless of their names."""
    return documents.where(
        _toxicity_column(documents.sparkSession, lexicon, sanitize_text(text_column))[
            "score"
        ]
        < threshold
    )


def _classify_token(lexicon: Lexicon, token: str) -> tuple[Symbol, float]:
    """Return the token's grammar symbol and the multiplier it applies to a match's weight."""
    if token in _SYMBOL_BY_WORD:
        return _SYMBOL_BY_WORD[token], 1.0
    stems = (
        token[:length] + STEM_MARK for length in STEM_LENGTHS if length < len(token)
    )
    evidence = sum(lexicon.insults.get(term, 0.0) for term in (token, *stems))
    return (Symbol.INSULT, evidence) if evidence else (Symbol.OTHER, 1.0)


def _toxicity_column(spark: SparkSession, lexicon: Lexicon, text: Column) -> Column:
    scorer = WorkerSingleton(
        spark, lambda fields: ClauseScorer(Lexicon(**fields)), asdict(lexicon)
    )
    schema = StructType.fromDDL(_TOXICITY_SCHEMA)

    @arrow_udf(schema)
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.get().verdicts(texts), to_arrow_type(schema))

    return toxicity(text)
