"""Logistic regression model represented as a list of terms, shared by trained and imported models."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from comeback.session import create_small_df
from comeback.settings import LABEL

INTERCEPT = "intercept"
NUMBER = "number"
TEXT = "text"
UNUSED = "unused"

# Default limit on model size. As in Spark ML, a model is held in memory and sent to every task.
MAX_TERMS = 1_000_000


class Term(NamedTuple):
    """A model input: the intercept, a numeric feature, or one category (possibly null or empty) of a feature."""

    kind: str
    feature: str
    category: str | None = None
    training_rows: int | None = None
    positives: int | None = None
    fill_value: float | None = None
    weight: float | None = None


_TERM_SCHEMA = (
    "position long, kind string, feature string, category string, training_rows long, positives long, "
    "fill_value double, weight double"
)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with weights in log-odds per unit of the unscaled feature.

    ``loss_history`` is the training objective at each iteration. ``converged`` is false if training stopped at the
    iteration limit before the loss converged.
    """

    terms: tuple[Term, ...]
    label: str = LABEL
    loss_history: tuple[float, ...] = ()
    revision: int | None = None
    converged: bool = True

    @property
    def intercept(self) -> Term:
        """The intercept term, whose counts cover the whole training set."""
        return next(term for term in self.terms if term.kind == INTERCEPT)

    @property
    def loss(self) -> float:
        return self.loss_history[-1]


def terms_to_df(spark: SparkSession, terms: Iterable[Term]) -> DataFrame:
    return create_small_df(
        spark, ((position, *term) for position, term in enumerate(terms)), _TERM_SCHEMA
    )


def collect_terms(
    df: DataFrame, max_terms: int = MAX_TERMS, terms_per_row: int = 1
) -> list[Row]:
    """Collect a model's rows to the driver, raising an error rather than truncating if it exceeds ``max_terms``."""
    rows = df.limit(max_terms // terms_per_row + 1).collect()
    if len(rows) * terms_per_row > max_terms:
        raise ValueError(
            f"the model would have over {max_terms:,} terms; is an id column among the features?"
        )
    return rows
