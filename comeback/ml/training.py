"""Train logistic regression models with Spark ML."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, when

from comeback.functions.figures import log_loss_from_log_odds, total
from comeback.functions.shapes import named
from comeback.ml.encoding import (
    VECTOR,
    encode_as_vectors,
    impute_numeric,
    nan_to_null,
    aggregate_feature_stats,
    build_terms,
)
from comeback.ml.model import (
    INTERCEPT,
    MAX_TERMS,
    NUMBER,
    LogisticModel,
    Term,
    collect_terms,
)
from comeback.ml.scoring import score_with_models
from comeback.session import run_concurrently
from comeback.settings import LABEL
from comeback.sources.workspace import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
# Training stops once the gradient norm falls to this fraction of the loss.
TOLERANCE = 1e-5

# Values beyond this multiple of a column's typical magnitude are extreme outliers, e.g. a timestamp among durations.
_EXTREME_VALUE_FACTOR = 1e5

_OUTCOME = "_outcome"
_COPIES = "_copies"
_WEIGHT = "_weight"


class MissingClassError(ValueError):
    """Raised when the training data has no positives or no negatives, so no finite solution exists."""

    def __init__(self, rows: int, positives: int) -> None:
        super().__init__(
            f"training needs both classes, but has {positives} positives in {rows} rows"
        )
        self.rows = rows
        self.positives = positives


@dataclass(frozen=True)
class TrainingSet:
    """Validated training data and its model terms, with duplicate rows aggregated into weighted patterns.

    Web visits are highly repetitive, so the number of patterns read per iteration grows far more slowly than the
    number of visits.
    """

    patterns: DataFrame
    terms: tuple[Term, ...]
    label: str
    rows: int
    positives: int
    absurd_beyond: Mapping[str, float]

    @classmethod
    def of(
        cls, df: DataFrame, label: str = LABEL, max_terms: int = MAX_TERMS
    ) -> TrainingSet:
        """Build a training set using every column except the 0/1 ``label`` as a feature.

        Raises ``ValueError`` if there are more than ``max_terms`` terms.
        """
        label = _resolve_column_name(df, label)
        features = [name for name in df.columns if name != label]
        if not features:
            raise ValueError("the table has no column besides the label")
        keys = [named(label).try_cast("double").alias(_OUTCOME), *map(named, features)]
        patterns = materialize(df.groupBy(*keys).agg(count("*").alias(_COPIES)))

        negative_count = total(when(col("label") == 0, col("copies")))
        extra_aggs = {"negatives": negative_count, "bound": absurd_beyond("value")}
        stats = aggregate_feature_stats(
            patterns, features, col(_OUTCOME), col(_COPIES), **extra_aggs
        )
        stats = collect_terms(stats, max_terms)
        # Each feature's statistics count every row exactly once, so the first feature gives the totals.
        counts = [stat for stat in stats if stat.position == 0]
        rows, negatives, positives = (
            sum(row[name] for row in counts)
            for name in ("rows", "negatives", "positives")
        )
        if positives + negatives < rows:
            raise ValueError(
                f"the label {label!r} is null or neither 0 nor 1 in {rows - positives - negatives} rows"
            )
        if not positives or not negatives:
            raise MissingClassError(rows, positives)
        outlier_bounds = {
            features[stat.position]: stat.bound for stat in stats if stat.bound
        }
        return cls(
            patterns,
            build_terms(patterns, features, stats),
            label,
            rows,
            positives,
            outlier_bounds,
        )

    def only(self, features: Sequence[str]) -> TrainingSet:
        """Restrict the training set to ``features``, re-aggregating its rows into fewer patterns."""
        patterns = self.patterns.groupBy(_OUTCOME, *map(named, features)).agg(
            F.sum(_COPIES).alias(_COPIES)
        )
        terms = tuple(term for term in self.terms if term.feature in features)
        return replace(self, patterns=patterns, terms=terms)

    def fit(
        self,
        penalty: float = 0.0,
        balanced: bool = False,
        max_iterations: int = MAX_ITERATIONS,
    ) -> LogisticModel:
        """Minimize the mean log loss plus ``penalty / 2`` times the sum of squared standardized weights.

        With ``balanced``, each class contributes half of the loss regardless of its frequency. If training reaches
        ``max_iterations``, a warning is logged and the model is marked as not ``converged``.
        """
        model = self._optimize(penalty, balanced, max_iterations)
        if penalty or not any(
            term.feature in self.absurd_beyond for term in self.terms
        ):
            return model
        # Extreme outliers make the other standardized values nearly identical, so the optimizer can miss their trend.
        # Refit with outliers clipped and return, unchanged, whichever model has the lower loss on the original rows.
        clipped_model = self._drawn_in()._optimize(penalty, balanced, max_iterations)
        terms = tuple(
            term._replace(weight=clipped.weight)
            for term, clipped in zip(model.terms, clipped_model.terms)
        )
        candidate = replace(clipped_model, terms=terms)
        return candidate if self._loss_of(candidate, balanced) < model.loss else model

    def fit_each(self, penalties: Sequence[float]) -> list[LogisticModel]:
        """Fit one model per penalty concurrently, reusing the materialized feature vectors."""
        return run_concurrently(self._vectors.sparkSession, self.fit, penalties)

    @cached_property
    def _vectors(self) -> DataFrame:
        """Feature vectors, materialized to avoid sending the vocabulary to tasks on every iteration."""
        return materialize(
            encode_as_vectors(self.patterns, self.terms, _OUTCOME, _COPIES)
        )

    def _pattern_weight(self, balanced: bool) -> Column:
        class_count = when(col(_OUTCOME) == 1, self.positives).otherwise(
            self.rows - self.positives
        )
        return col(_COPIES) * (self.rows / 2 / class_count if balanced else 1.0)

    def _optimize(
        self, penalty: float, balanced: bool, max_iterations: int
    ) -> LogisticModel:
        vectors_df = self._vectors.withColumn(_WEIGHT, self._pattern_weight(balanced))
        spark_model = LogisticRegression(
            featuresCol=VECTOR,
            labelCol=_OUTCOME,
            weightCol=_WEIGHT,
            family="binomial",
            regParam=(
                penalty * self._variance_correction(vectors_df) if penalty else 0.0
            ),
            maxIter=max_iterations,
            tol=TOLERANCE,
        ).fit(vectors_df)
        weights = spark_model.coefficients.toArray().tolist()
        terms = [
            term._replace(weight=weight)
            for term, weight in zip(self.terms, weights, strict=True)
        ]
        bias = spark_model.intercept - sum(
            term.weight * term.fill_value for term in terms if term.kind == NUMBER
        )
        intercept = Term(
            INTERCEPT, INTERCEPT, None, self.rows, self.positives, None, bias
        )
        history = tuple(spark_model.summary.objectiveHistory)
        return LogisticModel(
            (intercept, *terms),
            self.label,
            history,
            converged=check_convergence(spark_model),
        )

    def _variance_correction(self, vectors_df: DataFrame) -> float:
        """Return the factor that corrects the penalty for Spark ML's weighted variance estimate.

        Spark ML treats sample weights as reliability weights rather than frequency weights, which scales every
        variance, and therefore the penalty, by the same factor.
        """
        sum_squared_weights = vectors_df.agg(F.sum(F.pow(_WEIGHT, 2))).first()[0]
        return (self.rows - sum_squared_weights / self.rows) / (self.rows - 1)

    def _drawn_in(self) -> TrainingSet:
        patterns, terms = self.patterns, list(self.terms)
        for i, term in enumerate(self.terms):
            if bound := self.absurd_beyond.get(term.feature):
                clipped_value = greatest(
                    lit(-bound), least(impute_numeric(term), lit(bound))
                )
                patterns, terms[i] = patterns.withColumn(
                    term.feature, clipped_value
                ), term._replace(fill_value=0.0)
        return replace(self, patterns=patterns, terms=tuple(terms))

    def _loss_of(self, model: LogisticModel, balanced: bool) -> float:
        scored_df = score_with_models(self.patterns, {"only": model}, _OUTCOME, _COPIES)
        loss = log_loss_from_log_odds(col("log_odds"), col(_OUTCOME))
        return (
            scored_df.agg(F.sum(loss * self._pattern_weight(balanced))).first()[0]
            / self.rows
        )


def check_convergence(spark_model: LogisticRegressionModel) -> bool:
    """Return whether training stopped before the iteration limit, logging a warning if it did not."""
    max_iterations = spark_model.getMaxIter()
    if spark_model.summary.totalIterations < max_iterations:
        return True
    *_, prev_loss, loss = spark_model.summary.objectiveHistory
    log.warning(
        "training ended at its limit of %d iterations; the last gained %.1e",
        max_iterations,
        prev_loss - loss,
    )
    return False


def absurd_beyond(number: str) -> Column:
    """Build an aggregate for the magnitude above which values are extreme outliers, or null if the column has none."""
    magnitude = F.abs(nan_to_null(number))
    bound = _EXTREME_VALUE_FACTOR * exp(avg(F.log(magnitude)))
    return when(F.max(magnitude) > bound, bound)


def train_logistic(
    df: DataFrame, label: str = LABEL, max_terms: int = MAX_TERMS
) -> LogisticModel:
    """Fit an unregularized logistic regression of ``label`` on all other columns of a flat DataFrame."""
    return TrainingSet.of(df, label, max_terms).fit()


def _resolve_column_name(df: DataFrame, name: str) -> str:
    matches = [column for column in df.columns if column.lower() == name.lower()]
    if len(matches) != 1:
        raise ValueError(f"expected one column named {name!r} among {df.columns}")
    return matches[0]
