"""Naive single-node reference implementations used to validate the distributed statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

from comeback.operators.features import (
    BASIC_FEATURES,
    NUMBER_FEATURES,
    RICH_FEATURES,
    TEXT_FEATURES,
)
from comeback.plans import features_sql
from comeback.settings import LABEL, SPLITS
from tests.compare import collect_records, run_sql


def pairwise_auc(scores, labels) -> float | None:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def fit_isotonic(visits: Sequence[int], positives: Sequence[int]) -> np.ndarray:
    """Fit isotonic regression with the min-max formula: max over starts of the min interval mean over ends."""
    cum_visits = np.cumsum([0, *visits])
    cum_positives = np.cumsum([0, *positives])
    fitted = np.zeros(len(visits))
    for start in range(len(visits)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_visits[start + 1 :] - cum_visits[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


def column(rows: Sequence[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def mean_log_loss(
    log_odds: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | None = None
) -> float:
    return float(
        np.average(np.logaddexp(0, (1 - 2 * labels) * log_odds), weights=sample_weights)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class ReferenceLogisticRegression:
    """Logistic regression on a dense design matrix, fitted with Newton's method until the loss converges."""

    def __init__(
        self,
        rows,
        label,
        numeric_cols=(),
        categorical_cols=(),
        penalty=0.0,
        balanced=False,
    ) -> None:
        self.label = label
        self.means = {name: np.nanmean(column(rows, name)) for name in numeric_cols}
        self.categories = list(
            dict.fromkeys(
                (name, row[name]) for name in categorical_cols for row in rows
            )
        )
        design = self._design(rows)
        labels = column(rows, label)
        sample_weights = (
            np.where(labels == 1, 1 / labels.sum(), 1 / (1 - labels).sum())
            if balanced
            else np.ones(len(rows))
        )
        sample_weights /= sample_weights.sum()
        ridge = penalty * design.var(axis=0, ddof=1)

        def objective(weights):
            return (
                mean_log_loss(design @ weights, labels, sample_weights)
                + ridge @ weights**2 / 2
            )

        weights, improvement = np.zeros(design.shape[1]), 1.0
        while improvement > 1e-10:
            prob = sigmoid(design @ weights)
            gradient = design.T @ (sample_weights * (prob - labels)) + ridge * weights
            hessian = design.T @ (
                design * (sample_weights * prob * (1 - prob))[:, None]
            ) + np.diag(ridge + 1e-10)
            step = np.linalg.solve(hessian, gradient)
            while (improvement := objective(weights) - objective(weights - step)) < 0:
                step /= 2
            weights = weights - step
        self.weights = weights
        self.loss = objective(weights)

    def _design(self, rows) -> np.ndarray:
        numeric_values = [
            np.nan_to_num(column(rows, name), nan=mean)
            for name, mean in self.means.items()
        ]
        categorical_values = {
            name: np.array([row[name] for row in rows], object)
            for name in dict(self.categories)
        }
        one_hot = [categorical_values[name] == value for name, value in self.categories]
        return np.column_stack([np.ones(len(rows)), *numeric_values, *one_hot])

    def log_odds(self, rows) -> np.ndarray:
        return (self._design(rows) * self.weights).sum(axis=1)

    def auc(self, rows) -> float | None:
        return pairwise_auc(self.log_odds(rows), column(rows, self.label))


def predict_log_odds(terms: Sequence[dict], rows: Sequence[dict]) -> np.ndarray:
    """Compute log-odds from a model given as records of feature, category, fill value and weight."""
    log_odds = np.zeros(len(rows))
    for term in terms:
        name = term["feature"]
        if name == "intercept":
            log_odds += term["weight"]
        elif name in TEXT_FEATURES:
            log_odds += term["weight"] * np.array(
                [row[name] == term["category"] for row in rows]
            )
        elif name in NUMBER_FEATURES:
            log_odds += term["weight"] * np.nan_to_num(
                column(rows, name), nan=term.get("fill_value") or 0
            )
    return log_odds


def query_rows_by_split(sql: str, data_dir: str) -> dict[str, list[dict]]:
    rows = collect_records(run_sql(sql, data_dir))
    return {
        split: [row for row in rows if row["data_split"] == split] for split in SPLITS
    }


class ExpectedResults:
    """Reference results for a data directory: DuckDB feature rows and the converged basic and rich models."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.basic = query_rows_by_split(features_sql.BASIC_FEATURES, data_dir)
        self.rich = query_rows_by_split(features_sql.RICH_FEATURES, data_dir)

    @cached_property
    def basic_fit(self) -> ReferenceLogisticRegression:
        return self.fit(BASIC_FEATURES, self.basic["train"])

    @cached_property
    def rich_fit(self) -> ReferenceLogisticRegression:
        return self.fit()

    def fit(
        self, features: Sequence[str] = RICH_FEATURES, rows=None, **options
    ) -> ReferenceLogisticRegression:
        numeric_cols = [name for name in features if name in NUMBER_FEATURES]
        categorical_cols = [name for name in features if name in TEXT_FEATURES]
        return ReferenceLogisticRegression(
            self.rich["train"] if rows is None else rows,
            LABEL,
            numeric_cols,
            categorical_cols,
            **options,
        )


@cache
def expected_for(data_dir: str) -> ExpectedResults:
    return ExpectedResults(data_dir)


def count_rows_and_positives(rows: Sequence[dict]) -> tuple[int, int]:
    """Return the row count and the number of positive labels."""
    return len(rows), sum(row[LABEL] for row in rows)
