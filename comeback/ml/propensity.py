"""Pipeline for the two return-purchase propensity models, from sessions to stored predictions and audiences."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from comeback.ml.model import LogisticModel
from comeback.ml.scoring import evaluate_model, predict, predicted_probability
from comeback.ml.store import ModelStore
from comeback.ml.training import TrainingSet
from comeback.operators.features import (
    BASIC_FEATURES,
    RICH_FEATURES,
    basic_features,
    rich_features,
)
from comeback.operators.labels import return_buyers
from comeback.operators.lookups import Lookup
from comeback.operators.targeting import rank_by_propensity
from comeback.settings import (
    BASIC_MODEL,
    LABEL,
    NAMESPACE,
    RICH_MODEL,
    SESSION_ID,
    DEFAULT_WINDOWS,
    Windows,
)


@dataclass(frozen=True)
class Recipe:
    """A model's name in the store, its feature columns, and the function that builds its feature rows."""

    name: str
    features: tuple[str, ...]
    build_rows: Callable[..., DataFrame]

    def training_set(self, df: DataFrame) -> TrainingSet:
        return TrainingSet.of(df.select(LABEL, *self.features))


BASIC_SPEC = Recipe(BASIC_MODEL, BASIC_FEATURES, basic_features)
RICH_SPEC = Recipe(RICH_MODEL, RICH_FEATURES, rich_features)


@dataclass(frozen=True)
class Modelling:
    """Trains, evaluates and applies stored models on one session table, reading its purchase history once."""

    sessions: DataFrame
    store: ModelStore
    windows: Windows = DEFAULT_WINDOWS
    namespace: str = NAMESPACE

    @cached_property
    def buyers(self) -> Lookup:
        return return_buyers(self.sessions)

    def rows(self, spec: Recipe, *splits: str) -> DataFrame:
        """Build the model's labelled feature rows for the given splits."""
        return spec.build_rows(self.sessions, self.windows, splits, self.buyers)

    def training_set(self, spec: Recipe) -> TrainingSet:
        return spec.training_set(self.rows(spec, "train"))

    def train(self, spec: Recipe) -> Modelling:
        """Fit the model on the training window and save it, overwriting any model with the same name."""
        self.store.save(self.namespace, spec.name, self.training_set(spec).fit())
        return self

    def train_if(self, should_train: bool, spec: Recipe) -> Modelling:
        return self.train(spec) if should_train else self

    def load(self, spec: Recipe) -> LogisticModel:
        return self.store.load(self.namespace, spec.name)

    def evaluate(self, spec: Recipe) -> DataFrame:
        """Compute the stored model's metrics and quality grade on the evaluation window."""
        model = self.load(spec)
        return evaluate_model(self.rows(spec, "eval"), model)

    def predict(self, spec: Recipe) -> DataFrame:
        """Apply the stored model to the scoring window."""
        model = self.load(spec)
        return predict(self.rows(spec, "score").drop("data_split"), model)


def rank_predictions(predictions: DataFrame) -> DataFrame:
    """Rank predictions by probability. Buyers are rare, so the predicted class is almost always 0."""
    scored_df = predictions.select(
        SESSION_ID, LABEL, predicted_probability(1).alias("prob")
    )
    return rank_by_propensity(scored_df, last_resort=LABEL)
