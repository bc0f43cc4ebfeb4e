"""A random forest benchmark for detecting non-linear effects that the logistic model misses."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, desc

from comeback.functions.figures import log_loss
from comeback.functions.shapes import melt, named
from comeback.ml.encoding import VECTOR, Vocabulary, impute_numeric
from comeback.ml.model import NUMBER, LogisticModel, Term
from comeback.ml.scoring import grade_models, score
from comeback.ml.store import ModelStore
from comeback.settings import LABEL
from comeback.sources.workspace import materialize

# Smooth each category's purchase rate with this many pseudo-rows at the overall rate. This shrinks rare
# categories towards the mean, so their encoding does not leak a row's own label to the trees.
_PRIOR_ROWS = 200
_RATE = "_rate"


@dataclass(frozen=True)
class RandomForest:
    """A random forest over unscaled numeric features and categorical features with smoothed target encoding.

    Target encoding keeps one input per feature regardless of cardinality. The trees regress on the 0/1 label because
    Spark's classification trees merge leaves that predict the same class, which is nearly all when buyers are rare.
    """

    terms: tuple[Term, ...]
    trees: RandomForestRegressionModel

    @classmethod
    def train(
        cls,
        df: DataFrame,
        terms: Sequence[Term],
        num_trees: int = 60,
        max_depth: int = 6,
        min_leaf_rows: int = 20,
    ) -> RandomForest:
        """Train on the rows that ``terms`` were fitted on. All trees share the same few passes over the data."""
        regressor = RandomForestRegressor(
            featuresCol=VECTOR, labelCol=LABEL, predictionCol=_RATE, seed=0
        )
        regressor.setParams(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=min_leaf_rows
        )
        return cls(
            tuple(terms),
            regressor.fit(
                materialize(_with_feature_vector(df, terms).select(LABEL, VECTOR))
            ),
        )

    def score(self, df: DataFrame, name: str = "prob") -> DataFrame:
        """Add the positive-class probability as the column ``name``."""
        scored = self.trees.transform(_with_feature_vector(df, self.terms))
        return scored.select(*map(named, df.columns), col(_RATE).alias(name))

    def save(self, store: ModelStore, namespace: str, name: str) -> None:
        """Write the trees to a new directory, then switch to them atomically by saving the terms."""
        trees_dir = f"trees-{uuid.uuid4().hex[:8]}"
        self.trees.save(f"{store.table(namespace, name).path}/{trees_dir}")
        store.save_terms(namespace, name, self.terms, trees=trees_dir)

    @classmethod
    def load(cls, store: ModelStore, namespace: str, name: str) -> RandomForest:
        terms = store.load_terms(namespace, name)
        table = store.table(namespace, name)
        return cls(
            terms,
            RandomForestRegressionModel.load(f"{table.path}/{table.notes()['trees']}"),
        )


def _with_feature_vector(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    vocabulary = Vocabulary(terms)
    feature_cols = [impute_numeric(term) for term in terms if term.kind == NUMBER]
    for feature in vocabulary.categories:
        feature_terms = [term for term in terms if term.feature == feature]
        prior_rate = sum(term.positives for term in feature_terms) / sum(
            term.training_rows for term in feature_terms
        )
        smoothed_rates = {
            term.category: (term.positives + _PRIOR_ROWS * prior_rate)
            / (term.training_rows + _PRIOR_ROWS)
            for term in feature_terms
        }
        feature_cols.append(vocabulary.pick(feature, smoothed_rates, prior_rate))
    return vocabulary.index(df).withColumn(
        VECTOR, array_to_vector(array(*feature_cols))
    )


def compare_logistic_and_forest(
    eval_df: DataFrame, logistic: LogisticModel, forest: RandomForest
) -> DataFrame:
    """Evaluate both models on the same data. Return a row per model with AUC, grade, log loss and a best-AUC flag."""
    predictions = forest.score(score(eval_df, logistic), "forest_prob")
    probs = {"logistic": col("prob"), "random_forest": col("forest_prob")}
    scored = materialize(predictions.select(LABEL, melt(probs, "model", "prob")))
    losses = scored.groupBy("model").agg(
        avg(log_loss(col("prob"), col(LABEL))).alias("log_loss")
    )
    results = materialize(
        grade_models(scored, probs, "prob").join(losses, "model", "left")
    )
    best_model = results.orderBy(desc("roc_auc"), "model").first().model
    return results.withColumn("is_best", col("model") == best_model).orderBy("model")
