"""Score and evaluate logistic regression models.

Features are selected by name, so scoring needs no label and other columns pass through.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, sort_array

from comeback.functions.figures import indicator, model_quality, probability
from comeback.functions.shapes import named, record
from comeback.ml.encoding import Vocabulary, impute_numeric
from comeback.ml.model import INTERCEPT, NUMBER, TEXT, LogisticModel
from comeback.operators.evaluation import roc_auc
from comeback.operators.features import RICH_FEATURES, unlabelled_features
from comeback.session import create_small_df
from comeback.settings import LABEL


def _feature_contributions(
    model: LogisticModel, vocabulary: Vocabulary
) -> dict[str, Column]:
    """Return each feature's contribution to the log-odds, for rows indexed by ``vocabulary``."""
    numeric_terms: dict[str, list[Column]] = defaultdict(list)
    category_weights: dict[str, dict[str | None, float]] = defaultdict(dict)
    for term in model.terms:
        if term.kind == NUMBER:
            numeric_terms[term.feature].append(impute_numeric(term) * term.weight)
        elif term.kind == TEXT:
            category_weights[term.feature][term.category] = term.weight
    numeric = {feature: reduce(add, exprs) for feature, exprs in numeric_terms.items()}
    return numeric | {
        feature: vocabulary.pick(feature, weights, 0.0)
        for feature, weights in category_weights.items()
    }


def _log_odds(model: LogisticModel, vocabulary: Vocabulary) -> Column:
    intercept = float(
        sum(term.weight for term in model.terms if term.kind == INTERCEPT)
    )
    return reduce(
        add, _feature_contributions(model, vocabulary).values(), lit(intercept)
    )


def score(rows: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``prob``, the probability of label 1, and ``predicted_<label>``, the more likely class."""
    vocabulary = Vocabulary(model.terms)
    scored_df = vocabulary.index(rows).withColumn(
        "_log_odds", _log_odds(model, vocabulary)
    )
    log_odds = col("_log_odds")
    prediction = indicator(log_odds > 0).alias(f"predicted_{model.label}")
    return scored_df.select(
        *map(named, rows.columns), probability(log_odds).alias("prob"), prediction
    )


def score_first_visits(sessions: DataFrame, model: LogisticModel) -> DataFrame:
    """Return the IDs, date and score of each first visit with hits. Requires no shuffle and supports streaming."""
    return score(unlabelled_features(sessions), model).drop(*RICH_FEATURES)


def predict(rows: DataFrame, model: LogisticModel, threshold: float = 0.5) -> DataFrame:
    """Add ``predicted_<label>`` and ``predicted_<label>_probs``, an array of (label, prob) with label 1 first."""
    vocabulary = Vocabulary(model.terms)
    scored_df = vocabulary.index(rows).withColumn(
        "_prob", probability(_log_odds(model, vocabulary))
    )
    prob = col("_prob")
    probs = array(record(label=1, prob=prob), record(label=0, prob=1 - prob))
    return scored_df.select(
        *map(named, rows.columns),
        indicator(prob > threshold).alias(f"predicted_{model.label}"),
        probs.cast("array<struct<label long, prob double>>").alias(
            f"predicted_{model.label}_probs"
        ),
    )


def predicted_probability(outcome: int, label: str = LABEL) -> Column:
    """Extract the probability of class ``outcome`` from the output of ``predict``."""
    return named(f"predicted_{label}_probs")[1 - outcome]["prob"]


def score_with_models(
    rows: DataFrame, models: Mapping[str, LogisticModel], *cols: str | Column
) -> DataFrame:
    """Return ``cols`` and ``log_odds`` for each input row and ``model``, in a single pass over the input."""
    vocabulary = Vocabulary(term for model in models.values() for term in model.terms)
    scores = array(
        *(
            record(model=name, log_odds=_log_odds(model, vocabulary))
            for name, model in models.items()
        )
    )
    return vocabulary.index(rows).select(
        *cols, inline(scores.cast("array<struct<model string, log_odds double>>"))
    )


def evaluate_models(
    rows: DataFrame, models: Mapping[str, LogisticModel], label: str = LABEL
) -> DataFrame:
    """Return ``eval_rows``, ``positives``, exact ``roc_auc`` and ``model_quality`` for each ``model``.

    Rows are ranked by log-odds, which stay distinct where probabilities would saturate and tie.
    """
    scored_df = score_with_models(rows, models, named(label).cast("long").alias(LABEL))
    return grade_models(scored_df, models, "log_odds")


def grade_models(
    scored_df: DataFrame, model_names: Iterable[str], score_column: str
) -> DataFrame:
    """Compute metrics per ``model`` from labelled scores. Every listed model gets a row, even if it has no scores."""
    metrics_df = roc_auc(scored_df, ["model"], score_column).withColumnRenamed(
        "visits", "eval_rows"
    )
    models_df = create_small_df(
        scored_df.sparkSession, [(name,) for name in model_names], "model string"
    )
    all_metrics_df = models_df.join(metrics_df, "model", "left").fillna(
        0, ["eval_rows", "positives"]
    )
    return all_metrics_df.select("*", model_quality())


def evaluate_model(rows: DataFrame, model: LogisticModel) -> DataFrame:
    """Return the ``evaluate_models`` metrics for a single model as one row."""
    return evaluate_models(rows, {"only": model}, model.label).drop("model")


def evaluate_by_group(
    rows: DataFrame, model: LogisticModel, *group_cols: str
) -> DataFrame:
    """Evaluate the model as in ``evaluate_model``, separately for each group present in ``rows``."""
    scored_df = score_with_models(
        rows, {"only": model}, *group_cols, named(model.label).cast("long").alias(LABEL)
    )
    return roc_auc(scored_df, group_cols, "log_odds").select("*", model_quality())


def top_feature_contributions(
    rows: DataFrame,
    model: LogisticModel,
    features: Sequence[str],
    top_n: int,
    *cols: str,
) -> DataFrame:
    """Return each row's ``top_n`` features by absolute contribution to the log-odds, passing ``cols`` through."""
    vocabulary = Vocabulary(model.terms)
    contributions = _feature_contributions(model, vocabulary)
    # Adding zero normalizes -0.0 (a negative weight times zero) to 0.0.
    effects = {name: contributions.get(name, lit(0.0)) + 0.0 for name in features}
    reasons = (
        record(order=-F.abs(effect), feature=name, contribution=effect)
        for name, effect in effects.items()
    )
    top_reasons = F.slice(sort_array(array(*reasons)), 1, top_n)
    ranked_df = vocabulary.index(rows).select(
        *cols, posexplode(top_reasons).alias("place", "reason")
    )
    reason_rank = (col("place").cast("long") + 1).alias("reason_rank")
    return ranked_df.select(*cols, reason_rank, "reason.feature", "reason.contribution")
