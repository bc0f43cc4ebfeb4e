"""Model selection for logistic regression: feature selection, penalty tuning and class balancing.

Candidates share one prepared training set, are fitted concurrently, and are evaluated in a single
pass over the evaluation data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, count_if, when

from comeback.functions.figures import log_loss
from comeback.ml.model import LogisticModel
from comeback.ml.scoring import evaluate_models, score
from comeback.ml.training import TrainingSet
from comeback.operators.features import BASIC_FEATURES, PROGRESS
from comeback.session import run_concurrently, create_small_df
from comeback.sources.workspace import materialize

L2_PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)
FEATURE_GROUPS = {
    "country": ("country",),
    "device": ("devicecategory",),
    "pageviews": ("pageviews",),
    "progress": (PROGRESS,),
    "traffic": ("source", "medium", "channelgrouping"),
}


def select_best_model(
    eval_df: DataFrame, models: Mapping[str, LogisticModel]
) -> tuple[str, dict[str, Row]]:
    """Return the name of the model with the highest AUC and every model's metrics. Ties go to the first listed."""
    metrics = {row.model: row for row in evaluate_models(eval_df, models).collect()}
    return max(models, key=lambda name: metrics[name].roc_auc or 0.0), metrics


def forward_selection(
    training_set: TrainingSet,
    eval_df: DataFrame,
    initial_features: Sequence[str] = BASIC_FEATURES,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
) -> DataFrame:
    """Greedily add the feature group with the best AUC until none remain. Return one row per trial."""
    spark = eval_df.sparkSession
    eval_df = materialize(eval_df)
    features = list(initial_features)
    remaining = sorted(groups)
    trials = []
    for step in range(1, len(groups) + 1):
        fits = run_concurrently(
            spark,
            lambda name: training_set.only([*features, *groups[name]]).fit(),
            remaining,
        )
        models = dict(zip(remaining, fits))
        best, metrics = select_best_model(eval_df, models)
        for name, model in models.items():
            result = metrics[name]
            trials.append(
                (
                    step,
                    name,
                    result.eval_rows,
                    result.positives,
                    model.loss,
                    result.roc_auc,
                    name == best,
                )
            )
        features.extend(groups[best])
        remaining.remove(best)
    return create_small_df(
        spark,
        trials,
        "selection_round long, candidate string, eval_rows long, positives long, "
        "train_log_loss double, roc_auc double, chosen boolean",
    )


def tune_penalty(
    training_set: TrainingSet,
    eval_df: DataFrame,
    penalties: Sequence[float] = L2_PENALTIES,
) -> tuple[LogisticModel, DataFrame]:
    """Return the model with the best AUC and one row of metrics per L2 penalty. Ties go to the strongest penalty."""
    spark = eval_df.sparkSession
    penalties_desc = sorted(map(float, penalties), reverse=True)
    models = dict(zip(map(str, penalties_desc), training_set.fit_each(penalties_desc)))
    best, metrics = select_best_model(eval_df, models)
    trials = [
        (
            float(name),
            row.eval_rows,
            row.positives,
            models[name].loss,
            row.roc_auc,
            name == best,
        )
        for name, row in metrics.items()
    ]
    schema = "penalty double, eval_rows long, positives long, objective double, roc_auc double, chosen boolean"
    return models[best], create_small_df(spark, sorted(trials), schema)


def class_balance_report(
    df: DataFrame, model: LogisticModel, group_cols: Sequence[str]
) -> DataFrame:
    """Report true positives, false positives and balanced log loss (the mean of per-class means) for each group."""
    label = col(model.label)
    is_positive = label == 1
    is_predicted_positive = col(f"predicted_{model.label}") == 1
    loss = log_loss(col("prob"), label)
    return (
        score(df, model)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("visits"),
            count_if(is_positive).alias("positives"),
            count_if(is_predicted_positive & is_positive).alias("true_positives"),
            count_if(is_predicted_positive & ~is_positive).alias("false_positives"),
            ((avg(when(is_positive, loss)) + avg(when(~is_positive, loss))) / 2).alias(
                "balanced_log_loss"
            ),
        )
    )
