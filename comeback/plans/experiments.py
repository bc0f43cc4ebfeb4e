"""Jobs that experiment with variants of the standard models."""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comeback.ml import backtest, segments, selection
from comeback.ml.forest import RandomForest, compare_logistic_and_forest
from comeback.ml.propensity import RICH_SPEC
from comeback.operators.features import BASIC_FEATURES, basic_features, filter_split
from comeback.plans.inputs import open_modelling
from comeback.session import run_concurrently
from comeback.settings import NAMESPACE, SPLITS, DEFAULT_WINDOWS, Windows
from comeback.sources.inputs import SESSIONS
from comeback.sources.workspace import materialize


def forward_feature_selection(
    spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Greedily add feature groups to the two-feature model, best first, to measure the gain from each."""
    pipeline = open_modelling(spark, data_dir, windows=windows)
    return selection.forward_selection(
        pipeline.training_set(RICH_SPEC), pipeline.rows(RICH_SPEC, "eval")
    )


def tune_regularization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Tune regularization to avoid overfitting on rare sources and countries, and save the best model."""
    pipeline = open_modelling(spark, data_dir, output_dir, windows)
    best_model, trials = selection.tune_penalty(
        pipeline.training_set(RICH_SPEC), pipeline.rows(RICH_SPEC, "eval")
    )
    pipeline.store.save(NAMESPACE, "regularized_model", best_model)
    return trials


def train_balanced_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Train and save a model with balanced class weights to improve recall on buyers, the minority class."""
    pipeline = open_modelling(spark, data_dir, output_dir, windows)
    features_df = materialize(pipeline.rows(RICH_SPEC, *SPLITS))
    pipeline.store.save(
        NAMESPACE,
        "balanced_model",
        RICH_SPEC.training_set(filter_split(features_df, "train")).fit(balanced=True),
    )
    return selection.class_balance_report(
        features_df, pipeline.store.load(NAMESPACE, "balanced_model"), ["data_split"]
    )


def train_segment_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Train and save a separate two-feature model for each country with enough buyers and non-buyers."""
    pipeline = open_modelling(spark, data_dir, output_dir, windows)
    train_df = basic_features(
        pipeline.sessions, windows, ["train"], names=[*BASIC_FEATURES, "country"]
    )
    table = pipeline.store.table(NAMESPACE, "country_models")
    models = table.replace(
        segments.train_segment_models(train_df, "country", BASIC_FEATURES)
    ).read()
    weight_cols = [
        col("weights.bounces").alias("bounces_weight"),
        col("weights.time_on_site").alias("time_weight"),
    ]
    return models.select(
        "country",
        "training_rows",
        "positives",
        "trained",
        "intercept",
        *weight_cols,
        "log_loss",
    )


def train_tree_challenger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Train and save a random forest on the nine features, and compare it with the logistic model."""
    pipeline = open_modelling(spark, data_dir, output_dir, windows)
    train_df = materialize(pipeline.rows(RICH_SPEC, "train"))
    training_set = RICH_SPEC.training_set(train_df)
    logistic, forest = run_concurrently(
        spark,
        call,
        [training_set.fit, partial(RandomForest.train, train_df, training_set.terms)],
    )
    forest.save(pipeline.store, NAMESPACE, "forest_challenger")
    return compare_logistic_and_forest(
        pipeline.rows(RICH_SPEC, "eval"), logistic, forest
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_WINDOWS.train.start,
    first_month: str = "201611",
    last_month: str = "201707",
) -> DataFrame:
    """Backtest monthly retraining with point-in-time labels to check that model quality is stable."""
    months = backtest.month_range(first_month, last_month)
    return backtest.rolling_backtest(SESSIONS.read(spark, data_dir), start, months)
