"""Backtest monthly retraining with point-in-time purchase labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from comeback.functions.figures import indicator
from comeback.functions.visits import has_hits, session_key
from comeback.ml.model import LogisticModel
from comeback.ml.scoring import grade_models, score_with_models
from comeback.ml.training import MissingClassError, TrainingSet
from comeback.operators.features import (
    RICH_FEATURES,
    select_visit_features,
    deduplicate_features,
)
from comeback.operators.labels import first_visits, with_first_purchase
from comeback.session import run_concurrently, create_small_df
from comeback.settings import LABEL, VISITOR
from comeback.sources.workspace import materialize


def next_month(month: str) -> str:
    """Return the month after ``month``, in ``yyyyMM`` format."""
    years, months = divmod(int(month[4:]), 12)
    return f"{int(month[:4]) + years:04d}{months + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Return every ``yyyyMM`` month from ``first`` to ``last``, inclusive."""
    return [first, *month_range(next_month(first), last)] if first <= last else []


def rolling_backtest(
    sessions: DataFrame, start_date: str, months: Sequence[str]
) -> DataFrame:
    """For each ``yyyyMM`` month, train on earlier first visits since ``start_date`` and test on that month.

    Training labels count only purchases dated before the month; test labels use the full history. Features are
    computed once for all months. Metrics are null for a month whose training set is missing a class.
    """
    spark, date = sessions.sparkSession, col("date")
    visits = first_visits(sessions).filter(
        has_hits() & (date >= start_date) & (date < f"{next_month(max(months))}01")
    )
    features_df = select_visit_features(
        visits, RICH_FEATURES, VISITOR, "date", session_key("")
    )
    history = materialize(with_first_purchase(features_df, sessions).drop(VISITOR))

    def backtest_month(month: str) -> tuple[tuple, DataFrame]:
        month_start = f"{month}01"
        point_in_time_label = indicator(col("first_purchase_date") < month_start)
        train_df = deduplicate_features(
            history.filter(date < month_start).withColumn(LABEL, point_in_time_label)
        )
        test_df = deduplicate_features(
            history.filter((date >= month_start) & (date < f"{next_month(month)}01"))
        )
        try:
            training_set = TrainingSet.of(train_df.select(LABEL, *RICH_FEATURES))
        except MissingClassError as exc:
            model, stats = LogisticModel(terms=()), (
                month,
                exc.rows,
                exc.positives,
                None,
            )
        else:
            model = training_set.fit()
            stats = (month, training_set.rows, training_set.positives, model.loss)
        return stats, score_with_models(test_df, {month: model}, LABEL)

    stats, scored_dfs = zip(*run_concurrently(spark, backtest_month, months))
    train_metrics = create_small_df(
        spark,
        stats,
        "model string, train_rows long, train_positives long, train_log_loss double",
    )
    test_metrics = grade_models(
        reduce(DataFrame.unionByName, scored_dfs), months, "log_odds"
    )
    return train_metrics.join(test_metrics, "model").select(
        col("model").alias("test_month"),
        "train_rows",
        "train_positives",
        col("eval_rows").alias("test_rows"),
        col("positives").alias("test_positives"),
        "train_log_loss",
        when(col("train_log_loss").isNotNull(), col("roc_auc")).alias("roc_auc"),
    )
