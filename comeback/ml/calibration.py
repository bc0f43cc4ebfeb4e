"""Measure probability calibration and correct it with isotonic regression."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lag, least, lit

from comeback.functions.figures import indicator, log_loss
from comeback.ml.store import ModelStore, ModelNotFoundError
from comeback.operators.ordering import (
    RANGE_BUCKET,
    assign_range_buckets,
    repartition_by_bucket,
    with_running_max,
)
from comeback.settings import LABEL, NAMESPACE
from comeback.sources.folders import encode_folder_name


def calibration_table(
    scored: DataFrame, group_cols: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compare predicted and observed rates in equal-width bins of ``prob``, with Brier score and log loss."""
    prob, label = col("prob"), col(LABEL)
    return scored.groupBy(
        *group_cols, least(floor(prob * bins), lit(bins - 1)).alias("bin")
    ).agg(
        count("*").alias("visits"),
        F.sum(label).alias("positives"),
        avg(prob).alias("mean_prob"),
        avg(label).alias("observed_rate"),
        avg(F.pow(prob - label, 2)).alias("brier"),
        avg(log_loss(prob, label)).alias("log_loss"),
    )


def outcomes_by_score(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``visits`` and ``positives`` per group and distinct ``prob``."""
    return scored.groupBy(*group_cols, "prob").agg(
        count("*").alias("visits"), F.sum(LABEL).alias("positives")
    )


def fit_isotonic_calibration(
    outcomes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Fit isotonic regression to ``outcomes_by_score`` output, returning (``from_prob``, ``calibrated_prob``) steps.

    Adjacent scores with non-increasing rates can be pooled in any order without changing the fit, so each range
    bucket is pooled in its own task and only the resulting steps are merged. Their rates are distinct
    fractions, so n visits produce at most about n^(2/3) steps, and typically n^(1/3).
    """
    runs = pool_non_increasing_runs(outcomes, group_cols)
    pooled = (
        runs.groupBy(*group_cols, RANGE_BUCKET)
        .applyInPandas(_pool_adjacent_violators, runs.schema)
        .drop(RANGE_BUCKET)
    )
    steps = pooled.groupBy(*group_cols).applyInPandas(
        _fit_isotonic_steps, pooled.schema
    )
    rate = col("positives") / col("visits")
    return steps.select(
        *group_cols, col("prob").alias("from_prob"), rate.alias("calibrated_prob")
    )


def pool_non_increasing_runs(
    outcomes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Split scores into range buckets and, within each, merge runs of adjacent scores with non-increasing rates.

    A new run only starts at a score with a positive, so the output size scales with positives rather than visits.
    """
    window = Window.partitionBy(*group_cols, RANGE_BUCKET).orderBy("prob")
    rate = col("positives") / col("visits")
    bucketed = repartition_by_bucket(
        assign_range_buckets(outcomes, group_cols, [col("prob")])
    )
    runs = bucketed.withColumn("rises", indicator(rate > lag(rate).over(window)))
    runs = runs.withColumn("run", F.sum("rises").over(window)).groupBy(
        *group_cols, RANGE_BUCKET, "run"
    )
    sums = (F.sum(name).alias(name) for name in ("visits", "positives"))
    return runs.agg(F.min("prob").alias("prob"), *sums).drop("run")


def apply_calibration(
    df: DataFrame,
    steps: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``calibrated_prob``, the value of the last step at or below each row's ``prob``.

    Steps increase monotonically, so this is a running maximum over the sorted union of rows and steps. If many rows
    share a score, pass ``id_cols`` as tie-breakers to spread them across tasks and avoid skew.
    """
    thresholds = steps.withColumnRenamed("from_prob", "prob").withColumn(
        "_is_row", lit(False)
    )
    combined = df.withColumn("_is_row", lit(True)).unionByName(
        thresholds, allowMissingColumns=True
    )
    sort_cols = [col(name) for name in ("prob", "_is_row", *id_cols)]
    return (
        with_running_max(combined, group_cols, sort_cols, "calibrated_prob")
        .where("_is_row")
        .drop("_is_row")
    )


class CalibrationStore:
    """Persists calibration steps in the model store, partitioned by scorer name."""

    def __init__(self, store: ModelStore, namespace: str = NAMESPACE) -> None:
        self.table = store.table(namespace, "score_corrections", partition_by="name")

    def save(self, steps: DataFrame) -> None:
        self.table.replace(steps.withColumn("name", encode_folder_name(col("scorer"))))

    def load_all(self) -> DataFrame:
        return self.table.read().drop("name")

    def load(self, scorer: str) -> DataFrame:
        steps = self.load_all().where(col("scorer") == scorer)
        if steps.isEmpty():
            raise ModelNotFoundError(
                f"no correction is stored for the scorer {scorer!r}"
            )
        return steps


def _pool_adjacent_violators(outcomes: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent scores until their rates are strictly increasing, keeping each pool's lowest-score row."""
    outcomes = outcomes.sort_values("prob")
    pools: list[tuple[int, int, int]] = []
    for start, (visits, positives) in enumerate(
        zip(outcomes["visits"].tolist(), outcomes["positives"].tolist())
    ):
        while pools and pools[-1][2] * visits >= positives * pools[-1][1]:
            start, prev_visits, prev_positives = pools.pop()
            visits = visits + prev_visits
            positives = positives + prev_positives
        pools.append((start, visits, positives))
    starts, visits, positives = map(list, zip(*pools))
    return outcomes.iloc[starts].assign(visits=visits, positives=positives)


def _fit_isotonic_steps(outcomes: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent violators and start the first step at 0 so it covers scores below the observed minimum."""
    steps = _pool_adjacent_violators(outcomes)
    return steps.assign(prob=[0.0, *steps["prob"].iloc[1:]])
