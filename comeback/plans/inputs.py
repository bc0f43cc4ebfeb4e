"""Input helpers shared by several job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.ml.propensity import Modelling
from comeback.ml.store import ModelStore
from comeback.operators.scores import get_labelled_scores, get_latest_scores
from comeback.settings import DEFAULT_WINDOWS, Windows
from comeback.sources.inputs import SESSIONS, VISIT_SCORES
from comeback.sources.workspace import resolve_output_folder


def read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_scores(VISIT_SCORES.read(spark, data_dir))


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_scores(
        VISIT_SCORES.read(spark, data_dir), SESSIONS.read(spark, data_dir)
    )


def open_modelling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> Modelling:
    store = ModelStore.inside(spark, resolve_output_folder(spark, output_dir))
    return Modelling(SESSIONS.read(spark, data_dir), store, windows)
