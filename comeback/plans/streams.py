"""Streaming jobs that update a live table with all available rows of an input table and then stop.

Each job stores its tables and checkpoints in a subfolder named after it. A rerun with the same output folder
resumes from the checkpoint and processes only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.ml.store import read_revisions
from comeback.operators.loading import daily_totals
from comeback.operators.updates import select_version_summary
from comeback.settings import IMPORTED_MODEL, NAMESPACE
from comeback.sources.inputs import (
    EXPORT_LINES,
    MODEL_WEIGHTS,
    SESSION_UPDATES,
    SESSIONS,
    TRACKED_SESSIONS,
    VISIT_SCORES,
)
from comeback.sources.replay import replay_as_stream
from comeback.sources.workspace import resolve_output_folder
from comeback.streaming import ingest, revenue, scoring, visitors


def stream_load_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest export lines as they arrive, deduplicate redelivered lines, and return daily totals."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_load_sessions"
    sessions = ingest.load_sessions(
        replay_as_stream(spark, EXPORT_LINES, data_dir, job_dir), job_dir
    ).catch_up()
    return daily_totals(sessions).drop("product_lines")


def stream_upsert_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert session updates, keeping each visit's latest version even when updates arrive out of order."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_upsert_sessions"
    updates = replay_as_stream(spark, SESSION_UPDATES, data_dir, job_dir)
    return select_version_summary(ingest.upsert_sessions(updates, job_dir).catch_up())


def stream_product_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update units and revenue per product, retracting amounts from superseded visit versions."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_product_revenue"
    return revenue.product_revenue(
        replay_as_stream(spark, SESSION_UPDATES, data_dir, job_dir), job_dir
    ).catch_up()


def stream_daily_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the conversion rate per day and channel."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_daily_conversion"
    sessions = replay_as_stream(
        spark, TRACKED_SESSIONS.without("hits"), data_dir, job_dir
    )
    return visitors.daily_conversion(sessions, job_dir).catch_up()


def stream_return_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each visitor's return-purchase label."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_return_labels"
    return visitors.build_live_return_labels(
        replay_as_stream(spark, SESSIONS.without("hits"), data_dir, job_dir), job_dir
    ).catch_up()


def stream_score_first_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
    name: str = IMPORTED_MODEL,
) -> DataFrame:
    """Score incoming first visits with the named model and maintain a live table of high-propensity visitors."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_score_first_visits"
    model = read_revisions(MODEL_WEIGHTS.read(spark, data_dir), namespace, name)[-1]
    sessions = replay_as_stream(spark, SESSIONS.without("product"), data_dir, job_dir)
    return scoring.promising_visitors(sessions, model, job_dir).catch_up()


def stream_score_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salts: int = scoring.DEFAULT_SALTS,
) -> DataFrame:
    """Join the score stream to the stream of subsequent purchases to track prediction outcomes.

    Each visitor's scores are salted across ``salts`` keys. The number is fixed by the first run in an output folder.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_score_outcomes"
    scores = replay_as_stream(spark, VISIT_SCORES, data_dir, job_dir)
    sessions = replay_as_stream(
        spark, TRACKED_SESSIONS.without("hits"), data_dir, job_dir
    )
    return scoring.score_outcomes(scores, sessions, job_dir, salts=salts).catch_up()
