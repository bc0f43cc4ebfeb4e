"""Monitoring jobs that use compact sketches to compute approximate metrics with a small, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import flatten, sketches
from comeback.operators.scores import BY_SCORER
from comeback.plans.inputs import read_labelled_scores, read_latest_scores
from comeback.settings import AUDIENCE_SHARE, PRODUCT, VISITOR
from comeback.sources.inputs import SESSIONS
from comeback.sources.tables import StoredTable
from comeback.sources.workspace import materialize, resolve_output_folder


def approx_conversion_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily visitor sketches and use them to estimate daily, monthly and overall conversion."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_visitor_sketches"
    )
    table.replace(sketches.daily_visitor_sketches(SESSIONS.read(spark, data_dir)))
    return sketches.estimate_conversion_from_sketches(table.read())


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of first-visit time on site and page views, for return buyers and other visitors."""
    return sketches.estimate_engagement_quantiles(SESSIONS.read(spark, data_dir))


def approx_audience_cutoff(
    spark: SparkSession, data_dir: str, share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Estimate the cutoff for the top ``share`` of each scorer's scores, for use as a targeting threshold."""
    scores = materialize(read_latest_scores(spark, data_dir).select("scorer", "prob"))
    return sketches.estimate_audience_cutoff(scores, BY_SCORER, share)


def approx_roc_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write score summaries per scorer and month and use them to estimate monthly and overall AUC."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/monthly_score_summaries"
    )
    table.replace(
        sketches.monthly_score_summaries(
            read_labelled_scores(spark, data_dir), BY_SCORER
        )
    )
    return sketches.estimate_auc_from_summaries(table.read(), BY_SCORER)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter visitors (likely bots), traffic sources and products that could skew labels or rankings."""
    sessions = SESSIONS.with_product_fields(PRODUCT).read(spark, data_dir)
    keys_by_dimension = {
        "visitor": sessions.select(VISITOR),
        "source": sessions.select("trafficsource.source"),
        "product": flatten.product_lines(sessions).select(PRODUCT),
    }
    return sketches.find_heavy_hitters(keys_by_dimension, min_share)
