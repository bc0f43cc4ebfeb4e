"""Jobs that build marketing audiences from the score log and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comeback.operators import bootstrap, targeting
from comeback.operators.scores import BY_SCORER
from comeback.plans.inputs import read_labelled_scores, read_latest_scores
from comeback.settings import AUDIENCE_SHARE, LABEL, REVENUE, SESSION_ID, VISITOR
from comeback.sources.folders import encode_folder_name
from comeback.sources.inputs import SESSIONS, VISIT_SCORES
from comeback.sources.tables import DailyTable, StoredTable
from comeback.sources.workspace import resolve_output_folder


def rank_by_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank of each scored first visit within its scorer."""
    return _rank_scores(read_latest_scores(spark, data_dir)).drop(targeting.RANKED_ROWS)


def top_fraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = AUDIENCE_SHARE,
) -> DataFrame:
    """Write each scorer's top share of first visits to its own partition, overwriting the previous audiences."""
    top_scores = _flag_audience(
        read_latest_scores(spark, data_dir), share, VISITOR
    ).filter(targeting.CHOSEN)
    audiences = top_scores.select("score_id", "scorer", VISITOR, SESSION_ID, "prob")
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/audiences",
        partition_by="audience",
    )
    return (
        table.replace(
            audiences.withColumn("audience", encode_folder_name(col("scorer")))
        )
        .read()
        .drop("audience")
    )


def daily_audiences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: str = "fine",
    share: float = AUDIENCE_SHARE,
) -> DataFrame:
    """Write daily contact lists from each day's top scores, deduplicating visitors across all days."""
    scores = VISIT_SCORES.read(spark, data_dir).filter(col("scorer") == scorer)
    table = DailyTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/contact_lists",
        "contact_day",
    )
    return table.replace(targeting.build_daily_audiences(scores, share)).read()


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of scored first visits that lead to a return purchase, the baseline for targeting."""
    return targeting.base_rate(read_labelled_scores(spark, data_dir), BY_SCORER)


def audience_metrics(
    spark: SparkSession, data_dir: str, share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Compute base rate, precision, capture and lift for each scorer's audience."""
    return targeting.compute_audience_metrics(
        _flag_audience(read_labelled_scores(spark, data_dir), share, LABEL), BY_SCORER
    )


def audience_precision(
    spark: SparkSession, data_dir: str, share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Compute the share of each audience that buys on a return visit."""
    metrics = audience_metrics(spark, data_dir, share)
    return metrics.select(
        "scorer", "audience_size", "audience_buyers", "audience_precision"
    )


def audience_capture(
    spark: SparkSession, data_dir: str, share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Compute the share of all return buyers included in each audience (recall)."""
    return audience_metrics(spark, data_dir, share).select(
        "scorer", "buyers", "audience_buyers", "audience_capture"
    )


def audience_lift(
    spark: SparkSession, data_dir: str, share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Compute each audience's lift: its precision divided by the base rate."""
    return audience_metrics(spark, data_dir, share).select(
        "scorer", "base_rate", "audience_precision", "lift"
    )


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, capture and lift for every audience size from 1% to 100%, to help choose a cutoff."""
    return targeting.build_gains_table(
        _rank_scores(read_labelled_scores(spark, data_dir), LABEL), BY_SCORER
    )


def audience_revenue_capture(
    spark: SparkSession, data_dir: str, share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Compute the share of return-visit revenue that each audience accounts for."""
    flagged_scores = _flag_audience(read_latest_scores(spark, data_dir), share, VISITOR)
    sessions = SESSIONS.with_product_fields(REVENUE).read(spark, data_dir)
    return targeting.compute_audience_revenue_capture(
        flagged_scores, sessions, BY_SCORER
    )


def bootstrap_audience_lift(
    spark: SparkSession, data_dir: str, share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Estimate a 95% bootstrap confidence interval for each audience's lift."""
    return bootstrap.bootstrap_lift(
        _rank_scores(read_labelled_scores(spark, data_dir), VISITOR, LABEL),
        BY_SCORER,
        share,
    )


def _rank_scores(scores: DataFrame, *extra_cols: str) -> DataFrame:
    """Rank scores per scorer. Ranking materializes its input, so only the score columns and ``extra_cols`` are kept."""
    return targeting.rank_by_propensity(
        scores.select("score_id", "scorer", SESSION_ID, "prob", *extra_cols), BY_SCORER
    )


def _flag_audience(scores: DataFrame, share: float, *extra_cols: str) -> DataFrame:
    """Flag the rows in each scorer's audience, keeping only the score columns and ``extra_cols``."""
    return targeting.with_audience_flag(
        scores.select("score_id", "scorer", SESSION_ID, "prob", *extra_cols),
        BY_SCORER,
        share,
    )
