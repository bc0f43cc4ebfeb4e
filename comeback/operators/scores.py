"""Validation and deduplication of the probabilities logged by external scorers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from comeback.functions.visits import session_key
from comeback.operators.labels import return_buyers, with_label
from comeback.settings import VISITOR

BY_SCORER = ("scorer",)


def is_valid_score() -> Column:
    """Check that the score is a probability in [0, 1]. Scorers also log nulls, NaN, -1 and percentages."""
    return col("prob").between(0, 1)


def get_latest_scores(
    score_log: DataFrame, per: Sequence[str] = BY_SCORER
) -> DataFrame:
    """Return each visit's latest valid score in each ``per`` group. An invalid score never supersedes a valid one."""
    return (
        score_log.filter(is_valid_score())
        .groupBy(*per, VISITOR, "visitid")
        .agg(
            F.max("score_id").alias("score_id"),
            max_by("prob", "score_id").alias("prob"),
            max_by("scored_at", "score_id").alias("scored_at"),
        )
        .select("*", session_key())
    )


def get_labelled_scores(score_log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the latest scores with ground-truth labels. Visitors without sessions are labelled as non-buyers."""
    return with_label(
        get_latest_scores(score_log), return_buyers(sessions, origin=score_log)
    )
