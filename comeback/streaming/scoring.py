"""Streaming jobs that score visits and join scores to purchase outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from comeback.ml.model import LogisticModel
from comeback.ml.scoring import score_first_visits
from comeback.operators.labels import return_purchases
from comeback.operators.scores import is_valid_score
from comeback.operators.visits import filter_identified_visits
from comeback.settings import VISITOR
from comeback.sources.tables import KeyedTable, StoredTable
from comeback.sources.workspace import cached
from comeback.streaming.live import (
    LiveTable,
    deduplicate_stream,
    pin_settings,
    is_new_batch,
)

DEFAULT_SALTS = 8
JOIN_KEY = (VISITOR, "period", "salt")


def promising_visitors(
    sessions: DataFrame, model: LogisticModel, folder: str, min_prob: float = 0.1
) -> LiveTable:
    """Append all first-visit scores to a table, and track each visitor's highest score of at least ``min_prob``."""
    spark = sessions.sparkSession
    score_order = [desc("prob"), asc("visitid")]
    predictions_table = StoredTable(spark, f"{folder}/live_predictions")
    top_scores_table = KeyedTable(
        spark, f"{folder}/promising_visitors", [VISITOR], prefer=score_order
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as scored_df:
            if is_new_batch(predictions_table, batch_id):
                predictions_table.append(scored_df, batch=batch_id)
            row_number = F.row_number().over(
                Window.partitionBy(VISITOR).orderBy(*score_order)
            )
            top_scores = (
                scored_df.filter(col("prob") >= min_prob)
                .withColumn("place", row_number)
                .filter("place = 1")
            )
            top_scores_table.upsert(
                top_scores.select(VISITOR, "visitid", "prob"), batch=batch_id
            )

    scores = score_first_visits(filter_identified_visits(sessions), model)
    return LiveTable(
        spark,
        folder,
        scores.writeStream.foreachBatch(process_batch),
        top_scores_table.read,
    )


def score_outcomes(
    scores: DataFrame,
    sessions: DataFrame,
    folder: str,
    window_days: int = 30,
    salts: int = DEFAULT_SALTS,
) -> LiveTable:
    """Join each score to the visitor's return purchases in the next ``window_days``, regardless of arrival order.

    The join key is the visitor, a time bucket of ``window_days`` and a salt. Each purchase is replicated to its
    own bucket and the previous one, so it is compared only with nearby scores. It is also replicated across all
    salts, so the scores of a hot visitor key are spread across tasks; purchases are rare enough to replicate.

    Set ``salts`` to the most active visitor's fraction of all scores times the number of shuffle partitions.
    Salts are part of the state keys, so the count cannot change once the job has run in ``folder``.
    """
    if window_days < 1 or salts < 1:
        raise ValueError("days and salts must be at least 1")
    spark = scores.sparkSession
    pin_settings(spark, folder, days=window_days, salts=salts)
    period = _period("visitstarttime", window_days)
    purchases = return_purchases(sessions).select(
        VISITOR, col("visitid").alias("purchase_visitid"), "visitstarttime"
    )
    salted_purchases = (
        deduplicate_stream(purchases.dropna(), purchases.columns)
        .withColumn("period", explode(sequence(period - 1, period)))
        .withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
    )
    elapsed = col("visitstarttime") - col("scored_at")
    outcomes = (
        with_join_key(scores, window_days, salts)
        .join(salted_purchases, list(JOIN_KEY))
        .filter(
            (elapsed > lit(timedelta(0))) & (elapsed <= lit(timedelta(window_days)))
        )
        .select(
            "score_id",
            "scorer",
            VISITOR,
            "prob",
            "purchase_visitid",
            elapsed.cast("long").alias("seconds_later"),
        )
    )
    path = f"{folder}/score_outcomes"
    writer = outcomes.writeStream.format("parquet").option("path", path)
    return LiveTable(
        spark, folder, writer, lambda: spark.read.schema(outcomes.schema).parquet(path)
    )


def with_join_key(scores: DataFrame, window_days: int, salts: int) -> DataFrame:
    """Return the valid scores with their ``JOIN_KEY`` columns, which determine the shuffle partition."""
    salt = pmod(xxhash64("score_id"), lit(salts)).cast("int").alias("salt")
    valid_df = scores.filter(is_valid_score())
    return valid_df.select(
        "score_id",
        "scorer",
        VISITOR,
        "prob",
        "scored_at",
        _period("scored_at", window_days),
        salt,
    )


def _period(timestamp_column: str, window_days: int) -> Column:
    return floor(unix_date(col(timestamp_column).cast("date")) / window_days).alias(
        "period"
    )
