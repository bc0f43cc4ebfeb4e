"""Build session keys, detect key collisions, and aggregate visits that span multiple rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    sha2,
    struct,
    to_json,
    unhex,
)

from comeback.functions.visits import (
    action_codes,
    max_action_code,
    has_hits,
    has_visitor,
    hit_count,
    is_first_visit,
    array_size_or_zero,
    session_key,
)
from comeback.operators.features import PROGRESS
from comeback.settings import SESSION_ID, VISITOR

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_SUMMED_TOTALS = ("transactions", "timeonsite", "pageviews")


def filter_identified_visits(sessions: DataFrame) -> DataFrame:
    """Return the rows that have both a visitor ID and a visit ID."""
    return sessions.filter(has_visitor() & col("visitid").isNotNull())


def row_digest() -> Column:
    """Return a SHA-256 hash of all columns, used to identify exact duplicate rows."""
    return unhex(sha2(to_json(struct("*"), _LOSSLESS_JSON_OPTIONS), 256))


def build_session_keys(sessions: DataFrame) -> DataFrame:
    """Return each distinct visit with its row count and its session key, with and without a separator."""
    visits = (
        filter_identified_visits(sessions)
        .groupBy(VISITOR, "visitid")
        .agg(count("*").alias("session_rows"))
    )
    key_cols = [
        session_key("").alias("plain_key"),
        session_key("-").alias("dashed_key"),
    ]
    return visits.select(VISITOR, "visitid", *key_cols, "session_rows")


def find_session_key_collisions(sessions: DataFrame) -> DataFrame:
    """Return distinct visits whose session keys collide without a separator, such as 4|56 and 45|6.

    A key splits into a visitor ID and a 64-bit visit ID in at most 20 ways, which bounds the window partition size.
    """
    visits_per_key = count("*").over(Window.partitionBy("plain_key"))
    return (
        build_session_keys(sessions)
        .withColumn("pairs_sharing", visits_per_key)
        .filter(col("pairs_sharing") > 1)
    )


def compute_checkout_progress(sessions: DataFrame) -> DataFrame:
    """Return the furthest checkout step of each visit across all its rows, without exploding the hits array."""
    df = filter_identified_visits(sessions).filter(has_hits())
    df = df.select(
        session_key(), hit_count().alias("hits"), action_codes().alias("codes")
    )
    return df.groupBy(SESSION_ID).agg(
        F.max(array_max("codes")).alias(PROGRESS),
        F.sum("hits").alias("hit_count"),
        F.sum(col("hits") - array_size_or_zero(col("codes"))).alias("unreadable_hits"),
    )


def stitch_split_visits(sessions: DataFrame) -> DataFrame:
    """Return one row per visit, dropping exact duplicates and aggregating fragments split at midnight.

    Rows are deduplicated by a hash of the whole row to avoid shuffling the hits array.
    """
    fragments = filter_identified_visits(sessions).select(
        VISITOR,
        "visitid",
        "date",
        is_first_visit().alias("is_first"),
        *(f"totals.{name}" for name in _SUMMED_TOTALS),
        hit_count().alias("hit_count"),
        max_action_code().alias(PROGRESS),
        row_digest().alias("digest"),
    )
    return (
        fragments.distinct()
        .groupBy(VISITOR, "visitid")
        .agg(
            count("*").alias("pieces"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (count_if("is_first") > 0).alias("is_first_visit"),
            *(F.sum(name).alias(name) for name in (*_SUMMED_TOTALS, "hit_count")),
            F.max(PROGRESS).alias(PROGRESS),
        )
    )
