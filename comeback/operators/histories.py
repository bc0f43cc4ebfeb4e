"""Point-in-time visitor history features and channel attribution for purchases.

Both process each visitor's visits chronologically. The data can be heavily skewed towards one visitor, so the
ordered rows are range-partitioned across tasks instead of using one window partition per visitor.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from comeback.functions.figures import MICRO, indicator, total
from comeback.functions.shapes import explode_structs, melt, record
from comeback.functions.visits import max_action_code, is_purchase, visit_revenue
from comeback.operators.lookups import Lookup
from comeback.operators.ordering import aggregate_preceding_rows
from comeback.operators.visits import filter_identified_visits, row_digest
from comeback.settings import VISITOR

RECENT_DAYS = 30


def visitor_history(sessions: DataFrame) -> DataFrame:
    """Return one row per visit with a ``bought`` flag and aggregates over the visitor's strictly earlier visits.

    Each visit emits three events: a read of the running aggregates at its start time, an update to them, and an
    expiry that decrements the recent visit count 30 days later. Reads sort first on equal timestamps, so visits
    with the same start time exclude each other, and a visit exactly 30 days earlier still counts as recent.
    """
    visits = (
        _visits_with_start_time(sessions)
        .groupBy(VISITOR, "visitid")
        .agg(
            F.min("visitstarttime").alias("start"),
            F.max(indicator(is_purchase())).alias("bought"),
            F.max(max_action_code()).alias("progress"),
        )
    )
    start = col("start")
    recent_visits_col = f"visits_last_{RECENT_DAYS}_days"
    sums = {"prior_visits": 1, "prior_purchases": col("bought"), recent_visits_col: 1}
    maxima = {
        "visit": start,
        "purchase": when(col("bought") == 1, start),
        "prior_progress": col("progress"),
    }
    null_fields = dict.fromkeys(sums | maxima)
    events = (
        record(moment=start, is_change=False, **null_fields),
        record(moment=start, is_change=True, **sums, **maxima),
        record(
            moment=start + lit(timedelta(RECENT_DAYS)),
            is_change=True,
            **null_fields | {recent_visits_col: -1},
        ),
    )
    order_cols = [col(name) for name in ("moment", "is_change", "visitid")]
    events_df = visits.select(VISITOR, "visitid", "bought", explode_structs(events))
    cumulative_df = aggregate_preceding_rows(
        events_df, [VISITOR], order_cols, sums, maxima
    )

    def seconds_since(timestamp_col: str) -> Column:
        return (
            (col("moment") - col(timestamp_col))
            .cast("long")
            .alias(f"seconds_since_{timestamp_col}")
        )

    return cumulative_df.filter(~col("is_change")).select(
        VISITOR,
        "visitid",
        "bought",
        *sums,
        seconds_since("visit"),
        seconds_since("purchase"),
        "prior_progress",
    )


def attribute_purchases(sessions: DataFrame) -> DataFrame:
    """Attribute purchases and revenue to channels using the ``first_touch``, ``last_touch`` and ``linear`` models.

    A conversion path covers the visits after a visitor's previous purchase, up to and including the converting
    visit. Each visit takes the channel of its earliest row, and exact duplicate rows are counted once. Only buyers'
    visits are shuffled.
    """
    valid_sessions = _visits_with_start_time(sessions)
    buyers = Lookup(
        valid_sessions.filter(is_purchase()).select(VISITOR).distinct(), [VISITOR]
    )
    projected_df = valid_sessions.select(
        VISITOR,
        "visitid",
        struct("visitstarttime", "channelgrouping").alias("arrival"),
        indicator(is_purchase()).alias("bought"),
        visit_revenue().alias("micros"),
        # Only revenue is summed, so only rows with revenue need a hash for deduplication.
        when(visit_revenue().isNotNull(), row_digest()).alias("digest"),
    )
    visits = (
        buyers.matching(projected_df)
        .distinct()
        .groupBy(VISITOR, "visitid")
        .agg(
            F.min("arrival").alias("arrival"),
            F.max("bought").alias("bought"),
            total("micros").alias("micros"),
        )
    )
    visits = visits.select(
        VISITOR, "visitid", "arrival.*", "bought", "micros", col("bought").alias("path")
    )
    order_cols = [col("visitstarttime"), col("visitid")]
    visits_with_path_id = aggregate_preceding_rows(
        visits, [VISITOR], order_cols, sums=["path"]
    )
    touches = visits_with_path_id.groupBy(VISITOR, "path", "channelgrouping").agg(
        count("*").alias("touches"),
        F.min(struct(*order_cols)).alias("earliest"),
        F.max(when(col("bought") == 1, col("micros"))).alias("micros"),
    )
    path_window = Window.partitionBy(VISITOR, "path")
    credits = {
        "first_touch": (col("earliest") == F.min("earliest").over(path_window)).cast(
            "double"
        ),
        "last_touch": col("micros").isNotNull().cast("double"),
        "linear": col("touches") / F.sum("touches").over(path_window),
    }
    revenue = (F.max("micros").over(path_window) * MICRO).cast("double")
    converted_df = touches.withColumns(credits | {"revenue": revenue}).filter(
        col("revenue").isNotNull()
    )
    return (
        converted_df.select(
            "channelgrouping",
            "revenue",
            melt(
                {name: converted_df[name] for name in credits}, "attribution", "credit"
            ),
        )
        .filter(col("credit") > 0)
        .groupBy("attribution", "channelgrouping")
        .agg(
            F.sum("credit").alias("purchases"),
            F.sum(col("credit") * col("revenue")).alias("revenue"),
        )
    )


def _visits_with_start_time(sessions: DataFrame) -> DataFrame:
    return filter_identified_visits(sessions).filter(col("visitstarttime").isNotNull())
