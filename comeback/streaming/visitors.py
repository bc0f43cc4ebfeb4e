"""Conversion metrics and labels maintained incrementally from a stream of sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from comeback.functions.figures import indicator
from comeback.functions.visits import (
    has_visitor,
    is_conversion,
    is_first_visit,
    is_return_purchase,
)
from comeback.operators.purchases import with_conversion_rate
from comeback.settings import LABEL, VISITOR
from comeback.sources.tables import KeyedTable
from comeback.streaming.live import LiveTable, deduplicate_stream, build_upsert_writer


def daily_conversion(sessions: DataFrame, folder: str) -> LiveTable:
    """Compute exact session, visitor and purchaser counts and the conversion rate per UTC day and channel.

    Every row counts as a session, while visitors and purchasers are deduplicated within each group before being
    counted. Each batch therefore processes only its own rows, and a late row simply updates the counts for its day.
    """
    group_keys = ["visit_day", "channelgrouping"]
    valid_df = sessions.filter(has_visitor() & col("visitstarttime").isNotNull())
    valid_df = valid_df.withColumn("visit_day", col("visitstarttime").cast("date"))
    metric_names = when(is_conversion(), lit(["visitors", "purchasers"])).otherwise(
        lit(["visitors"])
    )
    visitor_events = valid_df.select(
        *group_keys, VISITOR, explode(metric_names).alias("counts_as")
    )
    events = deduplicate_stream(
        visitor_events, visitor_events.columns, many_keys=True
    ).drop(VISITOR)
    events = events.unionByName(
        valid_df.select(*group_keys, lit("sessions").alias("counts_as"))
    )
    counts = [
        count_if(col("counts_as") == name).alias(name)
        for name in ("sessions", "visitors", "purchasers")
    ]
    metrics = with_conversion_rate(events.groupBy(*group_keys).agg(*counts))
    table = KeyedTable(sessions.sparkSession, f"{folder}/daily_conversion", group_keys)
    return LiveTable(
        sessions.sparkSession, folder, build_upsert_writer(metrics, table), table.read
    )


def build_live_return_labels(sessions: DataFrame, folder: str) -> LiveTable:
    """Maintain each visitor's session count, label, first visit date and first return purchase date.

    The state holds four values per visitor, regardless of how many sessions they have.
    """
    date = col("date")
    labels = (
        sessions.filter(has_visitor())
        .groupBy(VISITOR)
        .agg(
            count("*").alias("sessions"),
            F.max(indicator(is_return_purchase())).alias(LABEL),
            F.min(when(is_first_visit(), date)).alias("first_visit_date"),
            F.min(when(is_return_purchase(), date)).alias("first_purchase_date"),
        )
    )
    table = KeyedTable(sessions.sparkSession, f"{folder}/live_labels", [VISITOR])
    return LiveTable(
        sessions.sparkSession, folder, build_upsert_writer(labels, table), table.read
    )
