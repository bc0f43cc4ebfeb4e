"""Explode sessions into hits or product lines. Null or empty arrays yield no rows; a null element yields one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, explode, inline, posexplode

from comeback.functions.visits import action_types


def hits(sessions: DataFrame, *keep_cols: str, actions: str | None = None) -> DataFrame:
    """Return one row per hit with ``keep_cols``, a 1-based ``hit_index`` and ``action_type``.

    ``actions`` optionally names an array column that already holds the hits' action types.
    """
    hits_df = sessions.select(
        *keep_cols,
        posexplode(actions or action_types()).alias("hit_index", "action_type"),
    )
    return hits_df.withColumn("hit_index", col("hit_index").cast("long") + 1)


def product_lines(sessions: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per product line with ``keep_cols`` and the four product fields."""
    hits_df = sessions.select(*keep_cols, explode("hits.product").alias("lines"))
    return hits_df.select(*keep_cols, inline("lines"))


def product_lines_with_position(sessions: DataFrame, *keep_cols: str) -> DataFrame:
    """Like ``product_lines``, but include the 1-based hit and product indexes and the hit's action type."""
    zipped_hits = arrays_zip(
        action_types().alias("action_type"), col("hits.product").alias("lines")
    )
    hits_df = sessions.select(
        *keep_cols, posexplode(zipped_hits).alias("hit_index", "hit")
    )
    lines_df = hits_df.select(
        *keep_cols,
        "hit_index",
        "hit.action_type",
        posexplode("hit.lines").alias("product_index", "line"),
    )
    index_cols = [
        (col(name).cast("long") + 1).alias(name)
        for name in ("hit_index", "product_index")
    ]
    return lines_df.select(*keep_cols, *index_cols, "action_type", "line.*")
