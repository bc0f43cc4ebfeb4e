"""Utilities for combining single-row summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several summaries, each with at most one row, into exactly one row.

    A union followed by an aggregation avoids a join, and an empty summary yields nulls instead of dropping the row.
    """
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
