"""Exact ranks and running totals over groups of any size.

A window function sorts each group in one task. Here the rows are range-partitioned on the full sort key, so a
large group, or a long run of tied scores, spans many tasks. Each task processes its own range bucket, and a table
of per-bucket aggregates supplies the contribution of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from comeback.operators.lookups import Lookup
from comeback.session import get_shuffle_partitions
from comeback.sources.workspace import materialize

RANGE_BUCKET = "_slice"
_GROUP_KEY = "_group"


def assign_range_buckets(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition by group and sort key, and store the partition ID in ``RANGE_BUCKET``.

    Every action resamples the range boundaries, so a plan that reads the result twice must materialize it.
    """
    return df.repartitionByRange(*by, *order_by).withColumn(
        RANGE_BUCKET, spark_partition_id()
    )


def repartition_by_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Repartition by bucket ID for a window or aggregation. Hash partitioning would put several buckets in one task."""
    return bucketed_df.repartitionById(
        get_shuffle_partitions(bucketed_df.sparkSession), RANGE_BUCKET
    )


def sum_preceding(column: str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    size_col: str,
) -> DataFrame:
    """Add each row's 1-based position in its group as ``rank_col`` and the group's row count as ``size_col``."""
    sorted_df = assign_range_buckets(df, by, order_by).sortWithinPartitions(
        *by, *order_by
    )
    bucketed_df = _materialize_buckets(
        sorted_df.withColumn("_place", monotonically_increasing_id()), by
    )
    bucket_stats = bucketed_df.groupBy(_GROUP_KEY, RANGE_BUCKET).agg(
        count("*").alias("rows"), F.min("_place").alias("start")
    )
    rank_offset = sum_preceding("rows", _cross_bucket_window()) - col("start") + 1
    joined_df = _join_bucket_aggregates(
        bucketed_df,
        bucket_stats,
        {
            "_shift": rank_offset,
            size_col: F.sum("rows").over(Window.partitionBy(_GROUP_KEY)),
        },
    )
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(rank_col), size_col
    )


def with_running_sums(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """For each column ``c``, add the sums ``c_before`` (the group's preceding rows) and ``c_total`` (the whole group)."""
    bucketed_df = _materialize_buckets(assign_range_buckets(df, by, order_by), by)
    bucket_stats = bucketed_df.groupBy(_GROUP_KEY, RANGE_BUCKET).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    bucket_offsets = {
        f"_earlier_{name}": sum_preceding(name, _cross_bucket_window())
        for name in columns
    }
    totals = {
        f"{name}_total": F.sum(name).over(Window.partitionBy(_GROUP_KEY))
        for name in columns
    }
    preceding_sums = [
        (
            col(f"_earlier_{name}")
            + sum_preceding(name, _within_bucket_window(order_by))
        ).alias(f"{name}_before")
        for name in columns
    ]
    return repartition_by_bucket(
        _join_bucket_aggregates(bucketed_df, bucket_stats, bucket_offsets | totals)
    ).select(*df.columns, *preceding_sums, *totals)


def with_running_max(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], column: str
) -> DataFrame:
    """Replace ``column`` with its running maximum within the group, including the current row."""
    bucketed_df = _materialize_buckets(assign_range_buckets(df, by, order_by), by)
    bucket_stats = bucketed_df.groupBy(_GROUP_KEY, RANGE_BUCKET).agg(
        F.max(column).alias(column)
    )
    cross_bucket_max = F.max(column).over(
        _cross_bucket_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    within_bucket_max = F.max(column).over(
        _within_bucket_window(order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = repartition_by_bucket(
        _join_bucket_aggregates(
            bucketed_df, bucket_stats, {"_earlier": cross_bucket_max}
        )
    )
    return joined_df.withColumn(column, greatest("_earlier", within_bucket_max)).select(
        *df.columns
    )


def aggregate_preceding_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    sums: Collection[str] = (),
    maxima: Collection[str] = (),
) -> DataFrame:
    """Replace the named columns with their sum (0 if empty) or maximum (null if empty) over the group's preceding rows.

    Only a group that continues from an earlier bucket needs a carry-over value. Each bucket has at most one such
    group, so the carry-over table stays small regardless of the number of groups.
    """
    bucketed_df = _materialize_buckets(assign_range_buckets(df, by, order_by), by)
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    bucket_stats = bucketed_df.groupBy(_GROUP_KEY, RANGE_BUCKET).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )

    def aggregate_preceding(window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return struct(
            *(
                agg_func(name).over(preceding_window).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )

    carry_over = when(
        row_number().over(_cross_bucket_window()) > 1,
        aggregate_preceding(_cross_bucket_window()),
    ).alias("_carried")
    joined_df = Lookup(
        bucket_stats.select(_GROUP_KEY, RANGE_BUCKET, carry_over).dropna(),
        [_GROUP_KEY, RANGE_BUCKET],
    ).join(bucketed_df)
    within_bucket = col("_near")
    cross_bucket = col("_carried")
    sum_exprs = {
        name: zeroifnull(within_bucket[name]) + zeroifnull(cross_bucket[name])
        for name in sums
    }
    max_exprs = {
        name: greatest(within_bucket[name], cross_bucket[name]) for name in maxima
    }
    windowed_df = repartition_by_bucket(joined_df).withColumn(
        "_near", aggregate_preceding(_within_bucket_window(order_by))
    )
    return windowed_df.withColumns(sum_exprs | max_exprs).select(*df.columns)


def _materialize_buckets(bucketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize the bucket assignments. The group key is a struct so that joins on its fields are null-safe."""
    return materialize(
        bucketed_df.withColumn(_GROUP_KEY, struct(*by) if by else lit(0))
    )


def _cross_bucket_window() -> WindowSpec:
    return Window.partitionBy(_GROUP_KEY).orderBy(RANGE_BUCKET)


def _within_bucket_window(order_by: Sequence[Column]) -> WindowSpec:
    return Window.partitionBy(_GROUP_KEY, RANGE_BUCKET).orderBy(*order_by)


def _join_bucket_aggregates(
    bucketed_df: DataFrame, bucket_stats: DataFrame, agg_exprs: dict[str, Column]
) -> DataFrame:
    bucket_aggregates = bucket_stats.select(
        _GROUP_KEY,
        RANGE_BUCKET,
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    return Lookup(bucket_aggregates, [_GROUP_KEY, RANGE_BUCKET]).join(
        bucketed_df, "inner"
    )
