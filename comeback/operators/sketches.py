"""Approximate metrics from bounded-size sketches, built from all rows without sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from comeback.functions.dates import has_valid_date, format_month, visit_month
from comeback.functions.figures import total
from comeback.functions.shapes import array_literal, melt
from comeback.functions.visits import has_visitor, is_conversion
from comeback.operators.evaluation import auc_from_counts
from comeback.operators.features import select_visit_features
from comeback.operators.labels import first_visits, return_buyers, with_label
from comeback.operators.lookups import Lookup
from comeback.operators.purchases import with_conversion_rate
from comeback.session import run_concurrently
from comeback.settings import AUDIENCE_SHARE, LABEL, VISITOR

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Quantiles stored per class in a score summary. The AUC error is at most 1 / quantiles + 2 / percentile accuracy.
_SUMMARY_QUANTILES = 1000


def daily_visitor_sketches(sessions: DataFrame) -> DataFrame:
    """Compute the exact session count and HyperLogLog sketches of visitors and purchasers for each day."""
    # Hash the IDs because the sketch ignores the empty string, which is a valid ID.
    visitor_hash = xxhash64(VISITOR)
    return (
        sessions.filter(has_visitor() & has_valid_date())
        .groupBy("date")
        .agg(
            count("*").alias("sessions"),
            hll_sketch_agg(visitor_hash, _HLL_LG_CONFIG_K).alias("visitors"),
            hll_sketch_agg(when(is_conversion(), visitor_hash), _HLL_LG_CONFIG_K).alias(
                "purchasers"
            ),
        )
    )


def estimate_conversion_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall conversion using only the output of ``daily_visitor_sketches``."""
    periods = melt(
        {"day": col("date"), "month": visit_month(), "all": lit("all")},
        "grain",
        "period",
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("visitors", "purchasers")
    ]
    counts = (
        daily_sketches.select("*", periods)
        .groupBy("grain", "period")
        .agg(F.sum("sessions").alias("sessions"), *estimates)
    )
    return with_conversion_rate(counts)


def estimate_engagement_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of first-visit time on site and page views, for return buyers and for other visitors."""
    measures = ("time_on_site", "pageviews")
    visits = with_label(
        select_visit_features(first_visits(sessions), measures, VISITOR),
        return_buyers(sessions),
    )
    unpivoted_df = visits.select(
        LABEL, melt({name: col(name) for name in measures}, "measure", "value")
    ).dropna()
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    summary = unpivoted_df.groupBy(LABEL, "measure").agg(
        lit(list(percentiles)).cast("array<long>").alias("pct"),
        count("*").alias("value_count"),
        quantiles.alias("quantile_value"),
    )
    exploded_df = summary.select(
        LABEL, "measure", "value_count", inline(arrays_zip("pct", "quantile_value"))
    )
    return exploded_df.select(*summary.columns)


def estimate_audience_cutoff(
    scores: DataFrame, by: Sequence[str], share: float = AUDIENCE_SHARE
) -> DataFrame:
    """Estimate the score cutoff for the top ``share`` without sorting, with exact row counts at and above it."""
    cutoffs = scores.groupBy(*by).agg(
        percentile_approx("prob", 1.0 - share, _PERCENTILE_ACCURACY).alias("cutoff")
    )
    prob, cutoff = col("prob"), col("cutoff")
    return (
        Lookup(cutoffs, by)
        .join(scores, "inner")
        .groupBy(*by)
        .agg(
            count("*").alias("visits"),
            F.max(cutoff).alias("cutoff"),
            count_if(prob > cutoff).alias("above_cutoff"),
            count_if(prob == cutoff).alias("at_cutoff"),
        )
    )


def monthly_score_summaries(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact row count and evenly spaced score quantiles per group, month and class.

    Unlike fixed bins, quantiles adapt to the score distribution, so the error bound always holds.
    """
    midpoints = array_literal(
        ((i + 0.5) / _SUMMARY_QUANTILES for i in range(_SUMMARY_QUANTILES)), "double"
    )
    return scores.groupBy(
        *by, format_month(col("scored_at")).alias("month"), LABEL
    ).agg(
        count("*").alias("rows"),
        percentile_approx("prob", midpoints, _PERCENTILE_ACCURACY).alias("quantiles"),
    )


def estimate_auc_from_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate monthly and overall AUC using only the output of ``monthly_score_summaries``.

    Each quantile represents an equal fraction of its class. It is weighted by the full class count to keep
    the weights integers, and the counts are rescaled at the end.
    """
    exploded_df = summaries.withColumn("period", explode(array("month", lit("all"))))
    exploded_df = exploded_df.withColumn("score", explode("quantiles"))
    weighted_counts = exploded_df.groupBy(*by, "period", "score").agg(
        total(when(col(LABEL) == 1, col("rows"))).alias("positives"),
        total(when(col(LABEL) == 0, col("rows"))).alias("negatives"),
    )
    rescaled_counts = {
        name: expr(f"{name} div {_SUMMARY_QUANTILES}")
        for name in ("visits", "positives")
    }
    return auc_from_counts(weighted_counts, [*by, "period"]).withColumns(
        rescaled_counts
    )


def find_heavy_hitters(
    keys_by_kind: Mapping[str, DataFrame], share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least ``share`` of the non-null rows in each single-column key DataFrame.

    The first pass keeps ``2 / share`` counters per task and has no false negatives. The second pass counts only
    those candidates exactly. Neither shuffles the distinct keys, of which there may be billions.
    """

    def count_candidates(kind: str) -> DataFrame:
        keys = keys_by_kind[kind].toDF("key").dropna()
        candidates = keys.freqItems(["key"], share / 2).first()[0]
        key_counts = keys.groupBy(
            when(col("key").isin(candidates), col("key")).alias("key_value")
        ).count()
        summary = key_counts.agg(
            F.sum("count").alias("total_count"),
            collect_list(
                struct("key_value", col("count").alias("estimated_count"))
            ).alias("candidates"),
        )
        return summary.select(
            lit(kind).alias("key_kind"), "total_count", inline("candidates")
        )

    spark = next(iter(keys_by_kind.values())).sparkSession
    candidate_counts = reduce(
        DataFrame.unionByName, run_concurrently(spark, count_candidates, keys_by_kind)
    )
    is_heavy_hitter = col("key_value").isNotNull() & (
        col("estimated_count") / col("total_count") >= share
    )
    return candidate_counts.filter(is_heavy_hitter).select(
        "key_kind", "key_value", "total_count", "estimated_count"
    )
