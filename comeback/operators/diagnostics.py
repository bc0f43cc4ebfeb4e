"""Feature diagnostics for use before and after training: predictive signal, correlation and drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from comeback.functions.figures import total
from comeback.functions.shapes import melt, record
from comeback.operators.features import NUMBER_FEATURES, RICH_FEATURES
from comeback.settings import LABEL, SPLITS
from comeback.sources.workspace import materialize

# Added to each bucket's row count to keep the PSI finite when a bucket is missing from one split.
_SMOOTHING_ROWS = 0.5


def feature_buckets() -> Column:
    """Unpivot to one row per ``feature`` with its value as a string ``bucket``; bin time on site by minute."""
    values = {name: col(name) for name in RICH_FEATURES}
    values["time_on_site"] = expr(
        "time_on_site div 60 - cast(time_on_site % 60 < 0 as int)"
    )
    return melt(
        {name: value.cast("string") for name, value in values.items()},
        "feature",
        "bucket",
    )


def return_rate_by_feature(features: DataFrame) -> DataFrame:
    """Compute the return-purchase rate for each feature bucket and its lift over the overall rate."""
    bucket_counts = materialize(
        features.select(LABEL, feature_buckets())
        .groupBy("feature", "bucket")
        .agg(count("*").alias("visits"), F.sum(LABEL).alias("buyers"))
    )
    base_rate = bucket_counts.agg(try_divide(F.sum("buyers"), F.sum("visits"))).first()[
        0
    ]
    rate = try_divide("buyers", "visits")
    return bucket_counts.withColumns(
        {"return_rate": rate, "lift": try_divide(rate, lit(base_rate).cast("double"))}
    )


def feature_correlations(
    features: DataFrame, columns: Sequence[str] = (*sorted(NUMBER_FEATURES), LABEL)
) -> DataFrame:
    """Compute pairwise Pearson correlations in one aggregation, using rows where both columns are non-null."""

    def correlation_struct(col_a: str, col_b: str) -> Column:
        both_not_null = col(col_a).isNotNull() & col(col_b).isNotNull()
        x = when(both_not_null, col(col_a))
        y = when(both_not_null, col(col_b))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
        return record(
            column_a=col_a,
            column_b=col_b,
            pair_rows=count(x),
            correlation=when(both_vary, coefficient),
        )

    pairs = array(
        *(correlation_struct(col_a, col_b) for col_a, col_b in combinations(columns, 2))
    )
    return features.agg(pairs.alias("pairs")).select(inline("pairs"))


def feature_drift(features: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training split and each later split.

    With smoothed counts a (expected) and b (actual), PSI is the b-weighted mean of ln(b / a) minus its a-weighted
    mean. This form needs no precomputed totals, so it takes a single aggregation over the buckets.
    """
    baseline, *later_splits = SPLITS
    bucket_counts = (
        features.select("data_split", feature_buckets())
        .groupBy("feature", "bucket")
        .agg(*(count_if(col("data_split") == split).alias(split) for split in SPLITS))
        .select(
            "feature",
            baseline,
            melt({split: col(split) for split in later_splits}, "data_split", "rows"),
        )
        .filter(col(baseline) + col("rows") > 0)
    )
    expected = col(baseline) + _SMOOTHING_ROWS
    actual = col("rows") + _SMOOTHING_ROWS
    log_ratio = log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    return (
        bucket_counts.groupBy("data_split", "feature")
        .agg(
            count("*").alias("buckets"),
            total(when(col(baseline) == 0, col("rows"))).alias("unseen_rows"),
            greatest(psi, lit(0.0)).alias("psi"),
            ((F.sum(baseline) > 0) & (F.sum("rows") > 0)).alias("both_have_rows"),
        )
        .filter("both_have_rows")
        .drop("both_have_rows")
    )
