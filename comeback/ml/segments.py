"""Train a separate small logistic regression model per segment, such as per country.

All segments are fitted in one Spark ML regression, each with its own intercept and weights. No weights are shared,
so the joint optimum is also each segment's optimum, and no segment's rows need to be shuffled into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add, mul, or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    map_from_arrays,
    nullif,
    stddev_pop,
    struct,
)

from comeback.functions.figures import log_loss_from_log_odds
from comeback.ml.model import (
    INTERCEPT,
    MAX_TERMS,
    NUMBER,
    LogisticModel,
    Term,
    collect_terms,
)
from comeback.ml.store import ModelNotFoundError
from comeback.ml.training import absurd_beyond, check_convergence
from comeback.operators.lookups import Lookup
from comeback.session import run_concurrently, create_small_df
from comeback.settings import LABEL
from comeback.sources.workspace import materialize

# The optimizer minimizes the mean loss across segments, which can mask poor convergence in a single segment.
TOLERANCE = 1e-8
MAX_ITERATIONS = 250

_FAN_OUT = 8


def train_segment_models(
    df: DataFrame,
    segment_col: str,
    features: Sequence[str],
    min_per_class: int = 5,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Return one row per segment, with a fitted model if both classes have at least ``min_per_class`` rows.

    The string column ``segment_col`` and the numeric ``features`` must not contain nulls. Duplicate rows are first
    aggregated into weighted patterns. Raises ``ValueError`` if the joint regression exceeds ``max_terms`` weights.
    """
    patterns = materialize(
        df.groupBy(col(segment_col).alias("segment"), LABEL, *features).count()
    )
    segment_stats = patterns.groupBy("segment").agg(
        F.sum("count").alias("training_rows"),
        F.sum(col("count") * col(LABEL)).alias("positives"),
        array(*map(absurd_beyond, features)).alias("bounds"),
    )
    minority_count = least("positives", col("training_rows") - col("positives"))
    segment_stats = Lookup(
        segment_stats.withColumn("trained", minority_count >= min_per_class),
        ["segment"],
    )
    train_df = segment_stats.join(patterns, "inner").filter("trained")
    train_df = train_df.withColumn("share", col("count") / col("training_rows"))

    # Extreme outliers make the other values nearly indistinguishable, so the optimizer can miss their trend. Fit
    # affected segments both with and without outliers, and keep the weights with the lower loss on all their rows.
    magnitudes = (F.abs(col(name).cast("double")) for name in features)
    is_outlier = reduce(
        or_, (magnitude > col("bounds")[i] for i, magnitude in enumerate(magnitudes))
    )
    inliers_df = train_df.filter(
        array_max("bounds").isNotNull() & ~coalesce(is_outlier, lit(False))
    )
    blocks_df = train_df.withColumn("whole", lit(True)).unionByName(
        inliers_df.withColumn("whole", lit(False))
    )
    fits_df = _select_best_fits(
        train_df, _fit_blocks(blocks_df, features, max_terms), features
    )
    return segment_stats.rows.join(fits_df, "segment", "left").select(
        col("segment").alias(segment_col),
        "training_rows",
        "positives",
        "trained",
        "intercept",
        map_from_arrays(lit(list(features)), "weights").alias("weights"),
        "log_loss",
    )


def get_segment_model(
    models_df: DataFrame, segment_col: str, value: str
) -> LogisticModel:
    """Look up one segment's model in the output of ``train_segment_models``."""
    row = models_df.filter((col(segment_col) == value) & col("trained")).first()
    if row is None:
        raise ModelNotFoundError(f"no model was trained for {segment_col} {value!r}")
    intercept = Term(
        INTERCEPT,
        INTERCEPT,
        None,
        row.training_rows,
        row.positives,
        None,
        row.intercept,
    )
    numeric_terms = (
        Term(NUMBER, name, weight=weight)
        for name, weight in sorted(row.weights.items())
    )
    return LogisticModel((intercept, *numeric_terms), loss_history=(row.log_loss,))


def _fit_blocks(df: DataFrame, features: Sequence[str], max_terms: int) -> DataFrame:
    """Fit an ``intercept`` and ``weights``, in original units, for each block of rows. Blocks are weighted equally."""
    spark = df.sparkSession
    keys = ["segment", "whole"]
    terms_per_block = len(features) + 1
    stddevs = (
        coalesce(nullif(stddev_pop(name), lit(0)), lit(1.0)) for name in features
    )
    stats_df = df.groupBy(*keys).agg(
        array(*map(avg, features)).alias("means"), array(*stddevs).alias("spreads")
    )
    blocks = sorted(collect_terms(stats_df, max_terms, terms_per_block))
    blocks_df = create_small_df(
        spark,
        ((block_id, *block) for block_id, block in enumerate(blocks)),
        "number int, segment string, whole boolean, means array<double>, spreads array<double>",
    )
    # Standardize within each block, because the optimizer needs all blocks' weights on the same scale.
    inputs = {"one": lit(1.0)} | {
        name: (col(name) - col("means")[i]) / col("spreads")[i]
        for i, name in enumerate(features)
    }
    scaled_df = df.join(broadcast(blocks_df), keys).withColumns(inputs)
    # Declare an extra category: with only one, the block ID would be treated as a numeric feature.
    scaled_df = scaled_df.withMetadata(
        "number", {"ml_attr": {"type": "nominal", "num_vals": len(blocks) + 1}}
    )
    assembled_df = VectorAssembler(
        inputCols=list(inputs), outputCol="inputs"
    ).transform(scaled_df)
    vectors_df = Interaction(
        inputCols=["number", "inputs"], outputCol="features"
    ).transform(assembled_df)
    vectors_df = materialize(vectors_df.select(LABEL, "share", "features", "number"))
    fits = []
    for block_id, (intercept, *scaled_weights) in _solve_blocks(
        vectors_df, len(blocks), terms_per_block
    ):
        block = blocks[block_id]
        weights = [
            weight / stddev for weight, stddev in zip(scaled_weights, block.spreads)
        ]
        fits.append(
            (block.segment, intercept - sum(map(mul, weights, block.means)), weights)
        )
    return create_small_df(
        spark, fits, "segment string, intercept double, weights array<double>"
    )


def _solve_blocks(
    vectors_df: DataFrame, num_blocks: int, terms_per_block: int
) -> Iterator[tuple[int, list[float]]]:
    """Yield each block's ID with its intercept and weights in standardized units.

    A nearly separable block slows convergence for every block fitted with it. Groups that do not converge are
    therefore split and refitted until each one converges or contains a single block.
    """
    estimator = LogisticRegression(
        labelCol=LABEL, weightCol="share", maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )

    def fit_group(block_ids: range) -> LogisticRegressionModel:
        return estimator.copy().fit(
            vectors_df.filter(col("number") % block_ids.step == block_ids.start)
        )

    groups = [range(num_blocks)] if num_blocks else []
    while groups:
        results = zip(
            groups, run_concurrently(vectors_df.sparkSession, fit_group, groups)
        )
        groups = []
        for block_ids, spark_model in results:
            if (
                len(block_ids) > 1
                and spark_model.summary.totalIterations >= MAX_ITERATIONS
            ):
                groups += filter(
                    None, (block_ids[start::_FAN_OUT] for start in range(_FAN_OUT))
                )
                continue
            check_convergence(spark_model)
            weights = (
                spark_model.coefficients.toArray().reshape(-1, terms_per_block).tolist()
            )
            yield from (
                (i, [spark_model.intercept + weights[i][0], *weights[i][1:]])
                for i in block_ids
            )


def _select_best_fits(
    patterns: DataFrame, fits_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Select each segment's fit with the lowest ``log_loss`` on all its rows.

    The number of fits has already been checked, so ``fits_df`` is safe to broadcast.
    """
    log_odds = reduce(
        add,
        (col(name) * col("weights")[i] for i, name in enumerate(features)),
        col("intercept"),
    )
    loss = F.sum(log_loss_from_log_odds(log_odds, col(LABEL)) * col("share")).alias(
        "log_loss"
    )
    losses_df = (
        patterns.join(broadcast(fits_df.distinct()), "segment")
        .groupBy(*fits_df.columns)
        .agg(loss)
    )
    best_fit = F.min(struct("log_loss", "intercept", "weights")).alias("best")
    return losses_df.groupBy("segment").agg(best_fit).select("segment", "best.*")
