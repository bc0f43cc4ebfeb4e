"""Bootstrap confidence intervals for audience lift, resampled at the visitor level.

A visitor's contribution to lift depends only on their label, visit count and number of visits in the audience.
Visitors with identical values are grouped into one profile, and each resample is a multinomial draw over the
profiles. The scored table is therefore read once, regardless of the number of resamples.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from comeback.functions.figures import total
from comeback.operators.targeting import audience_metric_columns, in_audience
from comeback.settings import AUDIENCE_SHARE, LABEL, VISITOR
from comeback.sources.schemas import INTEGER, struct
from comeback.sources.workspace import materialize

_COUNT_COLUMNS = ["visits", "buyers", "audience_size", "audience_buyers"]
_NUM_BLOCKS = 16
_OBSERVED_SAMPLE_ID = -1


def bootstrap_lift(
    ranked_df: DataFrame,
    group_cols: Sequence[str],
    share: float = AUDIENCE_SHARE,
    confidence: float = 0.95,
    num_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return ``visits``, ``lift`` and its bounds ``lift_low`` and ``lift_high`` per group. Deterministic per seed."""
    is_targeted = in_audience(share)
    visitor_counts = ranked_df.groupBy(*group_cols, VISITOR).agg(
        count("*").alias("visits"),
        total(LABEL).alias("buyers"),
        count_if(is_targeted).alias("audience_size"),
        total(when(is_targeted, col(LABEL))).alias("audience_buyers"),
    )
    profiles = visitor_counts.groupBy(*group_cols, *_COUNT_COLUMNS).agg(
        count("*").alias("visitors")
    )
    profiles = materialize(
        profiles.withColumn("block", pmod(F.hash(*_COUNT_COLUMNS), _NUM_BLOCKS))
    )

    # Each block is resampled independently but needs the visitor counts of all blocks, so replicate them.
    sizes = profiles.groupBy(*group_cols, col("block").alias("other_block")).agg(
        F.sum("visitors").alias("size")
    )
    replicated_sizes = sizes.withColumn(
        "block", explode(sequence(lit(0), lit(_NUM_BLOCKS - 1)))
    )
    keys = [*group_cols, "block"]

    def resample_cogroup(
        key: tuple, profiles_pdf: pd.DataFrame, sizes_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        block_sizes = np.zeros(_NUM_BLOCKS, dtype=np.int64)
        block_sizes[sizes_pdf["other_block"]] = sizes_pdf["size"]
        resampled = _resample_block(
            profiles_pdf, int(key[-1]), block_sizes, num_resamples, seed
        )
        return resampled.assign(**dict(zip(group_cols, key)))

    schema = StructType(
        [
            *profiles.select(*group_cols).schema,
            *struct(resample=INTEGER, **dict.fromkeys(_COUNT_COLUMNS, INTEGER)),
        ]
    )
    resampled = (
        profiles.groupBy(*keys)
        .cogroup(replicated_sizes.groupBy(*keys))
        .applyInPandas(resample_cogroup, schema)
    )
    totals = resampled.groupBy(*group_cols, "resample").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )

    is_observed = col("resample") == _OBSERVED_SAMPLE_ID
    resampled_lift = when(~is_observed, col("lift"))
    tail_prob = (1 - confidence) / 2
    return (
        totals.select("*", *audience_metric_columns())
        .groupBy(*group_cols)
        .agg(
            F.max(when(is_observed, col("visits"))).alias("visits"),
            F.max(when(is_observed, col("lift"))).alias("lift"),
            percentile(resampled_lift, tail_prob).alias("lift_low"),
            percentile(resampled_lift, 1 - tail_prob).alias("lift_high"),
        )
    )


def _resample_block(
    profiles: pd.DataFrame,
    block_id: int,
    block_sizes: np.ndarray,
    num_resamples: int,
    seed: int,
) -> pd.DataFrame:
    """Compute one block's partial counts for the observed sample and for each resample.

    The shared seed gives every task the same allocation of draws to blocks, so each resample has exactly as
    many visitors as the observed sample.
    """
    if profiles.empty:
        return pd.DataFrame(columns=["resample", *_COUNT_COLUMNS], dtype="int64")
    profiles = profiles.sort_values(_COUNT_COLUMNS)
    observed = profiles["visitors"].to_numpy()
    num_visitors = block_sizes.sum()
    allocation = np.random.default_rng([seed, _NUM_BLOCKS]).multinomial(
        num_visitors, block_sizes / num_visitors, num_resamples
    )
    draws = np.random.default_rng([seed, block_id]).multinomial(
        allocation[:, block_id], observed / observed.sum()
    )
    counts = np.vstack([observed, draws]) @ profiles[_COUNT_COLUMNS].to_numpy()
    return pd.DataFrame(counts, columns=_COUNT_COLUMNS).assign(
        resample=np.arange(_OBSERVED_SAMPLE_ID, num_resamples)
    )
