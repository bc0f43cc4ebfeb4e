"""Sample a corpus to meet target token shares by source, language and topic simultaneously, in pure Spark SQL.

Documents are aggregated into cells, one per combination of values. Iterative proportional fitting (raking) then
scales the cell weights to each marginal in turn until they converge. A cell's weight, capped at 1, is the sampling
probability of its documents. Only the aggregated cells are shuffled, so a dominant source does not cause skew.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from comeback.functions.shapes import named
from comeback.llm.frames import WORD_PATTERN, find_all
from comeback.operators.lookups import Lookup
from comeback.sources.workspace import materialize

log = logging.getLogger(__name__)

_SWEEPS_PER_JOB = 5
# Without a cap, the weight of a fully sampled cell that is still below target would grow without bound.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Marginal:
    """Target shares of the sampled tokens for each value of a column. Null is treated as a regular value.

    By default, a value's share is proportional to its token count raised to ``power``: 1 keeps the current
    distribution and 0 makes it uniform. The combined share of the values listed in ``weights`` is redistributed in
    those proportions. A weight of 0 excludes a value, and listed values missing from the corpus are ignored.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    power: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.power <= 1 or not all(
            0 <= weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                "a power lies between 0 and 1, and weights are finite and not negative"
            )


@dataclass(frozen=True)
class MixtureConfig:
    """Target marginals and raking settings for sampling a ``budget`` fraction of all tokens.

    Raking converges when a sweep changes no probability by more than ``tolerance``. Documents are never upsampled, so
    a value with fewer tokens than its target is kept in full. This logs a warning, as do conflicting targets.
    Each task rakes about ``cells_per_task`` cells regardless of skew; this affects the query plan but not the result.
    """

    marginals: Sequence[Marginal]
    budget: float = 0.5
    seed: int = 0
    tolerance: float = 1e-6
    max_sweeps: int = 100
    cells_per_task: int = 1_000_000

    def __post_init__(self) -> None:
        if not self.marginals or not 0 < self.budget <= 1 or self.max_sweeps < 1:
            raise ValueError(
                "a mixture needs a marginal, a sweep, and a budget above 0 and at most 1"
            )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, approximating the token count without a tokenizer."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def keyword_topic(text: Column, num_topics: int = 8, min_letters: int = 7) -> Column:
    """Derive a topic id by hashing the text's most frequent long word, for corpora without topic labels.

    Ties are broken by the smallest hash. Texts without a long word get topic 0.
    """

    def find_mode(sorted_hashes: Column) -> Column:
        def update_state(state: Column, word_hash: Column) -> Column:
            run_length = when(word_hash == state["last"], state["run"] + 1).otherwise(1)
            mode = when(run_length > state["most"], word_hash).otherwise(state["best"])
            return build_state(
                word_hash, run_length, mode, greatest(run_length, state["most"])
            )

        return aggregate(
            sorted_hashes, build_state(zero, lit(0), zero, lit(0)), update_state
        )["best"]

    def build_state(
        last_hash: Column, run_length: Column, mode: Column, mode_count: Column
    ) -> Column:
        return struct(
            last_hash.alias("last"),
            run_length.alias("run"),
            mode.alias("best"),
            mode_count.alias("most"),
        )

    zero = lit(0).cast("long")
    hashes = transform(
        find_all(text, rf"\p{{L}}{{{min_letters},}}"),
        lambda word: xxhash64(lower(word)),
    )
    return pmod(find_mode(sort_array(hashes)), lit(num_topics)).cast("int")


def rake_probabilities(
    documents: DataFrame, config: MixtureConfig, tokens_column: str = "n_tokens"
) -> DataFrame:
    """Return ``tokens`` and sampling ``probability`` for each ``cell`` (struct of marginal values) that has tokens."""
    token_counts = documents.select(
        _cell_key(config), greatest(named(tokens_column), lit(0)).alias("tokens")
    )
    cells = (
        token_counts.groupBy("cell")
        .agg(F.sum("tokens").cast("double").alias("tokens"))
        .filter(col("tokens") > 0)
    )
    cells = materialize(cells)
    num_partitions = max(math.ceil(cells.count() / config.cells_per_task), 1)
    raked = cells.withColumn("weight", lit(config.budget))
    for index, marginal in enumerate(config.marginals):
        targets = Lookup(
            _compute_token_targets(
                cells.coalesce(num_partitions), marginal, config.budget
            ),
            ["value"],
        )
        raked = targets.join(
            raked.withColumn("value", _marginal_key(marginal)), "inner"
        ).drop("value")
        raked = raked.withColumnRenamed("target", f"target_{index}")
    for _ in range(0, config.max_sweeps, _SWEEPS_PER_JOB):
        raked = raked.coalesce(num_partitions)
        for _ in range(_SWEEPS_PER_JOB):
            raked = _run_raking_sweep(raked, config, fit_one_task=num_partitions == 1)
        raked = materialize(raked)
        max_delta, max_error = raked.agg(
            F.max(F.abs(_sampling_probability() - col("before"))), F.max("missed")
        ).first()
        if not max_delta or max_delta <= config.tolerance:
            break
    if max_error and max_error > math.sqrt(config.tolerance):
        log.warning(
            "the corpus cannot meet every target share; one is missed by %.1f%%",
            100 * max_error,
        )
    return raked.select("cell", "tokens", _sampling_probability().alias("probability"))


def sample_mixture(
    documents: DataFrame,
    config: MixtureConfig,
    tokens_column: str = "n_tokens",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a calibrated ``probability`` and a ``sampled`` flag to every row, replacing any columns with those names.

    Sampling uses a hash of the id and seed, so it is deterministic across retries and partitionings. Rows with the
    same id, including null, get the same random draw. Null and negative token counts are treated as 0, and a cell
    without tokens has probability 0. Empty input yields an empty result. The documents are read twice.
    """
    sampling_rates = Lookup(
        rake_probabilities(documents, config, tokens_column).drop("tokens"), ["cell"]
    )
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(config.seed), named(id_column)), 11
    ) / float(1 << 53)
    keyed_rows = documents.select(
        struct("*").alias("row"), _cell_key(config), uniform_draw.alias("draw")
    )
    probability = coalesce("probability", lit(0.0))
    row = (
        col("row")
        .withField("probability", probability)
        .withField("sampled", col("draw") < probability)
    )
    return sampling_rates.join(keyed_rows).select(row.alias("row")).select("row.*")


def _cell_key(config: MixtureConfig) -> Column:
    return struct(
        *(
            named(marginal.column).alias(marginal.column)
            for marginal in config.marginals
        )
    ).alias("cell")


def _marginal_key(marginal: Marginal) -> Column:
    """Wrap the cell's value for this marginal in a struct to make a null-safe join key."""
    return struct(col("cell")[marginal.column].alias("of"))


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _compute_token_targets(
    cells: DataFrame, marginal: Marginal, budget: float
) -> DataFrame:
    """Return the number of tokens to sample for each ``value``."""
    explicit_weight = when(lit(False), 0.0)
    for value, weight in marginal.weights.items():
        explicit_weight = explicit_weight.when(
            col("value.of").eqNullSafe(value), float(weight)
        )
    totals = cells.groupBy(_marginal_key(marginal).alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    default_weight = F.pow("tokens", marginal.power)
    sum_exprs = (
        F.sum("tokens"),
        F.sum(default_weight),
        F.sum(when(explicit_weight.isNotNull(), default_weight)),
        F.sum(explicit_weight),
    )
    total_tokens, total_weight, pooled_weight, total_explicit_weight = (
        total or 0.0 for total in totals.agg(*sum_exprs).first()
    )
    if not total_explicit_weight:
        total_weight = total_weight - pooled_weight
        pooled_weight = 0.0
    share = coalesce(
        explicit_weight * (pooled_weight / (total_explicit_weight or 1)), default_weight
    ) / (total_weight or 1)
    return totals.select("value", (share * budget * total_tokens).alias("target"))


def _run_raking_sweep(
    cells: DataFrame, config: MixtureConfig, fit_one_task: bool
) -> DataFrame:
    """Scale the weights to each marginal in turn, recording each cell's largest relative error in ``missed``."""
    cells = cells.withColumns({"before": _sampling_probability(), "missed": lit(0.0)})
    for index, marginal in enumerate(config.marginals):
        cells = _with_expected_tokens(cells, marginal, fit_one_task)
        target = col(f"target_{index}")
        expected = col("expected")
        weight = least(
            col("weight") * coalesce(try_divide(target, expected), lit(0.0)),
            lit(_MAX_WEIGHT),
        )
        max_error = greatest("missed", try_divide(F.abs(expected - target), target))
        cells = cells.withColumns({"weight": weight, "missed": max_error}).drop(
            "expected"
        )
    return cells


def _with_expected_tokens(
    cells: DataFrame, marginal: Marginal, fit_one_task: bool
) -> DataFrame:
    """Add the ``expected`` number of sampled tokens, summed over all cells with the same marginal value.

    A window sends all cells of a hot key (e.g. the main language) to one task, so it is used only if all fit in one.
    """
    expected = F.sum(col("tokens") * _sampling_probability())
    if fit_one_task:
        return cells.withColumn(
            "expected", expected.over(Window.partitionBy(col("cell")[marginal.column]))
        )
    keyed_cells = materialize(cells.withColumn("value", _marginal_key(marginal)))
    totals = Lookup(
        keyed_cells.groupBy("value").agg(expected.alias("expected")), ["value"]
    )
    return totals.join(keyed_cells, "inner").drop("value")
