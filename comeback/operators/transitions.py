"""Visits modelled as a Markov chain over action codes, with purchase and exit as absorbing states."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    arrays_zip,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    nullif,
    when,
)

from comeback.functions.figures import total
from comeback.functions.visits import PURCHASE, action_codes
from comeback.operators.lookups import Lookup
from comeback.operators.ordering import with_rank
from comeback.sources.workspace import materialize

EXIT_STATE = -1


class ChainConvergenceError(RuntimeError):
    """Raised when the absorption probabilities do not converge within the iteration limit."""


def count_action_transitions(sessions: DataFrame) -> DataFrame:
    """Count transitions from each ``action_code`` to each ``target``, up to a visit's first purchase."""
    path = col("path")
    paths = sessions.select(
        array_append(action_codes(), lit(EXIT_STATE).cast("long")).alias("path")
    )
    end_pos = coalesce(
        nullif(array_position(path, PURCHASE), lit(0)), array_size(path)
    ).cast("int")
    pairs = arrays_zip(
        F.slice(path, 1, end_pos - 1).alias("action_code"),
        F.slice(path, 2, end_pos - 1).alias("target"),
    )
    return (
        paths.select(inline(pairs))
        .groupBy("action_code", "target")
        .agg(count("*").alias("moves"))
    )


def compute_purchase_probabilities(
    transitions: DataFrame,
    block_codes: int = 1000,
    tolerance: float = 1e-12,
    max_passes: int = 200,
) -> DataFrame:
    """Compute each action code's transition count, exit count and probability of eventually reaching a purchase.

    Uses block Jacobi iteration, with the codes split into blocks in descending order of frequency. In each iteration,
    a task solves its block's equations exactly, using the previous estimates for codes outside the block. One iteration
    therefore covers any number of transitions within a block. Stops once every code's unabsorbed probability is at
    most ``tolerance``, and raises ``ChainConvergenceError`` if that takes more than ``max_passes`` iterations.
    """
    transitions = materialize(transitions)
    target = col("target")
    code_counts = transitions.groupBy("action_code").agg(
        F.sum("moves").alias("moves"),
        total(when(target == EXIT_STATE, col("moves"))).alias("exits"),
    )
    ranked_codes = with_rank(
        code_counts, [], [desc("moves"), asc("action_code")], "rank", "codes"
    )
    block_id = ceil(col("rank") / block_codes).alias("block")
    block_lookup = Lookup(
        ranked_codes.select(col("action_code").alias("code"), block_id), ["code"]
    )
    block_transitions = block_lookup.join(
        transitions.withColumn("code", target)
    ).withColumnRenamed("block", "target_block")
    block_transitions = block_lookup.join(
        block_transitions.withColumn("code", col("action_code"))
    )
    in_block_target = (
        when(col("target_block") == col("block"), target)
        .otherwise(EXIT_STATE)
        .alias("inside")
    )
    target_values = {
        "bought": when(target == PURCHASE, 1.0)
        .when(target == EXIT_STATE, 0.0)
        .otherwise(col("bought")),
        "undecided": when(target.isin(PURCHASE, EXIT_STATE), 0.0).otherwise(
            col("undecided")
        ),
        "moves": lit(1.0),
    }
    weighted_sums = [
        F.sum(value * col("moves")).alias(name) for name, value in target_values.items()
    ]
    target_estimates = block_transitions.withColumns(
        {"bought": lit(0.0), "undecided": lit(1.0)}
    )
    for _ in range(max_passes):
        equations = (
            target_estimates.groupBy("block", "action_code", in_block_target)
            .agg(*weighted_sums)
            .groupBy("block")
        )
        solution = equations.applyInArrow(
            _solve_block, "target long, bought double, undecided double"
        )
        state_lookup = Lookup(solution, ["target"])
        if state_lookup.rows.filter(col("undecided") > tolerance).isEmpty():
            probabilities = state_lookup.rows.select(
                target.alias("action_code"), col("bought").alias("purchase_chance")
            )
            return code_counts.join(probabilities, "action_code")
        target_estimates = state_lookup.join(block_transitions)
    raise ChainConvergenceError(
        f"the chances are not within {tolerance} after {max_passes} passes; use larger blocks"
    )


def _solve_block(equations: pa.Table) -> pa.Table:
    """Solve a block's linear system. Each code has one input row per in-block target and one for all other targets."""
    codes, source_idx = np.unique(
        equations["action_code"].to_numpy(), return_inverse=True
    )
    targets = equations["inside"].to_numpy()
    transition_counts = equations["moves"].to_numpy()
    in_block = targets != EXIT_STATE
    coefficients = np.diag(np.bincount(source_idx, transition_counts))
    coefficients[
        source_idx[in_block], np.searchsorted(codes, targets[in_block])
    ] -= transition_counts[in_block]
    rhs = np.zeros((len(codes), 2))
    rhs[source_idx[~in_block]] = np.column_stack(
        [equations["bought"], equations["undecided"]]
    )[~in_block]
    purchase_probs, unabsorbed_probs = np.linalg.solve(coefficients, rhs).clip(0, 1).T
    return pa.table(
        {"target": codes, "bought": purchase_probs, "undecided": unabsorbed_probs}
    )
