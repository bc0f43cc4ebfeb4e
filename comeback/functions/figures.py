"""Metric expressions for reports: rates, currency amounts, audience sizes and model grades."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    nanvl,
    try_divide,
    when,
)

# A model is assigned the first grade whose threshold its ROC AUC strictly exceeds.
AUC_GRADE_THRESHOLDS = ((0.9, "good"), (0.8, "fair"), (0.7, "not great"))
LOWEST_GRADE = "poor"

MICRO = Decimal("0.000001")
MIN_PROBABILITY = 1e-15


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def percentage(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def exact_sum(column: str) -> Column:
    """Sum 64-bit integers as decimals, so the result cannot overflow or depend on row order."""
    return F.sum(col(column).cast("decimal(20,0)"))


def micros_to_currency(micros: Column) -> Column:
    """Convert micros to currency units, rounding half away from zero to two decimal places."""
    return F.round(micros * MICRO, 2)


def audience_size(row_count: Column, share: float) -> Column:
    """Compute ``ceil(share * row_count)`` with decimals; floating point would round 7% of 100 up to 8."""
    if not 0 < share <= 1:
        raise ValueError(
            f"the audience share must be above 0 and at most 1, not {share}"
        )
    return ceil(row_count.cast("decimal(18,0)") * Decimal(str(share))).cast("long")


def probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def log_loss(prob: Column, label: Column) -> Column:
    """Compute per-row log loss (natural log), clipping the true-class probability to keep the loss finite."""
    true_class_prob = when(label == 1, prob).otherwise(1 - prob)
    return 0 - log(greatest(true_class_prob, lit(MIN_PROBABILITY)))


def log_loss_from_log_odds(log_odds: Column, label: Column) -> Column:
    """Compute per-row log loss from log-odds. Numerically stable for extreme predictions, without clipping."""
    neg_margin = log_odds * (1 - 2 * label)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def model_quality(column: str = "roc_auc") -> Column:
    """Map an AUC to a quality grade. Null and NaN are graded poor, although Spark orders NaN above every number."""
    auc = nanvl(col(column), lit(0.0))
    grade_cases = [
        when(auc > threshold, grade) for threshold, grade in AUC_GRADE_THRESHOLDS
    ]
    return coalesce(*grade_cases, lit(LOWEST_GRADE)).alias("model_quality")
