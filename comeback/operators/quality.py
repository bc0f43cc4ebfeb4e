"""Data quality checks for session issues that silently distort conversion metrics, labels or features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    try_divide,
)

from comeback.functions.dates import has_valid_date
from comeback.functions.figures import total
from comeback.functions.shapes import melt
from comeback.functions.visits import action_types, hit_count, is_action_code
from comeback.operators.labels import first_visits
from comeback.operators.summaries import combine_summaries
from comeback.operators.updates import VISIT_KEY, has_visit_key
from comeback.settings import VISITOR


def build_row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    return {
        "missing_visitor": coalesce(VISITOR, lit("")) == "",
        "missing_visit": col("visitid").isNull(),
        "bad_date": ~has_valid_date(),
        "missing_totals": col("totals").isNull(),
        "no_hits": hit_count() == 0,
        "bad_action": exists(action_types(), lambda action: ~is_action_code(action)),
        "zero_transactions": col("totals.transactions") == 0,
        "odd_newvisits": col("totals.newvisits") != 1,
        "negative_time": col("totals.timeonsite") < 0,
    }


def build_quality_report(sessions: DataFrame) -> DataFrame:
    """Return one row per check with the count and share of failing rows. A row can fail several checks."""
    failure_counts = [
        count_if(condition).alias(name)
        for name, condition in build_row_checks().items()
    ]
    metrics = combine_summaries(
        sessions.agg(count("*").alias("rows"), *failure_counts),
        _count_duplicates(sessions.filter(has_visit_key()), VISIT_KEY, "repeated_key"),
        _count_duplicates(first_visits(sessions), (VISITOR,), "extra_first_visit"),
    )
    checks = {name: col(name) for name in metrics.columns if name != "rows"}
    report = metrics.select("rows", melt(checks, "check_name", "failing_rows"))
    return report.withColumn("failing_share", try_divide("failing_rows", "rows")).drop(
        "rows"
    )


def _count_duplicates(
    df: DataFrame, key_cols: tuple[str, ...], output_col: str
) -> DataFrame:
    return df.groupBy(*key_cols).count().agg(total(col("count") - 1).alias(output_col))
