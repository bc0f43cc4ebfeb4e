"""Build the target label for all models: a purchase on a return visit.

The standard label uses a visitor's full history and ignores visit order. Date windows apply only to
features, not labels, so a training label can depend on a purchase made in the evaluation period.
``leakage_by_split`` measures this label leakage, and ``horizon_labels`` is the leakage-aware alternative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    lit,
    to_date,
    try_divide,
    when,
)

from comeback.functions.dates import (
    parse_date,
    data_split,
    has_valid_date,
    in_any_window,
    in_window,
)
from comeback.functions.figures import indicator
from comeback.functions.visits import (
    action_types,
    has_visitor,
    is_first_visit,
    is_return_purchase,
)
from comeback.operators.flatten import hits
from comeback.operators.lookups import Lookup
from comeback.settings import LABEL, SPLITS, VISITOR, DEFAULT_WINDOWS, Windows


def return_purchase_labels(sessions: DataFrame) -> DataFrame:
    """Return the label for each visitor. Sessions without a visitor ID are grouped under a single null key."""
    return sessions.groupBy(VISITOR).agg(
        F.max(indicator(is_return_purchase())).alias(LABEL)
    )


def return_purchases(sessions: DataFrame) -> DataFrame:
    """Filter to return-purchase sessions with a visitor ID, which give that visitor a positive label."""
    return sessions.filter(has_visitor() & is_return_purchase())


def first_visits(sessions: DataFrame) -> DataFrame:
    """Filter to first visits with a visitor ID, which is required for labelling."""
    return sessions.filter(has_visitor() & is_first_visit())


def return_buyers(sessions: DataFrame, origin: DataFrame | None = None) -> Lookup:
    """Build a lookup of visitors labelled 1. They are only a few percent of visitors, which keeps joins small.

    Hot keys are detected on ``origin``, the source of the rows to be labelled, which defaults to ``sessions``.
    """
    buyers = return_purchases(sessions).select(VISITOR).distinct()
    return Lookup(
        buyers.withColumn(LABEL, lit(1).cast("long")),
        [VISITOR],
        sessions if origin is None else origin,
    )


def with_label(df: DataFrame, buyers: Lookup) -> DataFrame:
    """Add the visitor's label to each row, defaulting to 0 for visitors not in ``buyers``."""
    return buyers.join(df).select(*df.columns, coalesce(LABEL, lit(0)).alias(LABEL))


def labelled_hits(sessions: DataFrame, buyers: Lookup, *keep_cols: str) -> DataFrame:
    """Return hits with their visitor's label. Prunes columns and joins before exploding to keep the join small."""
    visits = sessions.filter(has_visitor()).select(
        VISITOR, *keep_cols, action_types().alias("actions")
    )
    hits_df = hits(
        with_label(visits, buyers), VISITOR, *keep_cols, LABEL, actions="actions"
    )
    return hits_df.select(VISITOR, *keep_cols, "hit_index", "action_type", LABEL)


def with_days_to_purchase(
    df: DataFrame, start_date: Column, sessions: DataFrame
) -> DataFrame:
    """Add the number of days from ``start_date`` to the visitor's first return purchase on or after that date.

    Only distinct purchase dates are collected, so each buyer's array is bounded by the number of calendar days.
    """
    purchase_dates = (
        return_purchases(sessions)
        .groupBy(VISITOR)
        .agg(collect_set(parse_date()).alias("_days"))
    )
    next_purchase = array_min(F.filter("_days", lambda day: day >= col("_start")))
    joined_df = Lookup(purchase_dates, [VISITOR]).join(
        df.withColumn("_start", start_date)
    )
    return joined_df.select(
        *df.columns,
        datediff(next_purchase, "_start").cast("long").alias("days_to_purchase"),
    )


def horizon_labels(
    sessions: DataFrame, as_of: str, horizon_days: int = 30
) -> DataFrame:
    """Label first visits by whether a return purchase follows within ``horizon_days``, ignoring data after ``as_of``.

    Every visit has the same conversion horizon. The label is null if the horizon has not yet elapsed and there
    has been no purchase.
    """
    as_of_df = sessions.filter(has_valid_date() & (col("date") <= as_of))
    visits = first_visits(as_of_df).select(VISITOR, "visitid", "date").distinct()
    horizon_elapsed = date_add(parse_date(), horizon_days) <= to_date(
        lit(as_of), "yyyyMMdd"
    )
    label = (
        when(col("days_to_purchase") <= horizon_days, 1)
        .when(horizon_elapsed, 0)
        .cast("long")
    )
    return with_days_to_purchase(visits, parse_date(), as_of_df).withColumn(
        f"bought_within_{horizon_days}_days", label
    )


def with_first_purchase(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the visitor's label and ``first_purchase_date``, the date string of their earliest return purchase."""
    first_purchase_date = F.min("date").alias("first_purchase_date")
    buyers = (
        return_purchases(sessions)
        .groupBy(VISITOR)
        .agg(first_purchase_date, lit(1).cast("long").alias(LABEL))
    )
    return Lookup(buyers, [VISITOR]).join(df).fillna({LABEL: 0})


def leakage_by_split(
    sessions: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count the positive labels in each split that were not yet observable on its end date."""
    end_date = coalesce(
        *(when(in_window(windows[split]), windows[split].end) for split in SPLITS)
    )
    visits = first_visits(sessions).filter(in_any_window(windows))
    visits = visits.select(VISITOR, data_split(windows), end_date.alias("last_day"))
    return (
        with_first_purchase(visits, sessions)
        .groupBy("data_split")
        .agg(
            count("*").alias("first_visits"),
            F.sum(LABEL).alias("positives"),
            count_if(col("first_purchase_date") <= col("last_day")).alias(
                "known_positives"
            ),
        )
        .withColumn("leaked_positives", col("positives") - col("known_positives"))
        .withColumn("leaked_share", try_divide("leaked_positives", "positives"))
    )
