"""Build flat feature tables for first visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    try_divide,
    when,
)

from comeback.functions.dates import data_split, in_any_window, in_window
from comeback.functions.visits import (
    max_action_code,
    has_hits,
    is_first_visit,
    session_key,
)
from comeback.operators.labels import first_visits, return_buyers, with_label
from comeback.operators.lookups import Lookup
from comeback.settings import (
    LABEL,
    SESSION_ID,
    SPLITS,
    VISITOR,
    DEFAULT_WINDOWS,
    Windows,
)

PROGRESS = "latest_ecommerce_progress"
BASIC_FEATURES = ("bounces", "time_on_site")
NUMBER_FEATURES = (PROGRESS, *BASIC_FEATURES, "pageviews")
TEXT_FEATURES = ("source", "medium", "channelgrouping", "devicecategory", "country")
RICH_FEATURES = NUMBER_FEATURES + TEXT_FEATURES

# SQL expressions for features read directly from a session row, including any defaults for nulls.
_VISIT_FEATURES = {
    "bounces": "coalesce(totals.bounces, 0)",
    "time_on_site": "coalesce(totals.timeonsite, 0)",
    "pageviews": "totals.pageviews",
    "source": "trafficsource.source",
    "medium": "trafficsource.medium",
    "channelgrouping": "channelgrouping",
    "devicecategory": "device.devicecategory",
    "country": "coalesce(geonetwork.country, '')",
}


def feature(name: str) -> Column:
    """Return the expression that computes the named feature from a session row."""
    return (
        max_action_code() if name == PROGRESS else expr(_VISIT_FEATURES[name])
    ).alias(name)


def select_visit_features(
    sessions: DataFrame, names: Sequence[str], *keep_cols: str | Column
) -> DataFrame:
    """Select ``keep_cols`` and the named features as one flat row per session."""
    return sessions.select(*keep_cols, *map(feature, names))


def basic_features(
    sessions: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    splits: Sequence[str] = SPLITS,
    buyers: Lookup | None = None,
    names: Sequence[str] = BASIC_FEATURES,
) -> DataFrame:
    """Return bounces, time on site and the label for first visits in the given splits, keeping duplicates.

    Pass ``buyers`` to reuse a single scan of the purchase history across several feature tables.
    """
    features = select_visit_features(
        windowed_first_visits(sessions, windows, splits), names, VISITOR, "data_split"
    )
    return with_label(features, buyers or return_buyers(sessions)).drop(VISITOR)


def rich_features(
    sessions: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    splits: Sequence[str] = SPLITS,
    buyers: Lookup | None = None,
) -> DataFrame:
    """Return all nine features and the label for first visits with hits in the given splits, deduplicated.

    Only scoring-window session IDs are used externally, so only they have a separator between visitor and visit ID.
    """
    visits = windowed_first_visits(sessions, windows, splits).filter(has_hits())
    separator = when(in_window(windows.score), "-").otherwise("")
    features = select_visit_features(
        visits, RICH_FEATURES, VISITOR, "data_split", session_key(separator)
    )
    return deduplicate_features(
        with_label(features, buyers or return_buyers(sessions)), "data_split"
    )


def filter_split(features: DataFrame, split: str) -> DataFrame:
    return features.filter(col("data_split") == split).drop("data_split")


def deduplicate_features(features: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate each group on session ID, label and all features except progress, keeping the maximum progress."""
    return features.groupBy(*group_cols, SESSION_ID, LABEL, *_VISIT_FEATURES).agg(
        F.max(PROGRESS).alias(PROGRESS)
    )


def unlabelled_features(sessions: DataFrame) -> DataFrame:
    """Return all nine features for first visits with hits. Requires no shuffle and supports streaming input."""
    visits = sessions.filter(is_first_visit() & has_hits())
    return select_visit_features(visits, RICH_FEATURES, VISITOR, "visitid", "date")


def windowed_first_visits(
    sessions: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Filter to first visits in the given splits, keeping all columns and adding the split name as ``data_split``."""
    return (
        first_visits(sessions)
        .filter(in_any_window(windows, splits))
        .select("*", data_split(windows, splits))
    )


def split_sizes(sessions: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Compute first-visit counts and the base rate per split. Visits outside all windows are reported as ``none``."""
    visits = first_visits(sessions).select(
        VISITOR, data_split(windows), has_hits().alias("has_hits")
    )
    return (
        with_label(visits, return_buyers(sessions))
        .groupBy("data_split")
        .agg(
            count("*").alias("first_visits"),
            count_if("has_hits").alias("with_hits"),
            count_distinct(VISITOR).alias("visitors"),
            F.sum(LABEL).alias("positives"),
        )
        .withColumn("base_rate", try_divide("positives", "first_visits"))
    )
