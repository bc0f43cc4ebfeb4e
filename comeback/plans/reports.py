"""Standard extracts and reports on the session table. They also serve as examples for custom reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from comeback.functions import visits
from comeback.functions.dates import in_window
from comeback.functions.figures import indicator, micros_to_currency, percentage, total
from comeback.operators import flatten, labels, purchases
from comeback.operators.features import (
    BASIC_FEATURES,
    PROGRESS,
    select_visit_features,
    feature,
)
from comeback.operators.loading import flat_fields
from comeback.operators.summaries import combine_summaries
from comeback.operators.updates import VISIT_KEY
from comeback.settings import (
    CATEGORY,
    LABEL,
    QUANTITY,
    REVENUE,
    VISITOR,
    DEFAULT_WINDOWS,
    Windows,
)
from comeback.sources.inputs import SESSIONS

_WITH_REVENUE = SESSIONS.with_product_fields(REVENUE)

# (minimum action code, stage) pairs. A visit without a purchase action is assigned the first matching stage.
_STAGES = (
    (7, "refund or other"),
    (5, "in checkout"),
    (3, "filled basket"),
    (1, "saw products"),
    (0, "browsed"),
)


def flat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each session into one row, with its arrays aggregated to counts and sums."""
    return SESSIONS.read(spark, data_dir).select(*flat_fields())


def anonymous_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the flattened sessions without the personally identifying visitor and visit IDs."""
    return flat_sessions(spark, data_dir).drop(VISITOR, "visitid")


def visit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each visit's duration in minutes and its seconds per page."""
    return SESSIONS.read(spark, data_dir).select(
        *VISIT_KEY,
        (col("totals.timeonsite") / 60).alias("minutes_on_site"),
        try_divide("totals.timeonsite", "totals.pageviews").alias("seconds_per_page"),
    )


def visit_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each visit's traffic source, medium, device category and country."""
    origin_cols = [
        "trafficsource.source",
        "trafficsource.medium",
        "device.devicecategory",
        "geonetwork.country",
    ]
    return SESSIONS.read(spark, data_dir).select(*VISIT_KEY, *origin_cols)


def visits_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bounces, time on site and country, filling nulls with the same defaults as the models."""
    return select_visit_features(
        SESSIONS.read(spark, data_dir), [*BASIC_FEATURES, "country"], *VISIT_KEY
    )


def purchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each visit under the three purchase definitions, to help reconcile reports."""
    return SESSIONS.read(spark, data_dir).select(
        *VISIT_KEY,
        indicator(visits.is_conversion()).alias("is_conversion"),
        indicator(visits.is_purchase()).alias("is_purchase"),
        indicator(visits.is_return_purchase()).alias("is_return_purchase"),
    )


def first_visit_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchases made on a first visit, which the label excludes."""
    purchase_visits = SESSIONS.read(spark, data_dir).filter(
        visits.is_first_visit() & visits.is_purchase()
    )
    return purchase_visits.select(*VISIT_KEY, "totals.transactions")


def return_visit_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the return visits with a non-null transaction count."""
    converted_visits = SESSIONS.read(spark, data_dir).filter(
        visits.is_return_visit() & visits.is_conversion()
    )
    return converted_visits.select(*VISIT_KEY, "totals.transactions")


def abandoned_checkouts(
    spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """List the first visits in the scoring window that reached checkout but recorded no transaction."""
    first_visits = SESSIONS.read(spark, data_dir).filter(
        visits.is_first_visit() & in_window(windows.score)
    )
    abandoned_visits = first_visits.filter(
        (visits.max_action_code() >= visits.CHECKOUT) & ~visits.is_conversion()
    )
    return abandoned_visits.select(*VISIT_KEY, "channelgrouping")


def labelled_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every first visit with its return-purchase label."""
    sessions = SESSIONS.read(spark, data_dir)
    return labels.with_label(
        labels.first_visits(sessions).select(*VISIT_KEY), labels.return_buyers(sessions)
    )


def evaluation_window_traffic(
    spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count sessions per raw date string in the evaluation window, to reveal gaps and malformed dates."""
    eval_sessions = SESSIONS.read(spark, data_dir).filter(in_window(windows.eval))
    return eval_sessions.groupBy("date").agg(F.count("*").alias("sessions"))


def shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the shop's traffic and sales totals into one row."""
    sessions = _WITH_REVENUE.read(spark, data_dir)
    traffic = sessions.agg(
        F.count("*").alias("sessions"), count_distinct(VISITOR).alias("visitors")
    )
    sales = flatten.product_lines(sessions).agg(F.sum(REVENUE).alias("revenue_micros"))
    return combine_summaries(traffic, sales).withColumn(
        "micros_per_visitor", try_divide("revenue_micros", "visitors")
    )


def visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors and return buyers by their number of sessions."""
    identified_sessions = SESSIONS.read(spark, data_dir).filter(visits.has_visitor())
    visitors = identified_sessions.groupBy(VISITOR).agg(
        F.count("*").alias("sessions"),
        bool_or(visits.is_return_purchase()).alias("came_back"),
    )
    return visitors.groupBy("sessions").agg(
        F.count("*").alias("visitors"), count_if("came_back").alias("return_buyers")
    )


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by their number of product lines with non-null revenue."""
    paid_line_count = visits.array_size_or_zero(
        array_compact(visits.visit_products()[REVENUE])
    )
    baskets = (
        _WITH_REVENUE.read(spark, data_dir)
        .filter(visits.is_purchase())
        .select(paid_line_count.alias("paid_lines"))
    )
    return baskets.groupBy("paid_lines").agg(F.count("*").alias("purchases"))


def first_visit_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-visit hits by return-purchase label and action type."""
    sessions = SESSIONS.read(spark, data_dir)
    hits = labels.labelled_hits(
        labels.first_visits(sessions), labels.return_buyers(sessions)
    )
    return hits.groupBy(LABEL, "action_type").agg(F.count("*").alias("hits"))


def action_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw action type with its parsed action code and hit count."""
    hit_counts = (
        flatten.hits(SESSIONS.read(spark, data_dir))
        .groupBy("action_type")
        .agg(F.count("*").alias("hits"))
    )
    action_type = col("action_type")
    return hit_counts.withColumn(
        "action_code",
        when(visits.is_action_code(action_type), action_type.cast("long")),
    )


def checkout_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by the furthest funnel stage reached. The "ordered" stage requires a purchase action."""
    has_ordered = array_contains(visits.action_codes(), visits.PURCHASE).alias(
        "has_ordered"
    )
    session_counts = (
        SESSIONS.read(spark, data_dir).groupBy(feature(PROGRESS), has_ordered).count()
    )
    stage_exprs = (when(col(PROGRESS) >= min_code, name) for min_code, name in _STAGES)
    stage = coalesce(when(col("has_ordered"), "ordered"), *stage_exprs, lit("unknown"))
    return session_counts.groupBy(stage.alias("stage")).agg(
        F.sum("count").alias("sessions")
    )


def furthest_action_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's furthest checkout step across all visits."""
    identified_sessions = SESSIONS.read(spark, data_dir).filter(visits.has_visitor())
    return identified_sessions.groupBy(VISITOR).agg(
        F.max(visits.max_action_code()).alias(PROGRESS)
    )


def visitors_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors per channel."""
    by_channel = SESSIONS.read(spark, data_dir).groupBy("channelgrouping")
    return by_channel.agg(count_distinct(VISITOR).alias("visitors"))


def engagement_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce percentage and pages per session for each channel."""
    by_channel = SESSIONS.read(spark, data_dir).groupBy("channelgrouping")
    return by_channel.agg(
        percentage(count_if(col("totals.bounces") == 1), F.count("*")).alias(
            "bounce_pct"
        ),
        (total("totals.pageviews") / F.count("*")).alias("pages_per_session"),
    )


def outcomes_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first visits, purchases and return purchases per device."""
    by_device = SESSIONS.read(spark, data_dir).groupBy(feature("devicecategory"))
    return by_device.agg(
        count_if(visits.is_first_visit()).alias("first_visits"),
        count_if(visits.is_purchase()).alias("purchases"),
        count_if(visits.is_return_purchase()).alias("return_purchases"),
    )


def sessions_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per country."""
    return (
        SESSIONS.read(spark, data_dir)
        .groupBy(feature("country"))
        .agg(F.count("*").alias("sessions"))
    )


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each country's revenue exactly in micros, then round to whole cents."""
    visit_revenues = _WITH_REVENUE.read(spark, data_dir).select(
        feature("country"), visits.visit_revenue().alias("micros")
    )
    return visit_revenues.groupBy("country").agg(
        micros_to_currency(F.sum("micros")).cast("double").alias("revenue")
    )


def traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by visit type, medium, device and bounce."""
    group_cols = [
        visits.visit_kind(),
        *map(feature, ("medium", "devicecategory", "bounces")),
    ]
    return (
        SESSIONS.read(spark, data_dir)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("sessions"))
    )


def source_medium_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by the standard "source / medium" dimension, which is null if either part is null."""
    source_medium = concat(
        "trafficsource.source", lit(" / "), "trafficsource.medium"
    ).alias("source_medium")
    return (
        SESSIONS.read(spark, data_dir)
        .groupBy(source_medium)
        .agg(F.count("*").alias("sessions"))
    )


def top_sources(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the top traffic sources by number of first visits."""
    by_source = (
        SESSIONS.read(spark, data_dir)
        .filter(visits.is_first_visit())
        .groupBy(feature("source"))
    )
    return (
        by_source.agg(F.count("*").alias("first_visits"))
        .orderBy(desc("first_visits"), "source")
        .limit(count)
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold and revenue per product."""
    return purchases.aggregate_product_sales(SESSIONS.read(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold and revenue per product category."""
    product_lines = flatten.product_lines(
        SESSIONS.with_product_fields(CATEGORY, QUANTITY, REVENUE).read(spark, data_dir)
    )
    return product_lines.groupBy(CATEGORY).agg(
        F.sum(QUANTITY).alias("units_sold"), F.sum(REVENUE).alias("revenue_micros")
    )


def customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all visitors with a purchase, in descending order of total revenue."""
    purchase_visits = _WITH_REVENUE.read(spark, data_dir).filter(
        visits.has_visitor() & visits.is_purchase()
    )
    customers = purchase_visits.groupBy(VISITOR).agg(
        F.sum(visits.visit_revenue()).cast("long").alias("revenue_micros")
    )
    return customers.orderBy(desc("revenue_micros"), VISITOR)
