"""Conversion, return-buyer and product sales metrics.

Distinct visitors are counted exactly by first aggregating to one row per visitor. Partial aggregation runs
before the shuffle, so even a bot with a third of all sessions shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    first,
    greatest,
    grouping,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from comeback.functions.dates import parse_date, has_valid_date, visit_month
from comeback.functions.figures import exact_sum, micros_to_currency, percentage, total
from comeback.functions.shapes import melt
from comeback.functions.visits import has_visitor, is_conversion, is_return_purchase
from comeback.operators.features import (
    BASIC_FEATURES,
    TEXT_FEATURES,
    select_visit_features,
    feature,
)
from comeback.operators.flatten import product_lines
from comeback.operators.labels import (
    first_visits,
    return_buyers,
    return_purchase_labels,
    with_label,
)
from comeback.settings import CATEGORY, LABEL, PRODUCT, QUANTITY, REVENUE, VISITOR


def with_conversion_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("conversion_rate", percentage("purchasers", "visitors"))


def conversion_rate(sessions: DataFrame) -> DataFrame:
    """Compute the percentage of all visitors who ever converted, in one scan."""
    visitors = (
        sessions.filter(has_visitor())
        .groupBy(VISITOR)
        .agg(bool_or(is_conversion()).alias("converted"))
    )
    counts = visitors.agg(
        F.count("*").alias("total_visitors"),
        count_if("converted").alias("total_purchasers"),
    )
    return counts.withColumn(
        "conversion_rate", percentage("total_purchasers", "total_visitors")
    )


def compute_conversion_by_segment(sessions: DataFrame) -> DataFrame:
    """Compute conversion and return-buyer counts per channel, source, medium, device and country, in one scan."""
    unpivoted_df = sessions.filter(has_visitor()).select(
        VISITOR,
        is_conversion().alias("converted"),
        is_return_purchase().alias("came_back"),
        melt({name: feature(name) for name in TEXT_FEATURES}, "dimension", "segment"),
    )
    visitors = unpivoted_df.groupBy("dimension", "segment", VISITOR).agg(
        F.count("*").alias("sessions"),
        bool_or("converted").alias("converted"),
        bool_or("came_back").alias("came_back"),
    )
    counts = visitors.groupBy("dimension", "segment").agg(
        F.sum("sessions").alias("sessions"),
        F.count("*").alias("visitors"),
        count_if("converted").alias("purchasers"),
        count_if("came_back").alias("return_buyers"),
    )
    return with_conversion_rate(counts)


def compute_rolling_conversion(sessions: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute conversion from exact distinct counts over the trailing ``window_days``, for each day with sessions.

    A visitor's active day falls in the windows that end 0 to ``window_days - 1`` days later. Their previous active
    day already covers the earliest of those, so it counts only from a start offset. Active days are aggregated
    by that offset first, so only the counts, not the visitor rows, are exploded across the windows.
    """
    active_days = (
        sessions.filter(has_visitor() & has_valid_date())
        .groupBy(VISITOR, "date")
        .agg(bool_or(is_conversion()).alias("converted"))
        .withColumn("day", parse_date())
    )
    preceding_window = (
        Window.partitionBy(VISITOR)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_start_offset(day: Column) -> Column:
        overlap_days = window_days - datediff(day, F.max(day).over(preceding_window))
        return when(day.isNotNull(), greatest(overlap_days, lit(0)))

    start_offsets = active_days.select(
        "date",
        "day",
        get_start_offset(col("day")).alias("visitor_from"),
        get_start_offset(when(col("converted"), col("day"))).alias("purchaser_from"),
    )
    offset_counts = start_offsets.groupBy(*start_offsets.columns).count()
    offset = col("offset")
    visitor_count = col("count")
    rolling_counts = (
        offset_counts.withColumn(
            "offset", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", offset).alias("period_end"))
        .agg(
            F.max(when(offset == 0, col("date"))).alias("date"),
            total(when(offset == 0, visitor_count)).alias("day_visitors"),
            total(when(offset >= col("visitor_from"), visitor_count)).alias("visitors"),
            total(when(offset >= col("purchaser_from"), visitor_count)).alias(
                "purchasers"
            ),
        )
    )
    return with_conversion_rate(
        rolling_counts.filter(col("day_visitors") > 0).drop("period_end")
    )


def _sales_aggregates() -> list[Column]:
    return [F.sum(QUANTITY).alias("units_sold"), exact_sum(REVENUE).alias("micros")]


def aggregate_product_sales(sessions: DataFrame) -> DataFrame:
    """Sum units and revenue per product. A name that appears under two categories counts as two products."""
    sales = product_lines(sessions).groupBy(PRODUCT, CATEGORY).agg(*_sales_aggregates())
    return sales.select(
        PRODUCT,
        CATEGORY,
        "units_sold",
        micros_to_currency(col("micros")).cast("double").alias("revenue"),
    )


def top_products(sessions: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by revenue, breaking ties by name, then category."""
    return (
        aggregate_product_sales(sessions)
        .orderBy(desc("revenue"), PRODUCT, CATEGORY)
        .limit(count)
    )


def get_top_products_by_month(sessions: DataFrame, count: int = 5) -> DataFrame:
    """Return the top products by revenue per month and category, with their share of the category's revenue.

    The category subtotal is ranked ahead of its products, so each task emits at most ``count + 1`` rows
    per category and the shares need neither a second scan nor a window over the whole catalogue.
    """
    dated_sessions = sessions.filter(has_valid_date()).select(visit_month(), "hits")
    line_items = product_lines(dated_sessions, "visit_month").filter(
        col(REVENUE).isNotNull()
    )
    group_cols = ["visit_month", CATEGORY]
    sales = line_items.groupingSets(
        [[*group_cols, PRODUCT], group_cols], *group_cols, PRODUCT
    ).agg(*_sales_aggregates(), grouping(PRODUCT).alias("is_total"))
    revenue = micros_to_currency(col("micros"))
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("is_total"), revenue.desc(), PRODUCT
    )
    top_sales = sales.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= count + 1
    )
    category_micros = first("micros").over(
        Window.partitionBy(*group_cols).orderBy("place")
    )
    return top_sales.select(
        *group_cols,
        (col("place").cast("long") - 1).alias("revenue_rank"),
        PRODUCT,
        "units_sold",
        revenue.cast("double").alias("revenue"),
        try_divide(col("micros").cast("double"), category_micros.cast("double")).alias(
            "revenue_share"
        ),
    ).filter(col("revenue_rank") > 0)


def return_buyer_counts(sessions: DataFrame) -> DataFrame:
    """Count the visitors who did and did not buy on a return visit."""
    return (
        return_purchase_labels(sessions)
        .groupBy(LABEL)
        .agg(F.count(VISITOR).alias("total_visitors"))
    )


def compute_return_buyer_rate(sessions: DataFrame) -> DataFrame:
    """Compute return buyers per 100 visitors and per 100 non-return-buyers; the two rates are easily confused."""
    counts = return_purchase_labels(sessions.filter(has_visitor())).agg(
        total(LABEL).alias("return_buyers"), F.count("*").alias("total_visitors")
    )
    other_visitors = col("total_visitors") - col("return_buyers")
    return counts.select(
        "*",
        percentage("return_buyers", "total_visitors").alias("return_buyer_pct"),
        percentage("return_buyers", other_visitors).alias("buyers_per_100_others"),
    )


def longest_first_visits(sessions: DataFrame, count: int = 10) -> DataFrame:
    """Return the longest first visits with their labels. Visits are filtered by duration before the label join."""
    visits = select_visit_features(first_visits(sessions), BASIC_FEATURES, VISITOR)
    top_durations = (
        visits.select("time_on_site").orderBy(desc("time_on_site")).limit(count)
    )
    min_duration = min((row.time_on_site for row in top_durations.collect()), default=0)
    candidates = with_label(
        visits.filter(col("time_on_site") >= min_duration), return_buyers(sessions)
    )
    return (
        candidates.drop(VISITOR)
        .orderBy(desc("time_on_site"), "bounces", LABEL)
        .limit(count)
    )
