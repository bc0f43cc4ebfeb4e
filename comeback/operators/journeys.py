"""Purchase journey analysis: checkout funnels, time-to-purchase cohorts and product conversion across visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    try_divide,
    when,
)

from comeback.functions.dates import parse_date, format_month
from comeback.functions.shapes import explode_structs, record
from comeback.functions.visits import DETAIL_VIEW, max_action_code, visit_kind
from comeback.operators.features import feature
from comeback.operators.flatten import product_lines_with_position, product_lines
from comeback.operators.labels import (
    first_visits,
    return_buyers,
    return_purchases,
    with_days_to_purchase,
    with_label,
)
from comeback.settings import LABEL, PRODUCT, REVENUE, VISITOR

# Action codes: any hit, list click, detail view, add to cart, checkout, purchase. Excludes remove from cart (4).
FUNNEL_STEPS = (0, 1, 2, 3, 5, 6)


def checkout_funnel(sessions: DataFrame) -> DataFrame:
    """Count the visits that reach each funnel step, by visit type (first, return or other) and device."""
    segment_cols = ["visit_kind", "devicecategory"]
    progress_counts = sessions.groupBy(
        visit_kind(), feature("devicecategory"), max_action_code().alias("progress")
    ).count()
    step_aggs = [
        F.sum(when(col("progress") >= step, col("count")).otherwise(0))
        for step in FUNNEL_STEPS
    ]
    counts = col("counts")
    funnels = (
        progress_counts.groupBy(*segment_cols)
        .agg(array(*step_aggs).alias("counts"))
        .filter(counts[0] > 0)
    )
    step_structs = (
        record(
            step=lit(step).cast("long"),
            reached=counts[index],
            overall_rate=try_divide(counts[index], counts[0]),
            step_rate=try_divide(counts[index], get(counts, index - 1)),
        )
        for index, step in enumerate(FUNNEL_STEPS)
    )
    return funnels.select(*segment_cols, explode_structs(step_structs))


def return_purchase_cohorts(sessions: DataFrame) -> DataFrame:
    """Count visitors by first-visit month and weeks until a return purchase (null if there was none)."""
    first_visit_dates = (
        first_visits(sessions)
        .groupBy(VISITOR)
        .agg(F.min(parse_date()).alias("start"))
        .dropna()
    )
    weeks_to_purchase = floor(col("days_to_purchase") / 7).alias("weeks_later")
    cohort_counts = (
        with_days_to_purchase(first_visit_dates, col("start"), sessions)
        .groupBy(format_month(col("start")).alias("cohort_month"), weeks_to_purchase)
        .agg(count("*").alias("visitors"))
    )
    cohort_window = Window.partitionBy("cohort_month")
    cumulative_buyers = F.sum("visitors").over(
        cohort_window.orderBy(asc_nulls_last("weeks_later"))
    )
    return cohort_counts.withColumn(
        "cohort_visitors", F.sum("visitors").over(cohort_window)
    ).withColumn(
        "cumulative_rate",
        when(
            col("weeks_later").isNotNull(), cumulative_buyers / col("cohort_visitors")
        ),
    )


def viewed_then_bought(sessions: DataFrame) -> DataFrame:
    """Count each product's first-visit viewers and how many bought anything, or that product, on a return visit."""
    views = product_lines_with_position(first_visits(sessions), VISITOR).filter(
        col("action_type") == str(DETAIL_VIEW)
    )
    sales = product_lines(return_purchases(sessions), VISITOR).filter(col(REVENUE) > 0)
    interactions = views.select(
        VISITOR, PRODUCT, lit(True).alias("is_view")
    ).unionByName(sales.select(VISITOR, PRODUCT, lit(False).alias("is_view")))
    viewers = (
        interactions.filter(col(PRODUCT).isNotNull())
        .groupBy(VISITOR, PRODUCT)
        .agg(
            bool_or("is_view").alias("viewed"), bool_or(~col("is_view")).alias("bought")
        )
        .filter("viewed")
    )
    return (
        with_label(viewers, return_buyers(sessions))
        .groupBy(PRODUCT)
        .agg(
            count("*").alias("viewers"),
            F.sum(LABEL).alias("return_buyers"),
            count_if("bought").alias("same_product_buyers"),
        )
        .withColumn("same_product_rate", try_divide("same_product_buyers", "viewers"))
    )
