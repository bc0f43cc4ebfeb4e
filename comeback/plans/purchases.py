"""Jobs that report on conversion, product sales and purchase journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import (
    baskets,
    histories,
    journeys,
    purchases,
    transitions,
    visits,
)
from comeback.settings import PRODUCT, REVENUE
from comeback.sources.inputs import SESSIONS, TRACKED_SESSIONS


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all visitors who made a purchase."""
    return purchases.conversion_rate(SESSIONS.read(spark, data_dir))


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates and return buyer counts by channel, source, medium, device and country."""
    return purchases.compute_conversion_by_segment(SESSIONS.read(spark, data_dir))


def rolling_conversion(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Compute each day's conversion rate over a trailing window, counting distinct visitors per window."""
    return purchases.compute_rolling_conversion(SESSIONS.read(spark, data_dir), days)


def top_products(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the top products by revenue, with their units sold."""
    return purchases.top_products(SESSIONS.read(spark, data_dir), count)


def top_products_by_month(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List the top products by revenue for each month and category, with their share of that group's revenue."""
    return purchases.get_top_products_by_month(SESSIONS.read(spark, data_dir), count)


def return_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors who did and did not buy on a return visit."""
    return purchases.return_buyer_counts(SESSIONS.read(spark, data_dir))


def return_buyer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of visitors who buy on a return visit."""
    return purchases.compute_return_buyer_rate(SESSIONS.read(spark, data_dir))


def longest_first_visits(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the longest first visits with their return-purchase labels, for exploratory analysis."""
    return purchases.longest_first_visits(SESSIONS.read(spark, data_dir), count)


def checkout_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visit's furthest checkout step and count its hits with no valid action code."""
    return visits.compute_checkout_progress(SESSIONS.read(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drop-off at each checkout funnel step for first and return visits, per device."""
    return journeys.checkout_funnel(SESSIONS.read(spark, data_dir))


def checkout_completion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each action's purchase probability, to check that higher action codes are later in the funnel."""
    return transitions.compute_purchase_probabilities(
        transitions.count_action_transitions(SESSIONS.read(spark, data_dir))
    )


def return_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weeks to first return purchase for each monthly cohort of new visitors."""
    return journeys.return_purchase_cohorts(SESSIONS.read(spark, data_dir))


def viewed_then_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per product viewed on a first visit, the viewers who later buy anything and who buy that product."""
    return journeys.viewed_then_bought(
        SESSIONS.with_product_fields(PRODUCT, REVENUE).read(spark, data_dir)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought in the same visit, with each pair's support, confidence and lift."""
    return baskets.products_bought_together(
        SESSIONS.with_product_fields(PRODUCT, REVENUE).read(spark, data_dir)
    )


def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and revenue to channels using first-touch, last-touch and linear attribution."""
    return histories.attribute_purchases(TRACKED_SESSIONS.read(spark, data_dir))
