"""Visit-level column expressions for the nested session table.

Arrays are accessed by leaf path (``hits.ecommerceaction.action_type``) to enable nested column pruning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    try_add,
    when,
)

from comeback.settings import QUANTITY, REVENUE, SESSION_ID, VISITOR

DETAIL_VIEW = 2
CHECKOUT = 5
PURCHASE = 6


def has_visitor() -> Column:
    """Check that the visitor ID is not null. An empty string is a valid ID."""
    return col(VISITOR).isNotNull()


def is_first_visit() -> Column:
    return col("totals.newvisits") == 1


def is_return_visit() -> Column:
    """Check for a return visit, which the tracker records as a null ``newvisits`` rather than 0."""
    return col("totals.newvisits").isNull()


def visit_kind() -> Column:
    kind = (
        when(is_first_visit(), "first")
        .when(is_return_visit(), "return")
        .otherwise("other")
    )
    return kind.alias("visit_kind")


def is_conversion() -> Column:
    """Check for a non-null transaction count, including 0. Conversion rates use this looser definition."""
    return col("totals.transactions").isNotNull()


def is_purchase() -> Column:
    """Check for at least one transaction. Labels use this stricter definition."""
    return col("totals.transactions") > 0


def is_return_purchase() -> Column:
    return is_purchase() & is_return_visit()


def session_key(separator: str | Column = "-") -> Column:
    """Concatenate the visitor and visit IDs; null if either is null. Keys can collide without a separator."""
    return concat(VISITOR, lit(separator), col("visitid").cast("string")).alias(
        SESSION_ID
    )


def array_size_or_zero(array: Column) -> Column:
    """Return the array size, including null elements, or 0 for a null array."""
    return coalesce(array_size(array), lit(0)).cast("long")


def list_sum(array: Column) -> Column:
    """Sum an array's non-null integers as a decimal to avoid overflow. Return null if there are none."""
    non_null = array_compact(array)
    return when(
        array_size(non_null) > 0,
        aggregate(non_null, lit(0).cast("decimal(38,0)"), try_add),
    )


def action_types() -> Column:
    """Return the action type string of each hit, in order."""
    return col("hits.ecommerceaction.action_type")


def is_action_code(action_type: Column) -> Column:
    """Check for one to nine ASCII digits. A plain cast would also accept signs and surrounding whitespace."""
    return action_type.rlike(r"\A[0-9]{1,9}\z")


def action_codes() -> Column:
    """Return the visit's action codes as integers, in order, skipping hits without a valid code."""
    return F.filter(action_types(), is_action_code).cast("array<long>")


def max_action_code() -> Column:
    """Return the furthest checkout funnel step: the visit's highest action code, not necessarily its last."""
    return array_max(action_codes())


def hit_count() -> Column:
    return array_size_or_zero(action_types())


def has_hits() -> Column:
    return array_size(action_types()) > 0


def visit_products() -> Column:
    """Flatten the product arrays of all hits, first dropping null arrays, which would make the result null."""
    return flatten(array_compact("hits.product"))


def visit_units() -> Column:
    return list_sum(visit_products()[QUANTITY])


def visit_revenue() -> Column:
    """Return the visit's revenue in micros (millionths of a currency unit), as a decimal."""
    return list_sum(visit_products()[REVENUE])
