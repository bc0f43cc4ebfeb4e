"""Market basket analysis of products purchased in the same visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from comeback.functions.shapes import explode_structs, record
from comeback.functions.visits import is_purchase
from comeback.operators.flatten import product_lines
from comeback.operators.lookups import Lookup
from comeback.operators.visits import filter_identified_visits
from comeback.settings import PRODUCT, REVENUE, VISITOR
from comeback.sources.workspace import materialize

_BASKET_KEYS = [VISITOR, "visitid"]


def products_bought_together(
    sessions: DataFrame, products_per_part: int = 64
) -> DataFrame:
    """Compute support, confidence and lift for every ordered pair of products that share a basket.

    A basket is the set of named products with positive revenue in one visit's purchase rows. The output requires
    every pair to be generated, so the self-join is salted: large baskets are split into buckets of about
    ``products_per_part`` products to distribute their pairs across tasks.
    """
    lines = product_lines(
        filter_identified_visits(sessions).filter(is_purchase()), *_BASKET_KEYS
    ).filter(col(REVENUE) > 0)
    items = materialize(
        lines.select(*_BASKET_KEYS, col(PRODUCT).alias("name")).dropna().distinct()
    )
    sizes = materialize(
        items.groupBy(*_BASKET_KEYS).agg(
            ceil(count("*") / products_per_part).alias("parts")
        )
    )
    num_baskets = sizes.count()

    parts = col("parts")
    name = col("name")
    other = col("other")
    items_with_parts = (
        Lookup(sizes.filter(parts > 1), _BASKET_KEYS).join(items).fillna({"parts": 1})
    )
    salted_df = items_with_parts.select(
        *_BASKET_KEYS, "name", pmod(xxhash64(name), parts).alias("part")
    )
    replicated_df = items_with_parts.select(
        *_BASKET_KEYS,
        name.alias("other"),
        explode(sequence(lit(0), parts - 1)).alias("part"),
    )
    pairs = (
        salted_df.join(replicated_df, [*_BASKET_KEYS, "part"])
        .filter(name < other)
        .groupBy(name, other)
        .count()
    )

    product_counts = Lookup(
        items.groupBy(name).agg(count("*").alias("baskets")), ["name"]
    )
    pairs = product_counts.join(pairs).select(
        "count", struct(name, "baskets").alias("first"), other.alias("name")
    )
    first = col("first")
    second = struct(name, "baskets")
    permutations = explode_structs(
        [record(one=first, two=second), record(one=second, two=first)]
    )
    ordered_pairs = product_counts.join(pairs).select("count", permutations)
    confidence = col("count") / col("one.baskets")
    return ordered_pairs.select(
        col("one.name").alias("product_name"),
        col("two.name").alias("other_product_name"),
        col("count").alias("pair_baskets"),
        col("one.baskets").alias("product_baskets"),
        col("two.baskets").alias("other_baskets"),
        (col("count") / num_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * num_baskets / col("two.baskets")).alias("lift"),
    )
