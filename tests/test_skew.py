"""Tests that joins and rankings stay exact and balanced across tasks when keys or scores are skewed."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    pmod,
    repeat,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from comeback.operators import lookups, targeting
from comeback.operators.baskets import products_bought_together
from comeback.operators.lookups import BROADCAST_SETTING, Lookup
from comeback.operators.ordering import (
    RANGE_BUCKET,
    assign_range_buckets,
    aggregate_preceding_rows,
    repartition_by_bucket,
    with_rank,
    with_running_max,
    with_running_sums,
)
from comeback.settings import SESSION_ID
from tests.builders import make_df, hit, product, return_purchase
from tests.compare import assert_same_rows, settings, collect_tuples

NUM_ROWS = 60_000


def max_task_row_fraction(df, partition_id) -> float:
    return (
        max(count for _, count in collect_tuples(df.groupBy(partition_id).count()))
        / NUM_ROWS
    )


@pytest.fixture
def facts(spark):
    """Return a fact table where a third of the rows share one hot key and a sixth have a null key."""
    key = when(col("id") % 3 == 0, "robot").when(
        col("id") % 6 != 1, col("id").cast("string")
    )
    return spark.range(0, NUM_ROWS, 1, 24).select(key.alias("key"))


@pytest.fixture
def known(spark):
    key = when(col("id") == 0, "robot").otherwise(col("id").cast("string"))
    return spark.range(0, NUM_ROWS, 10).select(
        key.alias("key"), col("id").alias("value")
    )


@pytest.fixture
def tied(spark):
    """Return a DataFrame where most rows are in the null group and half of all rows share one score."""
    group = when(col("id") % 10 == 0, col("id") % 30)
    score = when(col("id") % 4 < 2, 500).otherwise(pmod(F.hash("id"), 1000))
    return spark.range(NUM_ROWS).select(
        "id", group.alias("group"), score.cast("long").alias("score")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, known, how, as_if_huge):
    assert_same_rows(
        Lookup(known, ["key"]).join(facts, how), facts.join(known, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(spark, facts, known, as_if_huge):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            max_task_row_fraction(
                facts.join(known, "key", "left"), spark_partition_id()
            )
            > 1 / 3
        )
        assert (
            max_task_row_fraction(
                Lookup(known, ["key"]).join(facts), spark_partition_id()
            )
            < 1 / 8
        )


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    def is_broadcastable(value):
        return Lookup(spark.range(10).withColumn("value", value), ["id"]).is_small

    with settings(spark, {BROADCAST_SETTING: "5000"}):
        assert is_broadcastable(lit("short"))
        assert not is_broadcastable(repeat(lit("long"), 200))
        assert not is_broadcastable(struct(sequence(lit(1), lit(100)).alias("days")))


def test_range_buckets_split_tied_scores_across_partitions(spark, tied, as_if_huge):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        bucketed_df = repartition_by_bucket(
            assign_range_buckets(tied, ["group"], [desc("score"), asc("id")])
        )
        windowed_df = bucketed_df.withColumn(
            "rows", F.count("*").over(Window.partitionBy("group", RANGE_BUCKET))
        ).filter("rows > 0")
        assert max_task_row_fraction(windowed_df, spark_partition_id()) < 1 / 8


def test_ranks_match_window_function(tied, as_if_huge):
    order_by = [desc("score"), asc("id")]
    group_window = Window.partitionBy("group")
    expected = tied.withColumns(
        {
            "rank": row_number().over(group_window.orderBy(*order_by)).cast("long"),
            "size": F.count("*").over(group_window),
        }
    )
    assert_same_rows(with_rank(tied, ["group"], order_by, "rank", "size"), expected)


def test_running_sums_match_window_function(tied, as_if_huge):
    group_window = Window.partitionBy("group")
    preceding_sum = F.sum("score").over(group_window.orderBy("id")) - col("score")
    expected = tied.withColumns(
        {
            "score_before": preceding_sum,
            "score_total": F.sum("score").over(group_window),
        }
    )
    assert_same_rows(
        with_running_sums(tied, ["group"], [asc("id")], ["score"]), expected
    )


def test_running_max_propagates_across_all_null_buckets(tied, as_if_huge):
    sparse_df = tied.withColumn("score", when(col("id").isin(11, 59_001), col("id")))
    expected = sparse_df.withColumn(
        "score", F.max("score").over(Window.partitionBy("group").orderBy("id"))
    )
    assert_same_rows(
        with_running_max(sparse_df, ["group"], [asc("id")], "score"), expected
    )


def test_preceding_row_aggregates_match_window_function(tied, as_if_huge):
    df = tied.withColumn("peak", when(col("id") % 20_001 == 11, col("score")))
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {
            "score": zeroifnull(F.sum("score").over(preceding_window)),
            "peak": F.max("peak").over(preceding_window),
        }
    )
    assert_same_rows(
        aggregate_preceding_rows(df, ["group"], [asc("id")], ["score"], ["peak"]),
        expected,
    )


def test_hot_keys_are_detected_once_from_origin_and_reused_across_joins(
    spark, facts, known, as_if_huge
):
    lookup = Lookup(known, ["key"], origin=facts)
    hot_keys_patch = patch.object(lookups, "_hot_keys", wraps=lookups._hot_keys)
    with settings(
        spark, {"spark.sql.shuffle.partitions": "32"}
    ), hot_keys_patch as hot_keys_spy:
        for df in (facts, facts.filter("key = 'robot'")):
            assert max_task_row_fraction(lookup.join(df), spark_partition_id()) < 1 / 8
    hot_keys_spy.assert_called_once_with(facts, ["key"])


@pytest.mark.parametrize("share", [0.0001, 0.5, 1])
def test_count_based_audience_selection_matches_full_ranking(tied, share, as_if_huge):
    id_cols = col("id").alias("score_id"), col("id").cast("string").alias(SESSION_ID)
    scored_df = tied.filter("id < 3000").select(
        *id_cols, zeroifnull("group").alias("group"), col("score").alias("prob")
    )
    ranked_df = targeting.rank_by_propensity(scored_df, ["group"])
    expected = ranked_df.select(
        *scored_df.columns, targeting.in_audience(share).alias(targeting.CHOSEN)
    )
    assert_same_rows(
        targeting.with_audience_flag(scored_df, ["group"], share), expected
    )


def test_chunked_large_basket_yields_each_pair_once(spark, as_if_huge):
    basket = return_purchase(
        hits=[hit("6", *(product(str(i), micros=1) for i in range(30)))]
    )
    pairs_df = products_bought_together(make_df(spark, [basket]), products_per_part=4)
    assert collect_tuples(pairs_df.groupBy("pair_baskets", "lift").count()) == [
        (1, 1.0, 30 * 29)
    ]
