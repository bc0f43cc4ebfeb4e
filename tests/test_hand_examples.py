"""Test the most error-prone business rules against hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from comeback.functions.dates import has_valid_date
from comeback.functions.figures import audience_size, model_quality
from comeback.operators import (
    evaluation,
    features,
    labels,
    purchases,
    targeting,
    visits,
)
from comeback.session import create_small_df
from comeback.settings import LABEL, SESSION_ID, DateWindow, Windows
from tests.builders import make_df, hit, product, return_purchase, session
from tests.compare import collect_tuples


@pytest.fixture(scope="module")
def sessions(spark):
    mug = product("Mug", "Home", 2, 19_990_000)
    cap = product("Cap", "Apparel", 1, 12_500_000)
    office_mug = product("Mug", "Office", 1, 9_990_000)
    caps = product("Cap", "Apparel", 3, 37_500_000)
    return make_df(
        spark,
        [
            session(
                "1", 23, "20160801", seconds=120, hits=[hit("2", product()), hit("5")]
            ),
            return_purchase("1", 24, "20170801", hits=[hit("6", mug, cap)]),
            session(
                "12",
                3,
                "20170430",
                transactions=1,
                seconds=200,
                country=None,
                hits=[hit("6", office_mug)],
            ),
            session("007", 1, "20170501", bounces=1, hits=[hit() | {"product": None}]),
            session("007", 2, "20170630", new=None, transactions=0),
            session("7", 1, "20170630", seconds=50, hits=[]),
            session("8", 1, "20170701", seconds=60, hits=None),
            return_purchase("9", 5, "20170115", hits=[hit("6", caps)]),
            session(
                "4",
                56,
                "20161010",
                bounces=1,
                hits=[hit("1", product("Pen", "Office"))],
            ),
            session("45", 6, "20161010", bounces=1, hits=[hit("3")]),
            session(
                "5", 1, "20170801", seconds=70, hits=[hit("9"), hit("10"), hit("2")]
            ),
            session("6", 1, "20170802", seconds=80),
        ],
    )


@pytest.fixture(scope="module")
def scored(spark):
    probs = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.2, 0.1]
    outcomes = [1, 0, 1, 0, 0, 1, 0, 0, 0, 0]
    return create_small_df(
        spark,
        zip("abcdefghij", probs, outcomes),
        f"{SESSION_ID} string, prob double, {LABEL} long",
    )


def test_zero_transactions_count_as_conversion_but_not_positive_label(sessions):
    assert collect_tuples(purchases.conversion_rate(sessions)) == [(10, 4, 40.0)]
    assert collect_tuples(purchases.return_buyer_counts(sessions)) == [(0, 8), (1, 2)]
    assert collect_tuples(purchases.compute_return_buyer_rate(sessions)) == [
        (2, 10, 20.0, 25.0)
    ]


def test_top_products_groups_by_name_and_category(sessions):
    assert collect_tuples(purchases.top_products(sessions), keep_order=True) == [
        ("Cap", "Apparel", 4, 50.0),
        ("Mug", "Home", 2, 19.99),
        ("Mug", "Office", 1, 9.99),
        ("Pen", "Office", None, None),
    ]


def test_revenue_sums_exactly_and_rounds_half_away_from_zero(spark):
    sales = [
        ("Half", 1_005_000),
        ("Refund", -1_005_000),
        ("Dust", 2_500),
        ("Dust", 2_500),
    ]
    sales += [("Vast", 9 * 10**18)] * 2
    df = make_df(
        spark,
        [
            session(
                hits=[
                    hit("6", *(product(name, micros=micros) for name, micros in sales))
                ]
            )
        ],
    )
    top_products_df = purchases.top_products(df).select("v2productname", "revenue")
    assert collect_tuples(top_products_df, keep_order=True) == [
        ("Vast", 18e12),
        ("Half", 1.01),
        ("Dust", 0.01),
        ("Refund", -1.01),
    ]


def test_longest_first_visits(sessions):
    rows = collect_tuples(purchases.longest_first_visits(sessions), keep_order=True)
    assert [seconds for _, seconds, _ in rows] == [200, 120, 80, 70, 60, 50, 0, 0, 0]
    assert [seconds for _, seconds, label in rows if label] == [120]


def test_basic_features_keep_visits_without_hits(sessions):
    counts_df = features.basic_features(sessions).groupBy("data_split").count()
    assert collect_tuples(counts_df) == [("eval", 2), ("score", 2), ("train", 4)]


def test_rich_features_merge_colliding_ids_only_when_other_columns_match(sessions):
    features_df = features.rich_features(sessions).select(
        "data_split", SESSION_ID, LABEL, features.PROGRESS, "country"
    )
    assert collect_tuples(features_df) == [
        ("eval", "0071", 0, 0, "Norland"),
        ("score", "5-1", 0, 10, "Norland"),
        ("train", "123", 0, 6, ""),
        ("train", "123", 1, 5, "Norland"),
        ("train", "456", 0, 3, "Norland"),
    ]


def test_custom_split_windows_do_not_affect_labels(sessions):
    windows = Windows(train=DateWindow("20160801", "20160801"))
    assert collect_tuples(features.basic_features(sessions, windows, ["train"])) == [
        ("train", 0, 120, 1)
    ]


@pytest.mark.parametrize(
    "start, end",
    [("20170102", "20170101"), ("2017-01-01", "20170102"), ("", "20170101")],
)
def test_date_window_rejects_invalid_range(start, end):
    with pytest.raises(ValueError, match="not a range"):
        DateWindow(start, end)


def test_split_windows_reject_overlap():
    with pytest.raises(ValueError, match="train and eval"):
        Windows(train=DateWindow("20160801", "20170501"))


def test_horizon_is_inclusive_and_censored_labels_are_null(spark):
    rows = [
        session(visitor, date="20170101") for visitor in ("on time", "late", "before")
    ]
    rows += [
        return_purchase("on time", date="20170131"),
        return_purchase("late", date="20170201"),
    ]
    rows += [
        return_purchase("before", date="20161231"),
        return_purchase("open", date="20170302"),
    ]
    rows += [session("just closed", date="20170130"), session("open", date="20170131")]
    labelled_df = labels.horizon_labels(make_df(spark, rows), as_of="20170301").drop(
        "visitid", "date"
    )
    assert collect_tuples(labelled_df) == [
        ("before", None, 0),
        ("just closed", None, 0),
        ("late", 31, 0),
        ("on time", 30, 1),
        ("open", None, None),
    ]


def test_stitching_does_not_deduplicate_rows_with_different_nested_nulls(spark):
    blank_hit = dict.fromkeys(hit())
    hit_variants = [
        None,
        [],
        [None],
        [blank_hit],
        [blank_hit | {"product": []}],
        [blank_hit | {"product": [None]}],
    ]
    df = make_df(spark, [session(hits=hits) for hits in hit_variants] * 2)
    assert collect_tuples(
        visits.stitch_split_visits(df).select("pieces", "hit_count")
    ) == [(6, 4)]


def test_date_validation_accepts_only_valid_yyyymmdd(spark):
    valid_dates = ["00010101", "15821010", "20160229", "99991231"]
    invalid_dates = [
        None,
        "",
        "00000101",
        "20170229",
        "20171301",
        "20170100",
        "2017011",
        "201701011",
        "20170101\n",
        "+0170101",
    ]
    dates_df = create_small_df(
        spark, [(text,) for text in valid_dates + invalid_dates], "date string"
    )
    assert collect_tuples(dates_df.filter(has_valid_date())) == [
        (text,) for text in valid_dates
    ]


def test_auc_counts_ties_as_half(scored):
    assert collect_tuples(evaluation.roc_auc(scored)) == [(10, 3, 17.5 / 21)]


def test_auc_is_null_without_both_classes(scored):
    assert collect_tuples(evaluation.roc_auc(scored.filter(col(LABEL) == 1))) == [
        (3, 3, None)
    ]


def test_session_id_breaks_ties_at_audience_cutoff(scored):
    ranked_df = targeting.rank_by_propensity(scored, last_resort=LABEL)
    assert collect_tuples(
        ranked_df.filter(targeting.in_audience(0.2)).select(SESSION_ID)
    ) == [("a",), ("b",)]
    assert collect_tuples(
        ranked_df.filter(targeting.in_audience(0.06)).select(SESSION_ID)
    ) == [("a",)]
    (metrics,) = collect_tuples(targeting.audience_metrics(ranked_df, share=0.2))
    assert metrics == pytest.approx((10, 3, 0.3, 2, 1, 0.5, 1 / 3, 5 / 3))
    assert targeting.audience_metrics(ranked_df, share=1).first().lift == 1


@pytest.mark.parametrize(
    "rows, share, size",
    [(100, 0.07, 7), (101, 0.07, 8), (10**17 + 1, 0.06, 6 * 10**15 + 1)],
)
def test_audience_sizes_are_exact(spark, rows, share, size):
    assert spark.range(1).select(audience_size(lit(rows), share)).first()[0] == size


@pytest.mark.parametrize("share", [0, -0.1, 6])
def test_in_audience_rejects_out_of_range_share(spark, share):
    with pytest.raises(ValueError, match="share"):
        targeting.in_audience(share)


def test_model_quality_thresholds_are_exclusive(spark):
    grades = {
        0.91: "good",
        0.9: "fair",
        0.8: "not great",
        0.7: "poor",
        None: "poor",
        float("nan"): "poor",
    }
    auc_df = create_small_df(spark, [(auc,) for auc in grades], "roc_auc double")
    assert collect_tuples(auc_df.select(model_quality()), keep_order=True) == [
        (grade,) for grade in grades.values()
    ]
