"""End-to-end job tests against hand-computed results. Each uses a few synthetic rows with a tie, a null and a boundary."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from comeback.plans import evaluation, features, ingest, purchases, reports, targeting
from tests.builders import hit, product, return_purchase, score, session, write_tables
from tests.compare import collect_tuples

INT64_MAX = 2**63 - 1
NOON = datetime(2017, 1, 1, 12)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


@pytest.fixture(scope="module")
def scored_shop(tmp_path_factory) -> str:
    """Visitors a and c convert. The "fine" scorer ties b and c at exactly 0.5; its latest scores for a and e are invalid."""
    fine_scores = [
        ("a", 0.1),
        ("a", 1.0),
        ("a", None),
        ("b", 0.5),
        ("c", 0.5),
        ("d", 0.0),
        ("e", 1.5),
    ]
    score_log = [
        score(score_id, visitor, prob)
        for score_id, (visitor, prob) in enumerate(fine_scores)
    ]
    score_log += [
        score(score_id, visitor, 0.2, scorer="coarse")
        for score_id, visitor in enumerate("abcde", 10)
    ]
    sessions = [
        return_purchase("a"),
        return_purchase("c"),
        session("b", transactions=1),
        return_purchase(None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("scored_shop"),
        web_sessions=sessions,
        visit_scores=score_log,
    )


def test_roc_curve(spark, scored_shop):
    assert collect_tuples(evaluation.roc_curve(spark, scored_shop)) == approx_rows(
        ("coarse", 0.2, 2, 3, 1, 1, 2 / 5),
        ("fine", 1.0, 1, 0, 1 / 2, 0, 1),
        ("fine", 0.5, 2, 1, 1, 1 / 2, 2 / 3),
        ("fine", 0.0, 2, 2, 1, 1, 1 / 2),
    )


def test_threshold_metrics(spark, scored_shop):
    assert collect_tuples(
        evaluation.threshold_metrics(spark, scored_shop)
    ) == approx_rows(
        ("coarse", "best_f1", 0.2, 0, 0, 2, 3, None, 0, 3 / 5, 0),
        ("coarse", "default", 0.5, 0, 0, 2, 3, None, 0, 3 / 5, 0),
        ("fine", "best_f1", 0.0, 2, 1, 0, 1, 2 / 3, 1, 3 / 4, 4 / 5),
        ("fine", "default", 0.5, 1, 0, 1, 2, 1, 1 / 2, 3 / 4, 2 / 3),
    )


def test_auc_difference(spark, scored_shop):
    # In both classes, the placement values differ between scorers by 1/2 and 1/4, giving a variance of 1/32.
    std_error = math.sqrt(1 / 64 + 1 / 64)
    result_df = evaluation.auc_difference_test(spark, scored_shop)
    assert collect_tuples(result_df) == approx_rows(
        (2, 2, 1 / 2, 7 / 8, std_error, 3 / 8 / std_error)
    )


def test_gains_table(spark, scored_shop):
    gains_df = targeting.gains_table(spark, scored_shop)
    assert gains_df.count() == 200
    assert collect_tuples(
        gains_df.filter("scorer = 'fine' AND audience_pct IN (25, 26, 51, 100)").drop(
            "scorer"
        )
    ) == approx_rows(
        (25, 1, 1.0, 1, 1, 1 / 2, 2),
        (26, 2, 0.5, 1, 1 / 2, 1 / 2, 1),
        (51, 3, 0.5, 2, 2 / 3, 1, 4 / 3),
        (100, 4, 0.0, 2, 1 / 2, 1, 1),
    )


def test_daily_audiences(spark, tmp_path):
    midnight = datetime(2017, 3, 2)
    first_day_scores = [
        score(1, "b", 0.7, at=midnight - TICK),
        score(2, "a", 0.7),
        score(3, "z", None),
    ]
    second_day_scores = [
        score(score_id, *entry, at=midnight)
        for score_id, entry in enumerate(zip("abcd", (1, 0.2, 0.3, 0)), 4)
    ]
    audiences_df = targeting.daily_audiences(
        spark,
        write_tables(tmp_path, visit_scores=first_day_scores + second_day_scores),
        share=0.5,
    )
    assert collect_tuples(audiences_df) == [
        ("a", date(2017, 3, 1), 1, 0.7, 1),
        ("c", date(2017, 3, 2), 1, 0.3, 2),
    ]


def test_rolling_conversion(spark, tmp_path):
    sessions = [
        session("a", transactions=0),
        session("a"),
        session("b"),
        session(None),
        session("x", date="20170132"),
    ]
    sessions += [session("b", date="20170128"), session("c", date="20170129")]
    assert collect_tuples(
        purchases.rolling_conversion(
            spark, write_tables(tmp_path, web_sessions=sessions)
        )
    ) == [
        ("20170101", 2, 2, 1, 50.0),
        ("20170128", 1, 2, 1, 50.0),
        ("20170129", 1, 2, 0, 0.0),
    ]


def test_return_purchase_cohorts(spark, tmp_path):
    purchase_dates = {
        "same day": "20170131",
        "day 6": "20170206",
        "day 7": "20170207",
        "before": "20170130",
        "undated": None,
    }
    sessions = [session(visitor, date="20170131") for visitor in purchase_dates] + [
        session("late", date="20170201")
    ]
    sessions += [
        return_purchase(visitor, date=day) for visitor, day in purchase_dates.items()
    ] + [return_purchase("no start")]
    assert collect_tuples(
        purchases.return_purchase_cohorts(
            spark, write_tables(tmp_path, web_sessions=sessions * 2)
        )
    ) == [
        ("201701", 0, 2, 5, 0.4),
        ("201701", 1, 1, 5, 0.6),
        ("201701", None, 2, 5, None),
        ("201702", None, 1, 1, None),
    ]


def test_session_quality_report(spark, tmp_path):
    sessions = [
        *[session("twice", seconds=0, hits=[hit("999999999"), hit(None)])] * 2,
        *[session(None, hits=None)] * 2,
        session("", None, "20170229", hits=[]),
        session("leap", date="20160229", new=0, transactions=0, seconds=-1),
        session("long code", hits=[hit("1234567890")]),
        session("bare", date=None) | {"totals": None},
    ]
    expected_failures = dict.fromkeys(
        "bad_action extra_first_visit missing_totals missing_visit negative_time".split(),
        1,
    )
    expected_failures |= dict(
        odd_newvisits=1,
        repeated_key=1,
        zero_transactions=1,
        bad_date=2,
        missing_visitor=3,
        no_hits=3,
    )
    report_df = ingest.session_quality_report(
        spark, write_tables(tmp_path, web_sessions=sessions)
    )
    assert collect_tuples(report_df) == sorted(
        (name, count, count / 8) for name, count in expected_failures.items()
    )


@pytest.fixture(scope="module")
def featured_shop(tmp_path_factory) -> str:
    """Three visits on the last day of the training split and one on the first day of the evaluation split."""
    sessions = [
        session("a", date="20170430", seconds=0, pages=1, medium=None),
        session("b", date="20170430", seconds=59, pages=4, medium=""),
        session("c", date="20170430", seconds=60, medium=""),
        session("d", date="20170501", seconds=-1, medium="null"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("featured_shop"), web_sessions=[*sessions, sessions[0]]
    )


def test_feature_drift(spark, featured_shop):
    def compute_psi(train_dist: tuple, eval_dist: tuple) -> float:
        return sum((q - p) * math.log(q / p) for p, q in zip(train_dist, eval_dist))

    drift_df = features.feature_drift(spark, featured_shop)
    assert drift_df.count() == 9
    assert collect_tuples(
        drift_df.filter("feature IN ('country', 'pageviews', 'time_on_site')")
    ) == approx_rows(
        ("eval", "country", 1, 0, 0),
        (
            "eval",
            "pageviews",
            3,
            0,
            compute_psi((1 / 3, 1 / 3, 1 / 3), (1 / 5, 1 / 5, 3 / 5)),
        ),
        (
            "eval",
            "time_on_site",
            3,
            1,
            compute_psi((1 / 9, 5 / 9, 3 / 9), (3 / 5, 1 / 5, 1 / 5)),
        ),
    )


def test_encode_features(spark, featured_shop):
    encoded_df = features.encode_features(spark, featured_shop)
    assert collect_tuples(
        encoded_df.filter("feature IN ('medium', 'pageviews')").drop(
            "data_split", "slot"
        )
    ) == [
        ("a1", "medium", None, 1.0),
        ("a1", "pageviews", None, 1.0),
        ("b1", "medium", "", 1.0),
        ("b1", "pageviews", None, 4.0),
        ("c1", "medium", "", 1.0),
        ("c1", "pageviews", None, 2.5),
        ("d1", "pageviews", None, 2.5),
    ]
    assert [
        slot
        for slot, *_ in collect_tuples(
            encoded_df.select("slot", "feature", "category").distinct()
        )
    ] == list(range(10))


def test_only_purchase_action_counts_as_ordered(spark, tmp_path):
    action_sequences = ["6", "06 7", "7", "5 10", "5", "4", "2", "0", "n/a", ""]
    data_dir = write_tables(
        tmp_path,
        web_sessions=[
            session(hits=map(hit, actions.split())) for actions in action_sequences
        ],
    )
    one_session_stages = dict.fromkeys(
        ["browsed", "saw products", "filled basket", "in checkout"], 1
    )
    two_session_stages = dict.fromkeys(["ordered", "refund or other", "unknown"], 2)
    assert (
        dict(collect_tuples(reports.checkout_stages(spark, data_dir)))
        == one_session_stages | two_session_stages
    )


@pytest.mark.parametrize(
    "visits",
    [
        [(INT64_MAX, 5, -INT64_MAX), (7,)],
        [(INT64_MAX, INT64_MAX, 12), (-INT64_MAX, -INT64_MAX, None)],
    ],
)
def test_revenue_is_exact_when_partial_sums_exceed_int64(spark, tmp_path, visits):
    sessions = [
        return_purchase(
            hits=[hit("6", *(product(micros=amount) for amount in amounts))]
        )
        for amounts in visits
    ]
    data_dir = write_tables(
        tmp_path, web_sessions=sessions, visit_scores=[score(1, "1", 0.5)]
    )
    for job in (
        ingest.load_parquet_sessions,
        reports.customers_by_revenue,
        targeting.audience_revenue_capture,
    ):
        assert collect_tuples(job(spark, data_dir).select("revenue_micros")) == [(12,)]


def test_visitor_history(spark, tmp_path):
    sessions = [
        session(visit=1, start=NOON, hits=[hit("2")]),
        session(visit=1, start=NOON + DAY, transactions=1, hits=[hit("6")]),
        session(visit=2, start=NOON, hits=None),
        session(visit=3, start=NOON + 30 * DAY, hits=[hit("9")]),
        session(visit=4, start=NOON + 30 * DAY + TICK),
        session(visit=5, start=None, transactions=1),
    ]
    history_df = features.visitor_history_features(
        spark, write_tables(tmp_path, web_sessions=sessions * 2)
    )
    assert collect_tuples(history_df.drop("fullvisitorid")) == [
        (1, 1, 0, 0, 0, None, None, None),
        (2, 0, 0, 0, 0, None, None, None),
        (3, 0, 2, 1, 2, 30 * 86400, 30 * 86400, 6),
        (4, 0, 3, 1, 1, 0, 30 * 86400, 9),
    ]


def test_attribution(spark, tmp_path):
    def make_purchase_fields(*amounts_micros: int) -> dict:
        return {
            "transactions": 1,
            "hits": [hit("6", *(product(micros=amount) for amount in amounts_micros))],
        }

    sessions = [
        session(visit=2, start=NOON, channel="Social"),
        session(visit=1, start=NOON, channel="Direct"),
        session(visit=1, start=NOON, channel=None),
        *[
            session(
                visit=3,
                start=NOON + DAY,
                channel="Social",
                **make_purchase_fields(10_000_000, -1_000_000),
            )
        ]
        * 2,
        session(
            visit=4, start=NOON + 2 * DAY, channel="Direct", **make_purchase_fields()
        ),
        session(visit=5, start=NOON + 3 * DAY, channel="Display", transactions=0),
    ]
    assert collect_tuples(
        purchases.attribute_purchases(
            spark, write_tables(tmp_path, web_sessions=sessions)
        )
    ) == approx_rows(
        ("first_touch", "Direct", 1, 0),
        ("first_touch", None, 1, 9),
        ("last_touch", "Direct", 1, 0),
        ("last_touch", "Social", 1, 9),
        ("linear", "Direct", 1, 0),
        ("linear", "Social", 2 / 3, 6),
        ("linear", None, 1 / 3, 3),
    )


def test_products_bought_together(spark, tmp_path):
    def make_purchase(
        visitor: str | None, *product_names: str | None, micros: int = 1
    ) -> dict:
        return return_purchase(
            visitor,
            hits=[hit("6", *(product(name, micros=micros) for name in product_names))],
        )

    sessions = [
        make_purchase("a", "Mug", "Mug", None),
        make_purchase("a", ""),
        make_purchase("b", "Mug"),
        make_purchase("b", "Cap", micros=0),
    ]
    sessions += [
        make_purchase("c", "mug"),
        make_purchase("d", None),
        make_purchase(None, "Mug", "Cap"),
    ]
    assert collect_tuples(
        purchases.products_bought_together(
            spark, write_tables(tmp_path, web_sessions=sessions)
        )
    ) == approx_rows(
        ("", "Mug", 1, 1, 2, 1 / 3, 1, 3 / 2),
        ("Mug", "", 1, 2, 1, 1 / 3, 1 / 2, 3 / 2),
    )
