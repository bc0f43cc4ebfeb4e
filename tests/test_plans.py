"""Test that physical plans include the optimizations needed to scale to very large tables."""

from __future__ import annotations

import re

import pytest

from comeback.operators.features import basic_features
from comeback.operators.labels import return_purchases
from comeback.operators.lookups import Lookup
from comeback.operators.updates import get_latest_versions
from comeback.plans import (
    estimates,
    evaluation,
    features,
    purchases,
    serving,
    targeting,
)
from comeback.sources.export import get_accepted_visits, validate_lines
from comeback.sources.inputs import EXPORT_LINES, SESSION_UPDATES, SESSIONS
from comeback.sources.tables import KeyedTable
from tests.compare import settings


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_leaf_fields(plan: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+):(?:string|bigint|timestamp)",
            " ".join(re.findall("ReadSchema: .*", plan)),
        )
    )


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job, leaves",
    [
        (purchases.conversion_rate, "fullvisitorid transactions"),
        (
            purchases.top_products,
            "v2productname v2productcategory productquantity localproductrevenue",
        ),
        (purchases.checkout_funnel, "newvisits devicecategory action_type"),
        (features.labelled_hits, "fullvisitorid visitid date action_type"),
        (estimates.approx_heavy_keys, "fullvisitorid source v2productname"),
        (
            targeting.audience_revenue_capture,
            "fullvisitorid transactions newvisits localproductrevenue",
        ),
    ],
)
def test_scans_prune_unused_leaf_fields(spark, shop, plan, job, leaves, as_if_huge):
    assert get_scanned_leaf_fields(plan(job(spark, shop))) == set(leaves.split())


def test_date_window_and_purchase_filters_are_pushed_down(spark, shop, plan):
    sessions_df = SESSIONS.read(spark, shop)
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan(basic_features(sessions_df, splits=["eval"]))
    )
    assert "EqualTo(totals.newvisits,1)" in pushed_filters
    assert (
        "GreaterThanOrEqual(date,20170501), LessThanOrEqual(date,20170630)"
        in pushed_filters
    )
    assert "GreaterThan(totals.transactions,0), IsNull(totals.newvisits)" in plan(
        return_purchases(sessions_df)
    )


def test_scoring_avoids_shuffles_joins_and_python_udfs(spark, shop, plan):
    operators = set(
        get_plan_operators(plan(serving.score_with_stored_model(spark, shop)))
    )
    assert operators <= {"Scan", "ColumnarToRow", "Filter", "Project"}


def test_export_plan_has_single_non_variant_json_parse(spark, shop, plan):
    from_json_calls = re.findall(
        r"from_json\(.{0,80}",
        plan(get_accepted_visits(validate_lines(EXPORT_LINES.read(spark, shop)))),
    )
    assert len([call for call in from_json_calls if "VariantType" not in call]) == 1


def test_window_group_limit_is_applied_before_shuffle(spark, shop, plan):
    for df in (
        get_latest_versions(SESSION_UPDATES.read(spark, shop)),
        purchases.top_products_by_month(spark, shop),
    ):
        assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(plan(df)))


@pytest.mark.parametrize(
    "job", [evaluation.evaluate_scores, evaluation.roc_curve, targeting.gains_table]
)
def test_sorts_avoid_single_partition_exchange(spark, shop, plan, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python", plan(job(spark, shop))
    )


def test_keyed_table_is_filtered_by_lookup_keys_before_shuffle(spark, tmp_path, plan):
    table = (
        KeyedTable(spark, tmp_path, ["id"])
        .upsert(spark.range(9))
        .upsert(spark.range(3))
    )
    operators = get_plan_operators(
        plan(table.read(narrow=Lookup(spark.range(2), ["id"]).matching))
    )
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")
