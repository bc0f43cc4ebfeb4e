"""Test model variants against fully converged single-machine reference models."""

from __future__ import annotations

import numpy as np
import pytest

from comeback.ml.backtest import month_range
from comeback.ml.forest import RandomForest
from comeback.ml.segments import get_segment_model, train_segment_models
from comeback.ml.selection import FEATURE_GROUPS, L2_PENALTIES, tune_penalty
from comeback.ml.store import ModelStore, ModelNotFoundError
from comeback.ml.training import TrainingSet
from comeback.operators.features import BASIC_FEATURES, rich_features
from comeback.plans import experiments
from comeback.plans.shared_sql import LABELLED_VISITS_CTE, VISITS_CTE
from comeback.session import create_small_df
from comeback.settings import LABEL, NAMESPACE
from comeback.sources.inputs import SESSIONS
from tests.brute_force import (
    ReferenceLogisticRegression,
    query_rows_by_split,
    column,
    expected_for,
    mean_log_loss,
    pairwise_auc,
    count_rows_and_positives,
)
from tests.compare import collect_records, run_sql
from tests.runs import parametrize_job_runs


@parametrize_job_runs(experiments.forward_feature_selection, on="odd_shop")
def test_forward_selection_evaluates_each_remaining_group_with_selected_features(
    run, expected
):
    features = list(BASIC_FEATURES)
    remaining = set(FEATURE_GROUPS)
    for step in range(1, 6):
        candidates = {
            row["candidate"]: row for row in run.rows if row["selection_round"] == step
        }
        assert set(candidates) == remaining
        for name, row in candidates.items():
            reference = expected.fit([*features, *FEATURE_GROUPS[name]])
            assert (row["eval_rows"], row["positives"]) == count_rows_and_positives(
                expected.rich["eval"]
            )
            assert row["train_log_loss"] == pytest.approx(reference.loss, abs=1e-4)
            assert row["roc_auc"] == pytest.approx(
                reference.auc(expected.rich["eval"]), abs=0.05
            )
        (selected,) = (name for name, row in candidates.items() if row["chosen"])
        assert selected == min(
            candidates, key=lambda name: (-candidates[name]["roc_auc"], name)
        )
        features += FEATURE_GROUPS[selected]
        remaining.remove(selected)


@parametrize_job_runs(experiments.tune_regularization)
def test_tuning_minimizes_objective_per_penalty_and_stores_best_model(
    spark, run, expected
):
    trials = run.rows
    assert [row["penalty"] for row in trials] == list(L2_PENALTIES)
    for row in trials:
        reference = expected.fit(penalty=row["penalty"])
        assert row["objective"] == pytest.approx(reference.loss, abs=1e-6)
        assert row["roc_auc"] == pytest.approx(
            reference.auc(expected.rich["eval"]), abs=0.002
        )
    (selected,) = (row for row in trials if row["chosen"])
    assert selected["roc_auc"] == max(column(trials, "roc_auc"))
    assert (
        ModelStore.inside(spark, run.output_dir)
        .load(NAMESPACE, "regularized_model")
        .loss
        == selected["objective"]
    )


def test_tuning_selects_strongest_penalty_when_all_aucs_are_null(spark):
    df = create_small_df(spark, [(0, 1), (0, 2), (1, 2)], f"{LABEL} long, pages long")
    _, trials_df = tune_penalty(TrainingSet.of(df), df.limit(0), [0.1, 1])
    assert [
        (row["penalty"], row["roc_auc"], row["chosen"])
        for row in collect_records(trials_df)
    ] == [
        (0.1, None, False),
        (1.0, None, True),
    ]


@parametrize_job_runs(experiments.train_balanced_model)
def test_balanced_model_predictions_match_reference(run, expected):
    reference = expected.fit(balanced=True)
    results = {row["data_split"]: row for row in run.rows}
    assert results["train"]["balanced_log_loss"] == pytest.approx(
        reference.loss, abs=1e-4
    )
    for split, rows in expected.rich.items():
        predicted = reference.log_odds(rows) > 0
        actual = column(rows, LABEL) == 1
        assert (
            results[split]["visits"],
            results[split]["positives"],
        ) == count_rows_and_positives(rows)
        assert results[split]["true_positives"] == pytest.approx(
            (predicted & actual).sum(), abs=2
        )
        assert results[split]["false_positives"] == pytest.approx(
            (predicted & ~actual).sum(), abs=len(rows) / 50
        )


def assert_optimal_loss(rows, features, intercept, weights, reported_loss):
    log_odds = intercept + sum(
        weight * column(rows, name) for name, weight in zip(features, weights)
    )
    assert reported_loss == pytest.approx(
        mean_log_loss(log_odds, column(rows, LABEL)), abs=1e-9
    )
    assert reported_loss == pytest.approx(
        ReferenceLogisticRegression(rows, LABEL, features).loss, abs=1e-4
    )


@parametrize_job_runs(experiments.train_segment_models, on="odd_shop")
def test_stores_model_for_each_country_with_enough_buyers(spark, run):
    train_sql = f"""WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}
        SELECT coalesce(country, '') AS country, coalesce(bounces, 0) AS bounces,
               coalesce(timeonsite, 0) AS time_on_site, {LABEL}
        FROM labelled WHERE newvisits = 1 AND data_split = 'train'"""
    rows = collect_records(run_sql(train_sql, run.data_dir))
    results = run.rows
    assert sorted(result["country"] for result in results) == sorted(
        {row["country"] for row in rows}
    )
    for result in results:
        country_rows = [row for row in rows if row["country"] == result["country"]]
        count, positives = count_rows_and_positives(country_rows)
        fit = (
            result["intercept"],
            (result["bounces_weight"], result["time_weight"]),
            result["log_loss"],
        )
        assert (result["training_rows"], result["positives"]) == (count, positives)
        assert result["trained"] == (min(positives, count - positives) >= 5)
        if result["trained"]:
            assert_optimal_loss(country_rows, BASIC_FEATURES, *fit)
        else:
            assert fit == (None, (None, None), None)

    models_df = ModelStore.inside(spark, run.output_dir).read(
        NAMESPACE, "country_models"
    )
    (norland,) = (result for result in results if result["country"] == "Norland")
    assert (
        get_segment_model(models_df, "country", "Norland").intercept.weight
        == norland["intercept"]
    )
    with pytest.raises(ModelNotFoundError):
        get_segment_model(models_df, "country", "null")


def assert_optimal_loss_per_segment(spark, rows):
    df = create_small_df(spark, rows, f"shelf string, {LABEL} long, x long, y long")
    examples = collect_records(df)
    results = collect_records(train_segment_models(df, "shelf", ["x", "y"]))
    assert len(results) == len({row["shelf"] for row in examples})
    for result in results:
        segment_rows = [row for row in examples if row["shelf"] == result["shelf"]]
        weights = dict(result["weights"])
        assert_optimal_loss(
            segment_rows,
            weights,
            result["intercept"],
            weights.values(),
            result["log_loss"],
        )


def test_fits_separable_constant_and_mixed_segments_together(spark):
    rows = [("separable", int(x >= 10), x, 3) for x in range(20)]
    rows += [("constant", int(x < 5), 7, 3) for x in range(20)]
    rows += [("mixed", int(x % 7 < x % 5), x % 7, x % 3) for x in range(100)]
    assert_optimal_loss_per_segment(spark, rows)


def test_narrow_margin_and_imbalanced_segments_converge_among_many_segments(spark):
    rows = [
        ("narrow gap", int(x >= 1000), x, x % 2)
        for x in (*range(0, 3000, 50), 999, 30_000)
    ]
    rows += [("rare", int(x % 400 == 0), x % 977, x % 2) for x in range(4000)]
    rng = np.random.default_rng(0)
    for segment in map(str, range(40)):
        seconds, slope = rng.lognormal(4, 1.5, 150).astype(
            int
        ).tolist(), rng.exponential(3)
        rows += [
            (
                segment,
                int(slope * np.log((x + 1) / 200) > rng.logistic()),
                x,
                int(x < 20),
            )
            for x in seconds
        ]
    assert_optimal_loss_per_segment(spark, rows)


def test_segment_model_is_robust_to_extreme_outlier(spark):
    inliers = [("shop", int(x % 10 < x // 10), x) for x in range(100)]
    df = create_small_df(
        spark, [*inliers, ("shop", 1, 10**15)], f"shelf string, {LABEL} long, x long"
    )
    (result,) = collect_records(train_segment_models(df, "shelf", ["x"]))
    reference = ReferenceLogisticRegression(collect_records(df)[:-1], LABEL, ["x"])
    assert [result["intercept"], dict(result["weights"])["x"]] == pytest.approx(
        reference.weights
    )


@parametrize_job_runs(experiments.train_tree_challenger)
def test_forest_beats_random_baseline_and_reproduces_auc_after_reload(
    spark, run, expected
):
    logistic, forest = run.rows
    assert (logistic["model"], forest["model"]) == ("logistic", "random_forest")
    assert (forest["eval_rows"], forest["positives"]) == count_rows_and_positives(
        expected.rich["eval"]
    )
    assert forest["roc_auc"] > 0.65
    assert (
        forest["is_best"]
        == (forest["roc_auc"] > logistic["roc_auc"])
        != logistic["is_best"]
    )
    reloaded = RandomForest.load(
        ModelStore.inside(spark, run.output_dir), NAMESPACE, "forest_challenger"
    )
    scored_rows = collect_records(
        reloaded.score(
            rich_features(SESSIONS.read(spark, run.data_dir), splits=["eval"])
        )
    )
    assert pairwise_auc(
        column(scored_rows, "prob"), column(scored_rows, LABEL)
    ) == pytest.approx(forest["roc_auc"])


def test_forest_learns_xor_interaction(spark):
    points = np.random.default_rng(0).random((1200, 2)).tolist()
    rows = [(int((x > 0.5) != (y > 0.5)), x, y) for x, y in points]
    schema = f"{LABEL} long, x double, y double"
    train_df = create_small_df(spark, rows[200:], schema)
    holdout_df = create_small_df(spark, rows[:200], schema)
    scored_rows = collect_records(
        RandomForest.train(train_df, TrainingSet.of(train_df).terms).score(holdout_df)
    )
    assert pairwise_auc(column(scored_rows, "prob"), column(scored_rows, LABEL)) > 0.95


def load_backtest_splits(
    data_dir: str, month_start: str, next_month_start: str
) -> dict[str, list[dict]]:
    sql = f"""WITH {VISITS_CTE}, {LABELLED_VISITS_CTE}, dated AS (
            SELECT *, max(coalesce(is_return_purchase AND date < '{month_start}', false)::BIGINT)
                      OVER (PARTITION BY fullvisitorid) AS known_then
            FROM labelled)
        SELECT if(date < '{month_start}', 'train', 'eval') AS data_split, fullvisitorid || visitid AS id,
               if(date < '{month_start}', known_then, {LABEL}) AS {LABEL}, coalesce(bounces, 0) AS bounces,
               coalesce(timeonsite, 0) AS time_on_site, pageviews, source, medium, channelgrouping, devicecategory,
               coalesce(country, '') AS country, max(progress) AS latest_ecommerce_progress
        FROM dated WHERE newvisits = 1 AND hit_count > 0 AND date >= '20160801' AND date < '{next_month_start}'
        GROUP BY ALL"""
    return query_rows_by_split(sql, data_dir)


@parametrize_job_runs(experiments.rolling_backtest, on="odd_shop")
def test_backtest_trains_on_point_in_time_data(run, expected):
    results = {row["test_month"]: row for row in run.rows}
    months = month_range("201611", "201708")
    assert sorted(results) == months[:-1]
    for month, next_month in zip(months, months[1:]):
        result = results[month]
        splits = load_backtest_splits(
            expected.data_dir, f"{month}01", f"{next_month}01"
        )
        reference = expected.fit(rows=splits["train"])
        assert (
            result["train_rows"],
            result["train_positives"],
        ) == count_rows_and_positives(splits["train"])
        assert (
            result["test_rows"],
            result["test_positives"],
        ) == count_rows_and_positives(splits["eval"])
        assert result["train_log_loss"] == pytest.approx(reference.loss, abs=1e-4)
        assert (result["roc_auc"] is None) == (
            result["test_positives"] in (0, result["test_rows"])
        )


def test_backtest_auc_matches_reference_and_is_null_without_history(spark, shop):
    splits = load_backtest_splits(shop, "20170601", "20170701")
    (june,) = collect_records(
        experiments.rolling_backtest(
            spark, shop, first_month="201706", last_month="201706"
        )
    )
    assert june["roc_auc"] == pytest.approx(
        expected_for(shop).fit(rows=splits["train"]).auc(splits["eval"]), abs=0.03
    )
    (earliest,) = collect_records(
        experiments.rolling_backtest(
            spark, shop, first_month="201608", last_month="201608"
        )
    )
    assert (
        earliest["train_rows"],
        earliest["train_log_loss"],
        earliest["roc_auc"],
    ) == (0, None, None)
    assert earliest["test_positives"] > 0
