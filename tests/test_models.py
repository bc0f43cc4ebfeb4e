"""Test model jobs against fully converged single-machine reference models trained on features built in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from comeback.ml.store import ModelStore, ModelNotFoundError
from comeback.ml.training import MissingClassError
from comeback.operators.features import BASIC_FEATURES, NUMBER_FEATURES, TEXT_FEATURES
from comeback.plans import models
from comeback.settings import BASIC_MODEL, LABEL, NAMESPACE, RICH_MODEL, SESSION_ID
from comeback.sources.tables import StoredTable
from tests.brute_force import (
    ReferenceLogisticRegression,
    column,
    expected_for,
    predict_log_odds,
    mean_log_loss,
    pairwise_auc,
    sigmoid,
    count_rows_and_positives,
)
from tests.builders import session, write_tables
from tests.compare import collect_records, run_sql, collect_tuples
from tests.runs import parametrize_job_runs


def read_model_terms(spark, output_dir, name) -> list[dict]:
    return collect_records(ModelStore.inside(spark, output_dir).read(NAMESPACE, name))


@parametrize_job_runs(models.train_basic_model, on="shop odd_shop")
def test_basic_model_minimizes_loss(run, expected):
    terms = run.rows
    train_rows = expected.basic["train"]
    assert [term["feature"] for term in terms] == ["intercept", *BASIC_FEATURES]
    assert {(term["training_rows"], term["positives"]) for term in terms} == {
        count_rows_and_positives(train_rows)
    }
    loss = mean_log_loss(predict_log_odds(terms, train_rows), column(train_rows, LABEL))
    assert loss == pytest.approx(expected.basic_fit.loss, abs=1e-6)


@parametrize_job_runs(models.train_rich_model, on="shop odd_shop")
def test_rich_model_has_one_term_per_category_and_minimizes_loss(run, expected):
    terms = run.rows
    train_rows = expected.rich["train"]
    counts = {
        (name, None): count_rows_and_positives(train_rows)
        for name in ("intercept", *NUMBER_FEATURES)
    }
    for name, value in expected.rich_fit.categories:
        counts[name, value] = count_rows_and_positives(
            [row for row in train_rows if row[name] == value]
        )
    assert len(terms) == len(counts)
    assert {
        (term["feature"], term["category"]): (term["training_rows"], term["positives"])
        for term in terms
    } == counts
    fill_values = {
        term["feature"]: term["fill_value"]
        for term in terms
        if term["fill_value"] is not None
    }
    assert fill_values == pytest.approx(expected.rich_fit.means)
    loss = mean_log_loss(predict_log_odds(terms, train_rows), column(train_rows, LABEL))
    assert loss == pytest.approx(expected.rich_fit.loss, abs=1e-4)


def test_training_without_buyers_raises_and_preserves_stored_model(
    spark, shop, tmp_path
):
    models.train_basic_model(spark, shop, tmp_path)
    original_terms = read_model_terms(spark, tmp_path, BASIC_MODEL)
    with pytest.raises(MissingClassError):
        models.train_basic_model(
            spark, write_tables(tmp_path / "in", web_sessions=[session()]), tmp_path
        )
    assert read_model_terms(spark, tmp_path, BASIC_MODEL) == original_terms


def test_evaluation_without_retraining_requires_stored_model(
    spark, odd_shop, empty_shop, tmp_path
):
    with pytest.raises(ModelNotFoundError):
        models.evaluate_basic_model(spark, odd_shop, tmp_path, retrain=False)
    models.train_basic_model(spark, odd_shop, tmp_path)
    assert collect_tuples(
        models.evaluate_basic_model(spark, empty_shop, tmp_path, retrain=False)
    ) == [(0, 0, None, "poor")]


@parametrize_job_runs(models.evaluate_basic_model)
def test_basic_model_auc_matches_reference(run, expected):
    (result,), rows = run.rows, expected.basic["eval"]
    assert (result["eval_rows"], result["positives"]) == count_rows_and_positives(rows)
    assert result["roc_auc"] == pytest.approx(expected.basic_fit.auc(rows), abs=1e-3)


@parametrize_job_runs(models.evaluate_rich_model)
def test_rich_model_auc_is_exact_for_stored_weights(spark, run, expected):
    (result,), rows = run.rows, expected.rich["eval"]
    exact_auc = pairwise_auc(
        predict_log_odds(read_model_terms(spark, run.output_dir, RICH_MODEL), rows),
        column(rows, LABEL),
    )
    assert (result["eval_rows"], result["positives"]) == count_rows_and_positives(rows)
    assert result["roc_auc"] == pytest.approx(exact_auc, abs=1e-12)
    assert result["roc_auc"] == pytest.approx(expected.rich_fit.auc(rows), abs=0.02)


@parametrize_job_runs(models.compare_models)
def test_compare_models_reports_auc_on_per_model_and_common_rows(run, expected):
    results = {row["model"]: row for row in run.rows}
    basic, rich = results["basic"], results["rich"]
    assert (basic["eval_rows"], basic["positives"]) == count_rows_and_positives(
        expected.basic["eval"]
    )
    assert (rich["eval_rows"], rich["positives"]) == count_rows_and_positives(
        expected.rich["eval"]
    )
    assert basic["roc_auc"] == pytest.approx(
        expected.basic_fit.auc(expected.basic["eval"]), abs=1e-4
    )
    assert basic["common_auc"] == pytest.approx(
        expected.basic_fit.auc(expected.rich["eval"]), abs=1e-4
    )
    assert rich["roc_auc"] == pytest.approx(
        expected.rich_fit.auc(expected.rich["eval"]), abs=0.02
    )
    assert rich["common_auc"] == rich["roc_auc"]


@parametrize_job_runs(models.predict_return_buyers)
def test_predictions_preserve_input_columns_and_match_stored_model(
    spark, run, expected
):
    rows = run.rows
    input_cols = [SESSION_ID, LABEL, *NUMBER_FEATURES, *TEXT_FEATURES]
    assert Counter(tuple(map(row.get, input_cols)) for row in rows) == Counter(
        tuple(map(row.get, input_cols)) for row in expected.rich["score"]
    )
    probs = column(rows, "prob_1")
    classes = column(rows, f"predicted_{LABEL}")
    assert probs == pytest.approx(
        sigmoid(
            predict_log_odds(read_model_terms(spark, run.output_dir, RICH_MODEL), rows)
        )
    )
    assert np.abs(probs - sigmoid(expected.rich_fit.log_odds(rows))).mean() < 0.001
    assert column(rows, "prob_0") == pytest.approx(1 - probs)
    assert list(classes) == list(probs > 0.5) == sorted(classes, reverse=True)
    stored_rows = collect_records(
        StoredTable(spark, run.output_dir / "predictions").read()
    )
    assert len(stored_rows) == len(rows)
    assert [pair["label"] for pair in stored_rows[0][f"predicted_{LABEL}_probs"]] == [
        1,
        0,
    ]


@parametrize_job_runs(models.target_top_visitors)
def test_targeting_metrics_match_stored_ranking(spark, run, expected):
    (metrics,) = run.rows
    ranking = collect_records(StoredTable(spark, run.output_dir / "ranking").read())
    ranking.sort(
        key=lambda row: (
            -row["prob"],
            row[SESSION_ID] or "",
            row[LABEL],
            row["propensity_rank"],
        )
    )
    size = math.ceil(6 * len(ranking) / 100)
    assert [row["propensity_rank"] for row in ranking] == list(
        range(1, len(ranking) + 1)
    )
    assert (
        (metrics["visits"], metrics["buyers"])
        == count_rows_and_positives(ranking)
        == count_rows_and_positives(expected.rich["score"])
    )
    assert (
        metrics["audience_size"],
        metrics["audience_buyers"],
    ) == count_rows_and_positives(ranking[:size])
    assert count_rows_and_positives(
        collect_records(StoredTable(spark, run.output_dir / "audience").read())
    ) == count_rows_and_positives(ranking[:size])
    reference_top_indices = np.argsort(
        -expected.rich_fit.log_odds(expected.rich["score"])
    )[:size]
    assert metrics["audience_buyers"] == pytest.approx(
        column(expected.rich["score"], LABEL)[reference_top_indices].sum(), abs=1
    )


@parametrize_job_runs(models.training_loss_curve, on="odd_shop")
def test_loss_curve_decreases_to_stored_model_loss(spark, run, expected):
    curve = run.rows
    train_rows = expected.rich["train"]
    losses = column(curve, "log_loss")
    assert [step["iteration"] for step in curve] == list(range(len(curve)))
    assert [step["is_final"] for step in curve] == [False] * (len(curve) - 1) + [True]
    assert [step["improvement"] for step in curve] == [None, *-np.diff(losses)]
    assert np.all(np.diff(losses) <= 0)
    final_log_odds = predict_log_odds(
        read_model_terms(spark, run.output_dir, RICH_MODEL), train_rows
    )
    assert losses[-1] == pytest.approx(
        mean_log_loss(final_log_odds, column(train_rows, LABEL)), abs=1e-9
    )


@parametrize_job_runs(models.train_purchase_model, on="shop odd_shop")
def test_purchase_model_minimizes_loss(run):
    query = """SELECT totals.bounces, totals.pageviews, trafficsource.medium, device.devicecategory,
                      coalesce(totals.transactions > 0, false)::INT AS bought FROM web_sessions"""
    rows = collect_records(run_sql(query, run.data_dir))
    reference = ReferenceLogisticRegression(
        rows, "bought", ["bounces", "pageviews"], ["medium", "devicecategory"]
    )
    sessions, positives, model_probs = (
        column(run.rows, name) for name in ("sessions", "positives", "prob")
    )

    def compute_log_loss(probs: np.ndarray) -> float:
        probs = probs.clip(1e-15, 1 - 1e-15)
        return -(
            positives @ np.log(probs) + (sessions - positives) @ np.log(1 - probs)
        ) / len(rows)

    assert (sessions.sum(), positives.sum()) == (
        len(rows),
        column(rows, "bought").sum(),
    )
    assert compute_log_loss(model_probs) == pytest.approx(
        compute_log_loss(sigmoid(reference.log_odds(run.rows))), abs=1e-4
    )


def test_refit_overwrites_stored_model(spark, shop, tmp_path):
    expected = expected_for(shop)
    models.train_basic_model(spark, expected.data_dir, tmp_path)
    terms = collect_records(
        models.refit_basic_model(spark, expected.data_dir, tmp_path)
    )
    reference = ReferenceLogisticRegression(
        expected.basic["train"] + expected.basic["eval"], LABEL, BASIC_FEATURES
    )
    assert column(terms, "weight") == pytest.approx(reference.weights, rel=0.01)
    assert list(
        column(read_model_terms(spark, tmp_path, BASIC_MODEL), "weight")
    ) == list(column(terms, "weight"))


@parametrize_job_runs(models.start_model_sandbox)
def test_sandbox_uses_isolated_namespace(spark, run, expected):
    (entry,) = run.rows
    assert tuple(entry.values()) == (
        "sandbox",
        "baseline",
        LABEL,
        3,
        *count_rows_and_positives(expected.basic["train"]),
    )
    assert not ModelStore.inside(spark, run.output_dir).has_namespace(NAMESPACE)


@parametrize_job_runs(models.overfitting_check, on="odd_shop")
def test_overfitting_check_evaluates_every_split(spark, run, expected):
    results = {row.pop("data_split"): row for row in run.rows}
    terms = read_model_terms(spark, run.output_dir, RICH_MODEL)
    for split, rows in expected.rich.items():
        assert (
            results[split]["visits"],
            results[split]["positives"],
        ) == count_rows_and_positives(rows)
        assert results[split]["roc_auc"] == pytest.approx(
            pairwise_auc(predict_log_odds(terms, rows), column(rows, LABEL))
        )
