"""Tests for the generic trainer, scoring and the model store, using small DataFrames."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import current_date, lit

from comeback.ml import encoding
from comeback.ml.scoring import evaluate_model, predict, predicted_probability, score
from comeback.ml.store import ModelId, ModelStore, ModelNotFoundError, read_models
from comeback.ml.training import (
    TOLERANCE,
    MissingClassError,
    TrainingSet,
    train_logistic,
)
from comeback.plans import serving
from comeback.session import create_small_df
from comeback.sources.schemas import MODEL_WEIGHTS
from tests.brute_force import ReferenceLogisticRegression
from tests.builders import make_df, weight, write_tables
from tests.compare import assert_same_rows, collect_records, collect_tuples

RATES = {None: 0.2, "": 0.4, "null": 0.6, "-": 0.8}


@pytest.fixture(scope="module")
def table(spark):
    """Training data with one predictive string feature, plus constant, all-null and mostly-NaN columns."""
    rows = [
        (i < 10 * rate, category, 0.1, None, float("nan") if i else 3.0)
        for category, rate in RATES.items()
        for i in range(10)
    ]
    return create_small_df(
        spark,
        rows,
        "Bought boolean, `a.b ``c``` string, intercept double, prob long, gaps double",
    )


@pytest.fixture(scope="module")
def model(table):
    return train_logistic(table, "BOUGHT")


def test_null_empty_and_null_like_strings_are_distinct_categories(table, model):
    predicted_probs = {
        row["a.b `c`"]: row["predicted_Bought_probs"][0]["prob"]
        for row in collect_records(predict(table, model))
    }
    assert predicted_probs == pytest.approx(RATES, abs=1e-3)


def test_join_encoding_of_large_vocabulary_matches_search_encoding(
    table, model, monkeypatch
):
    input_df = table.unionByName(table.withColumn("a.b `c`", lit("new"))).fillna(0)
    search_predictions = predict(input_df, model).select(
        "`a.b ``c```", predicted_probability(1, "Bought").alias("chance")
    )
    monkeypatch.setattr(encoding, "MAX_SEARCHED_VALUES", 2)
    join_predictions = predict(input_df, train_logistic(table, "Bought"))
    assert_same_rows(
        join_predictions.select(
            "`a.b ``c```", predicted_probability(1, "Bought").alias("chance")
        ),
        search_predictions,
    )


def test_zero_variance_numeric_features_get_zero_weight(model):
    numeric_terms = {
        term.feature: (term.fill_value, term.weight)
        for term in model.terms
        if term.kind == "number"
    }
    assert numeric_terms == {
        "intercept": (pytest.approx(0.1), 0),
        "prob": (0, 0),
        "gaps": (3, 0),
    }


def test_predict_accepts_unlabeled_rows_and_ignores_unseen_categories(table, model):
    unseen_df = table.drop("Bought").limit(1).withColumn("a.b `c`", lit("new"))
    (row,) = collect_records(predict(unseen_df, model, threshold=0))
    prob = row["predicted_Bought_probs"][0]["prob"]
    assert list(row) == [
        *unseen_df.columns,
        "predicted_Bought",
        "predicted_Bought_probs",
    ]
    assert prob / (1 - prob) == pytest.approx(math.exp(model.intercept.weight))
    assert row["predicted_Bought"] == 1


def test_evaluating_empty_input_returns_one_row_with_null_metric(table, model):
    assert collect_tuples(evaluate_model(table.limit(0), model)) == [
        (0, 0, None, "poor")
    ]


@pytest.mark.parametrize("absurd", [10**10, 2**63 - 1])
def test_training_reaches_optimal_loss_with_extreme_outlier(spark, absurd):
    inliers = [{"bought": int(x % 10 < x // 10), "seconds": x} for x in range(100)]
    rows = [tuple(row.values()) for row in inliers]
    on_trend_model = train_logistic(
        create_small_df(spark, [*rows, (1, absurd)], "bought long, seconds long"),
        "bought",
    )
    assert on_trend_model.loss == pytest.approx(
        ReferenceLogisticRegression(inliers, "bought", ["seconds"]).loss * 100 / 101,
        abs=1e-5,
    )
    assert on_trend_model.terms[1].fill_value == pytest.approx(
        (absurd + sum(range(100))) / 101
    )
    assert sorted(on_trend_model.loss_history, reverse=True) == list(
        on_trend_model.loss_history
    )
    assert on_trend_model.loss_history[-2] == pytest.approx(
        on_trend_model.loss, abs=1e-4
    )
    off_trend_model = train_logistic(
        create_small_df(spark, [*rows, (0, absurd)], "bought long, seconds long"),
        "bought",
    )
    assert off_trend_model.loss == pytest.approx(
        ReferenceLogisticRegression(inliers, "bought").loss * 100 / 101, abs=1e-5
    )


def test_regularization_accounts_for_duplicate_rows(spark):
    df = create_small_df(
        spark,
        [(0, 0)] * 50 + [(1, 0)] * 5 + [(0, 1), (1, 1), (1, 2)],
        "bought long, pages long",
    )
    reference_model = ReferenceLogisticRegression(
        collect_records(df), "bought", ["pages"], penalty=0.1
    )
    assert TrainingSet.of(df, "bought").fit(penalty=0.1).loss == pytest.approx(
        reference_model.loss, abs=1e-7
    )


@pytest.mark.parametrize(
    "labels, name, error, message",
    [
        ([0, 1], "sold", ValueError, "expected one column"),
        ([0, 1, 2], "bought", ValueError, "neither 0 nor 1"),
        ([0, 1, None], "bought", ValueError, "null"),
        ([1, 1], "bought", MissingClassError, "both classes"),
        ([], "bought", MissingClassError, "both classes"),
    ],
)
def test_rejects_invalid_labels(spark, labels, name, error, message):
    with pytest.raises(error, match=message):
        train_logistic(
            create_small_df(spark, enumerate(labels), "pages long, bought long"), name
        )


def test_rejects_unsupported_feature_type(table):
    with pytest.raises(TypeError, match="'day' is date"):
        train_logistic(table.withColumn("day", current_date()), "bought")


def test_train_and_load_reject_model_exceeding_max_terms(spark, tmp_path, table, model):
    with pytest.raises(ValueError, match="over 5 terms"):
        train_logistic(table, "bought", max_terms=5)
    ModelStore(spark, tmp_path).save("shop", "large", model)
    with pytest.raises(ValueError, match="over 5 terms"):
        ModelStore(spark, tmp_path, max_terms=5).load("shop", "large")


def test_max_terms_applies_per_imported_revision(spark):
    rows = [
        weight(feature, 1.0, revision=revision)
        for feature in ("intercept", "bounces")
        for revision in range(3)
    ]
    assert len(read_models(make_df(spark, rows, MODEL_WEIGHTS), max_terms=2)) == 3
    with pytest.raises(ValueError, match="over 1 terms"):
        read_models(make_df(spark, rows, MODEL_WEIGHTS), max_terms=1)


def test_non_convergence_is_logged_and_persisted(spark, tmp_path, table, model, caplog):
    store = ModelStore(spark, tmp_path)
    store.save("shop", "hasty", TrainingSet.of(table, "bought").fit(max_iterations=1))
    assert (model.converged, store.load("shop", "hasty").converged) == (True, False)
    assert "limit of 1 iterations" in caplog.text


def test_single_class_category_does_not_change_tolerance(table, monkeypatch):
    original_fit = LogisticRegression.fit
    tolerances = []

    def spy_fit(estimator, df):
        tolerances.append(estimator.getTol())
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    for train_df in (
        table,
        table.unionByName(
            table.filter("Bought").withColumn("a.b `c`", lit("buyers only"))
        ),
    ):
        train_logistic(train_df, "bought")
    assert tolerances == [TOLERANCE] * 2


def test_model_round_trips_with_path_unsafe_names(spark, tmp_path, model):
    store = ModelStore(spark, tmp_path / "store")
    store.save("../outside", "ünï*côde", model)
    assert store.load("../outside", "ünï*côde") == model
    assert [entry.name for entry in tmp_path.iterdir()] == ["store"]
    with pytest.raises(ModelNotFoundError):
        store.load("../outside", "other")


def test_import_overwrites_with_newer_revision_and_ignores_older(spark, tmp_path):
    old_weights = [
        weight("intercept", 1.0, revision=9),
        weight("country", 2.0, "Norland", revision=9),
    ]
    new_weights = [weight("intercept", 0.0, revision=10)]
    store = ModelStore(spark, tmp_path)
    for weights in (old_weights, new_weights + old_weights, old_weights):
        store.import_models(read_models(make_df(spark, weights, MODEL_WEIGHTS)))
    latest_model = read_models(make_df(spark, new_weights, MODEL_WEIGHTS))[
        ModelId("ecommerce", "imported_rich", 10)
    ]
    assert store.load("ecommerce", "imported_rich") == latest_model
    assert collect_tuples(score(spark.range(1), latest_model)) == [(0, 0.5, 0)]


def test_unknown_imported_model_raises_not_found(spark, shop):
    with pytest.raises(ModelNotFoundError):
        serving.score_with_stored_model(spark, shop, name="Imported_Rich")


def test_evaluation_is_empty_without_imported_models(spark, tmp_path):
    assert (
        collect_tuples(serving.evaluate_stored_models(spark, write_tables(tmp_path)))
        == []
    )
