"""Jobs that train, store, evaluate and apply the return-purchase models.

By default, a job that uses a model trains and saves it first. With ``retrain=False`` it loads the existing model
from the output folder's model store, and fails if there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from comeback.functions.figures import indicator
from comeback.functions.visits import is_purchase
from comeback.ml import scoring
from comeback.ml.propensity import BASIC_SPEC, RICH_SPEC, rank_predictions
from comeback.ml.store import ModelStore
from comeback.ml.training import TrainingSet
from comeback.operators import targeting
from comeback.plans.inputs import open_modelling
from comeback.session import run_concurrently, create_small_df
from comeback.settings import (
    AUDIENCE_SHARE,
    LABEL,
    NAMESPACE,
    SESSION_ID,
    SPLITS,
    DEFAULT_WINDOWS,
    Windows,
)
from comeback.sources.inputs import SESSIONS
from comeback.sources.tables import StoredTable
from comeback.sources.workspace import materialize, resolve_output_folder

_SANDBOX = "sandbox"


def train_basic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Train and save the basic model, which predicts a return purchase from bounces and time on site only."""
    store = open_modelling(spark, data_dir, output_dir, windows).train(BASIC_SPEC).store
    return store.read(NAMESPACE, BASIC_SPEC.name).select(
        "feature", "training_rows", "positives", "weight"
    )


def train_rich_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Train and save the rich model, which adds checkout progress, page view, traffic, device and country features."""
    store = open_modelling(spark, data_dir, output_dir, windows).train(RICH_SPEC).store
    return store.read(NAMESPACE, RICH_SPEC.name).drop("position", "kind")


def evaluate_basic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
    retrain: bool = True,
) -> DataFrame:
    """Evaluate the basic model's AUC on the evaluation split, retraining it first by default."""
    return (
        open_modelling(spark, data_dir, output_dir, windows)
        .train_if(retrain, BASIC_SPEC)
        .evaluate(BASIC_SPEC)
    )


def evaluate_rich_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
    retrain: bool = True,
) -> DataFrame:
    """Evaluate the rich model's AUC on the evaluation split, retraining it first by default."""
    return (
        open_modelling(spark, data_dir, output_dir, windows)
        .train_if(retrain, RICH_SPEC)
        .evaluate(RICH_SPEC)
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
    retrain: bool = True,
) -> DataFrame:
    """Compare the basic and rich models on their own evaluation rows and on a common set of visits.

    The basic model's rows include duplicates and visits without hits, so only ``common_auc`` is directly comparable.
    """
    modelling = open_modelling(spark, data_dir, output_dir, windows)
    basic_eval_df = modelling.rows(BASIC_SPEC, "eval")
    rich_eval_df = modelling.rows(RICH_SPEC, "eval")
    basic_model, rich_model = run_concurrently(
        spark,
        lambda spec: modelling.train_if(retrain, spec).load(spec),
        [BASIC_SPEC, RICH_SPEC],
    )
    common_metrics = materialize(
        scoring.evaluate_models(
            rich_eval_df, {"basic": basic_model, "rich": rich_model}
        )
    )
    metrics = scoring.evaluate_models(
        basic_eval_df, {"basic": basic_model}
    ).unionByName(common_metrics.filter(col("model") == "rich"))
    return metrics.join(
        common_metrics.select("model", col("roc_auc").alias("common_auc")), "model"
    )


def predict_return_buyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
    retrain: bool = True,
) -> DataFrame:
    """Save the rich model's predictions for the scoring split, and return them with predicted buyers first."""
    output_folder = resolve_output_folder(spark, output_dir)
    predictions = (
        open_modelling(spark, data_dir, output_folder, windows)
        .train_if(retrain, RICH_SPEC)
        .predict(RICH_SPEC)
    )
    predictions = (
        StoredTable(spark, f"{output_folder}/predictions").replace(predictions).read()
    )
    prob_cols = {
        f"prob_{label}": scoring.predicted_probability(label) for label in (1, 0)
    }
    # Sorting by class alone would skew the partitions: class 0, which is nearly every row, would go to one task.
    sort_cols = [desc(f"predicted_{LABEL}"), desc("prob_1"), SESSION_ID]
    return (
        predictions.withColumns(prob_cols)
        .drop(f"predicted_{LABEL}_probs")
        .orderBy(*sort_cols)
    )


def target_top_visitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
    share: float = AUDIENCE_SHARE,
    retrain: bool = True,
) -> DataFrame:
    """Save the scoring split's ranking and its top ``share``, and report the lift over targeting everyone."""
    output_folder = resolve_output_folder(spark, output_dir)
    predictions = (
        open_modelling(spark, data_dir, output_folder, windows)
        .train_if(retrain, RICH_SPEC)
        .predict(RICH_SPEC)
    )
    ranking = (
        StoredTable(spark, f"{output_folder}/ranking")
        .replace(rank_predictions(predictions))
        .read()
    )
    StoredTable(spark, f"{output_folder}/audience").replace(
        ranking.filter(targeting.in_audience(share))
    )
    return targeting.audience_metrics(ranking, share=share)


def training_loss_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Train the rich model and return its saved loss history, to check convergence."""
    model = (
        open_modelling(spark, data_dir, output_dir, windows)
        .train(RICH_SPEC)
        .load(RICH_SPEC)
    )
    losses = model.loss_history
    training_counts = (model.intercept.training_rows, model.intercept.positives)
    loss_rows = [
        (
            i,
            *training_counts,
            loss,
            losses[i - 1] - loss if i else None,
            i == len(losses) - 1,
        )
        for i, loss in enumerate(losses)
    ]
    return create_small_df(
        spark,
        loss_rows,
        "iteration long, training_rows long, positives long, log_loss double, improvement double, is_final boolean",
    )


def train_purchase_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of whether a visit ends in a purchase, using the generic trainer on a flat labelled table."""
    feature_cols = [
        "totals.bounces",
        "totals.pageviews",
        "trafficsource.medium",
        "device.devicecategory",
    ]
    training_df = SESSIONS.read(spark, data_dir).select(
        *feature_cols, indicator(is_purchase()).alias("bought")
    )
    store = ModelStore.inside(spark, resolve_output_folder(spark, output_dir))
    store.save(NAMESPACE, "purchase_model", TrainingSet.of(training_df, "bought").fit())
    feature_combinations = training_df.groupBy(*training_df.drop("bought").columns).agg(
        count("*").alias("sessions"), F.sum("bought").alias("positives")
    )
    return scoring.score(
        feature_combinations, store.load(NAMESPACE, "purchase_model")
    ).drop("predicted_bought")


def refit_basic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """After evaluation, refit the basic model on the training and evaluation splits and save it under the same name."""
    modelling = open_modelling(spark, data_dir, output_dir, windows)
    modelling.store.save(
        NAMESPACE,
        BASIC_SPEC.name,
        BASIC_SPEC.training_set(modelling.rows(BASIC_SPEC, "train", "eval")).fit(),
    )
    return modelling.store.read(NAMESPACE, BASIC_SPEC.name).select(
        "feature", "training_rows", "positives", "weight"
    )


def start_model_sandbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Create a namespace for experiments, seed it with the basic model as a baseline, and list its models."""
    modelling = open_modelling(spark, data_dir, output_dir, windows)
    modelling.store.create_namespace(_SANDBOX)
    modelling.store.save(_SANDBOX, "baseline", modelling.training_set(BASIC_SPEC).fit())
    return modelling.store.catalogue(_SANDBOX)


def overfitting_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Evaluate the rich model on all three splits; a large drop from the training split indicates overfitting."""
    modelling = open_modelling(spark, data_dir, output_dir, windows).train(RICH_SPEC)
    return scoring.evaluate_by_group(
        modelling.rows(RICH_SPEC, *SPLITS), modelling.load(RICH_SPEC), "data_split"
    )
