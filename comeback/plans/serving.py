"""Jobs that use externally trained models, imported from a table of weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from comeback.ml import scoring
from comeback.ml.backfill import DailyScoreStore
from comeback.ml.promotion import promote_if_better
from comeback.ml.propensity import RICH_SPEC
from comeback.ml.store import (
    ModelStore,
    get_latest_revisions,
    read_models,
    read_revisions,
)
from comeback.operators import features, updates
from comeback.session import create_small_df
from comeback.settings import (
    IMPORTED_MODEL,
    LABEL,
    NAMESPACE,
    SESSION_ID,
    DEFAULT_WINDOWS,
    Windows,
)
from comeback.sources.inputs import MODEL_WEIGHTS, SESSION_UPDATES, SESSIONS
from comeback.sources.tables import StoredTable
from comeback.sources.workspace import materialize, resolve_output_folder


def score_with_stored_model(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    name: str = IMPORTED_MODEL,
) -> DataFrame:
    """Score every first visit with the latest revision of a named model. No label or shuffle is needed."""
    model = read_revisions(MODEL_WEIGHTS.read(spark, data_dir), namespace, name)[-1]
    return scoring.score_first_visits(SESSIONS.read(spark, data_dir), model)


def class_probabilities(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    name: str = IMPORTED_MODEL,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Return the predicted class and probabilities for the scoring split, one row per first visit and class."""
    model = read_revisions(MODEL_WEIGHTS.read(spark, data_dir), namespace, name)[-1]
    predictions = scoring.predict(
        features.rich_features(SESSIONS.read(spark, data_dir), windows, ["score"]),
        model,
    )
    return predictions.select(
        SESSION_ID, LABEL, f"predicted_{LABEL}", inline(f"predicted_{LABEL}_probs")
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    name: str = IMPORTED_MODEL,
    windows: Windows = DEFAULT_WINDOWS,
    count: int = 3,
) -> DataFrame:
    """Return the top feature contributions for each first visit in the scoring split."""
    model = read_revisions(MODEL_WEIGHTS.read(spark, data_dir), namespace, name)[-1]
    features_df = features.rich_features(
        SESSIONS.read(spark, data_dir), windows, ["score"]
    )
    return scoring.top_feature_contributions(
        features_df, model, features.RICH_FEATURES, count, SESSION_ID
    )


def expected_buyers_by_channel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
    name: str = IMPORTED_MODEL,
) -> DataFrame:
    """Import the weights into the model store, load one model by name, and forecast return buyers per channel."""
    store = ModelStore.inside(spark, resolve_output_folder(spark, output_dir))
    store.import_models(read_models(MODEL_WEIGHTS.read(spark, data_dir)))
    scored_visits = scoring.score(
        features.unlabelled_features(SESSIONS.read(spark, data_dir)),
        store.load(namespace, name),
    )
    return scored_visits.groupBy("channelgrouping").agg(
        F.count("*").alias("first_visits"), F.sum("prob").alias("expected_buyers")
    )


def evaluate_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Import the weights into the model store, and evaluate every revision on the evaluation split in one pass."""
    models = read_models(MODEL_WEIGHTS.read(spark, data_dir))
    ModelStore.inside(spark, resolve_output_folder(spark, output_dir)).import_models(
        models
    )
    latest_keys = set(get_latest_revisions(models))
    revisions = create_small_df(
        spark,
        [(repr(key), *key, key in latest_keys) for key in models],
        "model string, model_namespace string, model_name string, revision long, is_current boolean",
    )
    eval_df = features.rich_features(SESSIONS.read(spark, data_dir), windows, ["eval"])
    metrics = scoring.evaluate_models(
        eval_df, {repr(key): model for key, model in models.items()}
    )
    return revisions.join(metrics, "model").drop("model")


def backfill_daily_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
    name: str = IMPORTED_MODEL,
    rescore_from: str = DEFAULT_WINDOWS.score.start,
) -> DataFrame:
    """Backfill daily scores with a model's first revision, then rescore from ``rescore_from`` with its latest."""
    revisions = read_revisions(MODEL_WEIGHTS.read(spark, data_dir), namespace, name)
    sessions = SESSIONS.read(spark, data_dir)
    score_store = DailyScoreStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_scores"
    )
    score_store.fill(sessions, revisions[0])
    score_store.rescore(sessions, revisions[-1], rescore_from)
    return score_store.summary()


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
    name: str = IMPORTED_MODEL,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Retrain on the updated sessions, and promote the candidate only if it ranks better than the serving model.

    The serving model is read from the model store, which is seeded with the imported model's latest revision.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    store = ModelStore.inside(spark, output_folder)
    imported_model = read_revisions(
        MODEL_WEIGHTS.read(spark, data_dir), namespace, name
    )[-1]
    store.save_if_newer(namespace, name, imported_model)
    updated_sessions = updates.apply_updates(
        SESSIONS.read(spark, data_dir), SESSION_UPDATES.read(spark, data_dir)
    )
    features_df = materialize(
        features.rich_features(updated_sessions, windows, ["train", "eval"])
    )
    candidate_model = RICH_SPEC.training_set(
        features.filter_split(features_df, "train")
    ).fit()
    decision_table = StoredTable(spark, f"{output_folder}/promotion_decision")
    return promote_if_better(
        store,
        namespace,
        name,
        candidate_model,
        features.filter_split(features_df, "eval"),
        decision_table,
    )
