"""Jobs that build and analyse labels and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comeback.ml.encoding import encode_long_format, fit_encoding
from comeback.ml.store import ModelStore
from comeback.operators import diagnostics, features, histories, labels, updates
from comeback.settings import (
    LABEL,
    NAMESPACE,
    SESSION_ID,
    VISITOR,
    DEFAULT_WINDOWS,
    Windows,
)
from comeback.sources.inputs import SESSION_UPDATES, SESSIONS, TRACKED_SESSIONS
from comeback.sources.tables import KeyedTable, StoredTable
from comeback.sources.workspace import materialize, resolve_output_folder


def return_purchase_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the label shared by all models: whether each visitor purchased on a return visit."""
    table = _label_table(spark, resolve_output_folder(spark, output_dir))
    return table.replace(
        labels.return_purchase_labels(SESSIONS.read(spark, data_dir))
    ).read()


def refresh_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert labels for late-arriving and restated visits, and return the changes relative to the input sessions.

    The label table is initialised from the sessions if it does not exist. The latest version of each updated visit
    is persisted in the output directory, so updates are idempotent and independent of batching and arrival order.
    """
    sessions = SESSIONS.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    label_table = _label_table(spark, folder)
    if not label_table.exists():
        label_table.replace(labels.return_purchase_labels(sessions))
    outcome_table = KeyedTable(
        spark,
        f"{folder}/visit_outcomes",
        updates.VISIT_KEY,
        prefer=updates.newest_first(),
    )
    outcome_table.upsert(updates.visit_outcomes(SESSION_UPDATES.read(spark, data_dir)))
    restated_labels = materialize(
        updates.compute_restated_labels(sessions, outcome_table.read())
    )
    new_labels = restated_labels.select(VISITOR, col("new_label").alias(LABEL))
    label_table.upsert(
        new_labels.join(label_table.read(), [VISITOR, LABEL], "left_anti")
    )
    changes = restated_labels.filter(~col("old_label").eqNullSafe(col("new_label")))
    return StoredTable(spark, f"{folder}/label_changes").replace(changes).read()


def labelled_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hit with its visitor's return-purchase label."""
    sessions = SESSIONS.read(spark, data_dir)
    return labels.labelled_hits(
        sessions, labels.return_buyers(sessions), "visitid", "date"
    )


def horizon_labels(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_WINDOWS.score.end,
    days: int = 30,
) -> DataFrame:
    """Label first visits by return purchase within a fixed horizon, so early and late visitors are comparable."""
    return labels.horizon_labels(SESSIONS.read(spark, data_dir), as_of, days)


def label_leakage_audit(
    spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count the positive labels in each split that depend on purchases made after the split's end date."""
    return labels.leakage_by_split(SESSIONS.read(spark, data_dir), windows)


def first_visit_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Write first visits partitioned by data split, and return each split's size and base rate."""
    sessions = SESSIONS.read(spark, data_dir)
    _split_table(spark, output_dir, "first_visits").replace(
        features.windowed_first_visits(sessions, windows)
    )
    return features.split_sizes(sessions, windows)


def basic_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Write the labelled two-feature dataset for training, evaluation and scoring."""
    features_df = features.basic_features(SESSIONS.read(spark, data_dir), windows)
    return _split_table(spark, output_dir, "basic_features").replace(features_df).read()


def rich_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Write the labelled nine-feature dataset for training, evaluation and scoring."""
    features_df = features.rich_features(SESSIONS.read(spark, data_dir), windows)
    return _split_table(spark, output_dir, "rich_features").replace(features_df).read()


def visitor_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time visitor history features, to model return visits without leakage from later visits."""
    features_df = histories.visitor_history(TRACKED_SESSIONS.read(spark, data_dir))
    return (
        StoredTable(
            spark, f"{resolve_output_folder(spark, output_dir)}/visitor_history"
        )
        .replace(features_df)
        .read()
    )


def encode_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Fit the nine-feature encoding on the training split, save it, and apply the saved encoding to all rows."""
    features_df = materialize(
        features.rich_features(SESSIONS.read(spark, data_dir), windows)
    )
    terms = fit_encoding(
        features.filter_split(features_df, "train"), features.RICH_FEATURES, col(LABEL)
    )
    store = ModelStore.inside(spark, resolve_output_folder(spark, output_dir))
    store.save_terms(NAMESPACE, "feature_encoding", terms)
    return encode_long_format(
        features_df,
        store.load_terms(NAMESPACE, "feature_encoding"),
        "data_split",
        SESSION_ID,
    )


def return_rate_by_feature(
    spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the return-purchase rate per feature value, to assess features before training."""
    train_df = features.rich_features(
        SESSIONS.read(spark, data_dir), windows, ["train"]
    )
    return diagnostics.return_rate_by_feature(train_df)


def feature_correlations(
    spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label on the training split."""
    train_df = features.rich_features(
        SESSIONS.read(spark, data_dir), windows, ["train"]
    )
    return diagnostics.feature_correlations(train_df)


def feature_drift(
    spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Measure each feature's distribution drift relative to the training split."""
    return diagnostics.feature_drift(
        features.rich_features(SESSIONS.read(spark, data_dir), windows)
    )


def _label_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/labels", [VISITOR])


def _split_table(spark: SparkSession, output_dir: str | None, name: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/{name}",
        partition_by="data_split",
    )
