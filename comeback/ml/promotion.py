"""Promote a retrained model when it outperforms the serving model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from comeback.ml.model import LogisticModel
from comeback.ml.selection import select_best_model
from comeback.ml.store import ModelStore
from comeback.session import create_small_df
from comeback.sources.tables import StoredTable


def promote_if_better(
    store: ModelStore,
    namespace: str,
    name: str,
    retrained: LogisticModel,
    eval_df: DataFrame,
    audit_table: StoredTable,
) -> DataFrame:
    """Save ``retrained`` as the next revision of the named model if its AUC is strictly higher.

    The comparison is written to ``audit_table`` and returned. The model is replaced last, so a failed or interrupted
    run leaves the previous model serving. The table also records the selected ``serving_revision``; the promotion
    only takes effect once the store contains that revision.
    """
    serving = store.load(namespace, name)
    best, metrics = select_best_model(
        eval_df, {"stored": serving, "retrained": retrained}
    )
    train_rows = retrained.intercept.training_rows
    comparison_df = create_small_df(
        eval_df.sparkSession,
        [
            (key, train_rows, row.eval_rows, row.positives, row.roc_auc, key == best)
            for key, row in metrics.items()
        ],
        "candidate string, train_rows long, eval_rows long, positives long, roc_auc double, serving boolean",
    )
    revision = (serving.revision or 0) + 1 if best == "retrained" else serving.revision
    audit_table.replace(
        comparison_df.withColumn(
            "serving_revision", lit(revision).cast("long")
        ).coalesce(1)
    )
    if best == "retrained":
        store.save(namespace, name, replace(retrained, revision=revision))
    return audit_table.read().drop("serving_revision")
