"""Store models by namespace and name, and import externally trained models."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comeback.ml.model import (
    INTERCEPT,
    MAX_TERMS,
    NUMBER,
    TEXT,
    UNUSED,
    LogisticModel,
    Term,
    collect_terms,
    terms_to_df,
)
from comeback.operators.features import NUMBER_FEATURES, TEXT_FEATURES
from comeback.session import run_concurrently, create_small_df
from comeback.sources.folders import SAFE_NAME_PATTERN, HadoopFolder
from comeback.sources.tables import StoredTable

_IMPORTED_KINDS = (
    {INTERCEPT: INTERCEPT}
    | dict.fromkeys(NUMBER_FEATURES, NUMBER)
    | dict.fromkeys(TEXT_FEATURES, TEXT)
)


class ModelNotFoundError(LookupError):
    """Raised when no model exists with the given namespace and name."""


class ModelId(NamedTuple):
    namespace: str
    name: str
    revision: int


class ModelStore:
    """Stores each model as a small Parquet table, with one folder per namespace.

    Saving replaces a model atomically, so a failed or interrupted run leaves the previous model in place.
    Loading a model with more than ``max_terms`` terms raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_terms: int = MAX_TERMS
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.max_terms = max_terms

    @classmethod
    def inside(cls, spark: SparkSession, output_folder: str) -> ModelStore:
        """Return the store shared by all jobs that write to ``output_folder``."""
        return cls(spark, f"{output_folder}/models")

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace if it does not exist."""
        self._namespace(namespace).create()

    def has_namespace(self, namespace: str) -> bool:
        return self._namespace(namespace).exists()

    def table(
        self, namespace: str, name: str, partition_by: str | None = None
    ) -> StoredTable:
        """Return the model's backing table. Other model types, such as step functions, use it directly."""
        return StoredTable(
            self.spark,
            f"{self._namespace(namespace).path}/{_folder_name(name)}",
            partition_by,
        )

    def read(self, namespace: str, name: str) -> DataFrame:
        """Read a model's stored rows, raising ``ModelNotFoundError`` if it does not exist."""
        table = self.table(namespace, name)
        if not table.exists():
            raise ModelNotFoundError(
                f"there is no model {name!r} in namespace {namespace!r} under {self.root}"
            )
        return table.read()

    def save_terms(
        self, namespace: str, name: str, terms: Iterable[Term], **notes: object
    ) -> None:
        """Save standalone terms, such as an encoding, overwriting any entry with the same name."""
        self.create_namespace(namespace)
        self.table(namespace, name).replace(
            terms_to_df(self.spark, terms).coalesce(1), name=name, **notes
        )

    def load_terms(self, namespace: str, name: str) -> tuple[Term, ...]:
        rows = sorted(
            collect_terms(
                self.read(namespace, name).select("position", *Term._fields),
                self.max_terms,
            )
        )
        return tuple(Term(*row[1:]) for row in rows)

    def save(
        self, namespace: str, name: str, model: LogisticModel, **notes: object
    ) -> None:
        """Save a model, creating the namespace if needed and overwriting any model with the same name."""
        metadata = {
            "label": model.label,
            "loss_history": model.loss_history,
            "revision": model.revision,
        }
        self.save_terms(
            namespace, name, model.terms, **metadata, converged=model.converged, **notes
        )

    def load(self, namespace: str, name: str) -> LogisticModel:
        terms = self.load_terms(namespace, name)
        metadata = self.table(namespace, name).notes()
        history = tuple(metadata["loss_history"])
        return LogisticModel(
            terms,
            metadata["label"],
            history,
            metadata["revision"],
            metadata.get("converged", True),
        )

    def save_if_newer(self, namespace: str, name: str, model: LogisticModel) -> None:
        """Save a versioned model unless the store already has the same or a later revision."""
        stored_revision = self.table(namespace, name).notes().get("revision")
        if stored_revision is None or stored_revision < model.revision:
            self.save(namespace, name, model)

    def import_models(self, models: Mapping[ModelId, LogisticModel]) -> None:
        """Save all revisions newer than the stored ones in order, each overwriting the previous revision."""

        def import_revisions(latest: ModelId) -> None:
            for key in sorted(models):
                if (key.namespace, key.name) == (latest.namespace, latest.name):
                    self.save_if_newer(key.namespace, key.name, models[key])

        run_concurrently(self.spark, import_revisions, get_latest_revisions(models))

    def catalogue(self, namespace: str) -> DataFrame:
        """List the logistic models in a namespace with their label, term count and training set counts."""
        folder = self._namespace(namespace)
        all_metadata = (
            StoredTable(self.spark, f"{folder.path}/{entry}").notes()
            for entry in folder.names()
        )
        models = {
            meta["name"]: self.load(namespace, meta["name"])
            for meta in all_metadata
            if "label" in meta
        }
        rows = [
            (
                namespace,
                name,
                model.label,
                len(model.terms),
                model.terms[0].training_rows,
                model.terms[0].positives,
            )
            for name, model in models.items()
        ]
        return create_small_df(
            self.spark,
            rows,
            "model_namespace string, model_name string, label string, terms long, training_rows long, positives long",
        )

    def _namespace(self, namespace: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.root}/{_folder_name(namespace)}")


def _folder_name(name: str) -> str:
    return (
        name
        if re.fullmatch(SAFE_NAME_PATTERN, name)
        else hashlib.sha256(name.encode()).hexdigest()
    )


def get_latest_revisions(model_ids: Iterable[ModelId]) -> list[ModelId]:
    """Return the latest revision for each namespace and name."""
    return list({(key.namespace, key.name): key for key in sorted(model_ids)}.values())


def read_models(
    weights_df: DataFrame, max_terms: int = MAX_TERMS
) -> dict[ModelId, LogisticModel]:
    """Read every revision from a table of model weights. Unknown features are kept but do not affect scores.

    Each revision is limited to ``max_terms`` terms, which is checked before any weights are collected.
    """
    term_counts_df = weights_df.groupBy(
        "model_namespace", "model_name", "revision"
    ).count()
    if oversized_model := term_counts_df.filter(col("count") > max_terms).first():
        raise ValueError(
            f"{ModelId(*oversized_model[:-1])} has over {max_terms:,} terms"
        )
    terms: dict[ModelId, list[Term]] = defaultdict(list)
    for row in sorted(
        weights_df.collect(),
        key=lambda row: (row.feature, row.category is not None, row.category),
    ):
        kind = _IMPORTED_KINDS.get(row.feature, UNUSED)
        term = Term(
            kind,
            row.feature,
            row.category,
            fill_value=row.fill_value,
            weight=row.weight,
        )
        terms[ModelId(row.model_namespace, row.model_name, row.revision)].append(term)
    return {
        key: LogisticModel(tuple(terms[key]), revision=key.revision)
        for key in sorted(terms)
    }


def read_revisions(
    weights_df: DataFrame, namespace: str, name: str, max_terms: int = MAX_TERMS
) -> list[LogisticModel]:
    """Read one model's revisions from a table of model weights, ordered from oldest to current."""
    matches_model = (col("model_namespace") == namespace) & (col("model_name") == name)
    revisions = list(read_models(weights_df.filter(matches_model), max_terms).values())
    if not revisions:
        raise ModelNotFoundError(
            f"the model weights hold no model {name!r} in namespace {namespace!r}"
        )
    return revisions
