"""The end-to-end study as one resumable job: load, explore, train, evaluate, predict and target."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from comeback.functions.figures import total
from comeback.ml.model import LogisticModel
from comeback.ml.propensity import (
    BASIC_SPEC,
    RICH_SPEC,
    Modelling,
    Recipe,
    rank_predictions,
)
from comeback.ml.scoring import evaluate_model, predict
from comeback.ml.store import ModelStore
from comeback.operators import purchases, targeting
from comeback.operators.features import filter_split
from comeback.operators.loading import SessionLoader
from comeback.operators.summaries import combine_summaries
from comeback.session import run_concurrently
from comeback.settings import (
    AUDIENCE_SHARE,
    LABEL,
    NAMESPACE,
    SPLITS,
    DEFAULT_WINDOWS,
    Windows,
)
from comeback.sources.inputs import EXPORT_LINES
from comeback.sources.tables import StoredTable
from comeback.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

_REPORTS = (
    purchases.conversion_rate,
    purchases.top_products,
    purchases.return_buyer_counts,
    purchases.longest_first_visits,
)
_MODEL_FIGURES = ("basic_auc", "rich_auc", "lift")


def run_propensity_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
    share: float = AUDIENCE_SHARE,
) -> DataFrame:
    """Run the full study on the raw export and return summary metrics read from the stored outputs.

    Each stage commits its output with a fingerprint of its input and parameters. A rerun in the
    same folder skips stages whose fingerprint is unchanged and recomputes the rest.
    """
    lines = EXPORT_LINES.read(spark, data_dir)
    stages = _Stages(
        spark, resolve_output_folder(spark, output_dir), _fingerprint(lines)
    )
    loader = SessionLoader(spark, stages.folder)
    for table in (loader.sessions, loader.quarantine):
        stages.ensure(table, partial(loader.load_export, lines))
    sessions = loader.sessions.read()

    model_stages = stages.given(windows)
    pipeline = Modelling(sessions, stages.store, windows)
    basic_features = model_stages.table(
        "basic_features", partial(pipeline.rows, BASIC_SPEC, *SPLITS), "data_split"
    )
    rich_features = model_stages.table(
        "rich_features", partial(pipeline.rows, RICH_SPEC, *SPLITS), "data_split"
    )
    branches = [
        partial(_explore, stages, sessions),
        partial(_basic_model, model_stages, basic_features),
        partial(_rich_model, model_stages, rich_features, share),
    ]
    metrics = combine_summaries(
        sessions.agg(F.count("*").alias("lines_loaded")),
        loader.quarantine.read().agg(F.count("*").alias("lines_rejected")),
        *run_concurrently(spark, call, branches),
    )
    return metrics.select(*metrics.drop(*_MODEL_FIGURES).columns, *_MODEL_FIGURES)


@dataclass(frozen=True)
class _Stages:
    """Runs a stage unless its output was built with the same input and parameter fingerprint (``basis``)."""

    spark: SparkSession
    folder: str
    basis: str

    @property
    def store(self) -> ModelStore:
        return ModelStore.inside(self.spark, self.folder)

    def given(self, parameter: object) -> _Stages:
        """Return a runner whose fingerprint includes ``parameter``, for stages that also depend on it."""
        return replace(self, basis=f"{self.basis}; {parameter!r}")

    def ensure(self, output: StoredTable, write_fn: Callable[..., object]) -> None:
        is_up_to_date = output.notes().get("made_from") == self.basis
        log.info("%s %s", "keeping" if is_up_to_date else "making", output.path)
        if not is_up_to_date:
            write_fn(made_from=self.basis)

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        output = StoredTable(self.spark, f"{self.folder}/{name}", partition_by)
        self.ensure(output, lambda **metadata: output.replace(build_fn(), **metadata))
        return output.read()

    def model(self, spec: Recipe, rows: DataFrame) -> LogisticModel:
        def train_and_save(**metadata: object) -> None:
            self.store.save(
                NAMESPACE,
                spec.name,
                spec.training_set(filter_split(rows, "train")).fit(),
                **metadata,
            )

        self.ensure(self.store.table(NAMESPACE, spec.name), train_and_save)
        return self.store.load(NAMESPACE, spec.name)


def _fingerprint(lines: DataFrame) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. Reads only file metadata."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    count, checksum = (
        lines.select(file_hash.alias("file"))
        .distinct()
        .agg(F.count("*"), bit_xor("file"))
        .first()
    )
    return f"{count} files with checksum {checksum}"


def _explore(stages: _Stages, sessions: DataFrame) -> DataFrame:
    conversion, top_products, buyer_counts, longest_visits = (
        stages.table(f"reports/{report.__name__}", partial(report, sessions))
        for report in _REPORTS
    )
    return combine_summaries(
        conversion,
        top_products.agg(F.max("revenue").alias("top_product_revenue")),
        buyer_counts.filter(col(LABEL) == 1).agg(
            total("total_visitors").alias("return_buyers")
        ),
        longest_visits.agg(F.max("time_on_site").alias("longest_first_visit")),
    )


def _evaluate(
    stages: _Stages, title: str, model: LogisticModel, rows: DataFrame
) -> DataFrame:
    evaluation = stages.table(
        f"reports/{title}_evaluation",
        partial(evaluate_model, filter_split(rows, "eval"), model),
    )
    train_row_count = (
        lit(model.intercept.training_rows).cast("long").alias(f"{title}_train_rows")
    )
    return evaluation.select(train_row_count, col("roc_auc").alias(f"{title}_auc"))


def _basic_model(stages: _Stages, rows: DataFrame) -> DataFrame:
    return _evaluate(stages, "basic", stages.model(BASIC_SPEC, rows), rows)


def _rich_model(stages: _Stages, rows: DataFrame, share: float) -> DataFrame:
    model = stages.model(RICH_SPEC, rows)
    evaluation = _evaluate(stages, "rich", model, rows)
    predictions = stages.table(
        "predictions", partial(predict, filter_split(rows, "score"), model)
    )
    ranking = stages.table("ranking", partial(rank_predictions, predictions))
    audience_stages = stages.given(share)
    audience_stages.table(
        "audience", lambda: ranking.filter(targeting.in_audience(share))
    )
    metrics = audience_stages.table(
        "reports/audience_metrics",
        partial(targeting.audience_metrics, ranking, share=share),
    )
    return combine_summaries(
        evaluation,
        metrics.select(col("visits").alias("scored_rows"), "audience_size", "lift"),
    )
