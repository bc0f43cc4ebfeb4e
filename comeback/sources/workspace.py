"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="comeback-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return ``output_folder`` if given, otherwise a unique path in shared storage."""
    if output_folder:
        return str(output_folder)
    folder = f"{get_shared_folder(spark)}/comeback-{uuid.uuid4().hex}"
    log.info("storing outputs in %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so that every downstream action sees the same rows."""
    get_shared_folder(rows.sparkSession)
    # toDF assigns new expression IDs to the columns; without them, a join back to the source can fail to resolve.
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
