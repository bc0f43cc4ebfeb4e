"""The five input tables.

Each lives at ``<name>.parquet`` in the data directory, as a single file, a directory of files, or a
``StoredTable`` written by a load job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comeback.session import default_settings
from comeback.settings import CATEGORY, PRODUCT, QUANTITY, REVENUE
from comeback.sources import schemas
from comeback.sources.tables import StoredTable


@dataclass(frozen=True)
class InputTable:
    """An input table's name and read schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def without(self, *fields: str) -> InputTable:
        """Return a copy of this table with the given fields pruned from its schema."""
        return InputTable(self.name, schemas.without(self.schema, fields))

    def with_product_fields(self, *fields: str) -> InputTable:
        """Keep only the given product fields, since Spark's schema pruning does not reach into nested arrays."""
        return self.without(*{PRODUCT, CATEGORY, QUANTITY, REVENUE}.difference(fields))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return _read(spark, self.path(data_dir), self.schema)

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like ``read``, but validate the schema first so that missing fields are not silently read as nulls."""
        with default_settings(
            spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
        ):
            schemas.validate_schema(
                _read(spark, self.path(data_dir)).schema, self.schema
            )
        return self.read(spark, data_dir)


def _read(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    stored_table = StoredTable(spark, path)
    if stored_table.exists():
        return stored_table.read(schema=schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


SESSIONS = InputTable("web_sessions", schemas.SESSIONS)
TRACKED_SESSIONS = InputTable("web_sessions", schemas.TRACKED_SESSIONS)
SESSION_UPDATES = InputTable("session_updates", schemas.SESSION_UPDATES)
EXPORT_LINES = InputTable("export_lines", schemas.EXPORT_LINES)
VISIT_SCORES = InputTable("visit_scores", schemas.VISIT_SCORES)
MODEL_WEIGHTS = InputTable("model_weights", schemas.MODEL_WEIGHTS)
