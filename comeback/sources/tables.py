"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a job that fails midway loses its previous output. Here
each write goes to a new folder, and then a numbered commit file lists the folders that make up the table::

    sessions/write_id=1-9f2c41d0/date=20170701/part-....parquet
    sessions/write_id=2-41ab77e3/date=20170701/part-....parquet
    sessions/_commits/00000002.json

Readers use the latest commit, so they never see a partial write. Files are never deleted. A table supports
only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Container, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from comeback.functions.shapes import named
from comeback.session import default_settings
from comeback.sources.folders import HadoopFolder

_WRITE_ID = "write_id"
_WRITE_FOLDER_PATTERN = re.compile(_WRITE_ID + "=([0-9]+)-[0-9a-f]{8}")
_UPSERT_SEQUENCE = "upsert_sequence"
# Spread small date partitions across all cores, because file creation dominates their write time.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Keep input splits small: each write task sorts its rows by date, and rows are much larger in memory than on disk.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


class _Commit(NamedTuple):
    """A snapshot of a table after its first ``number`` writes."""

    number: int
    schema: dict | None
    folders: list[str]
    notes: dict


class StoredTable:
    """A Parquet table at ``path``, optionally partitioned by the low-cardinality column ``partition_by``.

    Every write can include metadata as ``notes``, such as the last batch ID or the completed dates. Metadata is
    committed atomically with the data, so a job can resume without losing or repeating work.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        **options: object,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self._writer_options = options
        self._commits = HadoopFolder(spark, f"{path}/_commits")
        self._number = max(
            (int(name.removesuffix(".json")) for name in self._commits.names()),
            default=0,
        )

    def commit_number(self) -> int:
        """Return the latest commit number, which is the number of completed writes."""
        while self._commits.holds(_commit_file_name(self._number + 1)):
            self._number += 1
        return self._number

    def exists(self) -> bool:
        return self.commit_number() > 0

    def notes(self) -> dict:
        return self._current().notes

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot, for use by external readers."""
        return [f"{self.path}/{folder}" for folder in self._current().folders]

    def replaced_folders(self, kept_commits: int = 1) -> list[str]:
        """Return this table's write folders that the last ``kept_commits`` commits do not reference.

        These are safe to delete. Writes that may still be in progress are never included.
        """
        latest_version = self.commit_number()
        retained_versions = range(
            max(latest_version - max(kept_commits, 1), 0) + 1, latest_version + 1
        )
        referenced = {
            folder.partition("/")[0]
            for version in retained_versions
            for folder in self._commit(version).folders
        }
        matches = map(
            _WRITE_FOLDER_PATTERN.fullmatch, HadoopFolder(self.spark, self.path).names()
        )
        candidates = (
            match[0] for match in matches if match and int(match[1]) <= latest_version
        )
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    def read(
        self, partitions: Container[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        commit = self._current()
        if not commit.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        folders = [
            name
            for name in commit.folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        schema = schema or StructType.fromJson(commit.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        # Cap partition discovery at one wave of tasks instead of one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return reader.parquet(
                *(f"{self.path}/{folder}" for folder in folders)
            ).select(*map(named, schema.names))

    def replace(self, rows: DataFrame, **notes: object) -> Self:
        """Overwrite the table's data with ``rows`` and its metadata with ``notes``."""
        return self._add(rows, self._current()._replace(folders=[], notes={}), notes)

    def append(self, rows: DataFrame, **notes: object) -> Self:
        return self._add(rows, self._current(), notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Container[str], **notes: object
    ) -> Self:
        """Overwrite the given partitions with ``rows``. Listed partitions with no new rows become empty."""
        commit = self._current()
        retained_folders = [
            folder
            for folder in commit.folders
            if _parse_partition_value(folder) not in partitions
        ]
        return self._add(rows, commit._replace(folders=retained_folders), notes)

    def _current(self) -> _Commit:
        return self._commit(self.commit_number())

    def _commit(self, version: int) -> _Commit:
        return (
            _Commit(**self._commits.read_json(_commit_file_name(version)))
            if version
            else _Commit(0, None, [], {})
        )

    def _add(self, rows: DataFrame, base: _Commit, notes: dict) -> Self:
        if base.folders and _get_column_types(rows.schema) != _get_column_types(
            StructType.fromJson(base.schema)
        ):
            raise ValueError(
                f"the new rows do not have the columns of the table at {self.path}"
            )
        version = base.number + 1
        name = f"{_WRITE_ID}={version}-{uuid.uuid4().hex[:8]}"
        target = HadoopFolder(self.spark, f"{self.path}/{name}")
        self._write_files(rows, target.path)
        new_folders = (
            [f"{name}/{partition}" for partition in target.names()]
            if self.partition_by
            else [name]
        )
        commit = _Commit(
            version,
            rows.schema.jsonValue(),
            base.folders + new_folders,
            base.notes | notes,
        )
        self._commits.publish_json(_commit_file_name(version), commit._asdict())
        return self

    def _write_files(self, rows: DataFrame, path: str) -> None:
        rows.write.options(**self._writer_options).parquet(
            path, partitionBy=self.partition_by
        )


class DailyTable(StoredTable):
    """A date-partitioned table that rebalances writes to limit the file count across hundreds of partitions."""

    def __init__(
        self, spark: SparkSession, path: str, date_column: str = "date"
    ) -> None:
        super().__init__(spark, path, date_column)

    def by_day(self, rows: DataFrame) -> DataFrame:
        """Rebalance by date so that a small partition is written as one file and a large one is split across tasks."""
        return rows.hint("rebalance", self.partition_by)

    def rewrite_days(self, rows: DataFrame, days: Container[str]) -> Self:
        """Like ``replace_partitions`` but without a shuffle, for rows directly from this table or from ``by_day``."""
        with default_settings(
            rows.sparkSession, _MAX_PARALLELISM_CONF | _SMALL_SPLITS_CONF
        ):
            StoredTable(self.spark, self.path, self.partition_by).replace_partitions(
                rows, days
            )
        return self

    def _write_files(self, rows: DataFrame, path: str) -> None:
        with default_settings(rows.sparkSession, _MAX_PARALLELISM_CONF):
            super()._write_files(self.by_day(rows), path)


class KeyedTable:
    """A merge-on-read table with one row per key, where the cost of an upsert scales with the rows it changes.

    Upserts are appended, and reads deduplicate by key, ordering by ``prefer`` and then by most recent write.
    A key is treated as deleted if its top-ranked row matches ``removed_if``. The table is compacted after
    ``max_writes`` upserts, which also bounds the number of stored rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        prefer: Sequence[Column] = (),
        max_writes: int = 64,
        removed_if: Column | bool = False,
    ) -> None:
        self.stored = StoredTable(spark, path)
        self.keys = list(keys)
        self._prefer = list(prefer)
        self._max_writes = max_writes
        self._is_removed = lit(removed_if)

    def exists(self) -> bool:
        return self.stored.exists()

    def notes(self) -> dict:
        return self.stored.notes()

    def read(
        self, narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current row for each key. Use ``narrow`` to filter keys before the shuffle."""
        return self._best(
            narrow(self.stored.read()), is_contested=len(self.stored.folders()) > 1
        )

    def replace(self, rows: DataFrame, **notes: object) -> Self:
        self.stored.replace(self._stamped(rows), **notes)
        return self

    def upsert(self, rows: DataFrame, **notes: object) -> Self:
        """Insert or update rows. The input must contain at most one row per key."""
        if len(self.stored.folders()) >= self._max_writes:
            self.replace(self.read(), **self.notes())
        self.stored.append(self._stamped(rows), **notes)
        return self

    def _best(self, rows: DataFrame, is_contested: bool) -> DataFrame:
        if is_contested:
            window = Window.partitionBy(*self.keys).orderBy(
                *self._prefer, desc(_UPSERT_SEQUENCE)
            )
            rows = rows.withColumn(_UPSERT_SEQUENCE, row_number().over(window)).filter(
                col(_UPSERT_SEQUENCE) == 1
            )
        return rows.filter(~self._is_removed).drop(_UPSERT_SEQUENCE)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _UPSERT_SEQUENCE, lit(self.stored.commit_number()).cast("long")
        )


class DailyKeyedTable(KeyedTable):
    """A date-partitioned keyed table, for keys that each belong to a single date.

    Partitions are compacted independently, so an upsert never touches the files of other dates. Reads shuffle
    only the partitions that have multiple writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        date_column: str,
        prefer: Sequence[Column] = (),
        max_writes: int = 16,
    ) -> None:
        super().__init__(spark, path, keys, prefer, max_writes)
        self.stored = DailyTable(spark, path, date_column)

    def read(
        self,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        days: Container[str] | None = None,
    ) -> DataFrame:
        """Return the current row for each key, optionally limited to the partitions in ``days``."""
        write_counts = {
            day: count
            for day, count in self._writes_by_day().items()
            if days is None or day in days
        }
        days_to_merge = {day for day, count in write_counts.items() if count > 1}
        unique_df = self._best(
            narrow(self.stored.read(write_counts.keys() - days_to_merge)),
            is_contested=False,
        )
        return unique_df.unionByName(
            self._best(
                narrow(self.stored.read(days_to_merge)),
                is_contested=bool(days_to_merge),
            )
        )

    def upsert(self, rows: DataFrame, **notes: object) -> Self:
        self.stored.append(self._stamped(rows), **notes)
        if days_to_compact := {
            day
            for day, count in self._writes_by_day().items()
            if count > self._max_writes
        }:
            self.stored.replace_partitions(
                self._stamped(self.read(days=days_to_compact)), days_to_compact
            )
        return self

    def _writes_by_day(self) -> Counter[str]:
        return Counter(map(_parse_partition_value, self.stored.folders()))


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
