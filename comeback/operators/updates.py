"""Upserts for late-arriving and restated visits.

An update is a full snapshot of a visit as of ``exported_at``. For each visit key, the latest export is kept, with
ties broken by the highest ``update_id``. Stored rows retain their version, so applying updates is idempotent
and independent of order and batching.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, struct, when

from comeback.functions.dates import has_valid_date
from comeback.functions.figures import indicator
from comeback.functions.visits import has_visitor, hit_count, is_return_purchase
from comeback.operators.labels import return_purchase_labels
from comeback.operators.lookups import Lookup
from comeback.session import default_settings
from comeback.settings import LABEL, VISITOR
from comeback.sources.inputs import SESSIONS
from comeback.sources.tables import DailyTable, KeyedTable

VISIT_KEY = (VISITOR, "visitid", "date")
_VERSION_TYPES = {"update_id": "long", "exported_at": "timestamp_ntz"}
PARTITION_DAY = "stored_day"
# Staging partition for the stored rows that a large merge may have to replace.
_CONTESTED = "contested"
# A task reads the files of only a few days, so it can keep a writer open for each and avoid sorting its rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def has_visit_key() -> Column:
    return has_visitor() & col("visitid").isNotNull() & col("date").isNotNull()


def newest_first() -> list[Column]:
    return [desc("exported_at"), desc("update_id")]


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each visit. Each task keeps only its latest row per key before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*VISIT_KEY).orderBy(*newest_first())
    )
    return (
        updates.filter(has_visit_key())
        .withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("_place")
    )


def keyless_updates(updates: DataFrame) -> DataFrame:
    """Return updates with an incomplete visit key, deduplicated by ``update_id``."""
    return (
        updates.filter(~has_visit_key())
        .dropDuplicates(["update_id"])
        .withColumn("reason", lit("missing_key"))
    )


def with_version(sessions: DataFrame) -> DataFrame:
    """Add any missing version columns as nulls. Every update supersedes a null version."""
    missing_cols = {
        name: data_type
        for name, data_type in _VERSION_TYPES.items()
        if name not in sessions.columns
    }
    return sessions.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in missing_cols.items()}
    )


def apply_updates(
    sessions: DataFrame,
    updates: DataFrame,
    repartition_func: Callable[[DataFrame], DataFrame] | None = None,
    updated_keys: Lookup | None = None,
) -> DataFrame:
    """Upsert visits: replace all rows of each updated visit with its latest version, and insert new visits.

    With ``repartition_func``, nearly all unchanged rows stay in their partitions, and it repartitions the rest and the
    latest versions. This costs an extra scan of the sessions, which pays off for full rows but not for a few columns.

    Precomputed ``updated_keys`` may be passed only if ``sessions`` no longer holds the original of any restated row.
    """
    sessions = with_version(sessions)
    is_restated = col("update_id").isNotNull()
    versions = sessions.filter(is_restated).unionByName(
        updates.filter(has_visit_key()).to(sessions.schema)
    )
    restated_keys = updated_keys or Lookup(
        versions.select(*VISIT_KEY).distinct(), VISIT_KEY
    )
    originals = sessions.filter(~is_restated)
    if repartition_func is None:
        return get_latest_versions(versions).unionByName(
            restated_keys.join(originals, "left_anti")
        )
    unshuffled_df, shuffled_df = restated_keys.unmatched(originals)
    return repartition_func(
        get_latest_versions(versions).unionByName(shuffled_df)
    ).unionByName(unshuffled_df)


def select_version_summary(sessions: DataFrame) -> DataFrame:
    """Select each row's visit key, version and summary metrics."""
    totals_cols = [
        f"totals.{name}"
        for name in ("newvisits", "transactions", "timeonsite", "pageviews")
    ]
    return sessions.select(
        *VISIT_KEY,
        "update_id",
        *totals_cols,
        "trafficsource.source",
        hit_count().alias("hit_count"),
    )


class RestatedSessions:
    """A persisted session table that applies updates by rewriting only the affected daily partitions.

    Rows with a malformed date still have a visit key. They keep their raw date string and share one partition.
    ``<base_dir>/restated`` can serve as the data directory of any job that reads sessions.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = DailyTable(
            spark, SESSIONS.path(f"{base_dir}/restated"), PARTITION_DAY
        )
        self.quarantine = KeyedTable(
            spark, f"{base_dir}/keyless_updates", ["update_id"]
        )

    def start_from(self, sessions: DataFrame) -> RestatedSessions:
        """Initialize the table from ``sessions`` if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(
                with_partition_day(with_version(sessions)),
                imported_versions="update_id" in sessions.columns,
            )
        return self

    def merge(self, updates: DataFrame) -> RestatedSessions:
        """Upsert into all affected partitions in one commit, and quarantine updates without a visit key."""
        self.quarantine.upsert(keyless_updates(updates))
        key_schema = self.table.read(partitions=()).select(*VISIT_KEY).schema
        updated_keys = Lookup(
            updates.filter(has_visit_key()).to(key_schema).distinct(), VISIT_KEY
        )
        partitions = get_affected_partitions(updated_keys.rows) | {_CONTESTED}
        if self.table.notes().get("imported_versions"):
            # Imported versions may not have replaced their original rows yet, so the updated keys are not enough.
            updated_keys = None
        elif not (updated_keys.is_small or updated_keys.has_crowded_filter()):
            self._gather_contested(partitions, updated_keys)
            partitions = {_CONTESTED}
        merged_df = apply_updates(
            self._read_days(partitions),
            with_partition_day(updates),
            self.table.by_day,
            updated_keys,
        )
        self.table.rewrite_days(merged_df, partitions)
        return self

    def read(self) -> DataFrame:
        return self.table.read().drop(PARTITION_DAY)

    def _gather_contested(self, partitions: set[str], updated_keys: Lookup) -> None:
        """Move rows that may match ``updated_keys`` to the staging partition, so that only they are read again.

        The table keeps exactly the same visits. If the job is interrupted, the next merge picks up the staged rows.
        """
        flagged_df = updated_keys.screened(self._read_days(partitions), "_may_match")
        flagged_df = flagged_df.withColumn(
            PARTITION_DAY,
            when(col("_may_match"), _CONTESTED).otherwise(col(PARTITION_DAY)),
        )
        with default_settings(flagged_df.sparkSession, _CONCURRENT_WRITERS_CONF):
            self.table.rewrite_days(flagged_df.drop("_may_match"), partitions)

    def _read_days(self, partitions: set[str]) -> DataFrame:
        """Read the given partitions, restoring the original partition value of staged rows."""
        original_day = when(
            col(PARTITION_DAY) == _CONTESTED, _partition_day()
        ).otherwise(col(PARTITION_DAY))
        return self.table.read(partitions).withColumn(PARTITION_DAY, original_day)


def with_partition_day(df: DataFrame) -> DataFrame:
    """Add the partition column. Invalid dates share one value, which keeps its cardinality bounded."""
    return df.withColumn(PARTITION_DAY, _partition_day())


def _partition_day() -> Column:
    return when(has_valid_date(), col("date")).otherwise("undated")


def get_affected_partitions(updates: DataFrame) -> set[str]:
    """Return the partitions that the updates belong to."""
    return {
        day
        for (day,) in with_partition_day(updates.filter(has_visit_key()))
        .select(PARTITION_DAY)
        .distinct()
        .collect()
    }


def visit_outcomes(updates: DataFrame) -> DataFrame:
    """Return each visit's latest version with only the columns needed for labels: key, version and ``bought``."""
    purchase_flag = indicator(is_return_purchase()).alias("bought")
    return get_latest_versions(
        updates.select(*VISIT_KEY, *_VERSION_TYPES, purchase_flag)
    )


def compute_restated_labels(sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each visitor in ``outcomes``, compute ``old_label`` from the sessions and ``new_label`` from both inputs.

    Only return purchases and previously restated sessions can affect the new label, so only those sessions are
    shuffled by visit key. The old label is null for visitors missing from ``sessions``.
    """
    purchase_flag = indicator(is_return_purchase()).alias("bought")
    relevant_sessions = with_version(sessions).filter(
        is_return_purchase() | col("update_id").isNotNull()
    )
    versions = outcomes.withColumn("updated", lit(True)).unionByName(
        relevant_sessions.select(
            *VISIT_KEY, *_VERSION_TYPES, purchase_flag, lit(False).alias("updated")
        )
    )
    visits = versions.groupBy(*VISIT_KEY).agg(
        F.max(struct("exported_at", "update_id", "bought")).alias("winner"),
        bool_or("updated").alias("updated"),
    )
    visitors = visits.groupBy(VISITOR).agg(
        F.max("winner.bought").alias("new_label"), bool_or("updated").alias("updated")
    )
    old_labels = return_purchase_labels(sessions).withColumnRenamed(LABEL, "old_label")
    return (
        visitors.filter("updated")
        .join(old_labels, VISITOR, "left")
        .select(VISITOR, "old_label", "new_label")
    )
