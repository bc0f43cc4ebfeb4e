"""Streaming ingestion of export lines and visit updates into session tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unhex

from comeback.operators.loading import SessionLoader
from comeback.operators.updates import (
    PARTITION_DAY,
    VISIT_KEY,
    keyless_updates,
    newest_first,
    get_latest_versions,
    with_partition_day,
)
from comeback.sources.export import (
    get_accepted_visits,
    validate_lines,
    get_rejected_lines,
)
from comeback.sources.tables import DailyKeyedTable, KeyedTable
from comeback.sources.workspace import cached
from comeback.streaming.live import LiveTable, is_new_batch

_DIGEST = "payload_digest"


def load_sessions(lines: DataFrame, folder: str) -> LiveTable:
    """Append valid lines to a session table, deduplicated by payload, and quarantine invalid lines.

    A redelivered line has the same date as the original, so the table itself serves as the deduplication state:
    each batch is anti-joined against the stored SHA-256 digests of only the date partitions it touches.
    """
    loader = SessionLoader(lines.sparkSession, folder)

    def deduplicate_visits(visits: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(_DIGEST).orderBy("line_id"))
        deduplicated_df = (
            visits.withColumn("copy", row_number).filter("copy = 1").drop("copy")
        )
        if not loader.sessions.exists():
            return deduplicated_df
        days = {row.date for row in visits.select("date").distinct().collect()}
        return deduplicated_df.join(
            loader.sessions.read(days), _DIGEST, "left_anti"
        ).select(*visits.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            if is_new_batch(loader.quarantine, batch_id):
                loader.quarantine.append(get_rejected_lines(cached_df), batch=batch_id)
            if is_new_batch(loader.sessions, batch_id):
                loader.sessions.append(
                    deduplicate_visits(get_accepted_visits(cached_df, _DIGEST)),
                    batch=batch_id,
                )

    validated_df = validate_lines(
        lines.withColumn(_DIGEST, unhex(sha2("payload", 256)))
    )
    return LiveTable(
        lines.sparkSession,
        folder,
        validated_df.writeStream.foreachBatch(process_batch),
        loader.sessions.read,
    )


class LatestVisits:
    """The latest version of each streamed visit, partitioned by date, plus a quarantine for updates with no key."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = DailyKeyedTable(
            spark,
            f"{folder}/newest_visits",
            VISIT_KEY,
            PARTITION_DAY,
            prefer=newest_first(),
        )
        self.quarantine = KeyedTable(spark, f"{folder}/keyless_updates", ["update_id"])

    def read(self) -> DataFrame:
        return self.table.read().drop(PARTITION_DAY)


def upsert_sessions(updates: DataFrame, folder: str) -> LiveTable:
    """Keep the latest full record per visit. Each batch appends its latest versions to the affected partitions."""
    visits = LatestVisits(updates.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits.quarantine.upsert(keyless_updates(batch_df), batch=batch_id)
        visits.table.upsert(
            with_partition_day(get_latest_versions(batch_df)), batch=batch_id
        )

    return LiveTable(
        updates.sparkSession,
        folder,
        updates.writeStream.foreachBatch(process_batch),
        visits.read,
    )
