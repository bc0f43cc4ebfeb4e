"""Shared streaming utilities: query startup, exactly-once writes and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from comeback.session import default_settings
from comeback.sources.folders import HadoopFolder
from comeback.sources.tables import KeyedTable, StoredTable

# State is never evicted, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A stream-stream join has four state stores per partition, and each would preallocate megabytes even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A configured streaming job, with a ``read`` function that returns its output so far.

    The checkpoint is stored in ``folder``, which must not be shared with another job. Recreating the job with the
    same folder resumes from that checkpoint.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        with default_settings(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Save the settings that a job's state depends on at first start, and raise if they differ on restart."""
    job_folder = HadoopFolder(spark, str(folder))
    file_name = "settings.json"
    if not job_folder.holds(file_name):
        job_folder.publish_json(file_name, settings)
    if (saved_settings := job_folder.read_json(file_name)) != settings:
        raise ValueError(
            f"the state in {folder} was built with {saved_settings}; use those or start in a new folder"
        )


def is_new_batch(table: StoredTable | KeyedTable, batch_id: int) -> bool:
    """Return False if the table has already committed this batch, as when Spark replays it after a restart."""
    return batch_id > table.notes().get("batch", -1)


def build_upsert_writer(agg_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build an idempotent writer that upserts the groups of a streaming aggregation updated by each batch."""
    return agg_df.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: table.upsert(df, batch=batch_id)
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], many_keys: bool = False
) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Spark does no map-side combine before this shuffle, so duplicates are first dropped within each input
    partition. This prevents a hot key from sending all of its rows to one task.

    That first pass costs an extra shuffle and extra state for every key. With ``many_keys``, it runs map-side on
    Python workers instead, which are not worth starting for a low-volume stream. The keys must then be flat columns.
    """
    if many_keys:
        partially_deduplicated_df = _deduplicate_arrow_batches(stream, list(keys))
    else:
        tagged_df = stream.withColumn("_partition", spark_partition_id())
        partially_deduplicated_df = tagged_df.dropDuplicates(
            [*keys, "_partition"]
        ).drop("_partition")
    return partially_deduplicated_df.dropDuplicates(list(keys))


def _deduplicate_arrow_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, so a task holds only one batch in memory at a time."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_table.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
