"""Read an input table as a stream: a full backfill on the first run, then only new data on later runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from comeback.session import create_small_df
from comeback.sources.folders import HadoopFolder
from comeback.sources.inputs import InputTable
from comeback.sources.tables import StoredTable

MAX_FILES_PER_BATCH = 2000
# By default, Spark ignores files more than a week older than the newest one, which would drop late-arriving files.
_MAX_FILE_AGE = "100000d"


class SourceReplaced(ValueError):
    """Raised when source files that a live table may have already ingested were modified or removed."""


def replay_as_stream(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    folder: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream all rows of a table, unchanged, in about ``num_batches`` micro-batches (more for very large tables).

    Directories and the committed writes of a ``StoredTable`` are read in place. A single-file table cannot grow,
    and a micro-batch cannot read part of a file, so such a table is first split into chunks staged in ``folder``.

    A stream cannot retract rows, so ``folder`` holds a manifest of the previous run's files.
    ``SourceReplaced`` is raised if any of them has changed or is no longer part of the table.
    """
    path = table.path(data_dir)
    stored_table = StoredTable(spark, path)
    is_single_file = HadoopFolder(spark, path).is_file()
    source_paths = stored_table.folders() if stored_table.exists() else [path]
    num_files = _validate_and_update_manifest(
        source_paths, StoredTable(spark, f"{folder}/sources/{table.name}_files")
    )

    def read_stream(pattern: str, num_files: int, **options: str) -> DataFrame:
        limits = {
            "maxFilesPerTrigger": min(
                max(num_files // num_batches, 1), MAX_FILES_PER_BATCH
            ),
            "maxFileAge": _MAX_FILE_AGE,
        }
        reader = spark.readStream.schema(table.schema).options(**limits, **options)
        return reader.parquet(pattern).select(*table.schema.names)

    # Other tables stage one empty chunk, so the job runs a first batch and produces output before any rows arrive.
    staging_table = StoredTable(spark, f"{folder}/sources/{table.name}_pieces")
    if not staging_table.exists():
        df = (
            table.read(spark, data_dir)
            if is_single_file
            else create_small_df(spark, [], table.schema.toDDL())
        )
        StoredTable(
            spark,
            staging_table.path,
            maxRecordsPerFile=math.ceil(df.count() / num_batches),
        ).replace(df)
    staged_stream = read_stream(
        *staging_table.folders(), len(staging_table.read().inputFiles())
    )
    if is_single_file:
        return staged_stream
    if not stored_table.exists():
        return staged_stream.unionByName(read_stream(path, num_files))
    committed_folders = (
        ",".join(source_path.removeprefix(f"{path}/") for source_path in source_paths)
        or "nothing"
    )
    return staged_stream.unionByName(
        read_stream(f"{path}/{{{committed_folders}}}", num_files, basePath=path)
    )


def _validate_and_update_manifest(
    source_paths: list[str], manifest: StoredTable
) -> int:
    """Check that every file in the manifest is unchanged, update the manifest, and return the current file count."""
    listing_df = (
        manifest.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source_paths)
    )
    current_files_df = listing_df.select("path", "length", "modificationTime")
    if manifest.exists() and (
        changed := manifest.read().subtract(current_files_df).first()
    ):
        raise SourceReplaced(
            f"{changed.path} has changed or gone since the last run; start over in a new output folder"
        )
    manifest.replace(current_files_df)
    return len(current_files_df.inputFiles())
