"""Jobs that load, validate, clean and flatten session data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comeback.operators import flatten, loading, quality, updates, visits
from comeback.settings import DEFAULT_WINDOWS, DateWindow
from comeback.sources import export
from comeback.sources.inputs import (
    EXPORT_LINES,
    SESSION_UPDATES,
    SESSIONS,
    TRACKED_SESSIONS,
)
from comeback.sources.tables import StoredTable
from comeback.sources.workspace import resolve_output_folder


def load_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON Lines export into a nested table partitioned by date, and quarantine invalid lines."""
    loader = loading.SessionLoader(spark, resolve_output_folder(spark, output_dir))
    loader.load_export(EXPORT_LINES.read(spark, data_dir))
    return loader.sessions.read().select("line_id", *loading.flat_fields())


def validate_export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the export without loading it, then write and return the invalid lines with rejection reasons."""
    rejected_lines = export.get_rejected_lines(
        export.validate_lines(EXPORT_LINES.read(spark, data_dir))
    )
    table = StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/bad_lines")
    return table.replace(rejected_lines).read().drop("payload")


def load_parquet_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: DateWindow = DEFAULT_WINDOWS.score,
) -> DataFrame:
    """Load Parquet sessions into a table partitioned by date, reload recent partitions, and return control totals.

    The totals are for reconciliation: one row per date, plus one with a null date for the quarantined rows.
    """
    source_df = SESSIONS.read_checked(spark, data_dir)
    loader = loading.SessionLoader(spark, resolve_output_folder(spark, output_dir))
    loader.load_sessions(source_df).reload_days(source_df, reload)
    quarantined_df = loader.quarantine.read().withColumn(
        "date", lit(None).cast("string")
    )
    return loading.daily_totals(
        loader.sessions.read().unionByName(quarantined_df)
    ).drop("first_visits")


def merge_session_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and restated visits into the session table, which is initialised from the input sessions."""
    table = updates.RestatedSessions(spark, resolve_output_folder(spark, output_dir))
    table.start_from(TRACKED_SESSIONS.read(spark, data_dir)).merge(
        SESSION_UPDATES.read(spark, data_dir)
    )
    return updates.select_version_summary(table.read())


def session_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the session schema, and count rows with each data quality issue that would silently skew results."""
    return quality.build_quality_report(SESSIONS.read_checked(spark, data_dir))


def stitch_split_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visit, dropping exact duplicates and aggregating fragments split at midnight."""
    return visits.stitch_split_visits(TRACKED_SESSIONS.read(spark, data_dir))


def session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct visit with its concatenated session key, with and without a separator."""
    return visits.build_session_keys(SESSIONS.read(spark, data_dir))


def session_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct visits whose session keys collide without a separator."""
    return visits.find_session_key_collisions(SESSIONS.read(spark, data_dir))


def unnest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the sessions into one row per hit."""
    return flatten.hits(SESSIONS.read(spark, data_dir), *updates.VISIT_KEY)


def unnest_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one flat row per product line, for reporting tools that cannot read nested arrays."""
    product_lines = flatten.product_lines_with_position(
        SESSIONS.read(spark, data_dir), *updates.VISIT_KEY
    )
    return (
        StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/product_lines")
        .replace(product_lines)
        .read()
    )
