"""Product totals maintained incrementally from a stream of visit updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct, when

from comeback.functions.figures import total
from comeback.functions.visits import visit_products
from comeback.operators.lookups import Lookup
from comeback.operators.updates import (
    VISIT_KEY,
    get_affected_partitions,
    keyless_updates,
    get_latest_versions,
    with_partition_day,
)
from comeback.settings import CATEGORY, PRODUCT, QUANTITY, REVENUE
from comeback.sources.tables import DailyKeyedTable, KeyedTable
from comeback.sources.workspace import materialize
from comeback.streaming.ingest import LatestVisits
from comeback.streaming.live import LiveTable, is_new_batch

_PRODUCT_KEY = (PRODUCT, CATEGORY)
_SUM_COLUMNS = {"units_sold": QUANTITY, "revenue_micros": REVENUE}
_VERSION_COLUMNS = ("exported_at", "update_id")


def product_revenue(updates: DataFrame, folder: str) -> LiveTable:
    """Aggregate line items, units and revenue per product, using only the latest version of each visit.

    Each batch adds the line items of newer versions and retracts those of the versions they supersede. It reads
    only the affected date partitions and writes only the changed products. Totals are committed before visits,
    so a batch that fails between the two commits is never double-counted.
    """
    spark = updates.sparkSession
    visits = LatestVisits(spark, folder)
    totals = KeyedTable(
        spark,
        f"{folder}/product_totals",
        _PRODUCT_KEY,
        removed_if=col("product_lines") == 0,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(visits.table, batch_id):
            return
        visits.quarantine.upsert(keyless_updates(batch_df), batch=batch_id)
        latest_df = materialize(_get_superseding_updates(batch_df, visits.table))
        if is_new_batch(totals, batch_id):
            deltas = _compute_line_deltas(latest_df, "lines", 1).unionByName(
                _compute_line_deltas(latest_df, "old_lines", -1)
            )
            totals.upsert(_compute_updated_totals(deltas, totals), batch=batch_id)
        visits.table.upsert(
            with_partition_day(latest_df.drop("old_lines")), batch=batch_id
        )

    def read_totals() -> DataFrame:
        return totals.read().select(*_PRODUCT_KEY, "product_lines", *_SUM_COLUMNS)

    versions = updates.select(
        *VISIT_KEY, *_VERSION_COLUMNS, visit_products().alias("lines")
    )
    return LiveTable(
        spark, folder, versions.writeStream.foreachBatch(process_batch), read_totals
    )


def _get_superseding_updates(updates: DataFrame, table: DailyKeyedTable) -> DataFrame:
    """Return each visit's latest update if it is newer than any stored version, with that version's ``old_lines``."""
    incoming_df = get_latest_versions(updates)
    if not table.exists():
        return incoming_df.withColumn(
            "old_lines", lit(None).cast(incoming_df.schema["lines"].dataType)
        )
    existing_df = table.read(
        Lookup(incoming_df.select(*VISIT_KEY), VISIT_KEY).matching,
        get_affected_partitions(updates),
    )
    old_df = existing_df.select(
        *VISIT_KEY,
        struct(*_VERSION_COLUMNS).alias("old_version"),
        col("lines").alias("old_lines"),
    )
    is_newer = col("old_version").isNull() | (
        struct(*_VERSION_COLUMNS) > col("old_version")
    )
    return (
        incoming_df.join(old_df, list(VISIT_KEY), "left")
        .filter(is_newer)
        .drop("old_version")
    )


def _compute_updated_totals(deltas: DataFrame, totals: KeyedTable) -> DataFrame:
    """Return new totals for the changed products only. Names can be null, so a struct key makes the join null-safe."""
    if not totals.exists():
        return _sum_by_product(deltas)
    product_key = struct(*_PRODUCT_KEY).alias("product")
    changed_products = Lookup(deltas.select(product_key).distinct(), ["product"])
    old_totals = totals.read(
        narrow=lambda df: changed_products.matching(df.select("*", product_key)).drop(
            "product"
        )
    )
    return _sum_by_product(deltas.unionByName(old_totals))


def _compute_line_deltas(df: DataFrame, lines_column: str, sign: int) -> DataFrame:
    """Explode line items into signed deltas.

    Non-null values are also counted, so that a sum reverts to null when its last value is retracted.
    """
    return df.select(inline(lines_column)).select(
        *_PRODUCT_KEY,
        lit(sign).cast("long").alias("product_lines"),
        *((sign * col(field)).alias(name) for name, field in _SUM_COLUMNS.items()),
        *(
            (sign * col(field).isNotNull().cast("long")).alias(f"{name}_values")
            for name, field in _SUM_COLUMNS.items()
        ),
    )


def _sum_by_product(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_PRODUCT_KEY).agg(
        F.sum("product_lines").alias("product_lines"),
        *(
            when(F.sum(f"{name}_values") > 0, total(name)).alias(name)
            for name in _SUM_COLUMNS
        ),
        *(F.sum(f"{name}_values").alias(f"{name}_values") for name in _SUM_COLUMNS),
    )
