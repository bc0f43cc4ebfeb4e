"""Ingest external data into a date-partitioned session table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from comeback.functions.dates import has_valid_date, in_window
from comeback.functions.visits import (
    hit_count,
    is_first_visit,
    array_size_or_zero,
    visit_products,
    visit_revenue,
    visit_units,
)
from comeback.settings import VISITOR, DateWindow
from comeback.sources.export import (
    get_accepted_visits,
    validate_lines,
    get_rejected_lines,
)
from comeback.sources.inputs import SESSIONS
from comeback.sources.tables import DailyTable, StoredTable
from comeback.sources.workspace import cached


class SessionLoader:
    """Load a session table and its quarantine table. Each input row is written to exactly one of them.

    After loading, ``data_dir`` can be used as the data directory of any job that reads sessions.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.sessions = DailyTable(spark, SESSIONS.path(data_dir))
        self.quarantine = StoredTable(spark, f"{data_dir}/quarantine")

    def load_export(self, lines: DataFrame, **metadata: object) -> SessionLoader:
        """Overwrite both tables with the valid and invalid lines of an export, parsing each line once.

        The session table is committed last, so its presence indicates that the load completed.
        """
        rejected_payload = when(col("reason").isNotNull(), col("payload"))
        with cached(
            validate_lines(lines).withColumn("payload", rejected_payload)
        ) as validated_df:
            self.quarantine.replace(get_rejected_lines(validated_df), **metadata)
            self.sessions.replace(get_accepted_visits(validated_df), **metadata)
        return self

    def load_sessions(self, source_df: DataFrame) -> SessionLoader:
        """Overwrite both tables from a session dataset, quarantining rows without a valid date."""
        self.quarantine.replace(source_df.filter(~has_valid_date()))
        self.sessions.replace(source_df.filter(has_valid_date()))
        return self

    def reload_days(
        self, source_df: DataFrame, date_range: DateWindow
    ) -> SessionLoader:
        """Overwrite only the partitions in ``date_range``, clearing any that no longer have source rows."""
        self.sessions.replace_partitions(
            source_df.filter(in_window(date_range) & has_valid_date()), date_range
        )
        return self


def flat_fields() -> list[str | Column]:
    """Return flat session columns: scalar fields, plus array counts and sums (null on 64-bit overflow)."""
    return [
        VISITOR,
        "visitid",
        "date",
        "channelgrouping",
        "totals.*",
        "trafficsource.*",
        "device.*",
        "geonetwork.*",
        hit_count().alias("hit_count"),
        array_size_or_zero(visit_products()).alias("product_lines"),
        visit_units().try_cast("long").alias("units"),
        visit_revenue().try_cast("long").alias("revenue_micros"),
    ]


def daily_totals(sessions: DataFrame) -> DataFrame:
    """Compute daily control totals for reconciling a load with its source."""
    return sessions.groupBy("date").agg(
        count("*").alias("sessions"),
        count_distinct(VISITOR).alias("visitors"),
        count_if(is_first_visit()).alias("first_visits"),
        F.sum(hit_count()).alias("hit_count"),
        F.sum(array_size_or_zero(visit_products())).alias("product_lines"),
        F.sum(visit_revenue()).cast("long").alias("revenue_micros"),
    )
