"""Resumable batch backfill and per-day rescoring of the daily predictions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from comeback.functions.dates import has_valid_date
from comeback.ml.model import LogisticModel
from comeback.ml.scoring import score_first_visits
from comeback.settings import LABEL
from comeback.sources.tables import DailyTable


class DailyScoreStore:
    """First-visit scores partitioned by day. A day's rows and its completion marker are committed atomically."""

    def __init__(
        self, spark: SparkSession, path: str, days_per_step: int = 200
    ) -> None:
        self.table = DailyTable(spark, path)
        self._days_per_step = days_per_step

    def finished_days(self) -> dict[str, int | None]:
        """Map each completed day to the model revision that scored it."""
        return self.table.notes().get("finished_days", {})

    def fill(self, sessions: DataFrame, model: LogisticModel) -> list[str]:
        """Backfill the days that have not been scored yet, and return those days."""
        completed_days = self.finished_days()
        return self._score(
            sessions,
            model,
            [day for day in _days(sessions) if day not in completed_days],
        )

    def rescore(
        self, sessions: DataFrame, model: LogisticModel, since: str
    ) -> list[str]:
        """Overwrite days on or after ``since`` that were scored by a different revision, and return those days."""
        stale = [
            day
            for day, revision in self.finished_days().items()
            if day >= since and revision != model.revision
        ]
        return self._score(sessions, model, sorted(stale))

    def summary(self) -> DataFrame:
        """Return the row count, predicted and expected buyers, and maximum probability per day and revision."""
        return (
            self.table.read()
            .groupBy("date", "revision")
            .agg(
                count("*").alias("scored_rows"),
                F.sum(f"predicted_{LABEL}").alias("predicted_buyers"),
                F.sum("prob").alias("expected_buyers"),
                F.max("prob").alias("max_prob"),
            )
        )

    def _score(
        self, sessions: DataFrame, model: LogisticModel, days: list[str]
    ) -> list[str]:
        def score_batch(df: DataFrame) -> DataFrame:
            revision = lit(model.revision).cast("long").alias("revision")
            return score_first_visits(df, model).select("*", revision)

        for start in range(0, len(days), self._days_per_step):
            batch_days = days[start : start + self._days_per_step]
            df = sessions.filter(
                col("date").between(batch_days[0], batch_days[-1])
                & col("date").isin(batch_days)
            )
            completed_days = self.finished_days() | dict.fromkeys(
                batch_days, model.revision
            )
            self.table.replace_partitions(
                score_batch(df), set(batch_days), finished_days=completed_days
            )
        if not self.table.exists():
            self.table.replace(score_batch(sessions.limit(0)))
        return days


def _days(sessions: DataFrame) -> list[str]:
    """Return the sorted distinct valid session dates. Safe to collect, as there is at most one row per day."""
    return sorted(
        row.date
        for row in sessions.select("date").filter(has_valid_date()).distinct().collect()
    )
