"""Live tables end up the same after stops at the worst moments, and whatever the order of arrival."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when
from pyspark.sql.streaming.listener import StateOperatorProgress
from pyspark.sql.types import StructType

from comeback.plans import ingest_sql, serving_sql, streams, streams_sql
from comeback.session import run_concurrently
from comeback.sources import schemas
from comeback.sources.inputs import SESSIONS
from comeback.sources.replay import SourceReplaced
from comeback.sources.tables import DailyTable, StoredTable
from comeback.streaming import ingest, revenue, scoring, visitors
from comeback.streaming.live import LiveTable
from tests.builders import (
    TABLE_SCHEMAS,
    arrow,
    make_df,
    hit,
    product,
    return_purchase,
    score,
    session,
    update,
    weight,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, settings, collect_tuples
from tests.stops import count_commits_by_table, stopped_before_commit


class FileStreamHarness:
    """A folder that files are delivered to, and the stream that reads it."""

    def __init__(self, spark, folder: Path, schema: StructType) -> None:
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, *rows: dict) -> None:
        """A running stream must never see half a file, so the file is written under a hidden name first."""
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow(rows, self.schema), self.folder / f".{name}")
        (self.folder / f".{name}").rename(self.folder / name)


def collect_state_operator_progress(live: LiveTable) -> list[StateOperatorProgress]:
    """Catch up in one batch, and return what each step that keeps state reports of it."""
    query = live.start(availableNow=True)
    query.awaitTermination()
    (batch,) = query.recentProgress
    return batch.stateOperators


@pytest.mark.parametrize(
    "job, tables",
    [
        (streams.stream_upsert_sessions, ["newest_visits"]),
        (streams.stream_product_revenue, ["product_totals", "newest_visits"]),
        (streams.stream_daily_conversion, ["daily_conversion"]),
        (streams.stream_return_labels, ["live_labels"]),
    ],
)
def test_a_stop_inside_a_batch_loses_and_doubles_nothing(
    spark, odd_shop, tmp_path, job, tables
):
    for table in tables:
        with stopped_before_commit(table, 2):
            job(spark, odd_shop, tmp_path)
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), odd_shop)
    assert_same_rows(job(spark, odd_shop, tmp_path), expected)
    assert count_commits_by_table(tmp_path)[tables[0]] == 3


def test_a_restarted_load_stores_every_line_once(spark, odd_shop, tmp_path):
    with stopped_before_commit("web_sessions.parquet", 2):
        streams.stream_load_sessions(spark, odd_shop, tmp_path)
    totals = streams.stream_load_sessions(spark, odd_shop, tmp_path)
    assert_same_rows(totals, run_sql(streams_sql.STREAM_LOAD_SESSIONS, odd_shop))
    quarantined = (
        StoredTable(spark, tmp_path / "stream_load_sessions/quarantine")
        .read()
        .drop("payload")
    )
    assert_same_rows(quarantined, run_sql(ingest_sql.VALIDATE_EXPORT_LINES, odd_shop))


def test_a_restarted_scorer_appends_every_prediction_once(spark, odd_shop, tmp_path):
    with stopped_before_commit("promising_visitors", 2):
        streams.stream_score_first_visits(spark, odd_shop, tmp_path)
    promising = streams.stream_score_first_visits(spark, odd_shop, tmp_path)
    assert_same_rows(
        promising, run_sql(streams_sql.STREAM_SCORE_FIRST_VISITS, odd_shop)
    )
    identified = f"FROM ({serving_sql.SCORE_WITH_STORED_MODEL}) WHERE fullvisitorid || visitid IS NOT NULL"
    predictions = StoredTable(
        spark, tmp_path / "stream_score_first_visits/live_predictions"
    )
    assert_same_rows(predictions.read(), run_sql(identified, odd_shop))


def test_two_jobs_can_share_an_output_folder(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        web_sessions=[session("a")],
        model_weights=[weight("intercept", 0.0)],
    )
    assert collect_tuples(streams.stream_return_labels(spark, data_dir, tmp_path)) == [
        ("a", 1, 0, "20170101", None)
    ]
    assert collect_tuples(
        streams.stream_score_first_visits(spark, data_dir, tmp_path)
    ) == [("a", 1, 0.5)]


def test_product_totals_follow_each_restatement(spark, tmp_path):
    inbox = FileStreamHarness(spark, tmp_path / "in", schemas.SESSION_UPDATES)

    def totals_after(update_id: int, exported_day: int, *products: dict) -> list[tuple]:
        inbox.deliver(
            update(update_id, exported_day, session(hits=[hit("6", *products)]))
        )
        return collect_tuples(
            revenue.product_revenue(inbox.stream, tmp_path)
            .catch_up()
            .drop("v2productcategory")
        )

    assert totals_after(
        1, 2, product("Mug", quantity=2, micros=10), product("Cap")
    ) == [
        ("Cap", 1, None, None),
        ("Mug", 1, 2, 10),
    ]
    assert totals_after(2, 3, product("Mug")) == [("Mug", 1, None, None)]
    assert totals_after(3, 1, product("Outdated")) == [("Mug", 1, None, None)]


def test_scores_and_purchases_match_in_either_order_across_restarts(spark, tmp_path):
    scores = FileStreamHarness(spark, tmp_path / "scores", schemas.VISIT_SCORES)
    sessions = FileStreamHarness(spark, tmp_path / "sessions", schemas.TRACKED_SESSIONS)
    scored_at = datetime(2016, 10, 1)
    tick = timedelta(microseconds=1)
    month = timedelta(days=30)
    gaps = [timedelta(0), tick, month, month + tick]
    purchases = [
        return_purchase(visit=visit, start=scored_at + gap)
        for visit, gap in enumerate(gaps)
    ]

    def matches() -> list[tuple]:
        stored = scoring.score_outcomes(
            scores.stream, sessions.stream, tmp_path
        ).catch_up()
        return collect_tuples(
            stored.select("score_id", "purchase_visitid", "seconds_later")
        )

    scores.deliver(score(1, "1", 0.5, at=scored_at))
    assert matches() == []
    sessions.deliver(*purchases)
    assert matches() == [(1, 1, 0), (1, 2, 30 * 86400)]
    sessions.deliver(*purchases)
    scores.deliver(score(2, "1", 0.5, at=scored_at))
    assert matches() == [(1, 1, 0), (1, 2, 30 * 86400), (2, 1, 0), (2, 2, 30 * 86400)]


def test_storing_a_score_reads_no_stored_row(spark, tmp_path):
    scores = FileStreamHarness(spark, tmp_path / "scores", schemas.VISIT_SCORES)
    sessions = FileStreamHarness(spark, tmp_path / "sessions", schemas.TRACKED_SESSIONS)
    scores.deliver(*(score(number, str(number), 0.5) for number in range(100)))
    steps = collect_state_operator_progress(
        scoring.score_outcomes(scores.stream, sessions.stream, tmp_path)
    )
    assert sum(step.customMetrics["rocksdbPutCount"] for step in steps) == 100
    assert sum(step.customMetrics["rocksdbGetCount"] for step in steps) == 0


def test_incomplete_rows_match_nothing_and_a_repeated_purchase_counts_once(
    spark, tmp_path
):
    start = datetime(2017, 3, 2)
    scores = [
        score(number, "", prob)
        for number, prob in enumerate([0.0, 1.0, 1.0, None, float("nan"), -1.0])
    ]
    incomplete = [
        return_purchase(None, start=start),
        return_purchase("", None, start=start),
    ]
    purchases = [
        return_purchase("", start=start),
        return_purchase("", start=None),
        *incomplete,
    ] * 3
    data_dir = write_tables(
        tmp_path / "in", visit_scores=scores, web_sessions=purchases
    )
    matches = streams.stream_score_outcomes(spark, data_dir, tmp_path)
    assert collect_tuples(matches.select("score_id", "seconds_later")) == [
        (0, 86400),
        (1, 86400),
        (2, 86400),
    ]


def test_a_table_of_several_files_is_streamed_in_place_and_followed(spark, tmp_path):
    inbox = FileStreamHarness(spark, Path(SESSIONS.path(tmp_path)), schemas.SESSIONS)
    for visitor in "abc":
        inbox.deliver(return_purchase(visitor))
    streams.stream_return_labels(spark, tmp_path, tmp_path / "out")
    inbox.deliver(session("a", date="20161231"))
    labels = collect_tuples(
        streams.stream_return_labels(spark, tmp_path, tmp_path / "out")
    )
    assert labels[:2] == [
        ("a", 2, 1, "20161231", "20170201"),
        ("b", 1, 1, None, "20170201"),
    ]
    assert count_commits_by_table(tmp_path / "out") == {
        "live_labels": 4,
        "web_sessions_files": 2,
        "web_sessions_pieces": 1,
    }


@pytest.mark.parametrize("start", ["one file", "two files", "stored table"])
def test_every_stream_takes_the_rows_added_since_its_last_run(
    spark, odd_shop, tmp_path, start
):
    jobs = [job for name, job in vars(streams).items() if name.startswith("stream_")]

    def deliver(part: int) -> None:
        for name, schema in TABLE_SCHEMAS.items():
            rows = pq.read_table(f"{odd_shop}/{name}.parquet").to_pylist()
            folder = tmp_path / f"in/{name}.parquet"
            rows = rows[part::3] if name != "model_weights" else [] if part else rows
            if start == "stored table":
                StoredTable(spark, folder).append(
                    make_df(spark, rows, schema).coalesce(1)
                )
            else:
                folder.mkdir(parents=True, exist_ok=True)
                pq.write_table(arrow(rows, schema), folder / f"{part}.parquet")

    for parts in ([0, 1], [2]) if start == "two files" else ([0], [1, 2]):
        for part in parts:
            deliver(part)
        results = run_concurrently(
            spark,
            lambda job: job(spark, tmp_path / "in", tmp_path / "out").toArrow(),
            jobs,
        )
    assert len(jobs) == 7
    for job, result in zip(jobs, results):
        assert_same_rows(
            result, run_sql(getattr(streams_sql, job.__name__.upper()), odd_shop)
        )
    assert {
        pq.read_metadata(copy).num_rows
        for copy in tmp_path.rglob("*_pieces/*/*.parquet")
    } == {0}


@pytest.mark.parametrize("is_stored", [False, True])
def test_a_stream_can_start_before_any_row_has_arrived(spark, tmp_path, is_stored):
    inbox = FileStreamHarness(spark, Path(SESSIONS.path(tmp_path)), schemas.SESSIONS)
    for rows in ([], [session("a")]):
        if is_stored:
            DailyTable(spark, inbox.folder).append(make_df(spark, rows))
        elif rows:
            inbox.deliver(*rows)
        labels = collect_tuples(streams.stream_return_labels(spark, tmp_path, tmp_path))
        assert labels == [("a", 1, 0, "20170101", None)] * len(rows)


def test_a_stored_table_is_streamed_by_its_commits_until_it_is_replaced(
    spark, tmp_path
):
    def first_visits() -> list[tuple]:
        labels = streams.stream_return_labels(spark, tmp_path, tmp_path)
        return collect_tuples(labels.select("fullvisitorid", "first_visit_date"))

    def visit(visitor: str, date: str):
        return make_df(spark, [session(visitor, date=date)])

    table = (
        DailyTable(spark, SESSIONS.path(tmp_path))
        .replace(visit("old", "20170101"))
        .replace(visit("a", "20170102"))
    )
    with stopped_before_commit("web_sessions.parquet", 3):
        table.append(visit("unfinished", "20170103"))
    assert first_visits() == [("a", "20170102")]
    table.append(visit("b", "20170103"))
    assert first_visits() == [("a", "20170102"), ("b", "20170103")]
    table.replace_partitions(visit("c", "20170102"), {"20170102"})
    with pytest.raises(SourceReplaced, match="20170102"):
        first_visits()


def test_a_rewritten_file_is_refused(spark, tmp_path):
    streams.stream_return_labels(
        spark, write_tables(tmp_path / "in", web_sessions=[session("a")]), tmp_path
    )
    with pytest.raises(SourceReplaced):
        streams.stream_return_labels(
            spark, write_tables(tmp_path / "in", web_sessions=[session("b")]), tmp_path
        )


def test_a_file_that_is_dated_years_back_is_still_taken(spark, tmp_path):
    inbox = FileStreamHarness(spark, Path(SESSIONS.path(tmp_path)), schemas.SESSIONS)
    inbox.deliver(session("a"))
    streams.stream_return_labels(spark, tmp_path, tmp_path)
    inbox.deliver(session("b"))
    os.utime(inbox.folder / "1.parquet", (1e9, 1e9))
    assert streams.stream_return_labels(spark, tmp_path, tmp_path).count() == 2


@pytest.mark.parametrize(
    "live_table", [ingest.upsert_sessions, revenue.product_revenue]
)
def test_a_one_day_batch_reads_and_writes_only_that_days_files(
    spark, tmp_path, live_table
):
    def version(update_id: int, date: str, name: str) -> dict:
        return update(
            update_id, update_id, session(date=date, hits=[hit("6", product(name))])
        )

    def visit_files() -> set[Path]:
        return set((tmp_path / "newest_visits").rglob("*.parquet"))

    inbox = FileStreamHarness(spark, tmp_path / "in", schemas.SESSION_UPDATES)
    inbox.deliver(version(1, "20170101", "Mug"), version(2, "20170102", "Cap"))
    live_table(inbox.stream, tmp_path).catch_up()
    earlier = visit_files()
    (other_day,) = (file for file in earlier if "20170101" in file.parent.name)
    # Made-up damage, so that any read of the other day fails the batch.
    content = other_day.read_bytes()
    other_day.write_bytes(bytes(len(content)))
    inbox.deliver(version(3, "20170102", "Pen"))
    result = live_table(inbox.stream, tmp_path).catch_up()
    other_day.write_bytes(content)

    assert {file.parent.name for file in visit_files() - earlier} == {
        "stored_day=20170102"
    }
    assert result.count() == 2
    changed = [
        row
        for file in tmp_path.glob("product_totals/write_id=2-*/*.parquet")
        for row in pq.read_table(file)[0]
    ]
    assert "Mug" not in map(str, changed)


@pytest.mark.parametrize("salts, least, most", [(1, 1 / 3, 1), (256, 0, 1 / 20)])
def test_salts_spread_a_robots_scores_over_the_tasks(spark, salts, least, most):
    visitor = when(col("score_id") % 3 == 0, "robot").otherwise(
        col("score_id").cast("string")
    )
    log = make_df(spark, [score(0, "", 0.5)], schemas.VISIT_SCORES)
    log = log.withColumn("score_id", explode(sequence(lit(1), lit(30_000))))
    log = log.withColumn("fullvisitorid", visitor)
    tasks = (
        scoring.with_join_key(log, 30, salts)
        .repartition(32, *scoring.JOIN_KEY)
        .groupBy(spark_partition_id())
    )
    assert (
        least < max(count for _, count in collect_tuples(tasks.count())) / 30_000 < most
    )


def test_the_salts_cannot_change_once_there_is_state(spark, empty_shop, tmp_path):
    streams.stream_score_outcomes(spark, empty_shop, tmp_path, salts=3)
    with pytest.raises(ValueError, match="'salts': 3"):
        streams.stream_score_outcomes(spark, empty_shop, tmp_path, salts=4)


def test_a_running_job_revises_a_day_when_a_late_row_arrives(spark, tmp_path):
    inbox = FileStreamHarness(spark, tmp_path / "in", schemas.TRACKED_SESSIONS)
    live = visitors.daily_conversion(inbox.stream, tmp_path)
    query = live.start()
    try:
        for rows in (
            [session("a"), session("b"), session("a", start=datetime(2018, 1, 1))],
            [return_purchase("a")],
        ):
            inbox.deliver(*rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row[2:] for row in collect_tuples(live.read())] == [
        (3, 2, 1, 50.0),
        (1, 1, 0, 0.0),
    ]


def test_daily_conversion_stores_a_visitor_once_and_does_not_shuffle_a_robots_repeats(
    spark, tmp_path
):
    inbox = FileStreamHarness(spark, tmp_path / "in", schemas.TRACKED_SESSIONS)
    inbox.deliver(
        *(session("robot" if number % 10 else str(number)) for number in range(1000))
    )
    steps = collect_state_operator_progress(
        visitors.daily_conversion(inbox.stream, tmp_path)
    )
    sightings = [step for step in steps if step.operatorName == "dedupe"]
    assert sum(step.numRowsUpdated for step in sightings) == 101
    assert sum(step.customMetrics["numDroppedDuplicateRows"] for step in sightings) == 0


@pytest.mark.parametrize("arrow_rows", [2, 10_000])
def test_daily_conversion_tells_null_from_empty_wherever_the_repeats_fall(
    spark, tmp_path, arrow_rows
):
    visits = [
        session(visitor, channel=channel)
        for visitor in ("", "7", "007", None)
        for channel in (None, "")
    ]
    visits += [
        session("7", channel=None, transactions=0),
        session("8", channel="", start=None),
    ]
    data_dir = write_tables(tmp_path / "in", web_sessions=visits * 6)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(arrow_rows)}
    ):
        figures = streams.stream_daily_conversion(spark, data_dir, tmp_path)
    assert collect_tuples(figures.drop("visit_day", "conversion_rate")) == [
        ("", 18, 3, 0),
        (None, 24, 3, 1),
    ]
