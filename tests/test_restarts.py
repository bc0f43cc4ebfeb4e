"""Tests that jobs with persisted output recover from failures and are idempotent on rerun."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from comeback.ml.backfill import DailyScoreStore
from comeback.ml.store import ModelStore, read_revisions
from comeback.operators.labels import return_purchase_labels
from comeback.operators.loading import SessionLoader
from comeback.operators.updates import (
    RestatedSessions,
    apply_updates,
    select_version_summary,
)
from comeback.plans import (
    features,
    features_sql,
    ingest_sql,
    purchases_sql,
    serving,
    serving_sql,
    streams,
    study,
    targeting,
)
from comeback.plans.shared_sql import MERGED_SESSIONS_CTE, LATEST_UPDATES_CTE
from comeback.settings import IMPORTED_MODEL, LABEL, NAMESPACE, VISITOR, DateWindow
from comeback.sources.inputs import (
    MODEL_WEIGHTS,
    SESSION_UPDATES,
    SESSIONS,
    TRACKED_SESSIONS,
)
from comeback.sources.tables import KeyedTable, StoredTable
from tests.brute_force import (
    ExpectedResults,
    column,
    predict_log_odds,
    pairwise_auc,
    count_rows_and_positives,
)
from tests.builders import (
    make_df,
    return_purchase,
    session,
    update,
    weight,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    collect_records,
    run_sql,
    settings,
    collect_tuples,
)
from tests.stops import count_commits_by_table, stopped_before_commit


def test_reload_overwrites_only_days_in_date_window(spark, tmp_path):
    old_rows = [
        session("old", date=day)
        for day in ("20170101", "20170102", "20170103", "2017010")
    ]
    new_rows = [
        session("new", date=day) for day in ("20170101", "20170102", "20170102 ")
    ]
    loader = SessionLoader(spark, tmp_path).load_sessions(make_df(spark, old_rows))
    loader.reload_days(make_df(spark, new_rows), DateWindow("20170102", "20170103"))
    sessions_df = SESSIONS.read_checked(spark, tmp_path)
    assert collect_tuples(sessions_df.select("date", VISITOR)) == [
        ("20170101", "old"),
        ("20170102", "new"),
    ]
    assert collect_tuples(
        streams.stream_return_labels(spark, tmp_path).select(VISITOR, "sessions")
    ) == [("new", 1), ("old", 1)]
    assert collect_tuples(loader.quarantine.read().select("date")) == [("2017010",)]


def test_merge_result_is_independent_of_batching_and_restarts(
    spark, odd_shop, tmp_path
):
    sessions_df = TRACKED_SESSIONS.read(spark, odd_shop)
    updates_df = SESSION_UPDATES.read(spark, odd_shop)
    is_recent = F.day(col("exported_at").cast("date")) > 1
    RestatedSessions(spark, tmp_path).start_from(sessions_df).merge(
        updates_df.filter(is_recent)
    )
    with stopped_before_commit("web_sessions.parquet", 3):
        RestatedSessions(spark, tmp_path).start_from(sessions_df).merge(
            updates_df.filter(~is_recent)
        )
    table = (
        RestatedSessions(spark, tmp_path)
        .start_from(sessions_df)
        .merge(updates_df.filter(~is_recent))
    )

    expected = run_sql(ingest_sql.MERGE_SESSION_UPDATES, odd_shop)
    assert_same_rows(select_version_summary(table.read()), expected)
    assert_same_rows(select_version_summary(table.merge(updates_df).read()), expected)
    assert SESSIONS.read(spark, tmp_path / "restated").count() == expected.num_rows
    null_key_sql = "SELECT DISTINCT update_id FROM session_updates WHERE fullvisitorid || visitid || date IS NULL"
    assert_same_rows(
        table.quarantine.read().select("update_id"), run_sql(null_key_sql, odd_shop)
    )


def test_apply_updates_matches_sql_with_ansi_and_aqe_disabled(spark, odd_shop):
    with settings(
        spark,
        {"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"},
    ):
        merged_df = apply_updates(
            SESSIONS.read(spark, odd_shop), SESSION_UPDATES.read(spark, odd_shop)
        )
        assert_same_rows(
            select_version_summary(merged_df),
            run_sql(ingest_sql.MERGE_SESSION_UPDATES, odd_shop),
        )


def test_label_refresh_matches_full_recompute_and_is_idempotent(
    spark, odd_shop, tmp_path
):
    merged_df = apply_updates(
        SESSIONS.read(spark, odd_shop), SESSION_UPDATES.read(spark, odd_shop)
    )
    with stopped_before_commit("labels", 2):
        features.refresh_labels(spark, odd_shop, tmp_path)
    for _ in range(2):
        changes_df = features.refresh_labels(spark, odd_shop, tmp_path)
        assert collect_tuples(changes_df.drop(VISITOR).distinct()) == [
            (0, 1),
            (1, 0),
            (None, 0),
            (None, 1),
        ]
        assert_same_rows(changes_df, run_sql(features_sql.REFRESH_LABELS, odd_shop))
        assert_same_rows(
            StoredTable(spark, tmp_path / "label_changes").read(), changes_df
        )
        assert_same_rows(
            KeyedTable(spark, tmp_path / "labels", [VISITOR]).read(),
            return_purchase_labels(merged_df),
        )


@pytest.mark.parametrize("order", [1, -1])
def test_incremental_label_refresh_is_independent_of_batch_order(
    spark, tmp_path, order
):
    sessions = [session("keen"), session("fickle")]
    purchases = [
        update(1, 1, return_purchase("keen")),
        update(2, 1, return_purchase("fickle")),
    ]
    later_updates = [
        update(3, 2, session("keen", 3, new=None)),
        update(4, 2, session("fickle", 2, "20170201", new=None)),
    ]
    for batch_id, batch in enumerate([purchases, later_updates][::order]):
        data_dir = write_tables(
            tmp_path / str(batch_id), web_sessions=sessions, session_updates=batch
        )
        changes_df = features.refresh_labels(spark, data_dir, tmp_path)
    assert collect_tuples(changes_df) == [("keen", 0, 1)]
    assert collect_tuples(KeyedTable(spark, tmp_path / "labels", [VISITOR]).read()) == [
        ("fickle", 0),
        ("keen", 1),
    ]


def test_restarted_backfill_skips_completed_days(spark, odd_shop, tmp_path):
    sessions_df = SESSIONS.read(spark, odd_shop)
    oldest_model, *_, latest_model = read_revisions(
        MODEL_WEIGHTS.read(spark, odd_shop), NAMESPACE, IMPORTED_MODEL
    )
    with stopped_before_commit("scores", 2):
        DailyScoreStore(spark, tmp_path / "scores", days_per_step=10).fill(
            sessions_df, oldest_model
        )

    store = DailyScoreStore(spark, tmp_path / "scores")
    completed_days = set(store.finished_days())
    assert len(completed_days) == 10
    assert completed_days.isdisjoint(store.fill(sessions_df, oldest_model))
    assert store.rescore(sessions_df, latest_model, "20170701") == [
        "20170701",
        "20170702",
        "20170703",
        "20170801",
        "20170802",
    ]
    assert (
        store.fill(sessions_df, oldest_model)
        == store.rescore(sessions_df, latest_model, "20170701")
        == []
    )
    assert_same_rows(
        store.summary(), run_sql(serving_sql.BACKFILL_DAILY_SCORES, odd_shop)
    )


def test_rerun_overwrites_previous_audiences(spark, odd_shop, tmp_path):
    targeting.top_fraction(spark, odd_shop, tmp_path, share=0.5)
    targeting.top_fraction(spark, odd_shop, tmp_path, share=0.0001)
    audiences = StoredTable(spark, tmp_path / "audiences")
    assert collect_tuples(audiences.read().select("scorer")) == [
        ("",),
        ("a/b é",),
        ("coarse",),
        ("fine",),
    ]
    assert len(audiences.folders()) == 4


def test_retraining_evaluates_both_candidates_on_merged_sessions(spark, shop, tmp_path):
    merged_dir = Path(write_tables(tmp_path / "merged"))
    pq.write_table(
        run_sql(f"WITH {LATEST_UPDATES_CTE}, {MERGED_SESSIONS_CTE} FROM merged", shop),
        merged_dir / "web_sessions.parquet",
    )
    expected = ExpectedResults(str(merged_dir))
    eval_rows = expected.rich["eval"]
    imported_model = read_revisions(
        MODEL_WEIGHTS.read(spark, shop), NAMESPACE, IMPORTED_MODEL
    )[-1]
    imported_scores = predict_log_odds(
        [term._asdict() for term in imported_model.terms], eval_rows
    )

    retrained, stored = collect_records(
        serving.retrain_and_promote(spark, shop, tmp_path).orderBy("candidate")
    )

    for row in (retrained, stored):
        assert (row["train_rows"], row["eval_rows"], row["positives"]) == (
            len(expected.rich["train"]),
            *count_rows_and_positives(eval_rows),
        )
    assert stored["roc_auc"] == pytest.approx(
        pairwise_auc(imported_scores, column(eval_rows, LABEL))
    )
    assert retrained["roc_auc"] == pytest.approx(
        expected.rich_fit.auc(eval_rows), abs=0.02
    )
    assert (
        retrained["serving"]
        == (retrained["roc_auc"] > stored["roc_auc"])
        != stored["serving"]
    )
    assert (
        ModelStore.inside(spark, tmp_path).load(NAMESPACE, IMPORTED_MODEL)
        == imported_model
    ) == stored["serving"]


def test_promotion_requires_completed_run_and_strictly_better_model(spark, tmp_path):
    sessions = [return_purchase("keen")]
    for day in ("20170101", "20170501"):
        sessions += [
            session("keen", date=day, seconds=900),
            session("idle", date=day, seconds=1),
        ]
    data_dir = write_tables(
        tmp_path / "in",
        web_sessions=sessions,
        model_weights=[weight("time_on_site", -1.0)],
    )

    def retrain_and_get_winner() -> list[tuple]:
        return collect_tuples(
            serving.retrain_and_promote(spark, data_dir, tmp_path)
            .filter("serving")
            .select("candidate")
        )

    def get_serving_revision() -> int:
        return (
            ModelStore.inside(spark, tmp_path).load(NAMESPACE, IMPORTED_MODEL).revision
        )

    with stopped_before_commit("promotion_decision"):
        retrain_and_get_winner()
    assert get_serving_revision() == 1
    with stopped_before_commit(IMPORTED_MODEL, 2):
        retrain_and_get_winner()
    decision_df = (
        StoredTable(spark, tmp_path / "promotion_decision")
        .read()
        .select("serving_revision")
        .distinct()
    )
    assert (collect_tuples(decision_df), get_serving_revision()) == ([(2,)], 1)
    assert (retrain_and_get_winner(), get_serving_revision()) == ([("retrained",)], 2)
    assert (retrain_and_get_winner(), get_serving_revision()) == ([("stored",)], 2)


def test_study_resumes_after_failures_and_reruns_only_stages_affected_by_parameter_change(
    spark, odd_shop, tmp_path
):
    output_dir = tmp_path / "study"
    for table in ("web_sessions.parquet", "classification_model_2", "ranking"):
        with stopped_before_commit(table):
            study.run_propensity_study(spark, odd_shop, output_dir)
    (metrics,) = collect_records(
        study.run_propensity_study(spark, odd_shop, output_dir)
    )
    commit_counts = count_commits_by_table(output_dir)
    assert {table for table, count in commit_counts.items() if count > 1} <= {
        "quarantine"
    }

    loaded_dir = write_tables(tmp_path / "loaded")
    pq.write_table(
        SessionLoader(spark, output_dir).sessions.read().toArrow(),
        f"{loaded_dir}/web_sessions.parquet",
    )
    loaded_sessions = run_sql(
        "SELECT *, NULL::TIMESTAMP AS visitstarttime FROM web_sessions", loaded_dir
    )
    pq.write_table(loaded_sessions, f"{loaded_dir}/web_sessions.parquet")
    expected = ExpectedResults(loaded_dir)

    def fetch_first_row(sql: str) -> dict:
        return collect_records(run_sql(sql, loaded_dir))[0]

    audience = collect_records(StoredTable(spark, output_dir / "audience").read())
    assert metrics == {
        "lines_loaded": run_sql(ingest_sql.LOAD_SESSIONS, odd_shop).num_rows,
        "lines_rejected": run_sql(ingest_sql.VALIDATE_EXPORT_LINES, odd_shop).num_rows,
        **{
            name: pytest.approx(value)
            for name, value in fetch_first_row(purchases_sql.CONVERSION_RATE).items()
        },
        "top_product_revenue": fetch_first_row(purchases_sql.TOP_PRODUCTS)["revenue"],
        "return_buyers": fetch_first_row(purchases_sql.RETURN_BUYER_RATE)[
            "return_buyers"
        ],
        "longest_first_visit": fetch_first_row(purchases_sql.LONGEST_FIRST_VISITS)[
            "time_on_site"
        ],
        "basic_train_rows": len(expected.basic["train"]),
        "rich_train_rows": len(expected.rich["train"]),
        "scored_rows": len(expected.rich["score"]),
        "audience_size": math.ceil(6 * len(expected.rich["score"]) / 100),
        "basic_auc": pytest.approx(
            expected.basic_fit.auc(expected.basic["eval"]), abs=0.001
        ),
        "rich_auc": pytest.approx(
            expected.rich_fit.auc(expected.rich["eval"]), abs=0.05
        ),
        "lift": pytest.approx(
            column(audience, LABEL).mean()
            / column(expected.rich["score"], LABEL).mean()
        ),
    }

    (full_audience_metrics,) = collect_records(
        study.run_propensity_study(spark, odd_shop, output_dir, share=1.0)
    )
    rewritten_tables = {
        table
        for table, count in count_commits_by_table(output_dir).items()
        if count != commit_counts[table]
    }
    assert rewritten_tables == {"audience", "audience_metrics"}
    assert full_audience_metrics == metrics | {
        "audience_size": metrics["scored_rows"],
        "lift": 1.0,
    }
