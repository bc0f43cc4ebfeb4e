"""Tests for the jobs on the sample tables and for each pipeline stage."""

from __future__ import annotations

import math
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, when

import corpus_pipeline
from comeback.llm import jobs
from comeback.llm.frames import stored
from comeback.session import create_small_df
from tests.compare import collect_records, collect_tuples
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.runs import parametrize_job_runs


def table(data_dir: str, name: str) -> dict[int, dict]:
    return {
        next(iter(row.values())): row
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }


@parametrize_job_runs(*(job for job in jobs.JOBS if job is not jobs.packed_sequences))
def test_job_returns_one_row_per_input_row(run):
    table_name = "embeddings" if run.job is jobs.embedding_groups else "documents"
    assert sorted(run.table.column(0).to_pylist()) == sorted(
        table(run.data_dir, table_name)
    )


@parametrize_job_runs(jobs.license_labels)
def test_license_labels_are_superset_of_phrase_labels(run):
    for row in run.rows:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (
            (row["n_base"] == 0)
            == (row["first_word"] is None)
            == (row["base_labels"] == "")
        )
        assert row["score"] == bool(row["labels"])
    actual_labels = {label for row in run.rows for label in row["labels"].split(",")}
    assert actual_labels == {
        "",
        "all-rights-reserved",
        "apache-2",
        "cc-by-nc",
        "gpl-3",
        "mit",
    }


@parametrize_job_runs(jobs.toxicity_scores)
def test_toxicity_predictions_are_accurate_on_held_out_documents(run):
    labels = table(run.data_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in run.rows
    )
    held_out = [row for row in run.rows if row["held_out"] and row["doc_id"] in labels]
    assert sum(
        row["predicted"] == labels[row["doc_id"]]["toxic"] for row in held_out
    ) >= 0.97 * len(held_out)


def test_held_out_labels_do_not_leak_into_lexicon(spark, shop, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    jobs.read_table(spark, shop, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    corpus_df = jobs.read_table(spark, shop)
    assert jobs.learn_training_lexicon(
        corpus_df, str(tmp_path)
    ) == jobs.learn_training_lexicon(corpus_df, shop)


@parametrize_job_runs(jobs.quality_verdicts)
def test_quality_verdicts_match_labels(run):
    labels = table(run.data_dir, "labels")
    eval_rows = [
        row for row in run.rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]]["quality"] for row in eval_rows
    ) >= 0.99 * len(eval_rows)


@parametrize_job_runs(jobs.packed_sequences)
def test_packed_sequence_count_is_within_one_percent_of_lower_bound(run):
    lower_bound = math.ceil(sum(row["length"] for row in run.rows) / 2048)
    assert len({row["sequence_id"] for row in run.rows}) <= 1.01 * lower_bound


@pytest.fixture
def labelled_folder(spark, tmp_path) -> str:
    label_rows = [(doc_id, int(doc_id < 360), 0) for doc_id in range(300, 370)]
    create_small_df(
        spark, label_rows, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def with_origin_columns(df):
    origin_cols = {
        "lang": when(col("doc_id") % 2 == 0, "en"),
        "source": (col("doc_id") % 3).cast("string"),
    }
    return df.withColumns(origin_cols)


def test_each_stage_removes_only_expected_documents(spark, labelled_folder):
    # The insult is synthetic test data.
    toxic = [(400, f"{generate_text(400)}. You are a complete idiot.")]
    low_quality = [
        (doc_id, generate_text(doc_id).replace(" ", "### "))
        for doc_id in range(360, 380)
    ]
    duplicates = [
        (401, generate_text(300)),
        (402, generate_text(301).replace(" ", "  ")),
    ]
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id)) for doc_id in range(300, 360)),
        *toxic,
        *low_quality,
        *duplicates,
    ]
    docs_df = corpus_df = with_origin_columns(documents(spark, rows))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, labelled_folder))
        assert docs_df.dtypes == corpus_df.dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id"))]
        )
    assert (len(ids_by_stage[0]), 400 in ids_by_stage[0]) == (len(rows) - 1, False)
    assert ids_by_stage[1] == [
        -5,
        100,
        101,
        101,
        102,
        102,
        *range(300, 360),
        401,
        402,
        None,
    ]
    assert ids_by_stage[2] == [-5, 100, 101, 102, 102, *range(300, 360), None]
    assert set() < set(ids_by_stage[3]) < set(ids_by_stage[2])
    chunks = collect_records(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, labelled_folder)
    )
    assert {chunk["doc_id"] for chunk in chunks} == set(ids_by_stage[3])


def test_pipeline_handles_empty_input(spark, labelled_folder):
    with_origin_columns(documents(spark, [])).write.parquet(
        f"{labelled_folder}/documents.parquet"
    )
    assert collect_tuples(corpus_pipeline.run(spark, labelled_folder)) == []
