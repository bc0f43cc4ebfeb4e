"""Tests that stored tables commit atomically and never delete files."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, raise_error, when

from comeback.session import create_small_df
from comeback.sources.folders import HadoopFolder
from comeback.sources.tables import DailyKeyedTable, KeyedTable, StoredTable
from tests.compare import collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "day string, amount long")


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_replace_preserves_earlier_snapshots_and_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("someone else's")
    table = StoredTable(spark, tmp_path)
    snapshot_df = table.replace(rows(("a", 1))).read()
    table.replace(rows(("b", 2)))
    assert collect_tuples(snapshot_df) == [("a", 1)]
    assert collect_tuples(StoredTable(spark, tmp_path).read()) == [("b", 2)]
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path).replace(rows(("a", 1)), step=1)
    failing_df = spark.range(0, 4, 1, 4).select(
        when(col("id") < 3, "ok").otherwise(raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df.toDF("day"), step=2)
    assert (collect_tuples(table.read()), table.notes()) == ([("a", 1)], {"step": 1})


def test_replace_partitions_clears_targets_without_data_and_preserves_other_partitions(
    spark, tmp_path, rows
):
    table = StoredTable(spark, tmp_path, partition_by="day").replace(
        rows(("01", 1), ("02", 2), ("03", 3))
    )
    untouched_folder = table.folders()[0]
    table.replace_partitions(rows(("02", 20)), {"02", "03"}).append(rows(("02", 21)))
    assert collect_tuples(table.read()) == [("01", 1), ("02", 20), ("02", 21)]
    assert collect_tuples(table.read({"01"})) == [("01", 1)]
    assert untouched_folder in table.folders()


def test_empty_table_preserves_schema(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, partition_by="day").replace(rows())
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)


def test_append_with_mismatched_columns_raises(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path).replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="columns"):
        table.append(rows(("b", 2)).drop("amount"))


def test_commit_is_never_overwritten(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.publish_json("1.json", {"writer": "first"})
    with pytest.raises(FileExistsError):
        folder.publish_json("1.json", {"writer": "second"})
    assert (folder.names(), folder.read_json("1.json")) == (
        ["1.json"],
        {"writer": "first"},
    )


def test_latest_upsert_wins_across_compactions(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, ["day"], max_writes=2)
    table.upsert(rows(("a", 9), ("b", 9), (None, 9)), source="first")
    for amount in (3, 2, 1):
        table.upsert(rows(("a", amount), (None, amount)))
    assert collect_tuples(table.read()) == [("a", 1), ("b", 9), (None, 1)]
    assert (len(table.stored.folders()), table.notes()) == (2, {"source": "first"})


def test_prefer_ordering_takes_precedence_over_write_order(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, ["day"], prefer=[desc("amount")])
    table.upsert(rows(("a", 5), ("b", 5))).upsert(rows(("a", 4), ("b", 6)))
    assert collect_tuples(table.read()) == [("a", 5), ("b", 6)]


def test_deleted_key_is_hidden_until_reinserted(spark, tmp_path, rows):
    table = KeyedTable(
        spark, tmp_path, ["day"], max_writes=2, removed_if=col("amount") == 0
    )
    assert (
        collect_tuples(
            table.upsert(rows(("a", 1), ("b", 1)))
            .upsert(rows(("a", 0), ("b", 0)))
            .read()
        )
        == []
    )
    assert collect_tuples(table.upsert(rows(("a", 2))).read()) == [("a", 2)]


def test_daily_partitions_are_compacted_independently(spark, tmp_path, rows):
    table = DailyKeyedTable(spark, tmp_path, ["day"], "day", max_writes=2).upsert(
        rows(("01", 9), ("02", 9))
    )
    untouched_folder = table.stored.folders()[0]
    for amount, expected_folder_count in ((3, 3), (2, 2), (1, 3)):
        table.upsert(rows(("02", amount)), batch=amount)
        assert (collect_tuples(table.read()), table.notes()) == (
            [("01", 9), ("02", amount)],
            {"batch": amount},
        )
        assert (len(table.stored.folders()), table.stored.folders()[0]) == (
            expected_folder_count,
            untouched_folder,
        )
    assert collect_tuples(table.read(days={"01"})) == [("01", 9)]


def test_replaced_folders_lists_only_own_committed_and_superseded_writes(
    spark, tmp_path, rows
):
    table = StoredTable(spark, tmp_path)
    first_folders, second_folders, _ = (
        table.replace(rows(("a", amount))).folders() for amount in range(3)
    )
    for untracked_folder in ("write_id=mine", "write_id=4-0123abcd"):
        (tmp_path / untracked_folder).mkdir()
    assert (table.replaced_folders(), table.replaced_folders(kept_commits=2)) == (
        first_folders + second_folders,
        first_folders,
    )
