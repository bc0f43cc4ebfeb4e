"""Helpers for collecting and comparing results and temporarily overriding Spark configuration."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from comeback.operators.lookups import BROADCAST_SETTING
from tests.builders import TABLE_SCHEMAS

# Disable broadcasts and shuffle partition coalescing so small tables get the same plans as large ones.
LARGE_DATA_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def collect_tuples(data: DataFrame | pa.Table, keep_order: bool = False) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    if keep_order:
        return rows
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    sort_key_indices = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_key_indices]
    )


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    keep_order: bool = False,
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_tuples(actual, keep_order), collect_tuples(expected, keep_order)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, chosen: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
