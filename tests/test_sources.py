"""Tests for export parsing, schema validation and shared storage configuration."""

from __future__ import annotations

import gzip
import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import struct

from comeback.operators.loading import SessionLoader
from comeback.session import default_settings
from comeback.sources import schemas
from comeback.sources.export import validate_lines, read_export_files
from comeback.sources.inputs import SESSIONS
from comeback.sources.workspace import resolve_output_folder, get_shared_folder
from tests.builders import make_df, hit, lines, payload, product, session
from tests.compare import collect_records, collect_tuples
from tests.odd_shop import INVALID_LINES, VALID_LINES, EdgeCaseShopGenerator


def test_validate_lines_reports_first_matching_rejection_reason(spark):
    validated_df = validate_lines(
        make_df(spark, lines([*INVALID_LINES, *VALID_LINES]), schemas.EXPORT_LINES)
    )
    assert dict(
        collect_tuples(validated_df.select("payload", "reason"))
    ) == INVALID_LINES | dict.fromkeys(VALID_LINES)


def test_nested_visits_round_trip_through_export_and_load(spark, tmp_path):
    generator = EdgeCaseShopGenerator(seed=1)
    visits = [
        row | {"fullvisitorid": "007", "visitid": 1, "date": "20170101"}
        for row in generator.sessions(40)
    ]
    payloads = [
        json.dumps(generator.exported(visit, schemas.EXPORTED_VISIT))
        for visit in visits
    ]
    export_df = make_df(spark, lines([*payloads, *INVALID_LINES]), schemas.EXPORT_LINES)

    loader = (
        SessionLoader(spark, tmp_path).load_export(export_df).load_export(export_df)
    )

    loaded_df = loader.sessions.read().orderBy("line_id").drop("line_id")
    assert collect_records(loaded_df) == collect_records(
        make_df(spark, visits, schemas.SESSIONS)
    )
    assert collect_tuples(
        loader.quarantine.read().select("payload", "reason")
    ) == sorted(INVALID_LINES.items())


def test_loads_plain_and_gzipped_export_files(spark, tmp_path):
    (tmp_path / "monday.json").write_text(
        f"{payload(visitId=1)}\r\n\n{payload(visitId=2)}\n"
    )
    (tmp_path / "tuesday.json.gz").write_bytes(
        gzip.compress(payload(visitId=3).encode())
    )
    loader = SessionLoader(spark, tmp_path / "out").load_export(
        read_export_files(spark, tmp_path / "*.json*")
    )
    assert collect_tuples(loader.sessions.read().select("visitid")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_tuples(loader.quarantine.read().drop("line_id")) == [
        ("monday.json", "", "malformed")
    ]


def test_schema_validation_ignores_case_and_extra_fields():
    schemas.validate_schema(schemas.reshape(schemas.TRACKED_SESSIONS, name=str.upper))


def test_schema_validation_reports_all_mismatches():
    invalid_schema = schemas.reshape(
        schemas.SESSIONS, name=lambda name: name.replace("productquantity", "units")
    )
    invalid_schema["visitid"].dataType = schemas.TEXT
    with pytest.raises(schemas.SchemaMismatchError) as exc_info:
        schemas.validate_schema(invalid_schema)
    assert (
        str(exc_info.value)
        == "visitid is string, not long; hits[].product[].productquantity is missing"
    )


def test_mixed_case_date_partitioned_source_is_read_with_declared_schema(
    spark, tmp_path
):
    visit = session(date="20170102", hits=[hit("6", product(quantity=2))])
    sessions_df = make_df(spark, [visit], schemas.SESSIONS)
    external_df = sessions_df.select(
        struct("*").cast(schemas.EXPORTED_VISIT).alias("visit")
    ).select("visit.*")
    external_df.write.partitionBy("date").parquet(SESSIONS.path(tmp_path))
    assert collect_records(SESSIONS.read_checked(spark, tmp_path)) == collect_records(
        sessions_df
    )


def test_source_with_missing_field_raises(spark, tmp_path):
    make_df(spark, [session()]).drop("device").write.parquet(SESSIONS.path(tmp_path))
    with pytest.raises(schemas.SchemaMismatchError, match="device is missing"):
        SESSIONS.read_checked(spark, tmp_path)


def test_output_defaults_to_unique_folder_under_checkpoint_dir(spark):
    first_dir = resolve_output_folder(spark)
    second_dir = resolve_output_folder(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_default_settings_preserve_explicit_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "Asia/Tokyo", unset_key: "7"}):
        with default_settings(spark, {unset_key: "7"}):
            assert spark.conf.get(configured_key) != "Asia/Tokyo"
        assert spark.conf.get(unset_key) == "7"
    assert spark.conf.get(unset_key, None) is None


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
