"""Parsing and validation of the JSON Lines export, using only Spark's built-in JSON parser."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from comeback.functions.dates import has_valid_date
from comeback.sources.schemas import (
    EXPORTED_VISIT,
    INTEGER,
    SESSIONS,
    TEXT,
    reshape,
    struct,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed JSON Lines files into a DataFrame of export lines."""
    lines = spark.read.text(str(path))
    line_id = monotonically_increasing_id().alias("line_id")
    return lines.select(line_id, "_metadata.file_name", col("value").alias("payload"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, adding either its typed ``visit`` or a rejection ``reason``.

    The reason is the first match among ``malformed`` (not a single JSON object matching the schema),
    ``missing_id``, ``bad_date`` and ``bad_number`` (an integer field is not a valid 64-bit integer). Supports
    both batch and streaming DataFrames.
    """
    # Exploding a one-element array stops Spark from inlining the parse into every expression that uses it.
    parsed = _ensure_parallelism(lines).select(
        "*", explode(array(_parse_payload(TEXT))).alias("parsed")
    )
    parsed = parsed.withColumn("raw", get("parsed.values", 0))
    raw_visit = col("raw")
    reason = (
        when(_is_malformed(raw_visit), "malformed")
        .when(
            (coalesce(raw_visit["fullVisitorId"], lit("")) == "")
            | raw_visit["visitId"].isNull(),
            "missing_id",
        )
        .when(~has_valid_date("raw.date"), "bad_date")
        .when(
            _any_leaf_matches(raw_visit, _is_invalid_integer, only=INTEGER),
            "bad_number",
        )
    )
    validated_lines = parsed.withColumn("reason", reason)
    visit = when(col("reason").isNull(), raw_visit.try_cast(SESSIONS))
    return validated_lines.select(*lines.columns, "reason", visit.alias("visit"))


def get_accepted_visits(
    validated_lines: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Return a session row for each valid line, with its source ``line_id`` and any ``extra_cols``."""
    return validated_lines.filter(col("reason").isNull()).select(
        "line_id", *extra_cols, "visit.*"
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their original payload and rejection reason."""
    return validated_lines.filter(col("reason").isNotNull()).select(
        "line_id", "file_name", "payload", "reason"
    )


def _ensure_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition a batch with too few partitions (e.g. unsplittable files); parsing costs far more than a shuffle."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.isStreaming or lines.rdd.getNumPartitions() >= parallelism:
        return lines
    return lines.repartition(parallelism, "line_id")


def _end_sentinel() -> Column:
    return xxhash64("payload").cast("string")


def _parse_payload(leaf_type: DataType) -> Column:
    """Parse the payload with every leaf field as ``leaf_type``, since integers may be quoted or unquoted.

    Spark stops after the first JSON value and ignores trailing content, such as a concatenated second record.
    To detect this, the payload is wrapped in an array with a sentinel, which must be the second and last element.
    """
    document = concat(
        lit('{"values":['), "payload", lit(',{"date":"'), _end_sentinel(), lit('"}]}')
    )
    schema = struct(
        values=ArrayType(reshape(EXPORTED_VISIT, leaf=lambda _: leaf_type)),
        unparsed=TEXT,
    )
    return from_json(document, schema, _STRICT_JSON_OPTIONS)


def _is_malformed(raw_visit: Column) -> Column:
    is_single_object = (
        col("parsed.unparsed").isNull()
        & raw_visit.isNotNull()
        & array_size("parsed.values").eqNullSafe(2)
        & get("parsed.values", 1)["date"].eqNullSafe(_end_sentinel())
    )
    # An object or array in a scalar field is returned as JSON text, which a valid string may resemble.
    # Only these rare lines are reparsed, using VariantType leaves to preserve the JSON type.
    variant_visit = get(_parse_payload(VariantType())["values"], 0)
    has_non_scalar_leaf = exists(
        array(variant_visit),
        lambda visit: _any_leaf_matches(
            visit, lambda leaf: _starts_json_container(to_json(leaf))
        ),
    )
    return ~is_single_object | when(
        _any_leaf_matches(raw_visit, _starts_json_container), has_non_scalar_leaf
    )


def _starts_json_container(text: Column) -> Column:
    return text.startswith("{") | text.startswith("[")


def _is_invalid_integer(text: Column) -> Column:
    return text.isNotNull() & (
        text.try_cast("long").isNull() | ~text.rlike(r"\A-?[0-9]+\z")
    )


def _any_leaf_matches(
    value: Column,
    predicate: Callable[[Column], Column],
    dtype: DataType = EXPORTED_VISIT,
    only: DataType | None = None,
) -> Column:
    """Check whether any nested leaf satisfies ``predicate``; ``only`` restricts the check to that declared type."""
    if isinstance(dtype, StructType):
        return reduce(
            or_,
            (
                _any_leaf_matches(value[field.name], predicate, field.dataType, only)
                for field in dtype
            ),
        )
    if isinstance(dtype, ArrayType):
        return exists(
            value,
            lambda element: _any_leaf_matches(
                element, predicate, dtype.elementType, only
            ),
        )
    return predicate(value) if only in (None, dtype) else lit(False)
