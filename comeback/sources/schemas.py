"""Explicit schemas for the input tables.

Reading with an explicit schema skips inference, keeps ``date`` as a string and prunes undeclared fields.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterator

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
REAL = DoubleType()
MOMENT = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def reshape(
    dtype: DataType,
    name: Callable[[str], str] = str,
    leaf: Callable[[DataType], DataType] = lambda x: x,
) -> DataType:
    """Recursively apply ``name`` to every field name and ``leaf`` to every leaf type, preserving the nesting."""
    if isinstance(dtype, StructType):
        return struct(
            **{name(field.name): reshape(field.dataType, name, leaf) for field in dtype}
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(reshape(dtype.elementType, name, leaf))
    return leaf(dtype)


def without(dtype: DataType, names: Container[str]) -> DataType:
    """Return the data type with the named fields dropped at every nesting level."""
    if isinstance(dtype, StructType):
        return struct(
            **{
                field.name: without(field.dataType, names)
                for field in dtype
                if field.name not in names
            }
        )
    return (
        ArrayType(without(dtype.elementType, names))
        if isinstance(dtype, ArrayType)
        else dtype
    )


_PRODUCT = struct(
    v2ProductName=TEXT,
    v2ProductCategory=TEXT,
    productQuantity=INTEGER,
    localProductRevenue=INTEGER,
)


def _build_visit_schema(
    extra_visit_fields: dict[str, DataType], extra_hit_fields: dict[str, DataType]
) -> StructType:
    hit_schema = struct(
        **extra_hit_fields,
        eCommerceAction=struct(action_type=TEXT),
        product=ArrayType(_PRODUCT),
    )
    return struct(
        fullVisitorId=TEXT,
        visitId=INTEGER,
        date=TEXT,
        **extra_visit_fields,
        channelGrouping=TEXT,
        totals=struct(
            transactions=INTEGER,
            newVisits=INTEGER,
            bounces=INTEGER,
            timeOnSite=INTEGER,
            pageviews=INTEGER,
        ),
        trafficSource=struct(source=TEXT, medium=TEXT),
        device=struct(deviceCategory=TEXT),
        geoNetwork=struct(country=TEXT),
        hits=ArrayType(hit_schema),
    )


# The visit schema, with camelCase field names in the JSON export and lowercase names in tables.
EXPORTED_VISIT = _build_visit_schema({}, {})
SESSIONS = reshape(EXPORTED_VISIT, name=str.lower)

# The full tracker schema: the session fields plus the visit start time and each hit's page path.
TRACKED_SESSIONS = reshape(
    _build_visit_schema({"visitStartTime": MOMENT}, {"pagePath": TEXT}), name=str.lower
)

SESSION_UPDATES = StructType(
    [*struct(update_id=INTEGER, exported_at=MOMENT), *TRACKED_SESSIONS]
)
EXPORT_LINES = struct(line_id=INTEGER, file_name=TEXT, payload=TEXT)
VISIT_SCORES = struct(
    score_id=INTEGER,
    scorer=TEXT,
    fullvisitorid=TEXT,
    visitid=INTEGER,
    scored_at=MOMENT,
    prob=REAL,
)
MODEL_WEIGHTS = struct(
    model_namespace=TEXT,
    model_name=TEXT,
    revision=INTEGER,
    feature=TEXT,
    category=TEXT,
    weight=REAL,
    fill_value=REAL,
)


class SchemaMismatchError(ValueError):
    """Raised when an expected field is missing from a table or has the wrong type."""


def validate_schema(actual: StructType, expected: StructType = SESSIONS) -> None:
    """Raise an error listing every missing or mistyped field. Ignores extra fields and the case of field names."""
    mismatches = list(_find_schema_mismatches(actual, expected, ""))
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def _find_schema_mismatches(
    actual: DataType | None, expected: DataType, path: str
) -> Iterator[str]:
    if actual is None:
        yield f"{path} is missing"
    elif actual.typeName() != expected.typeName():
        yield f"{path} is {actual.typeName()}, not {expected.typeName()}"
    elif isinstance(expected, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, f"{path}[]"
        )
    elif isinstance(expected, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            yield from _find_schema_mismatches(
                actual_types.get(field.name.lower()), field.dataType, field_path
            )
