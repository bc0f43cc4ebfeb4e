"""Expressions for building arrays and structs and unpivoting columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, inline, lit, struct


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def record(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row each, with a column per field."""
    return inline(array(*structs))


def melt(columns: Mapping[str, Column], key_column: str, value_column: str) -> Column:
    """Unpivot ``columns`` to one row per entry, with its key in ``key_column`` and its value in ``value_column``."""
    return explode_structs(
        record(**{key_column: key, value_column: column})
        for key, column in columns.items()
    )


def named(column: str) -> Column:
    """Reference a top-level column by its literal name, escaping any dots or backticks."""
    return col("`" + column.replace("`", "``") + "`")
