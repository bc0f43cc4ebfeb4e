"""Column expressions and DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    transform,
    translate,
    xxhash64,
)

from comeback.functions.shapes import named
from comeback.sources.workspace import resolve_output_folder

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(named(column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so results do not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    With a plain alias, Spark would re-evaluate an expensive expression in every filter and lambda it is inlined into.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each sliding window, with a 0-based ``start``. Bind ``items`` with ``let``."""
    first_items = F.slice(items, 1, greatest(size(items) - (window_size - 1), lit(0)))
    return transform(
        first_items,
        lambda _, start: func(F.slice(items, start + 1, window_size), start),
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet in shared storage. Unlike a checkpoint, this allows column pruning."""
    path = resolve_output_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return a training sample of documents with ``text`` and boolean ``label`` columns.

    At most ``max_rows`` ids are sampled by hash, which bounds the broadcast size. The text is never shuffled. Null
    ids, labels other than 0 and 1, and ids with conflicting labels are dropped.
    """
    numeric_labels = labels.select(
        named(id_column).alias("id"),
        named(label_column).try_cast("double").alias("mark"),
    )
    valid_labels = (
        numeric_labels.filter(col("id").isNotNull() & col("mark").isin(0, 1))
        .groupBy("id")
        .agg(avg("mark").alias("mark"))
        .filter(col("mark").isin(0, 1))
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("id"), "id").limit(max_rows)
    )
    texts = documents.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    return texts.join(sampled_labels, "id").select(
        sanitize_text("text").alias("text"), (col("mark") == 1).alias("label")
    )
