"""Validation, parsing and date-window filters for the session table's ``yyyyMMdd`` date strings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lpad, month, when, year

from comeback.settings import SPLITS, DateWindow, Windows


def parse_date(column: str = "date") -> Column:
    """Parse a ``yyyyMMdd`` string. Return null unless it is a valid date of exactly eight ASCII digits."""
    date_str = col(column)
    iso_date = concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    return when(date_str.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def has_valid_date(column: str = "date") -> Column:
    return parse_date(column).isNotNull()


def visit_month() -> Column:
    return col("date").substr(1, 6).alias("visit_month")


def format_month(date_or_timestamp: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyyMM``, independent of the session time zone."""
    date = date_or_timestamp.cast("date")
    return lpad((year(date) * 100 + month(date)).cast("string"), 6, "0")


def in_window(window: DateWindow) -> Column:
    """Check if the date is in the window. String comparison allows Parquet pushdown, but malformed dates can match."""
    return col("date").between(window.start, window.end)


def in_any_window(windows: Windows, splits: Sequence[str] = SPLITS) -> Column:
    return reduce(or_, (in_window(windows[split]) for split in splits))


def data_split(windows: Windows, splits: Sequence[str] = SPLITS) -> Column:
    """Return the name of the split whose window contains the row's date, or ``none``."""
    split_names = [when(in_window(windows[split]), split) for split in splits]
    return coalesce(*split_names, lit("none")).alias("data_split")
