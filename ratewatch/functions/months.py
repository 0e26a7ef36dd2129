"""Column expressions for month parsing and calendar month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    lit,
    make_date,
    substr,
    trunc,
    when,
    year,
)

from ratewatch.functions.columns import ColumnOrName, as_column

_YEAR_PATTERN = r"(?:19|[2-9][0-9])[0-9]{2}"
_DASHED_MONTH_PATTERN = rf"\A{_YEAR_PATTERN}-(?:0?[1-9]|1[0-2])(?:-[0-9]{{1,2}})?\z"
_COMPACT_MONTH_PATTERN = rf"\A{_YEAR_PATTERN}(?:0[1-9]|1[0-2])\z"
_MONTH_SUFFIXES = [f"-{month:02d}" for month in range(1, 13)]


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-M``, ``YYYY-M-D`` or ``YYYYMM`` as a date, returning null for anything else.

    Formats without a day default to the first of the month.
    """
    text = as_column(text).cast("string")
    compact_date = make_date(
        text.substr(1, 4).cast("int"), text.substr(5, 2).cast("int"), lit(1)
    )
    return when(text.rlike(_DASHED_MONTH_PATTERN), text.try_cast("date")).when(
        text.rlike(_COMPACT_MONTH_PATTERN), compact_date
    )


def calendar_month(text: ColumnOrName) -> Column:
    """Parse a string to the first day of its month, returning null if it is invalid."""
    text = as_column(text).cast("string")
    # Fast path: nearly all values are formatted as 20YY-MM, for which a cast is strict enough.
    is_common_format = text.startswith("20") & substr(text, lit(5)).isin(
        _MONTH_SUFFIXES
    )
    return when(is_common_format, text.try_cast("date")).otherwise(
        trunc(parse_date(text), "month")
    )


def month_partition_label(text: ColumnOrName) -> Column:
    """Return the partition value: "YYYY-MM" for a valid month, otherwise "undated"."""
    return coalesce(date_format(calendar_month(text), "yyyy-MM"), lit("undated"))


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def month_index(date: ColumnOrName) -> Column:
    """Return months since the start of year 0, for window range frames over calendar months."""
    return year(date) * 12 + F.month(date) - 1
