"""Column expressions for parsing null markers and numbers from raw strings."""

from __future__ import annotations

import math
import string
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, ltrim, octet_length, when

from ratewatch.functions.columns import ColumnOrName, as_column

# Strings that publishers and spreadsheets use to represent missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Stricter than a cast, which would also accept "7d", "inf" and hexadecimal numbers.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_present(text: ColumnOrName) -> Column:
    """Check that a raw value is neither null nor a null marker. Intended as a filter predicate."""
    return ~as_column(text).cast("string").isin(_null_marker_literals())


def marker_to_null(text: ColumnOrName) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return when(is_present(text), as_column(text))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number, returning null for malformed values such as "1,040" or "<5"."""
    text = as_column(text).cast("string")
    number = text.try_cast("double")
    is_number = text.rlike(NUMBER_PATTERN) & is_finite(number)
    # Fast path: nearly all values are short integers, which are much cheaper to parse without regex.
    is_short_integer = octet_length(text).between(1, 9) & (
        ltrim(text, lit(string.digits)) == ""
    )
    return when(is_short_integer, text.try_cast("int")).when(is_number, number)


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a string such as "3" or "3.0" as an integer, returning null if it is not one."""
    number = parse_number(text)
    return when(number % 1 == 0, number.try_cast("int"))


def null_to_zero(number: ColumnOrName) -> Column:
    """Replace null with a zero of the same numeric type."""
    return coalesce(number, lit(0))


def number_or_zero(text: ColumnOrName) -> Column:
    """Parse a number, defaulting to 0 for missing or malformed values."""
    return null_to_zero(parse_number(text))


@cache
def _null_marker_literals() -> list[Column]:
    """Return the null markers as literals. Cached because each literal costs several JVM calls."""
    return [lit(marker) for marker in NULL_MARKERS]
