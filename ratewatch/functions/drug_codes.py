"""Column expressions for hierarchical British National Formulary (BNF) drug codes."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit

from ratewatch.functions.columns import ColumnOrName, as_column

# Code prefixes for the antibacterial section and the two classes excluded from the oral measure.
ANTIBACTERIALS = "0501"
ANTITUBERCULOSIS = "050109"
ANTILEPROTIC = "050110"

ANTIBACTERIAL_CLASSES = tuple(
    f"{ANTIBACTERIALS}{number:02d}" for number in range(1, 14)
)

# Code prefix length for each hierarchy level, from broadest to most specific.
LEVEL_LENGTHS = {"chapter": 2, "section": 4, "class": 6, "chemical": 9}


def has_prefix(code: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether the untrimmed code starts with any of the prefixes."""
    conditions = (as_column(code).startswith(prefix) for prefix in prefixes)
    return reduce(operator.or_, conditions, lit(False))


def is_well_formed(code: ColumnOrName) -> Column:
    """Check whether the code consists of exactly 15 ASCII digits or uppercase letters."""
    return as_column(code).rlike(r"\A[0-9A-Z]{15}\z")


def code_at_level(code: ColumnOrName, level: str) -> Column:
    """Return the prefix identifying the code's chapter, section, class or chemical."""
    return as_column(code).substr(1, LEVEL_LENGTHS[level])
