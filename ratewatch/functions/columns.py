"""Helpers for building columns from names and NumPy arrays."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, since file headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def literal_array(values: np.ndarray) -> Column:
    """Build a (possibly nested) double array literal, avoiding ``lit``'s JVM call per element."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), data_type)
