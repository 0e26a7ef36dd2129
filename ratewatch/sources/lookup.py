"""Read and write the optional lookup table mapping practices to deprivation quintiles."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ratewatch.functions.values import marker_to_null, parse_whole_number
from ratewatch.sources.filesystem import FileSystem
from ratewatch.sources.outputs import CSV_OPTIONS, write_csv

log = logging.getLogger(__name__)

LOOKUP_COLUMNS = ("practice_code", "imd_quintile")


def read_lookup(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read a CSV or Parquet lookup table. CSV lines starting with '#' are treated as comments.

    Rates do not depend on the lookup, so log a warning and return ``None`` if it is unusable.
    """
    if path is None:
        return None
    if not FileSystem(spark).exists(path):
        log.warning("Skipping the deprivation lookup: %s is absent", path)
        return None
    try:
        if path.endswith(".csv"):
            lookup = spark.read.options(**CSV_OPTIONS).csv(path, comment="#")
        else:
            lookup = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError):
        log.warning(
            "Skipping the deprivation lookup: %s is unreadable", path, exc_info=True
        )
        return None
    if not set(LOOKUP_COLUMNS) <= set(lookup.columns):
        log.warning(
            "Skipping the deprivation lookup: %s lacks one of %s", path, LOOKUP_COLUMNS
        )
        return None
    return lookup.select(
        marker_to_null("practice_code").alias("practice_code"),
        parse_whole_number("imd_quintile").alias("imd_quintile"),
    )


def write_lookup(quintiles: DataFrame, path: str) -> int:
    """Overwrite a CSV lookup table readable by :func:`read_lookup` and return the row count."""
    return write_csv(quintiles.select(*LOOKUP_COLUMNS), path)
