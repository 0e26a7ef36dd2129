"""Read the manifest, a manually maintained list of CSV files to load."""

from __future__ import annotations

import csv
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewatch.functions.values import marker_to_null
from ratewatch.sources.filesystem import FileSystem, MissingInputError
from ratewatch.sources.tables import SCHEMAS, create_local_df

PRESCRIBING = "prescribing"
LIST_SIZE = "list_size"

# CSV manifest columns, in the order assumed when the file has no header.
CSV_COLUMNS = ("month", "url", "file_name", "type")


@dataclass(frozen=True)
class Entry:
    entry_no: int
    month: str | None
    url: str | None
    file_name: str | None
    type: str | None


def read_manifest(spark: SparkSession, path: str) -> list[Entry]:
    """Read the entries of a Parquet or CSV manifest in order, skipping comments."""
    if not FileSystem(spark).exists(path):
        raise MissingInputError(f"There is no manifest at {path}.")
    if path.endswith(".csv"):
        return parse_manifest_entries(_read_csv_manifest(spark, path))
    return parse_manifest_entries(spark.read.schema(SCHEMAS["manifest"]).parquet(path))


def append_list_size_manifest(
    spark: SparkSession, entries: list[Entry], path: str
) -> list[Entry]:
    """Append entries from a list-size-only manifest, renumbering them and setting their type."""
    max_entry_no = max((entry.entry_no for entry in entries), default=0)
    new_entries = enumerate(read_manifest(spark, path), max_entry_no + 1)
    return entries + [
        replace(entry, entry_no=i, type=LIST_SIZE) for i, entry in new_entries
    ]


def parse_manifest_entries(manifest: DataFrame) -> list[Entry]:
    """Collect manifest rows as sorted entries, skipping comments (month starts with '#')."""
    uncommented = manifest.filter(col("month").isNull() | ~col("month").startswith("#"))
    columns = "entry_no", marker_to_null("month"), "url", "file_name", "type"
    rows = uncommented.select(*columns).collect()
    return sorted((Entry(*row) for row in rows), key=lambda entry: entry.entry_no)


def _read_csv_manifest(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).filter(col("value").rlike(r"\A[^#]"))
    records = list(csv.reader(row.value for row in lines.collect()))
    columns = records.pop(0) if records and "file_name" in records[0] else CSV_COLUMNS
    entries = [dict(zip(columns, record)) for record in records]
    rows = [
        (entry_no, *map(entry.get, CSV_COLUMNS))
        for entry_no, entry in enumerate(entries, 1)
    ]
    return create_local_df(spark, rows, SCHEMAS["manifest"])
