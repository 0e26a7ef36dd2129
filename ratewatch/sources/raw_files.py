"""Validate and load the CSV files in a raw directory, regardless of their schemas.

All files share one splittable text scan, so neither the number of schemas nor the size of a single
file limits parallelism. A read-only first pass detects files that may contain multiline records.
Each record is then parsed once and written to a Parquet staging table. A single malformed record
invalidates its whole file, so validation and the subsequent load both read from that table.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    crc32,
    every,
    flatten,
    is_valid_utf8,
    lit,
    size,
    when,
)

from ratewatch.functions.csv_fields import (
    ends_inside_quotes,
    split_fields,
    split_record,
)
from ratewatch.sources.filesystem import (
    FileSystem,
    FileInfo,
    unescape_file_name,
    stored_name,
)
from ratewatch.sources.records import scan_lines, scan_records
from ratewatch.sources.tables import create_local_df
from ratewatch.sources.whole_files import copy_into
from ratewatch.workspace import resolve_output_folder

log = logging.getLogger(__name__)

ABSENT = "absent"
ZERO_BYTE = "zero_byte"
MALFORMED = "malformed"
READABLE = "readable"

_ROW_SCHEMA = "file_no int, fields array<string>"


@dataclass(frozen=True)
class RawFile:
    """Validation result and metadata for a raw file. Its rows are tagged with ``file_no``.

    ``n_rows`` is the number of records after the header, including ``n_header_copies`` duplicate
    headers. ``checksum`` is computed from the records, and ``staged_at`` is the path of their
    staging table.
    """

    file_no: int
    name: str
    status: str
    location: FileInfo | None = None
    header: str = ""
    columns: tuple[str, ...] = ()
    n_rows: int = 0
    n_header_copies: int = 0
    checksum: int = 0
    has_open_quote: bool = False
    staged_at: str | None = None


def validate_files(
    spark: SparkSession,
    raw_dir: str,
    names: Iterable[str] | None = None,
    staging_dir: str | None = None,
) -> dict[str, RawFile]:
    """Validate the named files, or by default all non-hidden files in the directory.

    A file is malformed if it cannot be read in full, is not valid UTF-8, or has a record with
    more fields than the header. ``staging_dir`` is overwritten and must be retained for
    :func:`scan_rows`.
    """
    staging_dir = resolve_output_folder(spark, staging_dir)
    fs = FileSystem(spark)
    locations = _locate_files(spark, raw_dir, names, staging_dir)
    files = {
        name: _with_header(fs, RawFile(file_no, name, ABSENT, location))
        for file_no, (name, location) in enumerate(locations.items())
    }
    files |= _detect_unclosed_quotes(
        spark, [file for file in files.values() if file.header]
    )

    # A file can only contain multiline records if one of its lines ends inside quotes.
    if multiline := [file for file in files.values() if file.has_open_quote]:
        with scan_records(spark, _locations_by_file_no(multiline)) as df:
            files |= _stage_records(
                df, split_record("line"), multiline, f"{staging_dir}/records"
            )
    if unstaged := [
        f for f in files.values() if f.status == READABLE and not f.staged_at
    ]:
        lines = scan_lines(spark, _locations_by_file_no(unstaged))
        files |= _stage_records(
            lines, split_fields("line"), unstaged, f"{staging_dir}/lines"
        )
    for file in unstaged:
        if file.has_open_quote:
            log.warning(
                "%r has a quote that never closes; each line counts as a record",
                file.name,
            )
    return files


def scan_rows(spark: SparkSession, files: Collection[RawFile]) -> DataFrame:
    """Return ``file_no`` and ``fields`` for every record after each file's header."""
    dfs = []
    for path in sorted({file.staged_at for file in files}):
        staged = spark.read.schema(f"{_ROW_SCHEMA}, is_header boolean").parquet(path)
        is_requested = col("file_no").isin(
            [f.file_no for f in files if f.staged_at == path]
        )
        dfs.append(staged.filter(is_requested & ~col("is_header")).drop("is_header"))
    # A split scan cannot distinguish the header from later duplicates, so add those back.
    for file in files:
        if file.n_header_copies > 0:
            header_copies = spark.range(file.n_header_copies)
            dfs.append(header_copies.select(lit(file.file_no), lit(list(file.columns))))
    return (
        reduce(DataFrame.union, dfs) if dfs else create_local_df(spark, [], _ROW_SCHEMA)
    )


def _locate_files(
    spark: SparkSession, raw_dir: str, names: Iterable[str] | None, staging_dir: str
) -> dict[str, FileInfo | None]:
    """Resolve each file name to a location that Spark can read, or ``None`` if it is missing.

    Manually added files whose names Spark cannot read are copied to staging under escaped names.
    """
    fs = FileSystem(spark)
    existing = fs.files_in(raw_dir)
    if names is None:
        names = [
            unescape_file_name(name) for name in existing if not name.startswith(".")
        ]
    locations = {name: existing.get(stored_name(name)) for name in sorted(set(names))}
    unescaped = [
        name for name in locations if name in existing and locations[name] is None
    ]
    if unescaped:
        copy_dir = f"{staging_dir}/renamed"
        copy_into(
            spark,
            copy_dir,
            {stored_name(name): existing[name].path for name in unescaped},
        )
        copies = fs.files_in(copy_dir)
        locations |= {name: copies[stored_name(name)] for name in unescaped}
    return locations


def _with_header(fs: FileSystem, file: RawFile) -> RawFile:
    if file.location is None:
        return file
    try:
        header = fs.first_line(file.location.path) if file.location.n_bytes else ""
    except (PySparkException, Py4JJavaError):
        return _mark_malformed(file)
    return replace(file, status=READABLE if header else ZERO_BYTE, header=header)


def _mark_malformed(file: RawFile) -> RawFile:
    log.warning(
        "%r cannot be read to its end; it may be cut short or wrongly named", file.name
    )
    return replace(file, status=MALFORMED)


def _locations_by_file_no(files: Iterable[RawFile]) -> dict[int, FileInfo]:
    return {file.file_no: file.location for file in files}


def _detect_unclosed_quotes(
    spark: SparkSession, files: list[RawFile]
) -> dict[str, RawFile]:
    """Flag files with a line that ends inside quotes, and mark unreadable files as malformed."""
    failed = {}
    while files := [file for file in files if file.name not in failed]:
        lines = scan_lines(spark, _locations_by_file_no(files)).filter(
            ends_inside_quotes("line")
        )
        try:
            flagged = {
                file_no for (file_no,) in lines.select("file_no").distinct().collect()
            }
            return failed | {
                f.name: replace(f, has_open_quote=f.file_no in flagged) for f in files
            }
        except (PySparkException, Py4JJavaError) as error:
            message = str(error)
            unreadable = [
                f for f in files if f"/{f.location.uri.rpartition('/')[2]}. " in message
            ]
            if "FAILED_READ_FILE" not in message or not unreadable:
                raise
            failed |= {file.name: _mark_malformed(file) for file in unreadable}
    return failed


def _stage_records(
    records: DataFrame, fields: Column, files: Collection[RawFile], path: str
) -> dict[str, RawFile]:
    """Parse and stage the non-empty records, then return each file's validation result."""
    spark = records.sparkSession
    files_by_no = {file.file_no: file for file in files}
    header_rows = [(file.file_no, file.header) for file in files]
    headers = create_local_df(spark, header_rows, "file_no int, header string")
    records = records.filter(col("line") != "").join(broadcast(headers), "file_no")
    staged = records.withColumn("fields", fields).select(
        "file_no",
        "fields",
        (col("line") == col("header")).alias("is_header"),
        when(col("line") == col("header"), col("fields")).alias("columns"),
        size("fields").alias("n_fields"),
        is_valid_utf8("line").alias("is_utf8"),
        crc32("line").alias("checksum"),
    )
    staged.write.mode("overwrite").parquet(path, compression="zstd")

    file_stats = (
        spark.read.schema(staged.schema)
        .parquet(path)
        .groupBy("file_no")
        .agg(
            count("*").alias("n_records"),
            count_if("is_header").alias("n_headers"),
            flatten(collect_set("columns")).alias("columns"),
            F.max("n_fields").alias("most_fields"),
            every("is_utf8").alias("is_utf8"),
            F.sum(col("checksum").cast("decimal(10, 0)")).alias("checksum"),
        )
    )
    validated_files = [
        replace(
            files_by_no[row.file_no],
            status=(
                READABLE
                if row.is_utf8 and row.most_fields <= len(row.columns)
                else MALFORMED
            ),
            columns=tuple(row.columns),
            n_rows=row.n_records - 1,
            n_header_copies=row.n_headers - 1,
            checksum=int(row.checksum),
            staged_at=path,
        )
        for row in file_stats.collect()
    ]
    return {file.name: file for file in validated_files}
