"""Write job outputs as CSV or Parquet and read them back unchanged.

Writes overwrite any previous output at the path, but fail if the directory contains anything else.
"""

from __future__ import annotations

import csv
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType, StructField, StructType

from ratewatch.functions.rates import NO_FLAG
from ratewatch.functions.values import parse_whole_number
from ratewatch.sources.filesystem import FileSystem, MissingInputError

log = logging.getLogger(__name__)

PRACTICE_MONTH_SCHEMA = "practice_code string, month date, items double, list_size double, rate_per_1000 double"
METRICS_SCHEMA = (
    "practice_code string, total_items double, total_list_size double, rate_per_1000 double, "
    "mean_rate double, ucl95 double, lcl95 double, ucl998 double, lcl998 double, outlier string"
)

# Standard CSV: double embedded quotes, preserve whitespace, and write null and '' as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file or a directory with a ``_SUCCESS`` marker."""
    fs = FileSystem(spark)
    return fs.exists(f"{path}/{_SUCCESS_MARKER}" if fs.is_folder(path) else path)


def require_complete(spark: SparkSession, path: str, error_hint: str) -> None:
    if not is_complete(spark, path):
        raise MissingInputError(f"{path} is absent or half-written. {error_hint}")


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite a directory of CSV part files, each with a header, and return the row count."""
    return _overwrite(rows, path, "csv", CSV_OPTIONS)


def write_parquet(rows: DataFrame, path: str, **options) -> int:
    """Overwrite a Parquet table and return the row count."""
    return _overwrite(rows, path, "parquet", options)


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    write_parquet(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    require_complete(spark, path, "Run the job that writes it first.")
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, including multiline values."""
    require_complete(spark, path, "Run the job that writes it first.")
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_tidy(tidy: DataFrame, path: str) -> int:
    """Overwrite the tidy table: as CSV if the path ends in ``.csv``, otherwise as Parquet."""
    return write_csv(tidy, path) if path.endswith(".csv") else write_parquet(tidy, path)


def read_tidy(spark: SparkSession, path: str) -> DataFrame:
    """Read the tidy table, including any extra columns. Malformed records raise an error."""
    require_complete(spark, path, "Run the clean stage first.")
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    schema = StructType(
        [StructField(name, StringType()) for name in _read_csv_header(spark, path)]
    )
    tidy = read_csv(spark, path, schema)
    if "imd_quintile" in tidy.columns:
        tidy = tidy.withColumn("imd_quintile", parse_whole_number("imd_quintile"))
    if "list_size" not in tidy.columns:
        tidy = tidy.withColumn("list_size", lit(None).cast("string"))
    return tidy


def write_metrics(metrics: DataFrame, path: str) -> int:
    """Overwrite the metrics as CSV part files, globally sorted by practice code."""
    return write_csv(metrics.orderBy("practice_code"), path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the metrics using ``METRICS_SCHEMA``. Empty outlier flags are read as '', not null."""
    require_complete(spark, path, "Run the analysis stage first.")
    return read_csv(spark, path, METRICS_SCHEMA).fillna({"outlier": NO_FLAG})


def _overwrite(rows: DataFrame, path: str, file_format: str, options: dict) -> int:
    if FileSystem(rows.sparkSession).holds_more_than_a_table(path):
        raise FileExistsError(
            f"{path} holds more than an earlier output. Choose another path."
        )
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("n_rows")).write
    writer.save(
        path, format=file_format, mode="overwrite", **options, **_SUCCESS_MARKER_OPTIONS
    )
    n_rows = observation.get["n_rows"]
    log.info("Wrote %d rows to %s", n_rows, path)
    return n_rows


def _read_csv_header(spark: SparkSession, path: str) -> list[str]:
    fs = FileSystem(spark)
    return next(csv.reader([fs.first_line(fs.any_part(path))]))
