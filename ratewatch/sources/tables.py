"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewatch.sources.filesystem import FileSystem, MissingInputError, escape_glob

# Codes, months and counts are kept as raw strings. Casting would make missing and malformed
# values indistinguishable and strip leading zeros from codes.
SCHEMAS = {
    "prescribing": (
        "practice_code string, month string, bnf_code string, items string, description string, "
        "quantity double, cost double, received_at timestamp_ntz"
    ),
    "list_sizes": "practice_code string, month string, list_size string, received_at timestamp_ntz",
    "manifest": "entry_no bigint, month string, url string, file_name string, type string",
    "raw_files": "file_name string, header string, landed_at timestamp_ntz",
    "raw_lines": "line_id bigint, file_name string, line string",
    "imd_lookup": "practice_code string, imd_quintile int",
    "practices": (
        "practice_code string, practice_name string, pcn_code string, icb_code string, "
        "lsoa_code string, closed_on date, successor_code string"
    ),
    "practice_moves": (
        "change_id bigint, practice_code string, effective_on date, pcn_code string, "
        "icb_code string, recorded_at timestamp_ntz"
    ),
    "lsoa_scores": "lsoa_code string, imd_score double",
    "population": "practice_code string, month string, age_band string, sex string, patients int",
    "age_sex_weights": "age_band string, sex string, weight double",
    "drug_codes": (
        "bnf_code string, drug_name string, chemical string, route string, broad_spectrum boolean"
    ),
}

# Imported tables are partitioned by PERIOD. On imported prescribing rows, HAS_CODE_COLUMN flags
# whether the source file had a drug code column.
PERIOD = "period"
HAS_CODE_COLUMN = "has_code_column"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return _scan(spark, data_dir, table_name, SCHEMAS[table_name]).drop(PERIOD)


def read_drug_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prescribing table, including ``has_code_column`` if it holds imported files."""
    schema = f"{SCHEMAS['prescribing']}, {HAS_CODE_COLUMN} boolean"
    df = _scan(spark, data_dir, "prescribing", schema)
    return df.drop(PERIOD if PERIOD in df.columns else HAS_CODE_COLUMN)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame. Arrow embeds the rows and their exact size in the plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _scan(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    path = table_path(data_dir, table_name)
    if not FileSystem(spark).exists(path):
        raise MissingInputError(
            f"This job needs the table {table_name}, but {path} is absent."
        )
    return spark.read.schema(schema).parquet(escape_glob(path))
