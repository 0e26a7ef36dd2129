"""Helpers for building small inputs and for comparing results."""

import datetime as dt
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewatch.sources.outputs import PRACTICE_MONTH_SCHEMA
from ratewatch.sources.tables import SCHEMAS, create_local_df, table_path

ANTIBACTERIAL_CODE = "0501011R6AXXAXA"
RECEIVED_AT = dt.datetime(2024, 3, 15)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(table_path(data_dir, table_name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table_name)
    return connection


def query_duckdb(sql, data_dir):
    """Run a DuckDB query and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def assert_matches_sql(result_df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def month(month_number, year=2024):
    """Return the first day of a 1-based month of `year`, rolling over into later years after 12."""
    return dt.date(year + (month_number - 1) // 12, (month_number - 1) % 12 + 1, 1)


def drug_row(
    practice, month_text, items, code=ANTIBACTERIAL_CODE, received=RECEIVED_AT
):
    return practice, month_text, code, items, None, None, None, received


def size_row(practice, month_text, list_size, received=RECEIVED_AT):
    return practice, month_text, list_size, received


def make_input_df(spark, table_name, rows):
    return create_local_df(spark, rows, SCHEMAS[table_name])


def write_rows(path, table_name, rows):
    """Write rows of an input table as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        write_rows(
            table_path(data_dir, table_name),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def make_practice_months_df(spark, records):
    """Build a practice-month DataFrame from (practice, month, items, list size) tuples."""
    rows = [
        (
            practice,
            month_start,
            float(items),
            float(list_size),
            items / list_size * 1000 if list_size > 0 else None,
        )
        for practice, month_start, items, list_size in records
    ]
    return create_local_df(spark, rows, PRACTICE_MONTH_SCHEMA)


def make_series_df(spark, **rates_by_practice):
    """Build monthly series from January 2024 with 1,000 patients each, skipping None rates."""
    rows = [
        (practice, month(month_number), float(rate), 1000.0, float(rate))
        for practice, rates in rates_by_practice.items()
        for month_number, rate in enumerate(rates, 1)
        if rate is not None
    ]
    return create_local_df(spark, rows, PRACTICE_MONTH_SCHEMA)


def column(df, column_name, order_by="month"):
    return [row[column_name] for row in df.orderBy(order_by).collect()]


def count_shuffled_rows(spark, log_dir, action):
    """Run `action` with Spark event logging and return the number of shuffle records written."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    counts = re.findall(
        r'"Shuffle Records Written":(\d+)', (log_dir / "events").read_text()
    )
    return sum(map(int, counts))


def _sorted_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=sort_key
    )


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
