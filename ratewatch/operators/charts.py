"""Data series for the trend chart and the funnel chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, try_divide

from ratewatch.functions.months import parse_date
from ratewatch.functions.rates import PER_PATIENTS
from ratewatch.functions.values import parse_number
from ratewatch.operators.funnel import INNER_LIMITS, OUTER_LIMITS
from ratewatch.operators.ordering import with_row_number


def with_row_rate(tidy_df: DataFrame) -> DataFrame:
    """Add ``rate_per_1000`` to each drug row; null for unparseable values or a list size of 0."""
    rate = try_divide(parse_number("items"), parse_number("list_size")) * PER_PATIENTS
    return tidy_df.withColumn("rate_per_1000", rate)


def monthly_mean_rate(df: DataFrame) -> DataFrame:
    """Return the unweighted mean of non-null rates per valid month. Dates are not truncated."""
    valid_rows = df.withColumn("month", parse_date("month")).filter(
        col("month").isNotNull()
    )
    return valid_rows.groupBy("month").agg(avg("rate_per_1000").alias("rate_per_1000"))


def trend_series(tidy_df: DataFrame) -> DataFrame:
    """Return the mean drug-row rate for each month, ordered by month."""
    return monthly_mean_rate(with_row_rate(tidy_df)).orderBy("month")


def funnel_series(metrics: DataFrame) -> DataFrame:
    """Return each practice's point and limits, numbered by size so the limits plot smoothly."""
    columns = (
        "practice_code",
        "total_list_size",
        "rate_per_1000",
        *INNER_LIMITS,
        *OUTER_LIMITS,
    )
    points = metrics.select(*columns, col("mean_rate").alias("centre_line"))
    ranked = with_row_number(points, ["total_list_size", "practice_code"])
    return ranked.select(col("position").alias("point_no"), *points.columns)


def centre_line(metrics: DataFrame) -> DataFrame:
    """Return the funnel's centre line value as a single row, or no rows for empty metrics."""
    return metrics.select(col("mean_rate").alias("centre_line")).distinct()
