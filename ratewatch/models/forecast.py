"""Forecast practice rates to cover the publication lag.

A forecast is the practice's recent level times the national forecast for the month. Seasonality and
trend come from the national series, because a single practice's series is too noisy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    median,
    row_number,
    when,
)

from ratewatch.functions.months import month_index
from ratewatch.functions.rates import ratio
from ratewatch.models.features import tamed
from ratewatch.operators.series import (
    RATE_COLUMN,
    compute_seasonal_indices,
    with_seasonal_index,
)
from ratewatch.operators.totals import drop_null_rates
from ratewatch.workspace import materialize

# Number of latest observations whose median is a practice's baseline for clipping.
_RECENT_POINTS = 7


def forecast_rates(
    monthly_df: DataFrame,
    first_month: dt.date,
    n_months: int = 2,
    min_history: int = 12,
    half_life_months: float = 4.0,
) -> DataFrame:
    """Return each practice's ``forecast_rate`` for ``n_months`` starting at ``first_month``.

    Uses only earlier months, and skips practices with fewer than ``min_history`` rates in them.
    """
    history_df = (
        drop_null_rates(monthly_df)
        .filter(col("month") < first_month)
        .select("practice_code", "month", RATE_COLUMN)
    )
    national_df = materialize(_national_series(history_df))
    national_forecast_df = _forecast_national_series(
        national_df, first_month, n_months, half_life_months
    )
    levels_df = _practice_levels(history_df, national_df, half_life_months).filter(
        col("n_rates") >= min_history
    )
    horizon_df = levels_df.select("*", _explode_forecast_months(first_month, n_months))
    forecast = (col("level") * col("outlook")).alias("forecast_rate")
    return horizon_df.join(broadcast(national_forecast_df), "month").select(
        "practice_code", "month", forecast
    )


def backtest(
    monthly_df: DataFrame, first_month: dt.date, n_months: int = 2
) -> DataFrame:
    """Hold out ``n_months`` and return the ``actual_rate`` and ``forecast_rate`` for each."""
    actuals_df = drop_null_rates(monthly_df).select(
        "practice_code", "month", col(RATE_COLUMN).alias("actual_rate")
    )
    return actuals_df.join(
        forecast_rates(monthly_df, first_month, n_months), ["practice_code", "month"]
    )


def _national_series(history_df: DataFrame) -> DataFrame:
    """Average rates by month, normalised by practice median and clipped so that none dominates."""
    with_median_df = history_df.withColumn(
        "usual", median(RATE_COLUMN).over(Window.partitionBy("practice_code"))
    )
    relative_rate = tamed(ratio(RATE_COLUMN, "usual"), lit(1.0))
    return (
        with_median_df.filter(col("usual") > 0)
        .groupBy("month")
        .agg(avg(relative_rate).alias(RATE_COLUMN))
    )


def _practice_levels(
    history_df: DataFrame, national_df: DataFrame, half_life_months: float
) -> DataFrame:
    """Return each practice's ``n_rates`` and smoothed ``level`` relative to the national series."""
    practice_window = Window.partitionBy("practice_code")
    national_lookup_df = broadcast(
        national_df.withColumnRenamed(RATE_COLUMN, "national")
    )
    levels_df = history_df.join(national_lookup_df, "month", "left").select(
        "practice_code",
        (col(RATE_COLUMN) / coalesce("national", lit(1.0))).alias("level"),
        (row_number().over(practice_window.orderBy(desc("month"))) - 1).alias("age"),
    )
    recent_median = median(when(col("age") < _RECENT_POINTS, col("level"))).over(
        practice_window
    )
    levels_df = levels_df.withColumn("level", tamed(col("level"), recent_median))
    return levels_df.groupBy("practice_code").agg(
        _exponentially_weighted_mean(col("level"), col("age"), half_life_months).alias(
            "level"
        ),
        count("*").alias("n_rates"),
    )


def _forecast_national_series(
    national_df: DataFrame, first_month: dt.date, n_months: int, half_life_months: float
) -> DataFrame:
    """Multiply the recent deseasonalised national level by each forecast month's seasonal index."""
    seasonal_indices = compute_seasonal_indices(national_df)
    lag_months = month_index(lit(first_month)) - month_index("month")
    level = _exponentially_weighted_mean(
        ratio(RATE_COLUMN, "seasonal_index"), lag_months, half_life_months
    )
    level_df = with_seasonal_index(national_df, seasonal_indices).agg(
        coalesce(level, lit(1.0)).alias("level")
    )
    horizon_df = level_df.select(
        "level", _explode_forecast_months(first_month, n_months)
    )
    forecast = col("level") * col("seasonal_index")
    return with_seasonal_index(horizon_df, seasonal_indices).select(
        "month", forecast.alias("outlook")
    )


def _explode_forecast_months(first_month: dt.date, n_months: int) -> Column:
    months = [add_months(lit(first_month), offset) for offset in range(n_months)]
    return explode(array(*months)).alias("month")


def _exponentially_weighted_mean(
    value: Column, lag: Column, half_life: float
) -> Column:
    weight = F.pow(0.5, lag / half_life)
    return ratio(F.sum(weight * value), F.sum(weight))
