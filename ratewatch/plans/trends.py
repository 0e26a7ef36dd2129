"""Time series jobs for prescribing rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewatch.operators import series, spc, totals
from ratewatch.plans import inputs
from ratewatch.sources.tables import read_table


def practice_month_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return antibacterial items, list size and items per 1,000 patients by practice and month."""
    return inputs.load_practice_months(spark, data_dir)


def fill_list_size_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid list sizes from each practice's other months."""
    list_sizes_df = read_table(spark, data_dir, "list_sizes")
    return series.impute_list_sizes(
        inputs.antibacterials(spark, data_dir), list_sizes_df
    )


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate national items, list size, pooled rate and mean practice rate by month."""
    return totals.monthly_totals(inputs.load_practice_months(spark, data_dir))


def rolling_rate(spark: SparkSession, data_dir: str, n_months: int = 3) -> DataFrame:
    """Smooth each practice's monthly rate with a rolling mean over calendar months."""
    smoothed_df = series.with_rolling_rate(
        inputs.load_practice_months(spark, data_dir), n_months=n_months
    )
    return smoothed_df.drop(*totals.COUNT_COLUMNS)


def year_on_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each practice's rate over the last twelve months with the previous twelve."""
    return series.compute_year_on_year(inputs.load_practice_months(spark, data_dir))


def monthly_rate_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact deciles of the practice rates for each month."""
    return series.compute_monthly_deciles(inputs.load_practice_months(spark, data_dir))


def seasonally_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust practice rates for national seasonality so winter peaks are not read as changes."""
    return series.adjust_for_seasonality(
        inputs.load_practice_months(spark, data_dir)
    ).drop(*totals.COUNT_COLUMNS)


def practice_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the date and size of the best-fitting single step change in each practice's rate."""
    return series.detect_change_points(inputs.load_practice_months(spark, data_dir))


def practice_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend slope of each practice's rate, controlling for seasonality."""
    return series.fit_trend_slopes(inputs.load_practice_months(spark, data_dir))


def spc_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a practice's rate is outside its own control limits."""
    return spc.build_control_chart(inputs.load_practice_months(spark, data_dir)).drop(
        *totals.COUNT_COLUMNS
    )


def spc_run_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sustained shifts and trends in each practice's monthly rate."""
    return spc.apply_run_rules(inputs.load_practice_months(spark, data_dir)).drop(
        *totals.COUNT_COLUMNS
    )


def spc_rebaselined_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each practice's control chart into phases, with a new centre line after every shift."""
    return spc.split_into_phases(inputs.load_practice_months(spark, data_dir))


def cusum_signals(
    spark: SparkSession, data_dir: str, threshold: float = spc.CUSUM_THRESHOLD
) -> DataFrame:
    """Run CUSUM on seasonally adjusted rates to detect drift from each practice's first year."""
    adjusted_df = series.adjust_for_seasonality(
        inputs.load_practice_months(spark, data_dir)
    )
    rates_df = adjusted_df.select(
        "practice_code", "month", col("adjusted_rate").alias(series.RATE_COLUMN)
    )
    return spc.compute_cusum(rates_df, threshold=threshold).withColumnRenamed(
        series.RATE_COLUMN, "adjusted_rate"
    )
