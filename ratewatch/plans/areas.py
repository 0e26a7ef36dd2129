"""Jobs that aggregate by network, region and merged practice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators import areas, organisations
from ratewatch.operators.funnel import INNER_LIMITS, funnel
from ratewatch.operators.series import with_rolling_rate
from ratewatch.operators.spc import build_control_chart
from ratewatch.operators.totals import (
    monthly_totals,
    aggregate_pooled_rate,
    drop_null_rates,
)
from ratewatch.plans import inputs
from ratewatch.sources.tables import read_table


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals and pooled rates to practice, network, region and national level."""
    practices = read_table(spark, data_dir, "practices")
    return areas.geography_rollup(
        inputs.load_totals_per_month(spark, data_dir), practices
    )


def area_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier areas using separate funnels for networks and regions."""
    practices = read_table(spark, data_dir, "practices")
    totals = areas.area_totals(inputs.load_totals_per_month(spark, data_dir), practices)
    return funnel(totals, by=["level"]).drop("n_practices", *INNER_LIMITS)


def area_spc(spark: SparkSession, data_dir: str, n_months: int = 3) -> DataFrame:
    """Compute the monthly rate, rolling mean and control limits, nationally and by region."""
    practices = read_table(spark, data_dir, "practices")
    months = areas.explode_area_levels(
        drop_null_rates(inputs.load_practice_months(spark, data_dir)), practices
    )
    series = aggregate_pooled_rate(months, [*areas.REGION_KEYS, "month"]).drop(
        "total_items", "total_list_size"
    )
    smoothed = with_rolling_rate(series, areas.REGION_KEYS, n_months).drop("n_months")
    return build_control_chart(smoothed, areas.REGION_KEYS)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly percentiles of practice-month rates, nationally and by region."""
    practices = read_table(spark, data_dir, "practices")
    return areas.yearly_rate_percentiles(
        inputs.load_practice_months(spark, data_dir), practices
    )


def icb_rates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly regional rates using each practice's point-in-time region."""
    moves = read_table(spark, data_dir, "practice_moves")
    months = organisations.with_areas_as_of(
        inputs.load_practice_months(spark, data_dir), moves
    )
    return monthly_totals(months, by=["icb_code"]).drop("mean_practice_rate")


def resolve_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merger chains to map each practice to its current successor code."""
    return organisations.resolve_successors(read_table(spark, data_dir, "practices"))


def merged_practice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for current practices, including their merged predecessors' history."""
    successors = resolve_successors(spark, data_dir)
    totals = organisations.totals_by_successor(
        inputs.load_totals_per_month(spark, data_dir), successors
    )
    return funnel(totals).drop(*INNER_LIMITS)
