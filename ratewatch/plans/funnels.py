"""Funnel jobs that count the list size once per practice-month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ratewatch.functions.rates import NO_FLAG, Z95, Z998
from ratewatch.operators import reviews, robust_funnels, totals
from ratewatch.operators.funnel import (
    INNER_LIMITS,
    OUTER_LIMITS,
    funnel,
    yearly_funnels,
)
from ratewatch.plans import inputs
from ratewatch.workspace import materialize


def practice_metrics_by_month(
    spark: SparkSession, data_dir: str, z95: float = Z95, z998: float = Z998
) -> DataFrame:
    """Compute the practice funnel, counting the list size per month rather than per drug row."""
    return funnel(inputs.load_totals_per_month(spark, data_dir), z95=z95, z998=z998)


def denominator_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outlier flags between the per-row and per-month denominators."""
    list_sizes, lookup = inputs.load_lookups(spark, data_dir)
    key_sums = materialize(
        totals.aggregate_by_join_key(inputs.antibacterials(spark, data_dir), list_sizes)
    )
    by_row = totals.practice_totals_from_key_sums(key_sums, lookup)
    by_month = totals.aggregate_pooled_rate(
        totals.practice_months_from_key_sums(key_sums)
    )
    comparison = reviews.compare_funnels(
        {"row": funnel(by_row), "month": funnel(by_month)}
    )
    flag_differs = col("row_outlier") != coalesce("month_outlier", lit(NO_FLAG))
    return comparison.withColumn("differs", flag_differs)


def oral_measure_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly funnels of oral antibacterial items per 1,000 patients."""
    return yearly_funnels(inputs.load_oral_practice_months(spark, data_dir)).drop(
        *INNER_LIMITS
    )


def monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly funnels that compare practices within the same month."""
    months = totals.drop_null_rates(inputs.load_practice_months(spark, data_dir))
    return funnel(months, by=["month"], size="list_size").drop("items", *INNER_LIMITS)


def persistent_outliers(
    spark: SparkSession, data_dir: str, min_months: int = 6
) -> DataFrame:
    """Find long runs outside the monthly funnel to separate persistent outliers from noise."""
    return reviews.persistent_outliers(monthly_funnel(spark, data_dir), min_months)


def overdispersed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the funnel limits for the overdispersion observed between practices."""
    adjusted = robust_funnels.overdispersed_funnel(
        inputs.load_totals_per_month(spark, data_dir)
    )
    return adjusted.select(
        "practice_code", "rate_per_1000", "z", "phi", *OUTER_LIMITS, "outlier"
    )


def trimmed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the funnel's centre line excluding outliers, then compare all practices with it."""
    trimmed = robust_funnels.compute_trimmed_funnel(
        inputs.load_totals_per_month(spark, data_dir)
    )
    return trimmed.select(
        "practice_code", "rate_per_1000", "removed_in", "centre", "outlier"
    )


def exact_poisson_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact Poisson test per practice, controlling the overall false discovery rate."""
    test_results = robust_funnels.exact_poisson_test(
        inputs.load_totals_per_month(spark, data_dir)
    )
    return test_results.select(
        "practice_code",
        "total_items",
        "expected_items",
        "p_value",
        "q_value",
        "outlier",
    )
