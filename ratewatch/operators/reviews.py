"""Build review lists and summaries for managers from funnel outlier flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from ratewatch.functions.rates import HIGH, LOW, NO_FLAG, expected_items
from ratewatch.operators.grouping import consecutive_runs


def with_excess_items(metrics: DataFrame) -> DataFrame:
    """Add ``expected_items`` at the mean rate and ``excess_items`` (observed minus expected)."""
    expected = expected_items("mean_rate", "total_list_size")
    return metrics.withColumns(
        {"expected_items": expected, "excess_items": col("total_items") - expected}
    )


def filter_outliers(metrics: DataFrame) -> DataFrame:
    return metrics.filter(col("outlier") != NO_FLAG)


def review_list(metrics: DataFrame) -> DataFrame:
    """Return every flagged practice with its excess items. Intended for review, not ranking."""
    return with_excess_items(filter_outliers(metrics)).select(
        "practice_code",
        "outlier",
        "total_items",
        "total_list_size",
        "rate_per_1000",
        "expected_items",
        "excess_items",
    )


def summarise_outliers_by_region(metrics: DataFrame, practices: DataFrame) -> DataFrame:
    """Return each region's outlier counts and the total excess items of its high outliers.

    ``top_practice`` is the high outlier with the largest excess.
    """
    practice_lookup = practices.select("practice_code", "practice_name", "icb_code")
    is_high = col("outlier") == HIGH
    excess_desc_key = struct(-col("excess_items"), "practice_code", "practice_name")
    by_region = (
        with_excess_items(metrics)
        .join(practice_lookup, "practice_code", "left")
        .groupBy("icb_code")
    )
    summary = by_region.agg(
        count("*").alias("n_practices"),
        count_if(col("rate_per_1000").isNull()).alias("n_unrated"),
        count_if(is_high).alias("n_high"),
        count_if(col("outlier") == LOW).alias("n_low"),
        F.sum(when(is_high, col("excess_items")).otherwise(0.0)).alias("excess_items"),
        F.min(when(is_high, excess_desc_key)).alias("top"),
    )
    top_practice_columns = {
        "top_practice": col("top.practice_code"),
        "top_practice_name": col("top.practice_name"),
    }
    return summary.withColumns(top_practice_columns).drop("top")


def persistent_outliers(monthly_funnels: DataFrame, min_months: int = 6) -> DataFrame:
    """Return runs where a practice had the same flag for at least ``min_months`` months in a row."""
    runs = consecutive_runs(
        filter_outliers(monthly_funnels), ["practice_code", "outlier"]
    )
    return runs.filter(col("n_months") >= min_months).select(
        "practice_code", "first_month", "last_month", "n_months", "outlier"
    )


def compare_funnels(funnels: Mapping[str, DataFrame]) -> DataFrame:
    """Return each practice's ``<name>_rate`` and ``<name>_outlier`` per funnel; null if absent."""
    comparison, *others = (
        metrics.select(
            "practice_code",
            col("rate_per_1000").alias(f"{name}_rate"),
            col("outlier").alias(f"{name}_outlier"),
        )
        for name, metrics in funnels.items()
    )
    for other in others:
        comparison = comparison.join(other, "practice_code", "full")
    columns = [f"{name}_{suffix}" for suffix in ("rate", "outlier") for name in funnels]
    return comparison.select("practice_code", *columns)
