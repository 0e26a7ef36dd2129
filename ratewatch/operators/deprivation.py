"""Case-mix adjustment: deprivation quintiles and age- and sex-weighted denominators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when, year

from ratewatch.functions.months import calendar_month
from ratewatch.functions.rates import rate_per_1000, ratio
from ratewatch.functions.values import is_finite
from ratewatch.operators.funnel import funnel
from ratewatch.operators.grouping import broadcast_if_small
from ratewatch.operators.ordering import ntile_from_position, with_row_number
from ratewatch.operators.reviews import compare_funnels
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY
from ratewatch.operators.totals import (
    aggregate_pooled_rate,
    drop_null_rates,
    total_sum_exprs,
    with_rate,
)
from ratewatch.workspace import materialize

MOST_DEPRIVED, LEAST_DEPRIVED = 1, 5


def deprivation_quintiles(practices: DataFrame, lsoa_scores: DataFrame) -> DataFrame:
    """Rank all scored LSOAs into IMD quintiles and assign each practice its LSOA's quintile."""
    scored = lsoa_scores.filter(is_finite("imd_score"))
    ranked = with_row_number(scored, [desc("imd_score"), "lsoa_code"])
    areas = ranked.select(
        "lsoa_code", "imd_score", ntile_from_position(5).alias("imd_quintile")
    )
    return practices.join(areas, "lsoa_code", "left").select(
        "practice_code", *areas.columns
    )


def with_quintile(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the practice's ``imd_quintile``, using the minimum if the lookup has duplicate keys."""
    quintiles = lookup.groupBy("practice_code").agg(
        F.min("imd_quintile").alias("imd_quintile")
    )
    return df.join(quintiles, "practice_code", "left")


def rates_by_quintile(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate practice totals by quintile. Practices without one form the null group."""
    return with_rate(
        with_quintile(totals, lookup).groupBy("imd_quintile").agg(*total_sum_exprs())
    )


def with_weighted_rate(
    practice_months: DataFrame, population: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add each practice-month's ``weighted_units`` (STAR-PU) and the resulting ``adjusted_rate``.

    Patients are weighted by age band and sex; those without a matching weight are excluded.
    """
    units = (
        population.join(broadcast_if_small(weights), ["age_band", "sex"])
        .groupBy("practice_code", calendar_month("month").alias("month"))
        .agg(F.sum(col("patients") * col("weight")).alias("weighted_units"))
    )
    weighted = practice_months.join(units, list(PRACTICE_MONTH_KEY), "left")
    return weighted.withColumn(
        "adjusted_rate", rate_per_1000("items", "weighted_units")
    )


def adjusted_funnel(weighted_months: DataFrame) -> DataFrame:
    """Compare each practice's ``crude`` and ``adjusted`` rates and outlier flags.

    Crude rates use patients as the denominator and adjusted rates use weighted units. Both funnels
    use the months in which both denominators are positive, so only the weighting differs.
    """
    grouped = _filter_positive_denominators(weighted_months).groupBy("practice_code")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("items", "list_size", "weighted_units")
    ]
    totals = materialize(grouped.agg(*sum_exprs))

    def build_funnel(size: str) -> DataFrame:
        return funnel(
            totals.withColumn("rate_per_1000", rate_per_1000("items", size)), size=size
        )

    return compare_funnels(
        {"crude": build_funnel("list_size"), "adjusted": build_funnel("weighted_units")}
    )


def deprivation_gap(weighted_months: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute monthly crude and adjusted rate ratios of the most to the least deprived quintile."""
    valid = _filter_positive_denominators(weighted_months)
    quintile = col("imd_quintile")
    extremes = with_quintile(valid, lookup).filter(
        quintile.isin(MOST_DEPRIVED, LEAST_DEPRIVED)
    )

    def build_rate_exprs(denominator: str) -> list[Column]:
        return [
            rate_per_1000(
                F.sum(when(quintile == target_quintile, col("items"))),
                F.sum(when(quintile == target_quintile, col(denominator))),
            )
            for target_quintile in (MOST_DEPRIVED, LEAST_DEPRIVED)
        ]

    most_deprived_rate, least_deprived_rate = build_rate_exprs("list_size")
    return extremes.groupBy("month").agg(
        most_deprived_rate.alias("most_deprived_rate"),
        least_deprived_rate.alias("least_deprived_rate"),
        ratio(most_deprived_rate, least_deprived_rate).alias("crude_ratio"),
        ratio(*build_rate_exprs("weighted_units")).alias("adjusted_ratio"),
    )


def inequality_index(practice_months: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the yearly slope and relative indices of inequality across all five quintiles.

    Patients are ranked from the least to the most deprived on a scale from 0 to 1, and the quintile
    rates are regressed on that rank, weighted by patient count. ``slope_index`` is the difference
    between the fitted rates at 1 and 0, in items per 1,000, and ``relative_index`` is their ratio.
    """
    quintile = col("imd_quintile")
    joined = with_quintile(
        drop_null_rates(practice_months).withColumn("year", year("month")), lookup
    )
    totals = aggregate_pooled_rate(
        joined.filter(quintile.between(MOST_DEPRIVED, LEAST_DEPRIVED)),
        ["year", "imd_quintile"],
    )

    year_window = Window.partitionBy("year")
    size = col("total_list_size")
    midpoint = F.sum(size).over(year_window.orderBy(quintile.desc())) - size / 2
    patients = F.sum(size).over(year_window)
    totals = totals.withColumns(
        {"share": size / patients, "offset": midpoint / patients - 0.5}
    )

    share = col("share")
    offset = col("offset")
    rate = col("rate_per_1000")
    mean = F.sum(share * rate)
    slope = ratio(F.sum(share * offset * rate), F.sum(share * offset**2))
    return totals.groupBy("year").agg(
        count("*").cast("int").alias("n_quintiles"),
        mean.alias("rate_per_1000"),
        slope.alias("slope_index"),
        ratio(mean + slope / 2, mean - slope / 2).alias("relative_index"),
    )


def _filter_positive_denominators(weighted_months: DataFrame) -> DataFrame:
    return weighted_months.filter((col("list_size") > 0) & (col("weighted_units") > 0))
