"""Aggregation of practices to network (PCN), region (ICB) and national level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    grouping_id,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    year,
)

from ratewatch.operators.totals import drop_null_rates, total_sum_exprs, with_rate

# A network is identified within its region, so one that spans two regions appears under each.
HIERARCHY = ("icb_code", "pcn_code", "practice_code")
LEVELS = ("national", "icb", "pcn", "practice")
REGION_KEYS = ("level", "icb_code")


def with_areas(df: DataFrame, practices: DataFrame) -> DataFrame:
    """Add ``icb_code`` and ``pcn_code`` from the register; null for unregistered practices."""
    return df.join(practices.select(*HIERARCHY), "practice_code", "left")


def geography_rollup(totals: DataFrame, practices: DataFrame) -> DataFrame:
    """Roll up practice totals to every ``level``. Null codes form groups, so levels reconcile."""
    depth = len(HIERARCHY) - bit_count(grouping_id())
    level = lit(list(LEVELS))[depth].alias("level")
    groups = (
        with_areas(totals, practices).rollup(*HIERARCHY).agg(level, *total_sum_exprs())
    )
    return with_rate(groups.select("level", *groups.drop("level").columns))


def area_totals(totals: DataFrame, practices: DataFrame) -> DataFrame:
    """Aggregate practice totals by ``level`` and ``area_code`` for each network and region."""
    areas = [
        _area_struct(level, "area_code", col(f"{level}_code"))
        for level in ("pcn", "icb")
    ]
    members = with_areas(totals, practices).select("*", inline(array(*areas)))
    groups = members.filter(col("area_code").isNotNull()).groupBy("level", "area_code")
    return with_rate(groups.agg(*total_sum_exprs()))


def explode_area_levels(df: DataFrame, practices: DataFrame) -> DataFrame:
    """Emit each row at ``level`` 'national', and again at level 'icb' if its region is known."""
    nation = _area_struct("national", "icb_code", lit(None).cast("string"))
    region = _area_struct("icb", "icb_code", col("icb_code"))
    areas = when(col("icb_code").isNull(), array(nation)).otherwise(
        array(nation, region)
    )
    return with_areas(df, practices).select(inline(areas), *df.columns)


def yearly_rate_percentiles(
    practice_months: DataFrame,
    practices: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate yearly percentiles of practice-month rates, nationally and by region.

    Only small, mergeable quantile sketches are shuffled, not the individual rates.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    area_rates = explode_area_levels(drop_null_rates(practice_months), practices)
    groups = area_rates.groupBy(*REGION_KEYS, year("month").alias("year")).agg(
        count("*").alias("n_rates"),
        percentile_approx("rate_per_1000", quantiles, round(1 / rank_error)).alias(
            "bands"
        ),
    )
    bands = explode(map_from_arrays(lit(list(percentiles)), "bands"))
    return groups.select("*", bands.alias("percentile", "rate_per_1000")).select(
        *REGION_KEYS, "year", "percentile", "n_rates", "rate_per_1000"
    )


def _area_struct(level: str, code_field: str, code: Column) -> Column:
    return struct(lit(level).alias("level"), code.alias(code_field))
