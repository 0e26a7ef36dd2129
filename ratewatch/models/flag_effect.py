"""Estimate whether practices flagged as high then reduce prescribing more than comparable ones.

A naive comparison of flagged and unflagged practices overstates the effect because of regression
to the mean. Flags are assigned by a sharp cutoff, the upper control limit, and practices just above
and below it are otherwise comparable, noise included. This allows a regression discontinuity design
(Imbens and Lemieux, Journal of Econometrics, 2008): next year's change is regressed on the margin
to the cutoff on each side, with triangular kernel weights. The effect is the jump at the cutoff.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
    year,
)

from ratewatch.functions.rates import HIGH, Z95, ratio
from ratewatch.functions.values import null_to_zero
from ratewatch.models.features import (
    age_mix,
    cross_products,
    independent_columns,
    with_relative_log_rate,
)
from ratewatch.operators.deprivation import with_quintile
from ratewatch.operators.funnel import yearly_funnels
from ratewatch.operators.grouping import join_null_safe
from ratewatch.sources.tables import create_local_df

PRACTICE_YEAR = ["practice_code", "year"]


def build_follow_ups(
    monthly_df: DataFrame,
    lookup_df: DataFrame,
    population_df: DataFrame,
    min_months: int = 6,
) -> DataFrame:
    """Return practice-years with at least ``min_months`` in that year and the next, plus case mix.

    ``baseline`` is the year's mean monthly log rate relative to the nation, and ``change`` is its
    increase to the next year. ``margin`` is the log of the yearly rate over its upper limit.
    """
    practice_years = with_relative_log_rate(monthly_df).groupBy(
        "practice_code", year("month").alias("year")
    )
    practice_years = practice_years.agg(
        avg("log_rate").alias("baseline"), count("*").alias("n_months")
    )
    next_year_window = (
        Window.partitionBy("practice_code").orderBy("year").rangeBetween(1, 1)
    )
    change = F.max("baseline").over(next_year_window) - col("baseline")
    practice_years = practice_years.filter(col("n_months") >= min_months).withColumn(
        "change", change
    )
    flags_df = yearly_funnels(monthly_df).select(
        *PRACTICE_YEAR,
        (col("outlier") == HIGH).alias("is_flagged"),
        log(ratio("rate_per_1000", "ucl998")).alias("margin"),
        log("total_list_size").alias("log_size"),
    )
    follow_ups_df = practice_years.join(flags_df, PRACTICE_YEAR).dropna(
        subset=["change", "margin"]
    )
    return with_quintile(follow_ups_df, lookup_df).join(
        age_mix(population_df), "practice_code", "left"
    )


def estimate_flag_effect(
    follow_ups_df: DataFrame, bandwidth: float = 0.75, min_per_side: int = 10
) -> DataFrame:
    """Estimate the effect per ``flag_year``, plus a pooled row with a null year.

    ``follow_ups_df`` is the materialized output of :func:`build_follow_ups`. Changes are on the log
    scale, so -0.05 is a reduction of about 5%. ``naive_effect`` is the unadjusted difference
    between flagged and unflagged practices. ``effect`` is the discontinuity at the cutoff, adjusted
    for baseline, size, deprivation and age mix, and its ``std_error`` is clustered by practice.
    Both are null with fewer than ``min_per_side`` practices within the bandwidth on either side.
    """
    flag_years = explode(array("year", lit(None)))
    kernel_weight = greatest(1 - F.abs("margin") / bandwidth, lit(0.0))
    weighted_df = follow_ups_df.withColumn("flag_year", flag_years).withColumn(
        "weight", kernel_weight
    )

    is_flagged = col("is_flagged")
    in_bandwidth = col("weight") > 0
    counts_per_side = count_if(in_bandwidth & is_flagged), count_if(
        in_bandwidth & ~is_flagged
    )
    comparison_df = weighted_df.groupBy("flag_year").agg(
        count_if(is_flagged).alias("n_flagged"),
        count_if(~is_flagged).alias("n_unflagged"),
        avg(when(is_flagged, col("change"))).alias("flagged_change"),
        avg(when(~is_flagged, col("change"))).alias("unflagged_change"),
        least(*counts_per_side).alias("n_near"),
    )
    estimates_df = join_null_safe(
        comparison_df,
        _fit_discontinuities(weighted_df.filter(in_bandwidth)),
        ["flag_year"],
    )
    effect, std_error = (
        when(col("n_near") >= min_per_side, col(name))
        for name in ("effect", "std_error")
    )
    return estimates_df.select(
        *comparison_df.drop("n_near").columns,
        (col("flagged_change") - col("unflagged_change")).alias("naive_effect"),
        effect.alias("effect"),
        std_error.alias("std_error"),
        (effect - Z95 * std_error).alias("lower95"),
        (effect + Z95 * std_error).alias("upper95"),
    )


def regressors() -> list[Column]:
    """Return the design matrix columns. The flag is last, so it captures only the discontinuity."""
    flag = col("is_flagged").cast("double")
    margin = col("margin")
    quintile_dummies = [
        col("imd_quintile").eqNullSafe(quintile).cast("double")
        for quintile in range(1, 6)
    ]
    age_terms = [
        null_to_zero("young"),
        null_to_zero("old"),
        col("young").isNull().cast("double"),
    ]
    continuous_terms = [margin, flag * margin, col("baseline"), col("log_size")]
    return [lit(1.0), *continuous_terms, *quintile_dummies, *age_terms, flag]


def _fit_discontinuities(df: DataFrame) -> DataFrame:
    """Fit weighted least squares per ``flag_year``, with sandwich errors clustered by practice."""
    columns = regressors()
    weighted_cols = [sqrt("weight") * column for column in (*columns, col("change"))]
    fits = []
    for (flag_year,), gram in cross_products(df, weighted_cols, ["flag_year"]).items():
        term_indices = independent_columns(gram[:-1, :-1])
        if term_indices[-1] == len(columns) - 1:
            inverse = np.zeros((len(columns), len(columns)))
            inverse[np.ix_(term_indices, term_indices)] = np.linalg.inv(
                gram[np.ix_(term_indices, term_indices)]
            )
            slopes = inverse @ gram[:-1, -1]
            fits.append(
                (
                    flag_year,
                    slopes[-1],
                    len(term_indices),
                    slopes.tolist(),
                    inverse[-1].tolist(),
                )
            )
    schema = "flag_year int, effect double, n_terms int, slopes array<double>, pulls array<double>"
    fits = broadcast(create_local_df(df.sparkSession, fits, schema))
    fitted_df = join_null_safe(df, fits, ["flag_year"], "inner")

    def dot_product(coefficients_col: str) -> Column:
        return sum(
            column * col(coefficients_col)[i] for i, column in enumerate(columns)
        )

    influence = (
        col("weight") * dot_product("pulls") * (col("change") - dot_product("slopes"))
    )
    group_cols = ["flag_year", "effect", "n_terms"]
    influence_df = fitted_df.groupBy(*group_cols, "practice_code").agg(
        F.sum(influence).alias("influence")
    )
    small_sample_correction = ratio(count("*"), count("*") - col("n_terms"))
    std_error = sqrt(F.sum(col("influence") ** 2) * small_sample_correction)
    return (
        influence_df.groupBy(*group_cols)
        .agg(std_error.alias("std_error"))
        .drop("n_terms")
    )
