"""Feature engineering helpers for the regression models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, log, when

from ratewatch.functions.values import null_to_zero
from ratewatch.operators.grouping import with_group_aggregates

YOUNGEST_BAND, OLDEST_BAND = "0-4", "75+"


def age_mix(population_df: DataFrame) -> DataFrame:
    """Return each practice's shares of ``young`` and ``old`` patients across all its months."""

    def band_share(band: str) -> Column:
        band_patients = F.sum(when(col("age_band") == band, col("patients")))
        return null_to_zero(band_patients) / F.sum("patients")

    by_practice = population_df.filter(col("patients") > 0).groupBy("practice_code")
    return by_practice.agg(
        band_share(YOUNGEST_BAND).alias("young"), band_share(OLDEST_BAND).alias("old")
    )


def tamed(rate: Column, baseline: Column, factor: float = 2.0) -> Column:
    """Clip a rate to within a factor of the baseline, as mistyped list sizes give extreme rates."""
    baseline = greatest(baseline, lit(0.0))
    lower = baseline / factor
    upper = baseline * factor
    return when(rate < lower, lower).when(rate > upper, upper).otherwise(rate)


def with_relative_log_rate(monthly_df: DataFrame) -> DataFrame:
    """Filter to positive rates and add ``log_rate``, the log of the rate over the month's mean.

    The mean is the geometric mean across all practices. Normalising by it removes seasonality and
    the national trend, and it is robust to a single extreme practice.
    """
    positive_df = monthly_df.filter(col("rate_per_1000") > 0)
    with_mean_df = with_group_aggregates(
        positive_df, ["month"], {"norm": avg(log("rate_per_1000"))}
    )
    return with_mean_df.withColumn("log_rate", log("rate_per_1000") - col("norm")).drop(
        "norm"
    )


def cross_products(
    df: DataFrame, columns: Sequence[Column], by: Sequence[str] = ()
) -> dict[tuple, np.ndarray]:
    """Collect the columns' Gram matrix (X'X) per group in one pass. Assumes only a few groups."""
    design_df = df.select(
        *by, *(column.cast("double").alias(f"x{i}") for i, column in enumerate(columns))
    )
    upper_indices = np.triu_indices(len(columns))
    sums_sql = ", ".join(
        f"coalesce(sum(x{left} * x{right}), 0)" for left, right in zip(*upper_indices)
    )
    matrices = {}
    for *group_key, products in (
        design_df.groupBy(*by).agg(expr(f"array({sums_sql})")).collect()
    ):
        matrix = np.zeros((len(columns), len(columns)))
        matrix[upper_indices] = matrix.T[upper_indices] = products
        matrices[tuple(group_key)] = matrix
    return matrices


def independent_columns(gram: np.ndarray, tolerance: float = 1e-11) -> list[int]:
    """Return the indices of :func:`cross_products` columns linearly independent of earlier ones."""
    residual, independent_indices = gram.copy(), []
    for i in range(len(gram)):
        if residual[i, i] > tolerance * gram[i, i]:
            independent_indices.append(i)
            residual -= np.outer(residual[i], residual[i]) / residual[i, i]
    return independent_indices


@dataclass(frozen=True)
class Standardiser:
    """Centres and scales features, dropping those that are constant or linearly dependent.

    Such features do not affect the fitted values, but would make the solver's equations singular.
    """

    n_rows: int
    means: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Standardiser:
        gram = cross_products(df, [lit(1.0), *map(col, features)])[()]
        n_rows, means, std_devs = gram[0, 0], {}, {}
        for i in independent_columns(gram)[1:]:
            name = features[i - 1]
            means[name] = float(gram[0, i] / n_rows)
            std_devs[name] = float(np.sqrt(gram[i, i] / n_rows - means[name] ** 2))
        return cls(int(n_rows), means, std_devs)

    def columns(self) -> list[Column]:
        return [
            (col(name) - mean) / self.spreads[name] for name, mean in self.means.items()
        ]

    def unscale(self, intercept: float, slopes: Sequence[float]) -> dict[str, float]:
        """Convert coefficients fitted on :meth:`columns` to the original units, keyed by name."""
        unscaled = {
            name: float(slope) / self.spreads[name]
            for name, slope in zip(self.means, slopes)
        }
        return {
            "intercept": intercept
            - sum(unscaled[name] * self.means[name] for name in unscaled),
            **unscaled,
        }


def linear_predictor(coefficients: dict[str, float]) -> Column:
    slopes = {
        name: slope for name, slope in coefficients.items() if name != "intercept"
    }
    return sum(
        (slope * col(name) for name, slope in slopes.items()),
        lit(coefficients["intercept"]),
    )
