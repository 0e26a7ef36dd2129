"""Column expressions for rates, Poisson control limits and outlier flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, try_divide, when

from ratewatch.functions.columns import ColumnOrName, as_column

PER_PATIENTS = 1000.0

# Standard normal quantiles for the two-sided 95% and 99.8% limits.
Z95 = 1.96
Z998 = 3.09

HIGH, LOW, NO_FLAG = "high", "low", ""


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, try_divide(numerator, denominator))


def rate_per_1000(items: ColumnOrName, patients: ColumnOrName) -> Column:
    """Return items per 1,000 patients, or null if the patient count is not positive."""
    return ratio(items, patients) * PER_PATIENTS


def expected_items(rate: ColumnOrName, patients: ColumnOrName) -> Column:
    """Return the expected item count given a rate per 1,000 and a patient count."""
    return as_column(rate) * as_column(patients) / PER_PATIENTS


def poisson_se(mean_rate: ColumnOrName, patients: ColumnOrName) -> Column:
    """Return the standard error of a rate, assuming Poisson item counts at ``mean_rate``.

    A negative mean returns null rather than NaN: Spark orders NaN above every number, so a NaN
    limit would flag every practice as low.
    """
    mean_rate = as_column(mean_rate)
    return when(
        mean_rate >= 0, sqrt(ratio(mean_rate, as_column(patients) / PER_PATIENTS))
    )


def control_limits(centre: ColumnOrName, half_width: Column) -> tuple[Column, Column]:
    """Return the upper and lower control limits. The lower limit is not clamped at zero."""
    return as_column(centre) + half_width, as_column(centre) - half_width


def outlier_flag(
    value: ColumnOrName,
    upper: ColumnOrName,
    lower: ColumnOrName,
    tolerance: float = 0.0,
) -> Column:
    """Return 'high' or 'low' if more than ``tolerance`` beyond a limit, else '' (also for null)."""
    value = as_column(value)
    return (
        when(value - as_column(upper) > tolerance, HIGH)
        .when(as_column(lower) - value > tolerance, LOW)
        .otherwise(NO_FLAG)
    )
