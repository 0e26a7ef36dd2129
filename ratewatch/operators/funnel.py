"""Funnel plot statistics that separate outliers from the random variation of small denominators.

Each unit's rate is compared with control limits around the mean of all rates. The limits use the
normal approximation to the Poisson distribution, so they narrow as the denominator grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, year

from ratewatch.functions.columns import ColumnOrName
from ratewatch.functions.rates import (
    Z95,
    Z998,
    outlier_flag,
    control_limits,
    poisson_se,
)
from ratewatch.operators.grouping import with_group_aggregates
from ratewatch.operators.totals import aggregate_pooled_rate

INNER_LIMITS = ("ucl95", "lcl95")
OUTER_LIMITS = ("ucl998", "lcl998")


def mean_rate() -> Column:
    """Return the funnel's centre line: the unweighted mean of all rates, including outliers."""
    return avg("rate_per_1000")


def with_mean_rate(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the group's ``mean_rate`` to every unit, including those with a null rate."""
    return with_group_aggregates(units, by, {"mean_rate": mean_rate()})


def with_limits(
    units: DataFrame,
    size: str = "total_list_size",
    z95: float = Z95,
    z998: float = Z998,
) -> DataFrame:
    """Add the 95% and 99.8% control limits; null if there is no rate or the mean is negative."""
    se = poisson_se("mean_rate", size)
    limits = (
        *control_limits("mean_rate", z95 * se),
        *control_limits("mean_rate", z998 * se),
    )
    return units.withColumns(
        dict(zip(INNER_LIMITS + OUTER_LIMITS, limits, strict=True))
    )


def with_outlier(units: DataFrame) -> DataFrame:
    """Add ``outlier``: 'high' or 'low' strictly outside the 99.8% limits, otherwise ''."""
    return units.withColumn("outlier", outlier_flag("rate_per_1000", *OUTER_LIMITS))


def funnel_outlier_flag(centre: ColumnOrName, z998: float = Z998) -> Column:
    """Return the outlier flag for a row of totals, given the funnel's centre line."""
    limits = control_limits(centre, z998 * poisson_se(centre, "total_list_size"))
    return outlier_flag("rate_per_1000", *limits)


def funnel(
    units: DataFrame,
    by: Sequence[str] = (),
    size: str = "total_list_size",
    z95: float = Z95,
    z998: float = Z998,
) -> DataFrame:
    """Add the mean, control limits and outlier flag to rows with a ``rate_per_1000`` and a size.

    A separate funnel is computed for each ``by`` group.
    """
    return with_outlier(with_limits(with_mean_rate(units, by), size, z95, z998))


def yearly_funnels(practice_months: DataFrame) -> DataFrame:
    """Aggregate practice-months by practice and calendar ``year`` and compute a funnel per year."""
    totals = aggregate_pooled_rate(
        practice_months.withColumn("year", year("month")), ["practice_code", "year"]
    )
    return funnel(totals, by=["year"])
