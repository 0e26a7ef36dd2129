"""Exact Poisson tail probabilities as column expressions.

Let ``pmf(k, t)`` be the Poisson probability of ``k`` at mean ``t``. The tails at mean ``m`` are
integrals over the mean: ``P(X <= k)`` integrates ``pmf(k, t)`` from ``m`` to infinity, and
``P(X > k)`` from 0 to ``m``. The integrand is smooth, so Gauss-Legendre quadrature gives
about ten digits of accuracy at a cost independent of the counts.
"""

from __future__ import annotations

import math

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exp,
    factorial,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from ratewatch.functions.columns import ColumnOrName, as_column, literal_array

_N_QUADRATURE_NODES = 48
_NEGLIGIBLE_PROBABILITY = 1e-21
_LARGEST_EXACT_FACTORIAL = 20


def _log_peak_pmf(k: Column) -> Column:
    """Compute ``log pmf(k, k)``, using Stirling's series where the factorial would overflow."""
    exact = k * log(k) - k - log(factorial(k.try_cast("int")))
    inv_k = try_divide(lit(1.0), k)
    stirling = -log(2 * math.pi * k) / 2 - inv_k / 12 + inv_k**3 / 360 - inv_k**5 / 1260
    return (
        when(k == 0, 0.0).when(k <= _LARGEST_EXACT_FACTORIAL, exact).otherwise(stirling)
    )


def _pmf_ratio_to_peak(k: Column, mean: Column) -> Column:
    """Compute ``pmf(k, mean) / pmf(k, k)``, avoiding catastrophic cancellation for large counts."""
    delta = mean - k
    log_ratio = (
        when(k == 0, -mean)
        .when(mean < k / 2, k * log(try_divide(mean, k)) - delta)
        .otherwise(k * log1p(try_divide(delta, k)) - delta)
    )
    return coalesce(exp(log_ratio), lit(0.0))


def poisson_tails(count: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return a struct of ``at_most = P(X <= count)`` and ``at_least = P(X >= count)``.

    ``count`` must be a non-negative integer and ``mean`` must be positive. Tail probabilities
    below 1e-20 may be returned as 0.
    """
    k, mean = as_column(count).cast("double"), as_column(mean)
    nodes, weights = leggauss(_N_QUADRATURE_NODES)

    # Integrate away from the peak at t = k until the integrand is negligible.
    is_upward = k <= mean
    max_span = 9 * sqrt(k) + 36
    span = when(is_upward, max_span).otherwise(-least(max_span, mean))
    points = transform(literal_array((nodes + 1) / 2), lambda node: mean + node * span)
    terms = zip_with(
        points,
        literal_array(weights / 2),
        lambda point, weight: weight * _pmf_ratio_to_peak(k, point),
    )
    # The ratio to the peak is also the Chernoff bound on the tail, so extreme outliers skip the sum.
    terms = when(
        _pmf_ratio_to_peak(k, mean) > _NEGLIGIBLE_PROBABILITY, terms
    ).otherwise(array(lit(0.0)))

    def finalize_tails(total: Column) -> Column:
        peak = exp(_log_peak_pmf(k))
        integral = peak * total * F.abs(span)
        pmf = peak * _pmf_ratio_to_peak(k, mean)
        return struct(
            when(is_upward, integral).otherwise(1 - integral).alias("at_most"),
            (when(is_upward, 1 - integral).otherwise(integral) + pmf).alias("at_least"),
        )

    return aggregate(terms, lit(0.0), lambda acc, term: acc + term, finalize_tails)
