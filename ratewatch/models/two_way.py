"""Model expected items as list size times a practice factor times a month factor.

The model is fitted by iterative proportional scaling. Given the month factors, each practice's
factor can be computed from its own row, so an iteration is a single aggregation by month and only
the month factors are carried between iterations. Anderson acceleration reduces the iteration count
when practices have few months in common, where plain scaling converges slowly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    log,
    struct,
    transform,
)

from ratewatch.functions.columns import literal_array
from ratewatch.functions.rates import ratio
from ratewatch.workspace import materialize

_ACCELERATION_HISTORY_SIZE = 40
_MAX_EXTRAPOLATION_STEP = 2.0


def practice_month_effects(
    practice_months: DataFrame, tolerance: float = 1e-11, max_passes: int = 1000
) -> DataFrame:
    """Fit ``expected_items`` to the practice and month totals and add observed/expected ``ratio``.

    Only practice-months with positive items and a positive list size are included.
    """
    valid_months = practice_months.filter((col("items") > 0) & (col("list_size") > 0))
    practices, n_months = _group_by_practice(valid_months)

    def compute_update(log_factors: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the update that matches each month's total, and the current log-likelihood."""
        by_month = (
            _fitted_cells(practices, log_factors)
            .groupBy("month_no")
            .agg(
                log(ratio(F.sum("items"), F.sum("expected_items"))),
                F.sum(col("items") * log("expected_items")),
            )
        )
        month_stats = np.array(sorted(by_month.collect()), dtype=float).reshape(-1, 3)
        return month_stats[:, 1], month_stats[:, 2].sum()

    log_factors = _solve_fixed_point(
        compute_update, np.zeros(n_months), tolerance, max_passes
    )
    cells = _fitted_cells(practices, log_factors).drop("month_no")
    return cells.withColumn("ratio", ratio("items", "expected_items"))


def _group_by_practice(practice_months: DataFrame) -> tuple[DataFrame, int]:
    """Collect each practice's months into ``cells``, each with a zero-based ``month_no``.

    Returns the materialized DataFrame and the number of distinct months.
    """
    cells = collect_list(struct("month", "items", "list_size")).alias("cells")
    practices = practice_months.groupBy("practice_code").agg(
        F.sum("items").alias("total_items"), cells
    )
    practices = materialize(practices)
    months = sorted(
        practices.select(inline("cells")).agg(collect_set("month")).first()[0]
    )

    def add_index(cell: Column) -> Column:
        position = array_position(lit(months).cast("array<date>"), cell.month)
        return cell.withField("month_no", (position - 1).cast("int"))

    return materialize(
        practices.withColumn("cells", transform("cells", add_index))
    ), len(months)


def _fitted_cells(practices: DataFrame, log_factors: np.ndarray) -> DataFrame:
    """Compute expected items from the month factors, scaled to match each practice's total."""
    factors = literal_array(np.exp(log_factors))
    exposure = aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc + cell.list_size * factors[cell.month_no],
    )
    practice_factors = practices.withColumn("level", ratio("total_items", exposure))
    expected = col("level") * col("list_size") * factors[col("month_no")]
    return practice_factors.select("practice_code", "level", inline("cells")).select(
        "practice_code", "month", "month_no", "items", expected.alias("expected_items")
    )


def _solve_fixed_point(
    update_fn: Callable[[np.ndarray], tuple[np.ndarray, float]],
    estimate: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Run Anderson-accelerated fixed-point iteration until the update is below ``tolerance``.

    An extrapolation may overshoot or point in the wrong direction. If it lowers the likelihood, it
    is shrunk and reversed. Repeated backtracking leaves the plain update, which never lowers it.
    """
    updates = deque(maxlen=_ACCELERATION_HISTORY_SIZE)
    estimates = deque(maxlen=_ACCELERATION_HISTORY_SIZE)
    extrapolation = np.zeros_like(estimate)
    best = -np.inf
    for _ in range(max_passes):
        update, likelihood = update_fn(estimate + extrapolation)
        if (
            not likelihood >= best - 1e-12 * abs(best)
            and np.abs(extrapolation).max() > tolerance
        ):
            extrapolation /= -4
            continue
        estimate = estimate + extrapolation + update
        best = likelihood
        if np.abs(update).max(initial=0) < tolerance:
            return estimate
        updates.append(update)
        estimates.append(estimate)
        weights = np.linalg.lstsq(np.diff(updates, axis=0).T, update, rcond=None)[0]
        extrapolation = -weights @ np.diff(estimates, axis=0)
        extrapolation /= max(1.0, np.abs(extrapolation).max() / _MAX_EXTRAPOLATION_STEP)
    raise ArithmeticError(f"The month factors did not settle in {max_passes} passes")
