"""Estimate each practice's expected items with a Poisson regression on case mix.

MLlib's Poisson regression always takes full Newton steps. A single high-leverage practice with an
extreme rate makes it diverge, sometimes silently, so this module uses damped steps instead. Each
iteration runs one aggregation over the practices.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from ratewatch.functions.rates import ratio
from ratewatch.functions.values import is_finite
from ratewatch.models.features import Standardiser, age_mix, linear_predictor

FEATURES = ("imd_score", "young", "old")

_MAX_ITERATIONS = 500
_MAX_STEP_SIZE = 5.0


def case_mix(
    totals: DataFrame,
    practices: DataFrame,
    lsoa_scores: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Return the practices with positive totals and no missing :data:`FEATURES`."""
    scores = practices.join(lsoa_scores.filter(is_finite("imd_score")), "lsoa_code")
    return (
        totals.filter((col("total_items") > 0) & (col("total_list_size") > 0))
        .join(scores, "practice_code")
        .join(age_mix(population), "practice_code")
        .select("practice_code", "total_items", "total_list_size", *FEATURES)
    )


def fit(df: DataFrame) -> dict[str, float]:
    """Fit maximum-likelihood coefficients of the log rate per patient. Materialise ``df`` first."""
    scaler = Standardiser.fit(df, FEATURES)
    coefficients = {}
    if scaler.n_rows:
        intercept, *slopes = _maximise_likelihood(
            df, [lit(1.0), *scaler.columns()]
        ).tolist()
        coefficients = scaler.unscale(intercept, slopes)
    return {term: coefficients.get(term, 0.0) for term in ("intercept", *FEATURES)}


def compare_to_expected(df: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Return each practice's ``expected_items`` and observed-to-expected ``ratio``."""
    expected = col("total_list_size") * exp(linear_predictor(coefficients))
    predictions = df.select(
        "practice_code", "total_items", expected.alias("expected_items")
    )
    return predictions.withColumn("ratio", ratio("total_items", "expected_items"))


def _maximise_likelihood(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Run Newton's method from the pooled rate, halving any step that lowers the likelihood."""
    items = col("total_items")
    list_size = col("total_list_size")
    total_items, total_patients = df.agg(F.sum(items), F.sum(list_size)).first()
    coefficients = np.zeros(len(columns))
    step = np.zeros(len(columns))
    coefficients[0], best_log_likelihood = np.log(total_items / total_patients), -np.inf

    log_rate = col("log_rate")
    expected = col("expected")
    agg_exprs = (
        F.sum(items * log_rate - expected),
        array(*(F.sum((items - expected) * column) for column in columns)),
        array(*(array(*(F.sum(expected * a * b) for a in columns)) for b in columns)),
    )
    for _ in range(_MAX_ITERATIONS):
        trial = coefficients + step
        predictor = sum(
            column * slope for column, slope in zip(columns, trial.tolist())
        )
        fitted = df.withColumns(
            {"log_rate": predictor, "expected": list_size * exp(predictor)}
        )
        log_likelihood, gradient, information = fitted.agg(*agg_exprs).first()
        if not log_likelihood >= best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step /= 2
            continue
        coefficients = trial
        best_log_likelihood = log_likelihood
        step = np.linalg.lstsq(information, gradient, rcond=None)[0]
        if step @ gradient < 1e-16 * total_items:
            return coefficients + step
        step /= max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
    raise ArithmeticError(
        f"The coefficients did not settle in {_MAX_ITERATIONS} passes"
    )
