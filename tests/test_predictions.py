"""Test forecasts and early warnings for holdout accuracy and data leakage."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ratewatch.definitions import build_definition_sql
from ratewatch.models import early_warning, forecast
from ratewatch.plans import inputs, models
from tests.support import (
    assert_same_rows,
    column,
    month,
    make_practice_months_df,
    query_duckdb,
    make_series_df,
)

HOLDOUT_START = dt.date(2024, 11, 1)


def triple_from_month(months, first_month):
    factor = when(col("month") >= first_month, 3).otherwise(1)
    tripled = {name: col(name) * factor for name in ("items", "rate_per_1000")}
    return months.withColumns(tripled).repartition(5)


def area_under_curve(scores, is_positive):
    pairwise_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_forecasts_outperform_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    months = query_duckdb(build_definition_sql("rated_months"), data_dir)
    history = (
        months[months.month < HOLDOUT_START]
        .sort_values("month")
        .groupby("practice_code")
    )
    last_rates = history.rate_per_1000.last()[history.size() >= 12]
    holdout = months[
        (months.month >= HOLDOUT_START) & months.practice_code.isin(last_rates.index)
    ]

    result = models.forecast_practice_rates(spark, data_dir).toPandas()
    assert_same_rows(
        result.values[:, :3],
        holdout[["practice_code", "month", "rate_per_1000"]].values,
    )
    error = (result.forecast_rate - result.actual_rate).abs().median()
    naive_error = (
        (result.practice_code.map(last_rates) - result.actual_rate).abs().median()
    )
    assert error < 0.8 * naive_error


def test_forecast_extrapolates_seasonality_and_handles_edge_cases(spark):
    seasonal = [100 + 30 * math.cos(2 * math.pi * i / 12) for i in range(36)]
    months = make_series_df(
        spark,
        wave=seasonal,
        zero=[0] * 36,
        negative=[-4] * 36,
        short=[None] * 23 + seasonal[23:],
    )
    forecasts = forecast.forecast_rates(months, month(35))
    expected = [("wave", month(m), seasonal[m - 1]) for m in (35, 36)]
    expected += [
        (code, month(m), 0.0) for code in ("zero", "negative") for m in (35, 36)
    ]
    assert_same_rows(forecasts, expected)


def test_holdout_data_does_not_leak_into_forecasts(spark, awkward_dir):
    months = inputs.load_practice_months(spark, awkward_dir)
    forecasts = forecast.forecast_rates(months, HOLDOUT_START).collect()
    assert forecasts and all(0 <= row.forecast_rate < math.inf for row in forecasts)
    assert_same_rows(
        forecast.forecast_rates(
            triple_from_month(months, HOLDOUT_START), HOLDOUT_START
        ),
        forecasts,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_risk_scores_meet_auc_and_brier_baselines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    years = (
        query_duckdb(build_definition_sql("oral_measure_funnel"), data_dir)
        .dropna()
        .set_index("practice_code")
    )
    prior, target = years[years.year == 2023].align(
        years[years.year == 2024], join="inner", axis=0
    )

    result = (
        models.predict_high_prescribers(spark, data_dir)
        .toPandas()
        .set_index("practice_code")
    )
    assert result.was_high.to_dict() == (target.outlier == "high").to_dict()
    assert result.risk.between(0, 1).all()
    baseline_auc = area_under_curve(prior.rate_per_1000, result.was_high)
    assert area_under_curve(result.risk, result.was_high) > baseline_auc - 0.02
    assert ((result.risk - result.was_high) ** 2).mean() < result.was_high.var(ddof=0)


def test_risk_scores_are_accurate_on_synthetic_practices(spark):
    rng = np.random.default_rng(2027)
    shape = (800, 36)
    sizes = rng.integers(1500, 15_000, (800, 1)) * np.ones(shape)
    drift = rng.normal(0, 0.02, shape).cumsum(axis=1)
    items = rng.poisson(sizes * 0.04 * np.exp(rng.normal(0, 0.2, (800, 1)) + drift))
    sizes *= rng.choice([1, 10, 0], shape, p=[0.97, 0.01, 0.02])
    rows = [
        (f"P{i}", month(m + 1), items[i, m], sizes[i, m]) for i, m in np.ndindex(shape)
    ]

    result = early_warning.backtest(
        make_practice_months_df(spark, rows), 2026
    ).toPandas()
    assert area_under_curve(result.risk, result.was_high) > 0.85
    assert ((result.risk - result.was_high) ** 2).mean() < 0.7 * result.was_high.var(
        ddof=0
    )


def test_target_year_does_not_leak_into_risk_scores(spark, any_dir):
    months = inputs.load_oral_practice_months(spark, any_dir)
    with_closures = months.where("month < '2024-01-01' OR hash(practice_code) > 0")
    perturbed = triple_from_month(with_closures, month(1))
    risks = (
        early_warning.predict_high_outlier_risk(
            early_warning.build_practice_year_features(df), 2024
        )
        for df in (months, perturbed)
    )
    assert_same_rows(*risks)


def test_risk_falls_back_to_constant_without_usable_training_data(spark):
    never_high = make_series_df(spark, A=[50] * 36, B=[51] * 36)
    assert (
        column(early_warning.backtest(never_high, 2026), "risk", "practice_code")
        == [0.25] * 2
    )
    assert (
        column(early_warning.backtest(never_high, 2025), "risk", "practice_code")
        == [0.5] * 2
    )
