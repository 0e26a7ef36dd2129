import math

import pytest

from ratewatch.definitions import build_definition_sql
from ratewatch.operators import series
from ratewatch.plans import trends
from tests import brute_force
from tests.support import assert_same_rows, column, month, query_duckdb, make_series_df


def test_rolling_window_does_not_expand_for_missing_months(spark):
    smoothed = series.with_rolling_rate(make_series_df(spark, A=[10, 20, None, 40, 50]))
    assert column(smoothed, "rolling_rate") == [10, 15, 30, 45]
    assert column(smoothed, "n_months") == [1, 2, 2, 2]


def test_year_on_year_compares_whole_years(spark):
    changes = series.compute_year_on_year(
        make_series_df(spark, A=[10] * 12 + [15] * 12)
    )
    ratios = column(changes, "ratio")
    assert ratios[:12] == [None] * 12
    assert ratios[-1] == pytest.approx(1.5)


def test_seasonal_adjustment_removes_pure_seasonality(spark):
    seasonal = [100 + 30 * math.cos(2 * math.pi * i / 12) for i in range(36)]
    adjusted = series.adjust_for_seasonality(make_series_df(spark, A=seasonal))
    assert column(adjusted, "adjusted_rate") == pytest.approx([100] * 36)


def test_seasonal_adjustment_skips_short_series(spark):
    adjusted = series.adjust_for_seasonality(make_series_df(spark, A=range(1, 13)))
    assert column(adjusted, "seasonal_index") == [1] * 12


def test_change_points_detect_step_and_break_ties_by_earliest_split(spark):
    months = make_series_df(
        spark, step=[10] * 8 + [None] + [20] * 7, flat=[5] * 15, short=[1] * 11
    )
    expected = [
        ("step", month(10), 8, 7, 10.0, 20.0),
        ("flat", month(7), 6, 9, 5.0, 5.0),
    ]
    assert_same_rows(series.detect_change_points(months), expected)


def test_all_zero_segment_has_mean_of_exactly_zero(spark):
    months = make_series_df(spark, A=[0.1 * i + 7 for i in range(7)] + [0] * 6)
    assert series.detect_change_points(months).first().mean_after == 0


def test_linear_trend_with_seasonality_is_fitted_exactly(spark):
    rates = [
        50 - 3 * i / 12 + 8 * math.sin(2 * math.pi * i / 12 + 1) for i in range(30)
    ]
    rates[4:9] = [None] * 5
    months = make_series_df(spark, falling=rates, flat=[7] * 18, short=[7] * 17)
    assert_same_rows(
        series.fit_trend_slopes(months),
        [("falling", 25, -3.0, 0.0), ("flat", 18, 0.0, 0.0)],
    )


def test_january_only_series_fits_slope_without_seasonality(spark):
    rates = [2 * (i // 12) if i % 12 == 0 else None for i in range(12 * 18)]
    assert_same_rows(
        series.fit_trend_slopes(make_series_df(spark, A=rates)), [("A", 18, 2.0, 0.0)]
    )


def test_trend_slopes_match_least_squares(spark, any_dir):
    months = query_duckdb(build_definition_sql("rated_months"), any_dir).groupby(
        "practice_code"
    )
    expected = [
        (
            code,
            len(rows),
            *brute_force.fit_trend(rows.month, rows.rate_per_1000.to_numpy()),
        )
        for code, rows in months
        if len(rows) >= 18
    ]
    assert_same_rows(trends.practice_trend_slopes(spark, any_dir), expected)
