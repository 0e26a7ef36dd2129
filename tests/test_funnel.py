"""Test totals, funnel metrics and chart tables against hand-calculated results."""

import datetime as dt

import pytest

from ratewatch.operators import charts, totals
from ratewatch.operators.funnel import funnel
from ratewatch.operators.reviews import review_list
from ratewatch.plans import inputs
from ratewatch.sources.outputs import METRICS_SCHEMA
from ratewatch.sources.tables import create_local_df
from tests.support import assert_same_rows, column, month


def make_tidy_df(spark, rows):
    return create_local_df(
        spark,
        rows,
        "practice_code string, month string, items string, list_size string",
    )


def compute_metrics(spark, counts, **z_values):
    rows = [
        (code, "2024-01", str(items), str(size))
        for code, (items, size) in counts.items()
    ]
    return funnel(totals.practice_totals(make_tidy_df(spark, rows)), **z_values)


@pytest.fixture
def five_practices(spark):
    counts = {
        "A": (600, 4000),
        "B": (200, 4000),
        "C": (125, 1000),
        "D": (3, 40),
        "E": (10, 0),
    }
    return compute_metrics(spark, counts)


def test_control_limits_are_centred_on_unweighted_mean(five_practices):
    expected = [
        ("A", 600.0, 4000.0, 150.0, 100.0, 109.8, 90.2, 115.45, 84.55, "high"),
        ("B", 200.0, 4000.0, 50.0, 100.0, 109.8, 90.2, 115.45, 84.55, "low"),
        ("C", 125.0, 1000.0, 125.0, 100.0, 119.6, 80.4, 130.9, 69.1, ""),
        ("D", 3.0, 40.0, 75.0, 100.0, 198.0, 2.0, 254.5, -54.5, ""),
        ("E", 10.0, 0.0, None, 100.0, None, None, None, None, ""),
    ]
    assert_same_rows(five_practices, expected)


def test_review_list_reports_excess_items_over_mean_rate(five_practices):
    df = review_list(five_practices).select(
        "practice_code", "expected_items", "excess_items"
    )
    assert_same_rows(df, [("A", 400.0, 200.0), ("B", 400.0, -200.0)])


def test_funnel_points_are_ordered_by_list_size_then_code(five_practices):
    points = charts.funnel_series(five_practices)
    assert column(points, "practice_code", order_by="point_no") == [
        "E",
        "D",
        "C",
        "A",
        "B",
    ]
    assert_same_rows(charts.centre_line(five_practices), [(100.0,)])


def test_rate_equal_to_control_limit_is_not_flagged(spark):
    metrics_df = compute_metrics(spark, {"A": (125, 1000), "B": (75, 1000)}, z998=2.5)
    assert_same_rows(
        metrics_df.select("ucl998", "lcl998", "outlier"), [(125.0, 75.0, "")] * 2, 0
    )


def test_negative_mean_yields_null_limits_and_no_flag(spark):
    metrics_df = compute_metrics(spark, {"A": (-10, 1000)})
    assert_same_rows(
        metrics_df, [("A", -10.0, 1000.0, -10.0, -10.0, None, None, None, None, "")]
    )


def test_empty_input_yields_empty_metrics_with_full_schema(spark):
    metrics_df = compute_metrics(spark, {})
    assert metrics_df.collect() == []
    assert metrics_df.dtypes == create_local_df(spark, [], METRICS_SCHEMA).dtypes


def test_totals_drop_null_items_but_keep_denominator_for_unparseable_items(spark):
    rows = [
        ("A", "2024-01", "10", "1000"),
        ("A", "2024-02", None, "1000"),
        ("A", "2024-03", "abc", "1000"),
        ("A", "2024-04", "20", None),
        ("B", "2024-01", None, "500"),
        (None, "2024-01", "5", "100"),
    ]
    assert_same_rows(
        totals.practice_totals(make_tidy_df(spark, rows)), [("A", 30.0, 2000.0, 15.0)]
    )


def test_per_row_vs_per_month_denominators_and_monthly_means(spark):
    rows = [
        ("A", "2024-01", "10", "1000"),
        ("A", "2024-01", "30", "1000"),
        ("B", "2024-01", "60", "3000"),
    ]
    tidy_df = make_tidy_df(spark, rows)
    months_df = totals.practice_months(tidy_df, tidy_df)
    assert column(
        totals.practice_totals(tidy_df), "rate_per_1000", "practice_code"
    ) == [20, 20]
    assert column(
        totals.aggregate_pooled_rate(months_df), "rate_per_1000", "practice_code"
    ) == [40, 20]
    assert_same_rows(
        totals.practice_totals(tidy_df, totals.PER_MONTH),
        totals.aggregate_pooled_rate(months_df),
    )
    assert_same_rows(charts.trend_series(tidy_df), [(month(1), 20.0)])
    assert_same_rows(
        totals.monthly_totals(months_df), [(month(1), 2, 100.0, 4000.0, 25.0, 30.0)]
    )


def test_trend_is_ordered_by_month_and_excludes_null_rates_from_mean(spark):
    rows = [
        ("A", "2024-02", "5", "bad"),
        ("A", "2024-01-15", "7", "1000"),
        ("A", "2024-1", "10", "1000"),
        ("A", "202401", "5", "0"),
        ("A", "2024-13", "99", "1000"),
    ]
    trend = charts.trend_series(make_tidy_df(spark, rows)).collect()
    assert trend == [(month(1), 10.0), (dt.date(2024, 1, 15), 7.0), (month(2), None)]


def test_pre_join_aggregation_matches_post_join_aggregation(spark, awkward_dir):
    post_join_df = totals.practice_totals(inputs.tidy(spark, awkward_dir))
    assert_same_rows(inputs.load_totals_per_row(spark, awkward_dir), post_join_df)


def test_control_limits_are_nested_and_narrow_with_list_size(spark, sample_dir):
    points = charts.funnel_series(funnel(inputs.load_totals_per_row(spark, sample_dir)))
    points = points.dropna().orderBy("point_no").collect()
    assert all(
        p.lcl998 <= p.lcl95 <= p.centre_line <= p.ucl95 <= p.ucl998 for p in points
    )
    assert [p.ucl998 for p in points] == sorted(
        (p.ucl998 for p in points), reverse=True
    )
