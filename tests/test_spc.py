from random import Random

import pytest

from ratewatch.operators import spc
from ratewatch.plans import inputs
from tests import brute_force
from tests.support import assert_same_rows, column, make_series_df

SPIKE = [10, 12, 10, 12, 10, 12, 10, 12, 10, 32]


def test_control_limits_use_mean_moving_range(spark):
    chart = spc.build_control_chart(make_series_df(spark, A=SPIKE))
    limits = chart.select("centre", "ucl", "lcl").distinct()
    assert_same_rows(limits, [(13.0, 13 + 2.66 * 38 / 9, 13 - 2.66 * 38 / 9)])
    assert column(chart, "signal") == [""] * 9 + ["high"]


def test_single_points_and_constant_series_never_signal(spark):
    chart = spc.build_control_chart(
        make_series_df(spark, single=[5], constant=[0.1] * 7)
    )
    assert set(column(chart, "signal")) == {""}
    assert chart.where("practice_code = 'single'").first().ucl is None


def test_baseline_limits_apply_only_to_later_points(spark):
    chart = spc.build_control_chart(
        make_series_df(spark, A=[*SPIKE, 25, 24, 1]), baseline_points=10
    )
    assert set(column(chart, "centre")) == {13}
    assert column(chart, "signal") == [""] * 10 + ["high", "", "low"]


def test_nine_points_on_one_side_signal_shift(spark):
    flagged = spc.apply_run_rules(make_series_df(spark, A=SPIKE))
    assert column(flagged, "shift") == ["down"] * 9 + [""]
    assert set(column(flagged, "trend")) == {""}
    assert set(
        column(spc.apply_run_rules(make_series_df(spark, A=SPIKE[1:])), "shift")
    ) == {""}


@pytest.mark.parametrize(
    "rates, trend",
    [
        ([1, 2, 3, None, 4, 5, 6], ["up"] * 6),
        ([1, 2, 3, 3, 4, 5, 6], [""] * 7),
        ([9, 1, 2, 3, 4, 5], [""] * 6),
        ([6, 5, 4, 3, 2, 1, 2, 3, 4, 5, 6], ["down"] * 5 + ["up"] * 6),
        ([1, 2, 3, 4, 5, 6, 5, 4, 3, 2, 1, 1], ["up"] * 6 + ["down"] * 5 + [""]),
    ],
)
def test_six_strictly_monotonic_points_signal_trend(spark, rates, trend):
    assert column(spc.apply_run_rules(make_series_df(spark, A=rates)), "trend") == trend


def test_cusum_detects_drift_within_control_limits_and_resets(spark):
    months = make_series_df(
        spark, drifting=[9, 11] * 6 + [12, 14] * 6, constant=[5] * 12 + [6]
    )
    assert "high" not in column(
        spc.build_control_chart(months, baseline_points=12).where("centre > 5"),
        "signal",
    )
    cusum = spc.compute_cusum(months)
    low_increment, high_increment = (
        (rate - 10) / (2 / 0.954) - 0.5 for rate in (12, 14)
    )
    expected_sums = [
        (i + 1) // 2 * low_increment + i // 2 * high_increment for i in range(1, 11)
    ]
    assert column(cusum, "upward") == pytest.approx(expected_sums + expected_sums[:2])
    assert column(cusum, "signal") == [""] * 9 + ["up", "", ""]


def test_cusum_distinguishes_small_shift_from_noise_and_data_entry_errors(spark):
    def compute_signal_rate(transform):
        rng = Random(11)
        rates = {
            f"P{i}": [transform(i, step, rng.gauss(50, 4)) for step in range(36)]
            for i in range(1500)
        }
        signals = spc.compute_cusum(make_series_df(spark, **rates)).where(
            "signal != ''"
        )
        return signals.select("practice_code").distinct().count() / len(rates)

    assert compute_signal_rate(lambda i, step, rate: rate) <= 0.05
    assert (
        compute_signal_rate(lambda i, step, rate: rate * (10 if step == i % 36 else 1))
        <= 0.05
    )
    assert compute_signal_rate(lambda i, step, rate: rate + 6 * (step >= 12)) >= 0.9


def assert_phases_match_brute_force(months):
    expected = []
    for code, rows in (
        months.toPandas().dropna().sort_values("month").groupby("practice_code")
    ):
        dates = list(rows.month)
        for i, (start, end, centre) in enumerate(
            brute_force.phases(list(rows.rate_per_1000)), 1
        ):
            expected.append(
                (code, i, dates[start], dates[end - 1], end - start, centre)
            )
    assert_same_rows(spc.split_into_phases(months), expected)
    return expected


def test_phases_match_brute_force_on_long_drifting_series(spark):
    rng = Random(3)
    rates = {
        f"P{i}": [
            step // (8 + i) * rng.choice([3, 4]) + rng.randrange(3)
            for step in range(1 + 4 * i)
        ]
        for i in range(40)
    }
    expected = assert_phases_match_brute_force(
        make_series_df(spark, flat=[0.1] * 40, **rates)
    )
    assert max(phase_no for _, phase_no, *_ in expected) > 3


def test_phases_match_brute_force_on_fixture_data(spark, any_dir):
    assert_phases_match_brute_force(inputs.load_practice_months(spark, any_dir))


def test_rejects_baseline_shorter_than_shift_run_length(spark):
    with pytest.raises(ValueError, match="baseline"):
        spc.split_into_phases(make_series_df(spark, A=SPIKE), baseline_points=5)
