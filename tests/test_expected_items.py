"""Verify that the case-mix and two-way expected-items models satisfy their score equations."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from ratewatch.definitions import build_definition_sql
from ratewatch.models import case_mix, two_way
from ratewatch.plans import inputs, models
from ratewatch.sources.tables import create_local_df
from tests.support import column, month, make_practice_months_df, query_duckdb

CASE_MIX_SCHEMA = (
    "practice_code string, total_items double, total_list_size double, imd_score double, "
    "young double, old double"
)


def test_case_mix_recovers_known_coefficients(spark):
    rng, rows = np.random.default_rng(0), []
    for i in range(200):
        list_size, imd_score, young, old = (
            rng.random(4) * [1e5, 60, 0.1, 0.2]
        ).tolist()
        rows.append(
            (
                f"P{i}",
                list_size * math.exp(-3 + 0.01 * imd_score + 2 * young - old),
                list_size,
                imd_score,
                young,
                old,
            )
        )
    coefficients = case_mix.fit(create_local_df(spark, rows, CASE_MIX_SCHEMA))
    assert coefficients == pytest.approx(
        {"intercept": -3, "imd_score": 0.01, "young": 2, "old": -1}
    )


@pytest.mark.parametrize(
    "features, expected",
    [
        ([(5.0, 0.1, 0.2)] * 3, [30, 30, 30]),
        ([(5.0, 0.0, 0.2), (5.0, 0.0, 0.2), (10.0, 0.0, 0.4)], [15, 15, 60]),
        ([(5.0, 0.1, 0.2), (9.0, 0.3, 0.1), (1.0, 0.2, 0.4)], [10, 20, 60]),
    ],
    ids=["constant", "collinear", "too few practices"],
)
def test_case_mix_handles_rank_deficient_features(spark, features, expected):
    rows = [
        (f"P{items}", items, 1000.0, *x)
        for items, x in zip([10.0, 20.0, 60.0], features)
    ]
    cases_df = create_local_df(spark, rows, CASE_MIX_SCHEMA)
    result_df = case_mix.compare_to_expected(cases_df, case_mix.fit(cases_df))
    assert column(result_df, "expected_items", "practice_code") == pytest.approx(
        expected
    )


def test_case_mix_converges_with_dominant_practice(spark):
    features = np.random.default_rng(1).random((5000, 3)) * [60, 0.1, 0.2]
    items = np.full(5000, 400.0)
    items[0], features[0] = 1e6, [59, 0.001, 0.002]
    rows = [(f"P{i:04d}", items[i], 1e4, *features[i]) for i in range(5000)]
    df = create_local_df(spark, rows, CASE_MIX_SCHEMA)
    expected_items = column(
        case_mix.compare_to_expected(df, case_mix.fit(df)),
        "expected_items",
        "practice_code",
    )
    design = np.column_stack([np.ones(5000), features])
    assert expected_items @ design == pytest.approx(items @ design, rel=1e-9)


@pytest.mark.parametrize(
    "n_practices, remote_size", [(6, 1.0), (50, 100.0), (3000, 1.0), (3000, 1e4)]
)
def test_case_mix_converges_with_extreme_outlier_rate(spark, n_practices, remote_size):
    rng = np.random.default_rng(n_practices)
    features = rng.random((n_practices, 3)) * [60, 0.1, 0.2]
    list_sizes = 10 ** rng.uniform(2, 6, n_practices)
    items = np.ceil(0.04 * list_sizes * rng.lognormal(0, 1, n_practices))
    items[0], list_sizes[0] = items.sum() / 2, remote_size
    rows = [
        (f"P{i:04d}", items[i], list_sizes[i], *features[i]) for i in range(n_practices)
    ]
    coefficients = case_mix.fit(create_local_df(spark, rows, CASE_MIX_SCHEMA))
    design = np.column_stack([np.ones(n_practices), features])
    expected_items = list_sizes * np.exp(design @ list(coefficients.values()))
    assert expected_items @ design == pytest.approx(items @ design, rel=1e-9)


def test_case_mix_satisfies_score_equations_on_source_data(spark, any_dir, tmp_path):
    cases = query_duckdb(
        f"""SELECT practice_code, total_items, total_list_size, 1 AS intercept, imd_score,
                   sum(patients * (age_band = '0-4')::INT) / sum(patients) AS young,
                   sum(patients * (age_band = '75+')::INT) / sum(patients) AS old
            FROM ({build_definition_sql("totals_by_month")})
            JOIN practices USING (practice_code) JOIN lsoa_scores USING (lsoa_code)
            JOIN population USING (practice_code)
            WHERE total_items > 0 AND total_list_size > 0 AND isfinite(imd_score) AND patients > 0
            GROUP BY ALL ORDER BY practice_code""",
        any_dir,
    )
    result_df = models.case_mix_model(spark, any_dir, str(tmp_path))
    coefficients = dict(
        spark.read.parquet(str(tmp_path / "coefficients.parquet")).collect()
    )
    design = cases[list(coefficients)].to_numpy()
    expected = cases.total_list_size.to_numpy() * np.exp(
        design @ list(coefficients.values())
    )
    assert column(result_df, "practice_code", "practice_code") == list(
        cases.practice_code
    )
    assert column(result_df, "expected_items", "practice_code") == pytest.approx(
        expected, rel=1e-9
    )
    assert expected @ design == pytest.approx(
        cases.total_items.to_numpy() @ design, rel=1e-9
    )


def assert_matches_two_way_fit(practice_months_df, **options):
    observed = practice_months_df.where("items > 0 AND list_size > 0").toPandas()
    fit = (
        two_way.practice_month_effects(practice_months_df, **options)
        .toPandas()
        .merge(observed)
    )
    assert len(fit) == len(observed)
    for group_col in ("practice_code", "month"):
        sums = fit.groupby(group_col)[["items", "expected_items"]].sum()
        assert list(sums.expected_items) == pytest.approx(list(sums["items"]), rel=1e-9)
    log_rates = np.log(fit.expected_items / fit.list_size).to_numpy()
    design = np.hstack(
        [pd.get_dummies(fit[name], dtype=float) for name in ("practice_code", "month")]
    )
    assert design @ np.linalg.lstsq(design, log_rates)[0] == pytest.approx(
        log_rates, abs=1e-9
    )


def test_two_way_fit_on_source_data(spark, any_dir):
    assert_matches_two_way_fit(inputs.load_practice_months(spark, any_dir))


def test_two_way_fit_with_sparse_month_overlap(spark):
    rng = np.random.default_rng(2)
    rows = [
        (f"P{i}", month(i + offset), rng.integers(1, 500), rng.integers(100, 9000))
        for i in [*range(1, 13), 40, 90_000]
        for offset in range(2)
    ]
    assert_matches_two_way_fit(make_practice_months_df(spark, rows), max_passes=100)


def test_month_factors_converge_on_sparse_data_with_dominant_practice():
    def scaling_step(items, list_sizes, log_factors):
        expected = list_sizes * np.exp(log_factors)
        expected *= items.sum(axis=1, keepdims=True) / expected.sum(
            axis=1, keepdims=True
        )
        log_likelihood = items[items > 0] @ np.log(expected[items > 0])
        return np.log(items.sum(axis=0) / expected.sum(axis=0)), log_likelihood

    rng = np.random.default_rng(0)
    for _ in range(300):
        is_observed = rng.random((rng.integers(10, 80), rng.integers(3, 13))) < 0.15
        is_observed = is_observed[is_observed.any(axis=1)][:, is_observed.any(axis=0)]
        items, list_sizes = (
            10 ** rng.uniform(0, 4, (2, *is_observed.shape)) * is_observed
        )
        items[:1] *= 1e7
        step = partial(scaling_step, items, list_sizes)
        log_factors = two_way._solve_fixed_point(
            step, np.zeros(items.shape[1]), 1e-11, 1000
        )
        assert step(log_factors)[0] == pytest.approx(0, abs=1e-10)
