import numpy as np
import pytest

from ratewatch.models import flag_effect
from ratewatch.plans import inputs
from ratewatch.plans.models import improvement_after_flagging
from ratewatch.sources.tables import read_tables
from ratewatch.workspace import materialize
from tests.support import make_input_df, make_series_df


@pytest.mark.parametrize("true_effect", [0.0, -0.1])
def test_separates_simulated_effect_from_regression_to_the_mean(spark, true_effect):
    rng, n_practices = np.random.default_rng(0), 8000
    seasonality = np.exp(0.3 * np.cos(np.arange(12) * np.pi / 6))
    log_baseline = rng.normal(5, 0.15, (n_practices, 1))
    year1, year2 = (
        np.exp(log_baseline + rng.normal(0, 0.15, (n_practices, 1))) * seasonality
        for _ in range(2)
    )
    rates = year1.mean(axis=1)
    year2[rates > rates.mean() + 3.09 * np.sqrt(rates.mean() / 12)] *= np.exp(
        true_effect
    )
    months_df = make_series_df(
        spark, **{f"P{i}": [*year1[i], *(0.9 * year2[i])] for i in range(n_practices)}
    )

    empty_case_mix = (
        make_input_df(spark, name, []) for name in ("imd_lookup", "population")
    )
    follow_ups = materialize(
        flag_effect.build_follow_ups(materialize(months_df), *empty_case_mix)
    )
    estimate = (
        flag_effect.estimate_flag_effect(follow_ups).filter("flag_year = 2024").first()
    )
    assert estimate.naive_effect < true_effect - 0.1
    assert estimate.lower95 < true_effect < estimate.upper95
    assert estimate.std_error < 0.01


def test_pooled_estimate_matches_weighted_least_squares_with_clustered_std_error(
    spark, sample_dir
):
    dfs = read_tables(spark, sample_dir, "imd_lookup", "population")
    follow_ups = flag_effect.build_follow_ups(
        inputs.load_practice_months(spark, sample_dir), *dfs
    )
    in_band = follow_ups.filter("abs(margin) < 0.75")
    rows = in_band.select(
        "practice_code", "change", "margin", *flag_effect.regressors()
    ).collect()
    codes, change, margin, *regressors = map(np.array, zip(*rows))
    design = np.column_stack(regressors)
    sqrt_weights = np.sqrt(1 - np.abs(margin) / 0.75)
    weighted_pinv = (
        np.linalg.pinv(design * sqrt_weights[:, None], rcond=1e-9) * sqrt_weights
    )
    influence = weighted_pinv[-1] * (change - design @ weighted_pinv @ change)
    cluster_sums = np.array([influence[codes == code].sum() for code in set(codes)])
    dof_correction = len(cluster_sums) / (
        len(cluster_sums) - np.linalg.matrix_rank(design)
    )

    pooled = (
        improvement_after_flagging(spark, sample_dir)
        .filter("flag_year IS NULL")
        .first()
    )
    assert pooled.effect == pytest.approx(weighted_pinv[-1] @ change)
    assert pooled.std_error == pytest.approx(
        np.sqrt((cluster_sums**2).sum() * dof_correction)
    )


def test_returns_counts_without_estimate_for_too_few_practices(spark, awkward_dir):
    rows = (
        improvement_after_flagging(spark, awkward_dir)
        .filter("flag_year IS NOT NULL")
        .collect()
    )
    assert sorted(row.flag_year for row in rows) == [2022, 2023]
    assert all(row.n_unflagged > 0 and row.effect is None for row in rows)
