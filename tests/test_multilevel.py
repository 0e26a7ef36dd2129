import math

import numpy as np
import pytest

from ratewatch.models import multilevel
from ratewatch.plans.models import multilevel_rate_model
from ratewatch.sources.tables import create_local_df
from tests.support import assert_same_rows, make_input_df, make_series_df

VARIANCES = {"icb": 0.04, "pcn": 0.01, "practice": 0.02, "month": 0.03}
SUMMARY_SCHEMA = (
    "icb_code string, pcn_code string, practice_code string, n_months bigint, mean double, "
    "squares double"
)


def test_unit_effects_match_mixed_model_equations(spark):
    rng = np.random.default_rng(0)
    areas = [("A", "N1")] * 4 + [
        ("A", "N2"),
        ("B", "N1"),
        ("B", None),
        ("B", None),
        (None, None),
    ]
    practices = [(*area, f"P{i}") for i, area in enumerate(areas)]
    n_months = rng.integers(1, 30, len(areas))
    means = rng.normal(size=len(areas))
    units = list(dict.fromkeys(key[:depth] for key in practices for depth in (1, 2, 3)))
    levels = [multilevel.UNIT_LEVELS[len(unit) - 1] for unit in units]

    design = np.array(
        [[1, *(key[: len(unit)] == unit for unit in units)] for key in practices]
    )
    weighted_design_t = design.T * n_months / VARIANCES["month"]
    cov = np.linalg.inv(
        weighted_design_t @ design
        + np.diag([0, *(1 / VARIANCES[level] for level in levels)])
    )
    estimates = zip(
        levels, units, (cov @ weighted_design_t @ means)[1:], cov.diagonal()[1:]
    )
    expected = [
        (level, *(*unit, None, None)[:3], float(effect), math.sqrt(variance))
        for level, unit, effect, variance in estimates
    ]
    rows = [(*key, n, mean, 0.0) for key, n, mean in zip(practices, n_months, means)]
    effects_df = multilevel.unit_effects(
        create_local_df(spark, rows, SUMMARY_SCHEMA), VARIANCES
    )
    assert_same_rows(effects_df.drop("n_months"), expected)


def test_recovers_simulated_variances_with_nominal_interval_coverage(spark):
    rng = np.random.default_rng(1)
    true_effects = {}
    series = {}
    practice_rows = []

    def get_or_sample_effect(level, code):
        return true_effects.setdefault(code, rng.normal(0, math.sqrt(VARIANCES[level])))

    for i in range(6000):
        pcn_id = rng.integers(1500)
        codes = {"practice": f"P{i}", "pcn": f"N{pcn_id}", "icb": f"R{pcn_id % 300}"}
        level = sum(get_or_sample_effect(*unit) for unit in codes.items())
        noise = rng.normal(0, math.sqrt(VARIANCES["month"]), rng.integers(1, 12))
        series[codes["practice"]] = np.exp(
            4 + np.cos(np.arange(len(noise))) + level + noise
        )
        practice_rows.append(
            (codes["practice"], None, codes["pcn"], codes["icb"], None, None, None)
        )

    model_df = multilevel.multilevel_model(
        make_series_df(spark, **series),
        make_input_df(spark, "practices", practice_rows),
    )
    for level, units in model_df.toPandas().groupby("level"):
        assert units.level_variance.iloc[0] == pytest.approx(VARIANCES[level], rel=0.2)
        assert units.variance_share.iloc[0] == pytest.approx(
            VARIANCES[level] / 0.1, abs=0.05
        )
        true_ratios = np.exp(units[f"{level}_code"].map(true_effects))
        assert true_ratios.between(
            units.lower95, units.upper95
        ).mean() == pytest.approx(0.95, abs=0.03)


def test_single_practice_with_constant_rate_has_zero_effects(spark):
    model_df = multilevel.multilevel_model(
        make_series_df(spark, A=[5, 5]), make_input_df(spark, "practices", [])
    )
    assert_same_rows(
        model_df.select("rate_ratio", "std_error", "variance_share"),
        [(1.0, 0.0, None)] * 3,
    )


def test_every_level_covers_all_months_in_source_data(spark, any_dir):
    model_pdf = multilevel_rate_model(spark, any_dir).toPandas()
    assert model_pdf.groupby("level").n_months.sum().nunique() == 1
    assert model_pdf.rate_ratio.between(model_pdf.lower95, model_pdf.upper95).all()
    assert 0 < model_pdf.groupby("level").variance_share.first().sum() < 1
