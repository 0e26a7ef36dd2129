import math
from random import Random

import pytest

from ratewatch.operators import robust_funnels
from ratewatch.operators.funnel import funnel
from ratewatch.operators.totals import with_rate
from ratewatch.plans import funnels, inputs
from ratewatch.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows


def make_totals_df(spark, rows):
    return with_rate(
        create_local_df(
            spark,
            rows,
            "practice_code string, total_items double, total_list_size double",
        )
    )


def collect_sample_totals(spark, data_dir):
    return inputs.load_totals_per_month(spark, data_dir).drop("rate_per_1000").collect()


def generate_skewed_totals():
    rng = Random(5)
    sizes = [10 ** rng.uniform(1, 4) for _ in range(400)]
    return [
        (f"P{i}", size * rng.lognormvariate(-2, 0.6), size)
        for i, size in enumerate(sizes)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        generate_skewed_totals(),
        [("all", 100.0, 1e5), ("outside", 9000.0, 1e5), ("unrated", 5.0, 0.0)],
        [("negative", -900.0, 1000.0), ("mean", 10.0, 1000.0)],
        [("turns", -0.02, 1.0), ("negative", -0.03, 1.0), ("later", 5e4, 1e5)],
        [("no", 0.0, 1000.0), ("items", 0.0, 10.0)],
    ],
    ids=lambda rows: rows[0][0],
)
def test_trimmed_funnel_matches_brute_force(spark, rows):
    trimmed = robust_funnels.compute_trimmed_funnel(make_totals_df(spark, rows))
    assert_same_rows(
        trimmed.drop("total_items", "total_list_size"), brute_force.trimmed_funnel(rows)
    )


def test_trimmed_funnel_job_matches_brute_force(spark, any_dir):
    expected = brute_force.trimmed_funnel(collect_sample_totals(spark, any_dir))
    assert_same_rows(funnels.trimmed_funnel(spark, any_dir), expected)


def log_transform_p_values(rows):
    return [(*row[:3], math.log(row[3]), math.log(row[4]), row[5]) for row in rows]


def test_exact_poisson_matches_brute_force(spark):
    rows = [
        *generate_skewed_totals(),
        ("none", 0.0, 30.0),
        ("negative", -1.0, 30.0),
        ("unrated", 4.0, 0.0),
    ]
    actual = robust_funnels.exact_poisson_test(make_totals_df(spark, rows))
    actual = actual.drop("total_list_size", "rate_per_1000", "mean_rate").collect()
    assert_same_rows(
        log_transform_p_values(actual),
        log_transform_p_values(brute_force.exact_poisson_test(rows)),
    )


def test_exact_poisson_job_matches_brute_force(spark, any_dir):
    expected = brute_force.exact_poisson_test(collect_sample_totals(spark, any_dir))
    actual = funnels.exact_poisson_outliers(spark, any_dir).collect()
    assert_same_rows(log_transform_p_values(actual), log_transform_p_values(expected))


def test_limits_do_not_narrow_for_underdispersed_data(spark):
    totals = make_totals_df(
        spark, [(f"P{i}", 100.0 + i % 2, 1000.0) for i in range(20)]
    )
    columns = "practice_code", "ucl998", "lcl998", "outlier"
    adjusted = robust_funnels.overdispersed_funnel(totals)
    assert adjusted.first().phi < 1
    assert_same_rows(adjusted.select(*columns), funnel(totals).select(*columns))


@pytest.mark.parametrize(
    "test", [robust_funnels.overdispersed_funnel, robust_funnels.exact_poisson_test]
)
def test_returns_no_rows_when_mean_is_not_positive(spark, test):
    assert (
        test(make_totals_df(spark, [("A", 5.0, 100.0), ("B", -5.0, 100.0)])).collect()
        == []
    )
