"""Check that approximate aggregations stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ratewatch.definitions import build_definition_sql
from ratewatch.operators.areas import yearly_rate_percentiles
from ratewatch.operators.drugs import approx_practices_per_drug
from ratewatch.plans import areas, drugs
from tests.support import assert_same_rows, make_input_df, month, query_duckdb


def test_rate_quantiles_are_within_one_percent_rank_error(spark, any_dir):
    groups = {}
    for row in query_duckdb(
        build_definition_sql("months_by_area"), any_dir
    ).itertuples():
        groups.setdefault((row.level, row.icb_code, row.month.year), []).append(
            row.rate_per_1000
        )
    quantiles = areas.approx_rate_quantiles(spark, any_dir).collect()
    expected = [
        (*key, p, len(rates))
        for key, rates in groups.items()
        for p in (5, 25, 50, 75, 95)
    ]
    assert_same_rows([quantile[:5] for quantile in quantiles], expected)
    for quantile in quantiles:
        rates, fraction = np.array(groups[quantile[:3]]), quantile.percentile / 100
        assert (rates < quantile.rate_per_1000).sum() <= (fraction + 0.01) * len(
            rates
        ) + 1
        assert (rates > quantile.rate_per_1000).sum() <= (1.01 - fraction) * len(
            rates
        ) + 1


def test_rate_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    months = spark.range(200_000).select(
        col("id").cast("string").alias("practice_code"),
        lit(month(1)).alias("month"),
        (col("id") * 7919 % 200_000 / 2000).alias("rate_per_1000"),
    )
    for quantile in yearly_rate_percentiles(
        months, make_input_df(spark, "practices", [])
    ).collect():
        assert quantile.rate_per_1000 == pytest.approx(quantile.percentile, abs=0.2)


def test_drug_reach_approximates_exact_distinct_counts(spark, any_dir):
    prescribing = query_duckdb(build_definition_sql("parsed_prescribing"), any_dir)
    groups = {}
    for row in prescribing.dropna(
        subset=["bnf_code", "practice_code", "first_day"]
    ).itertuples():
        for year in (row.first_day.year, None):
            groups.setdefault((row.bnf_code, year), []).append(row.practice_code)
    reach = drugs.approx_drug_reach(spark, any_dir).collect()
    assert_same_rows(
        [row[:3] for row in reach],
        [(*key, len(codes)) for key, codes in groups.items()],
    )
    for row in reach:
        assert row.n_practices == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )


def test_high_cardinality_drug_reach_ignores_duplicates_and_row_order(spark):
    df = spark.range(120_000).select(
        (col("id") % 60_000).cast("string").alias("practice_code"),
        when(col("id") < 90_000, "2023-05").otherwise("2024-05").alias("month"),
        lit("0501").alias("bnf_code"),
    )
    counts_by_year = {
        row.year: row.n_practices for row in approx_practices_per_drug(df).collect()
    }
    with_duplicates = approx_practices_per_drug(df.union(df).repartition(13)).collect()
    assert counts_by_year == pytest.approx(
        {2023: 60_000, 2024: 30_000, None: 60_000}, rel=0.05
    )
    assert {row.year: row.n_practices for row in with_duplicates} == counts_by_year
