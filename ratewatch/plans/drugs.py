"""Jobs that analyse prescribing by drug."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators import drugs
from ratewatch.operators.funnel import funnel
from ratewatch.operators.tidy import replace_null_markers
from ratewatch.operators.totals import aggregate_pooled_rate
from ratewatch.plans import inputs
from ratewatch.sources.tables import read_table, read_tables
from ratewatch.workspace import materialize


def oral_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select oral antibacterials, excluding antituberculosis and antileprotic drugs."""
    df = drugs.filter_measure_rows(
        *read_tables(spark, data_dir, "prescribing", "drug_codes")
    )
    df = replace_null_markers(df, inputs.STANDARD_COLUMNS)
    return df.select(*inputs.STANDARD_COLUMNS, "chemical")


def drug_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly items and cost to every drug code level, with each group's share."""
    return drugs.hierarchy_rollup(read_table(spark, data_dir, "prescribing"))


def broad_spectrum_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank each practice's yearly share of broad-spectrum antibacterials."""
    drug_codes = read_table(spark, data_dir, "drug_codes")
    return drugs.broad_spectrum_share(
        inputs.antibacterials(spark, data_dir), drug_codes
    )


def outlier_drug_drivers(
    spark: SparkSession, data_dir: str, n_classes: int = 3
) -> DataFrame:
    """Return each high outlier's top drug classes by excess, to help target stewardship."""
    list_sizes = read_table(spark, data_dir, "list_sizes")
    months, classes = drugs.aggregate_months_and_classes(
        inputs.antibacterials(spark, data_dir), list_sizes
    )
    return drugs.excess_by_class(
        classes, funnel(materialize(aggregate_pooled_rate(months))), n_classes
    )


def approx_drug_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of practices prescribing each drug, per year and overall."""
    return drugs.approx_practices_per_drug(read_table(spark, data_dir, "prescribing"))
