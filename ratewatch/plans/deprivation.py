"""Jobs that analyse prescribing by deprivation and by patient age and sex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators import deprivation
from ratewatch.operators.funnel import INNER_LIMITS, funnel
from ratewatch.plans import inputs
from ratewatch.sources.lookup import write_lookup
from ratewatch.sources.tables import read_table, read_tables
from ratewatch.workspace import materialize, resolve_output_folder


def deprivation_quintiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank LSOAs into quintiles and write the practice lookup used by the clean stage."""
    tables = read_tables(spark, data_dir, "practices", "lsoa_scores")
    quintiles = materialize(deprivation.deprivation_quintiles(*tables))
    write_lookup(quintiles, f"{resolve_output_folder(spark, output_dir)}/quintiles.csv")
    return quintiles


def rates_by_deprivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled antibacterial rate across deprivation quintiles."""
    lookup = read_table(spark, data_dir, "imd_lookup")
    return deprivation.rates_by_quintile(
        inputs.load_totals_per_month(spark, data_dir), lookup
    )


def funnel_within_deprivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier practices within each deprivation quintile rather than nationally."""
    totals = inputs.load_totals_per_month(spark, data_dir)
    enriched = deprivation.with_quintile(
        totals, read_table(spark, data_dir, "imd_lookup")
    )
    enriched = enriched.select(
        "practice_code", "imd_quintile", *totals.drop("practice_code").columns
    )
    return funnel(enriched, by=["imd_quintile"]).drop(*INNER_LIMITS)


def age_sex_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute items per 1,000 age- and sex-weighted patient units per practice and month."""
    return _load_weighted_months(spark, data_dir).drop("list_size")


def deprivation_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the crude and weighted rate gaps between the most and least deprived practices."""
    lookup = read_table(spark, data_dir, "imd_lookup")
    return deprivation.deprivation_gap(_load_weighted_months(spark, data_dir), lookup)


def age_sex_adjusted_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outlier flags before and after adjusting for patient age and sex."""
    return deprivation.adjusted_funnel(_load_weighted_months(spark, data_dir))


def inequality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each year's gradient across all deprivation quintiles as a slope and a ratio."""
    lookup = read_table(spark, data_dir, "imd_lookup")
    return deprivation.inequality_index(
        inputs.load_practice_months(spark, data_dir), lookup
    )


def _load_weighted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "population", "age_sex_weights")
    return deprivation.with_weighted_rate(
        inputs.load_practice_months(spark, data_dir), *tables
    )
