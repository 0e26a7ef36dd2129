"""Data quality jobs that validate the input tables used to compute rates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from ratewatch.operators import quality
from ratewatch.plans import inputs
from ratewatch.sources.outputs import write_and_reload, write_csv, write_parquet
from ratewatch.sources.tables import create_local_df, read_table, read_tables
from ratewatch.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Join key between each lookup table and the prescribing table.
LOOKUP_KEY_COLUMNS = {
    "list_sizes": "practice_code",
    "imd_lookup": "practice_code",
    "practices": "practice_code",
    "drug_codes": "bnf_code",
}


def quarantine_prescribing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid prescribing rows with typed columns and quarantine the rest with a reason."""
    folder = resolve_output_folder(spark, output_dir)
    prescribing_df = read_table(spark, data_dir, "prescribing")
    write_parquet(quality.get_valid_rows(prescribing_df), f"{folder}/clean.parquet")

    observation = Observation()
    counts = [
        count_if(col("reason") == name).alias(name)
        for name in quality.REJECTION_REASONS
    ]
    rejected_df = quality.get_rejected_rows(prescribing_df).observe(
        observation, *counts
    )
    quarantined_df = write_and_reload(rejected_df, f"{folder}/quarantine.parquet")
    log.info("Quarantined rows by reason: %s", observation.get)
    report_df = create_local_df(
        spark, observation.get.items(), "reason string, n_rows bigint"
    )
    write_csv(report_df.coalesce(1), f"{folder}/quarantine_reasons.csv")
    return quarantined_df.select(*inputs.STANDARD_COLUMNS, "reason")


def list_size_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate list-size keys and count the extra rows that each adds to the tidy join."""
    list_sizes_df = read_table(spark, data_dir, "list_sizes")
    return quality.list_size_conflicts(
        inputs.antibacterials(spark, data_dir), list_sizes_df
    )


def list_size_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sudden list-size changes, from mergers or data entry errors, that distort rates."""
    return quality.list_size_jumps(read_table(spark, data_dir, "list_sizes"))


def denominator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's prescribing rows that match a valid list size, and the rest by reason."""
    list_sizes_df = read_table(spark, data_dir, "list_sizes")
    return quality.denominator_coverage(
        inputs.antibacterials(spark, data_dir), list_sizes_df
    )


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the practice and drug codes in prescribing that are missing from a lookup table."""
    lookups = {
        name: (read_table(spark, data_dir, name), key)
        for name, key in LOOKUP_KEY_COLUMNS.items()
    }
    return quality.unmatched_codes(read_table(spark, data_dir, "prescribing"), lookups)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which a practice had patients but no prescribing data."""
    return quality.reporting_gaps(
        *read_tables(spark, data_dir, "prescribing", "list_sizes")
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's cumulative data completeness by publication lag in months."""
    return quality.arrival_lag_profile(inputs.antibacterials(spark, data_dir))
