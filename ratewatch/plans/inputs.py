"""Intermediate DataFrames shared across jobs. All are lazily evaluated."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators import totals
from ratewatch.operators.drugs import filter_measure_rows
from ratewatch.operators.tidy import filter_antibacterial_rows, build_tidy_rows
from ratewatch.sources.filesystem import MissingInputError
from ratewatch.sources.tables import (
    SCHEMAS,
    create_local_df,
    read_drug_rows,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)

STANDARD_COLUMNS = ("practice_code", "month", "bnf_code", "items")


def antibacterials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prescribing rows for antibacterial drugs."""
    return filter_antibacterial_rows(read_drug_rows(spark, data_dir))


def load_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load list sizes and the quintile lookup, which is optional as rates do not require it."""
    list_sizes = read_table(spark, data_dir, "list_sizes")
    try:
        return list_sizes, read_table(spark, data_dir, "imd_lookup")
    except MissingInputError:
        log.warning("Going on without quintiles: %s has no imd_lookup", data_dir)
        return list_sizes, create_local_df(spark, [], SCHEMAS["imd_lookup"])


def tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the antibacterial rows to their list sizes and quintiles."""
    return build_tidy_rows(
        antibacterials(spark, data_dir).drop("received_at"),
        *load_lookups(spark, data_dir),
    )


def load_totals_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load practice totals and rates, counting the list size once per tidy row."""
    list_sizes, lookup = load_lookups(spark, data_dir)
    key_sums = totals.aggregate_by_join_key(antibacterials(spark, data_dir), list_sizes)
    return totals.practice_totals_from_key_sums(key_sums, lookup)


def load_practice_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load practice-month aggregates for all antibacterials."""
    list_sizes = read_table(spark, data_dir, "list_sizes")
    return totals.practice_months(antibacterials(spark, data_dir), list_sizes)


def load_oral_practice_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load practice-month aggregates for the oral antibacterial measure."""
    oral_prescribing = filter_measure_rows(
        *read_tables(spark, data_dir, "prescribing", "drug_codes")
    )
    return totals.practice_months(
        oral_prescribing, read_table(spark, data_dir, "list_sizes")
    )


def load_totals_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load practice totals and rates, counting the list size once per month."""
    return totals.aggregate_pooled_rate(load_practice_months(spark, data_dir))
