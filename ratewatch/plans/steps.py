"""Intermediate steps of the main calculation, for tracing how a result was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ratewatch.functions.months import parse_date
from ratewatch.functions.rates import poisson_se
from ratewatch.functions.values import parse_number
from ratewatch.operators import charts, funnel, tidy, totals
from ratewatch.operators.drugs import filter_measure_rows
from ratewatch.plans import inputs
from ratewatch.plans.project import Project
from ratewatch.sources.lookup import read_lookup, write_lookup
from ratewatch.sources.outputs import read_csv, write_csv
from ratewatch.sources.tables import create_local_df, read_table
from ratewatch.workspace import resolve_output_folder


def rows_with_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prescribing rows that pass the antibacterial filter."""
    return tidy.replace_null_markers(
        inputs.antibacterials(spark, data_dir).select(*inputs.STANDARD_COLUMNS)
    )


def rows_without_excluded_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return antibacterial rows for all routes, excluding the tuberculosis and leprosy classes."""
    measure_df = filter_measure_rows(read_table(spark, data_dir, "prescribing"))
    return tidy.replace_null_markers(measure_df.select(*inputs.STANDARD_COLUMNS))


def rows_with_list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the antibacterial rows to the list sizes only."""
    list_sizes_df = read_table(spark, data_dir, "list_sizes")
    return tidy.join_list_size(rows_with_code_prefix(spark, data_dir), list_sizes_df)


def rows_with_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The antibacterial rows joined to the deprivation lookup alone."""
    lookup_df = read_table(spark, data_dir, "imd_lookup")
    return tidy.join_deprivation(rows_with_code_prefix(spark, data_dir), lookup_df)


def tidy_rows_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tidy rows with non-null ``items``."""
    return totals.drop_null_items(_load_narrow_tidy(spark, data_dir))


def number_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct string in the tidy count columns, its parsed value and its row count."""
    raw_df = _load_narrow_tidy(spark, data_dir).unpivot(
        [], list(totals.COUNT_COLUMNS), "column_name", "text"
    )
    counts_df = raw_df.groupBy("column_name", "text").agg(count("*").alias("n_rows"))
    return counts_df.withColumn("number", parse_number("text"))


def month_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct month string in prescribing, its parsed date and its row count."""
    raw_df = tidy.replace_null_markers(
        read_table(spark, data_dir, "prescribing").select("month")
    )
    counts_df = raw_df.groupBy("month").agg(count("*").alias("n_rows"))
    return counts_df.withColumn("parsed_month", parse_date("month"))


def tidy_rows_as_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregation input, with unparseable values and missing list sizes set to 0."""
    return totals.fill_missing_counts(
        totals.parse_counts(tidy_rows_with_items(spark, data_dir))
    )


def tidy_row_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tidy rows with the row-level rates that the trend chart averages."""
    return charts.with_row_rate(_load_narrow_tidy(spark, data_dir))


def monthly_mean_of_practice_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national trend as a mean over practices rather than over prescribing rows."""
    return charts.monthly_mean_rate(inputs.load_practice_months(spark, data_dir))


def practice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum items and list sizes by practice and compute the rate."""
    return inputs.load_totals_per_row(spark, data_dir)


def mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of the practice rates."""
    return practice_totals(spark, data_dir).agg(funnel.mean_rate().alias("mean_rate"))


def totals_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean rate to each practice's totals."""
    return funnel.with_mean_rate(practice_totals(spark, data_dir))


def standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each practice's Poisson standard error ``se`` at the mean rate."""
    se = poisson_se("mean_rate", "total_list_size")
    return totals_with_mean(spark, data_dir).withColumn("se", se)


def control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each practice's 95% and 99.8% control limits."""
    return funnel.with_limits(totals_with_mean(spark, data_dir))


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the practice metrics as one lazy plan, without writing intermediate outputs."""
    return funnel.with_outlier(control_limits(spark, data_dir))


def centre_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of the funnel chart's centre line."""
    return charts.centre_line(totals_with_mean(spark, data_dir))


def metrics_without_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics without list sizes or lookups, giving item totals but no rates or flags."""
    return funnel.funnel(
        totals.practice_totals(
            tidy.build_tidy_rows(inputs.antibacterials(spark, data_dir))
        )
    )


def tidy_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tidy table as CSV and read it back."""
    tidy_df = inputs.tidy(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/tidy_export.csv"
    write_csv(tidy_df, path)
    return read_csv(spark, path, tidy_df.schema)


def lookup_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deprivation lookup as CSV and return what the clean stage reads from it."""
    path = f"{resolve_output_folder(spark, output_dir)}/lookup_export.csv"
    write_lookup(read_table(spark, data_dir, "imd_lookup"), path)
    return read_lookup(spark, path)


def stage_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tidy, metrics and chart tables from the history tables and return row counts."""
    folder = resolve_output_folder(spark, output_dir)
    project = Project(spark, folder, tidy=f"{folder}/tidy.parquet")
    counts = project.store_tidy(inputs.tidy(spark, data_dir))
    counts |= project.analysis() | project.figures()
    return create_local_df(spark, counts.items(), "stage string, n_rows bigint")


def _load_narrow_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.tidy(spark, data_dir).select(*inputs.STANDARD_COLUMNS, "list_size")
