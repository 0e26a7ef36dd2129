"""Headline metrics over the prescribing history, with the list size counted per drug row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators import reviews
from ratewatch.operators.funnel import funnel
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY, build_tidy_rows_with_totals
from ratewatch.operators.totals import COUNT_COLUMNS
from ratewatch.plans import inputs
from ratewatch.plans.project import TREND_SCHEMA, Project
from ratewatch.sources.outputs import write_and_reload, write_tidy
from ratewatch.sources.tables import create_local_df, read_table
from ratewatch.workspace import materialize, resolve_output_folder


def build_tidy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tidy table: antibacterial rows joined to list size and deprivation quintile."""
    return write_and_reload(
        inputs.tidy(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/tidy.parquet",
    )


def practice_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tidy: str | None = None,
) -> DataFrame:
    """Write each practice's items per 1,000 patients, with funnel limits and an outlier flag.

    ``tidy`` is the path to an existing tidy table. If omitted, one is built from the history.
    """
    project = _build_tidy_project(spark, data_dir, output_dir, tidy)
    project.analysis()
    return project.read_metrics()


def trend_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tidy: str | None = None,
) -> DataFrame:
    """Write the national trend chart data: the mean drug-row rate per month.

    See :func:`practice_metrics` for ``tidy``. If the tidy table does not exist, the trend is
    skipped and an empty DataFrame is returned.
    """
    project = _build_tidy_project(spark, data_dir, output_dir, tidy)
    if not project.trend_figure():
        return create_local_df(spark, [], TREND_SCHEMA)
    return project.read_trend()


def funnel_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the funnel chart data: points, limits and centre line, ordered by size."""
    project = Project(spark, resolve_output_folder(spark, output_dir))
    project.store_metrics(inputs.load_totals_per_row(spark, data_dir))
    project.funnel_figure()
    return project.read_funnel()


def tidy_with_practice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the practice's total list size, as reported in the metrics, to each tidy row."""
    prescribing = inputs.antibacterials(spark, data_dir).select(
        *inputs.STANDARD_COLUMNS
    )
    return build_tidy_rows_with_totals(
        prescribing, *inputs.load_lookups(spark, data_dir)
    )


def outlier_review_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flagged practices with their expected and excess items."""
    review_list = reviews.review_list(
        funnel(materialize(inputs.load_totals_per_row(spark, data_dir)))
    )
    return write_and_reload(
        review_list, f"{resolve_output_folder(spark, output_dir)}/review_list.parquet"
    )


def icb_manager_brief(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a regional summary of outlier counts, excess items and review priorities."""
    metrics = funnel(materialize(inputs.load_totals_per_row(spark, data_dir)))
    summary = reviews.summarise_outliers_by_region(
        metrics, read_table(spark, data_dir, "practices")
    )
    return write_and_reload(
        summary, f"{resolve_output_folder(spark, output_dir)}/manager_brief.parquet"
    )


def _build_tidy_project(
    spark: SparkSession, data_dir: str, output_dir: str | None, tidy: str | None
) -> Project:
    """Create a project from the given tidy table, or stage one with only the required columns."""
    work_dir = resolve_output_folder(spark, output_dir)
    if tidy is None:
        tidy = f"{work_dir}/staging/tidy.parquet"
        write_tidy(
            inputs.tidy(spark, data_dir).select(*PRACTICE_MONTH_KEY, *COUNT_COLUMNS),
            tidy,
        )
    return Project(spark, work_dir, tidy=tidy)
