"""Jobs that process delivered CSV files, from landing to the full pipeline run.

Each job lands the files stored in ``raw_files`` and ``raw_lines``, then reads from the landing
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators import audits
from ratewatch.plans.inputs import STANDARD_COLUMNS
from ratewatch.plans.project import Project
from ratewatch.sources.delivery import DETAIL_COLUMNS, Delivery, profile_columns
from ratewatch.sources.landing import Publisher, land_listed_files
from ratewatch.sources.lookup import read_lookup
from ratewatch.sources.manifest import Entry, read_manifest
from ratewatch.sources.outputs import write_and_reload
from ratewatch.sources.tables import (
    create_local_df,
    read_table,
    read_tables,
    table_path,
)
from ratewatch.workspace import resolve_output_folder


def load_publisher(spark: SparkSession, data_dir: str) -> Publisher:
    return Publisher(*read_tables(spark, data_dir, "raw_files", "raw_lines"))


def load_manifest_entries(spark: SparkSession, data_dir: str) -> list[Entry]:
    return read_manifest(spark, table_path(data_dir, "manifest"))


def land_delivery(
    spark: SparkSession, data_dir: str, work_dir: str, file_type: str | None = None
) -> Delivery:
    """Land and validate the files in the manifest, optionally filtered by ``file_type``."""
    entries = [
        entry
        for entry in load_manifest_entries(spark, data_dir)
        if file_type in (None, entry.type)
    ]
    load_publisher(spark, data_dir).land(
        f"{work_dir}/raw", {entry.file_name for entry in entries}
    )
    return Delivery(
        spark, entries, f"{work_dir}/raw", staging_dir=f"{work_dir}/staging"
    )


def build_project(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Project:
    return Project(
        spark,
        work_dir=resolve_output_folder(spark, output_dir),
        manifest=table_path(data_dir, "manifest"),
        lookup=table_path(data_dir, "imd_lookup"),
        publisher=load_publisher(spark, data_dir),
        mirror=True,
        practices=table_path(data_dir, "practices"),
    )


def land_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land every file in the manifest in the raw directory and report each entry's status."""
    raw_dir = f"{resolve_output_folder(spark, output_dir)}/raw"
    entries = load_manifest_entries(spark, data_dir)
    return land_listed_files(load_publisher(spark, data_dir), entries, raw_dir)


def file_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each file's columns, with standard names and completeness.

    Use this to detect schema drift before loading.
    """
    work_dir = resolve_output_folder(spark, output_dir)
    load_publisher(spark, data_dir).land(f"{work_dir}/raw")
    return profile_columns(spark, f"{work_dir}/raw", staging_dir=f"{work_dir}/staging")


def file_load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the load status, failure reason and row count for each manifest entry."""
    work_dir = resolve_output_folder(spark, output_dir)
    return write_and_reload(
        land_delivery(spark, data_dir, work_dir).report(),
        f"{work_dir}/load_report.parquet",
    )


def load_prescribing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the prescribing files (all drug chapters) into a table with standard column names."""
    work_dir = resolve_output_folder(spark, output_dir)
    prescribing = land_delivery(spark, data_dir, work_dir, "prescribing").prescribing(
        DETAIL_COLUMNS
    )
    output_df = prescribing.select("entry_no", *STANDARD_COLUMNS, *DETAIL_COLUMNS)
    return write_and_reload(output_df, f"{work_dir}/loaded_prescribing.parquet")


def load_list_size_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the list-size files into one table of practice, month and list size."""
    work_dir = resolve_output_folder(spark, output_dir)
    list_sizes = land_delivery(spark, data_dir, work_dir, "list_size").list_sizes()
    return write_and_reload(list_sizes, f"{work_dir}/loaded_list_sizes.parquet")


def build_tidy_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tidy table from the files in the manifest and return its standard columns."""
    project = build_project(spark, data_dir, output_dir)
    project.publisher.land(project.path("raw"))
    project.run(["clean"])
    return project.read_tidy().select(*STANDARD_COLUMNS, "list_size", "imd_quintile")


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ingest, clean, analysis and figures stages and return the stored metrics."""
    project = build_project(spark, data_dir, output_dir)
    project.run()
    return project.read_metrics()


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: stop after the clean stage, resume, and report the reused outputs."""
    work_dir = resolve_output_folder(spark, output_dir)
    build_project(spark, data_dir, work_dir).run(["ingest", "clean"])
    report = build_project(spark, data_dir, work_dir).run(resume=True)
    tables = [output for output in report if not output.name.endswith("_report")]
    rows = [(output.name, output.n_rows, output.reused) for output in tables]
    return create_local_df(spark, rows, "stage string, n_rows bigint, reused boolean")


def reconcile_reissued_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every practice, month and drug whose item count a reissued month would change."""
    delivery = land_delivery(
        spark, data_dir, resolve_output_folder(spark, output_dir), "prescribing"
    )
    history = read_table(spark, data_dir, "prescribing")
    return audits.reissue_changes(history, delivery.prescribing(extras={}))


def trace_metrics_to_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace practice totals to source files, showing where rows were dropped or duplicated."""
    delivery = land_delivery(spark, data_dir, resolve_output_folder(spark, output_dir))
    lookup = read_lookup(spark, table_path(data_dir, "imd_lookup"))
    return audits.trace_manifest_lineage(
        delivery.prescribing(extras={}), delivery.list_sizes(), lookup
    )
