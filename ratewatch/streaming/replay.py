"""Replay historical data through the streaming jobs for backfills or testing.

The history is processed in several micro-batches. Rerunning with the same ``output_dir`` resumes
from the checkpoint and picks up any files added to the input tables since the last run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from ratewatch.operators.grouping import estimated_bytes
from ratewatch.operators.tidy import is_in_measure
from ratewatch.plans import inputs
from ratewatch.plans.files import load_manifest_entries, load_publisher
from ratewatch.sources.delivery import Delivery
from ratewatch.sources.filesystem import escape_glob
from ratewatch.sources.lookup import read_lookup
from ratewatch.sources.manifest import LIST_SIZE
from ratewatch.sources.tables import read_drug_rows, read_table, table_path
from ratewatch.streaming.distinct_rows import DistinctRows
from ratewatch.streaming.job import StreamingJob, create_file_stream_reader
from ratewatch.streaming.monthly_close import MonthlyClose
from ratewatch.streaming.rates import (
    ControlChartAlerts,
    PracticeMetrics,
    PracticeMonthRates,
)
from ratewatch.streaming.tidy_files import TidyFileIngestion
from ratewatch.workspace import resolve_output_folder

N_BATCHES = 3

# Columns not needed for rate calculations.
_DETAIL_COLUMNS = ("description", "quantity", "cost")


def stream_practice_month_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update practice-month rates from prescribing rows and list sizes arriving months apart."""
    job = PracticeMonthRates(
        spark, _get_job_folder(spark, output_dir, "practice_month_rates")
    )
    list_sizes = _stream_input_table(
        read_table(spark, data_dir, "list_sizes"), data_dir, "list_sizes"
    )
    return job.catch_up(
        _stream_drug_rows(job, data_dir),
        _replay_in_batches(job, list_sizes, "list_sizes"),
    )


def stream_practice_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the main funnel plot metrics as prescribing rows arrive."""
    lookups = inputs.load_lookups(spark, data_dir)
    job = PracticeMetrics(
        spark, _get_job_folder(spark, output_dir, "practice_metrics"), *lookups
    )
    return job.catch_up(_stream_drug_rows(job, data_dir))


def stream_spc_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a practice's monthly rate is outside the control limits of its baseline year."""
    list_sizes = read_table(spark, data_dir, "list_sizes")
    job = ControlChartAlerts(
        spark, _get_job_folder(spark, output_dir, "spc_alerts"), list_sizes
    )
    return job.catch_up(_stream_drug_rows(job, data_dir))


def stream_monthly_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly totals per region as of the deadline, tracking late rows separately."""
    practices = read_table(spark, data_dir, "practices")
    job = MonthlyClose(
        spark, _get_job_folder(spark, output_dir, "monthly_close"), practices
    )
    return job.catch_up(_stream_drug_rows(job, data_dir))


def stream_deduplicated_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store antibacterial rows, regardless of when duplicates arrive."""
    job = DistinctRows(spark, _get_job_folder(spark, output_dir, "distinct_rows"))
    return job.catch_up(_stream_drug_rows(job, data_dir, without=()))


def stream_files_to_tidy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the list sizes, then append each prescribing file to the tidy table as it lands."""
    job_dir = _get_job_folder(spark, output_dir, "files_to_tidy")
    landing_dir = f"{job_dir}/landing"
    entries = load_manifest_entries(spark, data_dir)
    landed_files = load_publisher(spark, data_dir).land(landing_dir)
    size_entries = [entry for entry in entries if entry.type == LIST_SIZE]
    size_delivery = Delivery(
        spark, size_entries, landing_dir, staging_dir=f"{job_dir}/list_sizes"
    )
    lookup = read_lookup(spark, table_path(data_dir, "imd_lookup"))
    job = TidyFileIngestion(
        spark, job_dir, landing_dir, entries, size_delivery.list_sizes(), lookup
    )
    return job.catch_up(job.watch(math.ceil(len(landed_files) / N_BATCHES) or 1))


def _get_job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/streams/{job_name}"


def _stream_drug_rows(
    job: StreamingJob, data_dir: str, without: Sequence[str] = _DETAIL_COLUMNS
) -> DataFrame:
    stream_df = _stream_input_table(
        read_drug_rows(job.spark, data_dir).drop(*without), data_dir, "prescribing"
    )
    return _replay_in_batches(
        job, stream_df.filter(is_in_measure(stream_df)), "prescribing"
    )


def _stream_input_table(table_df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream. Uses a glob, as a plain path cannot be a single file."""
    glob_pattern = table_path(escape_glob(data_dir), f"{{{name}}}")
    reader = create_file_stream_reader(
        table_df.sparkSession, table_df.schema.toDDL(), None
    )
    return reader.parquet(glob_pattern, recursiveFileLookup=True)


def _replay_in_batches(job: StreamingJob, rows: DataFrame, name: str) -> DataFrame:
    """Stage unprocessed rows in hash partitions, then stream them back a few files per batch.

    A separate streaming query writes the partitions, processing each source file exactly once.
    """
    staging_dir = f"{job.output_dir}/history/{name}"
    slice_no = pmod(F.hash("practice_code", "received_at"), lit(N_BATCHES))
    partitioned_df = rows.withColumn("slice_no", slice_no)
    writer = partitioned_df.writeStream.partitionBy("slice_no").trigger(
        availableNow=True
    )
    writer.start(
        staging_dir, "parquet", checkpointLocation=f"{staging_dir}-checkpoint"
    ).awaitTermination()

    schema = partitioned_df.schema.toDDL()
    n_bytes = estimated_bytes(job.spark.read.schema(schema).parquet(staging_dir))
    # A batch stops before the file that would exceed the byte limit, so allow 20% headroom.
    batch_bytes = math.ceil(1.2 * n_bytes / N_BATCHES) or 1
    reader = create_file_stream_reader(job.spark, schema, None).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(staging_dir).drop("slice_no")
