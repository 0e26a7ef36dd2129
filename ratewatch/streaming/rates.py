"""Streaming jobs that incrementally update rates, funnel metrics and control chart alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratewatch.functions.rates import NO_FLAG
from ratewatch.operators import spc, totals
from ratewatch.operators.funnel import funnel
from ratewatch.operators.grouping import KeySet, overlay
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY, filter_antibacterial_rows
from ratewatch.sources.outputs import (
    METRICS_SCHEMA,
    PRACTICE_MONTH_SCHEMA,
    write_and_reload,
)
from ratewatch.sources.stored_table import VersionedTable, MergeTable
from ratewatch.streaming.job import StreamingJob, add_increments_idempotently


class PracticeMonthRates(StreamingJob):
    """Practice-month rates from two streams, prescribing and list sizes, in either order.

    Both feed one aggregation, so the state is two numbers per practice-month. A stream-to-stream
    join would have to keep every row of both for ever.
    """

    is_stateful = True

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._months = MergeTable(
            spark, f"{output_dir}/months", PRACTICE_MONTH_SCHEMA, "month"
        )

    def changes(self, prescribing: DataFrame, list_sizes: DataFrame) -> DataFrame:
        return totals.practice_months(
            filter_antibacterial_rows(prescribing), list_sizes
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._months.upsert(batch_df, PRACTICE_MONTH_KEY)

    def result(self) -> DataFrame:
        return self._months.read()


class PracticeMetrics(StreamingJob):
    """Compute the main funnel plot metrics from a prescribing stream and static lookup tables.

    Totals accumulate across batches. Each batch shifts the mean, so all control limits are
    recomputed. Lookups are written once, sorted by practice, so each batch reads only the data
    for its own practices.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        list_sizes: DataFrame,
        lookup: DataFrame,
    ):
        super().__init__(spark, output_dir)
        sizes_df = list_sizes.select(*PRACTICE_MONTH_KEY, "list_size")
        self._list_sizes = _write_sorted_by_practice(
            sizes_df, f"{output_dir}/list_sizes"
        )
        self._lookup = _write_sorted_by_practice(lookup, f"{output_dir}/lookup")
        self._metrics = MergeTable(
            spark, f"{output_dir}/metrics", f"{METRICS_SCHEMA}, batch_no bigint"
        )

    def changes(self, prescribing: DataFrame) -> DataFrame:
        return filter_antibacterial_rows(prescribing).select(
            *PRACTICE_MONTH_KEY, "items"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        practice_keys = KeySet(batch_df, "practice_code")
        key_sums_df = totals.aggregate_by_join_key(
            batch_df, practice_keys.pick_from(self._list_sizes)
        )
        increments_df = totals.practice_totals_from_key_sums(
            key_sums_df, practice_keys.pick_from(self._lookup)
        )
        totals_df = add_increments_idempotently(
            self._metrics,
            increments_df.drop("rate_per_1000"),
            ["practice_code"],
            batch_id,
        )
        self._metrics.overwrite(funnel(totals.with_rate(totals_df)))

    def result(self) -> DataFrame:
        return self._metrics.read().drop("batch_no")


class ControlChartAlerts(StreamingJob):
    """Flag months in which a practice's rate falls outside its baseline control limits.

    The baseline is the practice's earliest months with a rate. Late data can change any month,
    including the baseline, so charts are recomputed for the practices in each batch and their
    alerts are updated or retracted. Nothing is written for other practices.
    """

    is_stateful = True

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        list_sizes: DataFrame,
        baseline_points: int = spc.BASELINE_POINTS,
    ):
        super().__init__(spark, output_dir)
        alert_schema = (
            "practice_code string, month date, rate_per_1000 double, centre double, ucl double, "
            "lcl double, signal string"
        )
        items_schema = "practice_code string, month date, items double"
        grouped_sizes = totals.parse_monthly_list_sizes(list_sizes).groupBy(
            *PRACTICE_MONTH_KEY
        )
        max_sizes_df = grouped_sizes.agg(F.max("list_size").alias("list_size"))
        self._sizes = _write_sorted_by_practice(
            max_sizes_df, f"{output_dir}/list_sizes"
        )
        self._baseline_points = baseline_points
        self._items = VersionedTable(spark, f"{output_dir}/items", items_schema)
        self._alerts = VersionedTable(spark, f"{output_dir}/alerts", alert_schema)

    def changes(self, prescribing: DataFrame) -> DataFrame:
        grouped_items = totals.parse_monthly_items(
            filter_antibacterial_rows(prescribing)
        ).groupBy(*PRACTICE_MONTH_KEY)
        return grouped_items.agg(F.sum("items").alias("items")).filter(
            col("items").isNotNull()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        practice_keys = KeySet(batch_df, "practice_code")
        self._items.revise(
            practice_keys,
            overlay(self._items.read(practice_keys), batch_df, PRACTICE_MONTH_KEY),
        )
        sizes_df = practice_keys.pick_from(self._sizes)
        counts_df = self._items.read(practice_keys).unionByName(
            sizes_df, allowMissingColumns=True
        )
        monthly_df = totals.aggregate_monthly_counts(counts_df)
        chart_df = spc.build_control_chart(
            monthly_df, baseline_points=self._baseline_points
        )
        self._alerts.revise(practice_keys, chart_df.filter(col("signal") != NO_FLAG))

    def result(self) -> DataFrame:
        return self._alerts.read()


def _write_sorted_by_practice(df: DataFrame, path: str) -> DataFrame:
    return write_and_reload(df.sortWithinPartitions("practice_code"), path)
