"""Persistent tables that are updated incrementally with each delivery.

All updates are idempotent, so replaying a delivery after an interruption or by mistake is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, when

from ratewatch.functions.months import truncate_to_month
from ratewatch.operators import history
from ratewatch.operators.funnel import funnel
from ratewatch.operators.grouping import KeySet
from ratewatch.operators.organisations import deduplicate_moves, membership_periods
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY, filter_antibacterial_rows
from ratewatch.sources.outputs import PRACTICE_MONTH_SCHEMA
from ratewatch.sources.stored_table import VersionedTable, MergeTable
from ratewatch.workspace import materialize


class PracticeMonthStore:
    """Practice-month rates. Each row records the delivery and merge action that last wrote it."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{PRACTICE_MONTH_SCHEMA}, set_by string, action string"
        self.table = MergeTable(spark, path, schema, partition_by="month")

    def apply(self, monthly_df: DataFrame, delivery_id: str) -> None:
        """Upsert the delivery's rows by practice and month."""

        def upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            payload = struct("items", "list_size", "rate_per_1000", "set_by")
            old_df = target_df.select(
                *PRACTICE_MONTH_KEY, payload.alias("old"), "action"
            )
            new_df = source_df.select(*PRACTICE_MONTH_KEY, payload.alias("new"))
            action = (
                when(col("old").isNull(), "inserted")
                .when(col("old.set_by") != col("new.set_by"), "updated")
                .otherwise(col("action"))
            )
            joined_df = old_df.join(new_df, list(PRACTICE_MONTH_KEY), "full")
            merged_df = joined_df.withColumn("figures", coalesce("new", "old"))
            return merged_df.select(
                *PRACTICE_MONTH_KEY, "figures.*", action.alias("action")
            )

        self.table.merge(monthly_df.withColumn("set_by", lit(delivery_id)), upsert)

    def read_with_actions(self, delivery_id: str) -> DataFrame:
        """Return all rows with the latest delivery's ``action``: inserted, updated or kept."""
        action = when(col("set_by") == delivery_id, col("action")).otherwise("kept")
        return self.table.read().withColumn("action", action).drop("set_by")


class ListSizeStore:
    """The latest list size per practice and month. An older row never replaces a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "practice_code string, month date, list_size double, received_at timestamp_ntz"
        self.table = MergeTable(spark, path, schema, partition_by="month")

    def apply(self, list_sizes_df: DataFrame) -> None:
        self.table.merge(
            history.filter_valid_list_sizes(list_sizes_df),
            lambda target_df, source_df: history.latest_list_sizes(
                target_df.unionByName(source_df)
            ),
        )


class MembershipStore:
    """SCD Type 2 history of each practice's network and region.

    A no-op change can start a new period once a late-arriving change precedes it, so deduplicated
    changes are stored alongside the periods. Each batch rewrites only the practices it contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        periods_schema = "practice_code string, valid_from date, valid_to date, pcn_code string, icb_code string"
        moves_schema = (
            "practice_code string, change_id bigint, effective_on date, pcn_code string, "
            "icb_code string, recorded_at timestamp_ntz"
        )
        self._moves = VersionedTable(spark, f"{path}/moves", moves_schema)
        self._periods = VersionedTable(spark, f"{path}/periods", periods_schema)

    def apply(self, moves_df: DataFrame) -> None:
        practice_keys = KeySet(moves_df, "practice_code")
        all_moves_df = self._moves.read(practice_keys).unionByName(moves_df)
        self._moves.revise(practice_keys, deduplicate_moves(all_moves_df))
        self._periods.revise(
            practice_keys, membership_periods(self._moves.read(practice_keys))
        )

    def read(self) -> DataFrame:
        return self._periods.read()


class MetricsHistoryStore:
    """Month-end snapshots of the funnel metrics for each month in which prescribing rows arrived.

    Each incremental load scans only the rows received in or after the month of the last snapshot.
    It aggregates them by load month into a ledger, from which the new snapshots are built.
    Existing snapshots are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        ledger_schema = "practice_code string, month date, arrived date, items double, list_size double"
        snapshot_schema = (
            "load_month date, practice_code string, total_items double, total_list_size double, "
            "rate_per_1000 double, mean_rate double, outlier string"
        )
        self._ledger = MergeTable(spark, f"{path}/ledger", ledger_schema, "arrived")
        self.table = MergeTable(
            spark, f"{path}/snapshots", snapshot_schema, "load_month"
        )

    def load(
        self,
        prescribing_df: DataFrame,
        list_sizes_df: DataFrame,
        before: dt.date | None = None,
    ) -> list[dt.date]:
        """Add the missing snapshots and return their load months.

        Pass the first day of the current month as ``before`` while its rows are still arriving.
        Otherwise its snapshot is frozen with partial data, and its remaining rows are only
        included from the next snapshot onwards.
        """
        self.table.recover()
        watermark = self.table.read().agg(F.max("load_month")).first()[0]
        in_range = _received_between(watermark, before)
        prescribing_df = prescribing_df.filter(in_range)
        list_sizes_df = list_sizes_df.filter(in_range)
        received_months = prescribing_df.agg(
            collect_set(truncate_to_month("received_at"))
        ).first()[0]
        load_months = sorted(set(received_months) - {watermark})
        if load_months:
            measure_df = filter_antibacterial_rows(prescribing_df)
            self._ledger.overwrite(
                history.aggregate_by_load_month(measure_df, list_sizes_df)
            )
            totals_df = history.totals_as_of(self._ledger.read(), load_months)
            self.table.overwrite(funnel(materialize(totals_df), by=["load_month"]))
        return load_months


def _received_between(start: dt.date | None, end: dt.date | None) -> Column:
    """Build a ``start <= received_at < end`` filter that supports Parquet predicate pushdown."""
    predicate = lit(True)
    if start is not None:
        predicate &= col("received_at") >= lit(start).cast("timestamp_ntz")
    if end is not None:
        predicate &= col("received_at") < lit(end).cast("timestamp_ntz")
    return predicate
