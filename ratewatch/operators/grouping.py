"""Join and aggregation helpers that stay parallel regardless of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    row_number,
    struct,
)

from ratewatch.functions.months import month_index
from ratewatch.workspace import materialize

# Valid months lie between 1900 and 9999, so one row per value of these is safe to broadcast.
CALENDAR_COLUMNS = (("month", "date"), ("load_month", "date"), ("year", "int"))

SMALL_TABLE_BYTES = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate from the source files, or a very large default without one."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    sql_conf = df._jdf.sparkSession().sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table; an oversized one uses a shuffle join."""
    is_small = estimated_bytes(lookup) <= SMALL_TABLE_BYTES
    return broadcast(lookup) if is_small else lookup


class KeySet:
    """The distinct values of a batch's key column, used to filter large tables with a semi join.

    Null keys never match. The key range is pushed down to the scan. The keys are broadcast if their
    measured size is small, so that non-matching rows are never shuffled.
    """

    def __init__(self, batch: DataFrame, column: str):
        self.rows = materialize(batch.select(column).distinct())
        n_bytes = F.sum(octet_length(col(column).cast("string")) + 16)
        min_key, max_key, size = self.rows.agg(
            F.min(column), F.max(column), n_bytes
        ).first()
        self._column = column
        self._in_range = col(column).between(min_key, max_key)
        self._keys = (
            broadcast(self.rows) if (size or 0) <= SMALL_TABLE_BYTES else self.rows
        )

    def pick_from(self, df: DataFrame) -> DataFrame:
        matched = df.filter(self._in_range).join(self._keys, self._column, "left_semi")
        return matched.select(*df.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Spark hashes null-safe keys differently from plain ones, so both sides get their own shuffle
    even after an aggregation, which adaptive query execution needs to split a skewed key.
    """
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def overlay(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows with matching keys."""
    unchanged = join_null_safe(existing, updates.select(*keys), keys, "left_anti")
    return unchanged.unionByName(updates.select(*existing.columns))


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to every row, or global aggregates if ``by`` is empty.

    A window would move each group into one task. This aggregates first and joins the result back.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if not by:
        overall = df.agg(struct(*agg_exprs)).scalar()
        return df.withColumn("_overall", overall).select(*df.columns, "_overall.*")
    groups = df.groupBy(*by).agg(*agg_exprs)
    if len(by) == 1 and groups.dtypes[0] in CALENDAR_COLUMNS:
        groups = broadcast(groups)
    return join_null_safe(df, groups, by)


def consecutive_runs(months: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collapse each group's distinct months into runs of consecutive months (gaps and islands)."""
    run_no = month_index("month") - row_number().over(
        Window.partitionBy(*by).orderBy("month")
    )
    runs = months.withColumn("run_no", run_no).groupBy(*by, "run_no")
    return runs.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        count("*").cast("int").alias("n_months"),
    ).drop("run_no")
