"""Point-in-time reconstruction based on when each row was received."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from ratewatch.functions.months import truncate_to_month
from ratewatch.functions.values import null_to_zero
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY
from ratewatch.operators.totals import (
    COUNT_COLUMNS,
    union_monthly_counts,
    parse_monthly_list_sizes,
    sums,
    with_rate,
)


def filter_valid_list_sizes(list_sizes: DataFrame) -> DataFrame:
    """Return the rows with a valid key and a non-negative list size."""
    return parse_monthly_list_sizes(list_sizes, "received_at").filter(
        col("list_size") >= 0
    )


def latest_list_sizes(valid_list_sizes: DataFrame) -> DataFrame:
    """Return the latest list size received per practice and month, taking the largest on ties."""
    latest = F.max(struct("received_at", "list_size"))
    return valid_list_sizes.groupBy(*PRACTICE_MONTH_KEY).agg(
        latest.list_size.alias("list_size"), latest.received_at.alias("received_at")
    )


def aggregate_by_load_month(
    measure_rows: DataFrame, list_sizes: DataFrame
) -> DataFrame:
    """Return the total items and maximum list size per practice-month and load month."""
    counts = union_monthly_counts(
        measure_rows, list_sizes, truncate_to_month("received_at").alias("arrived")
    )
    loads = counts.groupBy(*PRACTICE_MONTH_KEY, "arrived").agg(
        F.sum("items").alias("items"), F.max("list_size").alias("list_size")
    )
    return loads.dropna(how="all", subset=list(COUNT_COLUMNS))


def totals_as_of(loads: DataFrame, load_months: Sequence[dt.date]) -> DataFrame:
    """Return each practice's totals as of the end of each ``load_month``.

    ``loads`` is the output of :func:`aggregate_by_load_month`. It is converted to deltas and then
    to running totals per practice, so all load months are computed in a single pass.
    """
    # Repartition by practice so that both windows and the aggregation share one shuffle.
    loads = loads.repartition("practice_code")
    month_window = Window.partitionBy(*PRACTICE_MONTH_KEY).orderBy("arrived")
    has_items = count("items").over(month_window) > 0
    sizes = loads.withColumn(
        "size", null_to_zero(when(has_items, F.max("list_size").over(month_window)))
    )
    deltas = sizes.withColumn(
        "list_size", col("size") - lag("size", 1, 0.0).over(month_window)
    )
    deltas = deltas.groupBy("practice_code", "arrived").agg(*sums())

    practice_window = Window.partitionBy("practice_code").orderBy("arrived")
    running_totals = {
        f"total_{name}": F.sum(f"total_{name}").over(practice_window)
        for name in COUNT_COLUMNS
    }
    snapshots = deltas.withColumns(
        {**running_totals, "until": lead("arrived").over(practice_window)}
    )
    effective_months = F.filter(
        lit(list(load_months)).cast("array<date>"),
        lambda month: (month >= col("arrived"))
        & coalesce(month < col("until"), lit(True)),
    )
    snapshots = snapshots.filter(col("total_items").isNotNull())
    return with_rate(
        snapshots.select(
            explode(effective_months).alias("load_month"),
            "practice_code",
            *running_totals,
        )
    )


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split rows into non-overlapping batches of equal arrival-time intervals, oldest first."""
    arrival_ts = unix_micros(col(arrival_col).cast("timestamp"))
    min_ts, max_ts = df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    if min_ts == max_ts:
        return [df]
    batch_idx = least(
        floor((arrival_ts - min_ts) / (max_ts - min_ts) * n_batches), lit(n_batches - 1)
    )
    return [df.filter(batch_idx == i) for i in range(n_batches)]
