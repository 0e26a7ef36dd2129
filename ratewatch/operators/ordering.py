"""Exact row numbers, ranks and quantiles without moving a whole group into one task.

Rows are range-partitioned and sorted within partitions. A row's position is its index within its
partition plus the row counts of the preceding partitions. Only those counts are collected and
broadcast: one per shuffle partition and at most one more per group, so ``by`` is meant for a few
large groups such as months or years.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from ratewatch.functions.columns import ColumnOrName
from ratewatch.operators.grouping import join_null_safe
from ratewatch.sources.tables import create_local_df
from ratewatch.workspace import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based ``position`` in each group, ``group_size`` and partition ID ``slice_no``.

    End ``order_by`` with a unique key: it breaks ties and lets a skewed value span partitions. The
    partitions are materialized because their bounds are sampled and must not change between uses.
    """
    keys = [*by, *order_by]
    id_cols = {
        "slice_no": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned = (
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(id_cols)
    )
    partitioned = materialize(partitioned)

    stats = (
        partitioned.groupBy(*by, "slice_no").agg(count("*"), F.max("_place")).collect()
    )
    group_sizes, offsets = Counter(), []
    for *group, partition_id, n_rows, max_row_id in sorted(
        stats, key=lambda row: row.slice_no
    ):
        group = tuple(group)
        group_sizes[group] += n_rows
        offsets.append((group, partition_id, group_sizes[group] - max_row_id))
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (*group, partition_id, offset, group_sizes[group])
            for group, partition_id, offset in offsets
        ],
        partitioned.select(*by, "slice_no").schema.toDDL()
        + ", _offset bigint, group_size bigint",
    )
    joined = join_null_safe(partitioned, broadcast(offsets_df), [*by, "slice_no"])
    position = col("_place") + col("_offset")
    return joined.withColumn("position", position).drop("_place", "_offset")


def ntile_from_position(n_tiles: int) -> Column:
    """Compute SQL ``ntile`` from ``position``. Tile sizes differ by at most one, larger first."""
    row_idx = col("position") - 1
    base_size = _integer_divide(col("group_size"), lit(n_tiles))
    n_large_tiles = col("group_size") % n_tiles
    in_large_tile = row_idx < n_large_tiles * (base_size + 1)
    tile = when(in_large_tile, _integer_divide(row_idx, base_size + 1))
    return (
        tile.otherwise(_integer_divide(row_idx - n_large_tiles, base_size)) + 1
    ).cast("int")


def with_count_below(
    df: DataFrame,
    value_col: str,
    tie_breaker: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the number of rows in the group with a strictly smaller value."""
    ranked = with_row_number(df, [value_col, tie_breaker], by)
    counts_below = ranked.groupBy(*by, value_col).agg(
        (F.min("position") - 1).alias(output_col)
    )
    return join_null_safe(ranked.select(*df.columns), counts_below, [*by, value_col])


def with_suffix_min(ranked: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add the minimum of ``value`` over the current and all following positions.

    Expects a single group and a non-null numeric ``value``.
    """
    minima = sorted(
        ranked.groupBy("slice_no").agg(F.min(value)).collect(), reverse=True
    )
    later_minima = accumulate((minimum for _, minimum in minima), min, initial=math.inf)
    rows = [
        (partition_id, later_min)
        for (partition_id, _), later_min in zip(minima, later_minima)
    ]
    minima_df = create_local_df(
        ranked.sparkSession, rows, "slice_no int, _later double"
    )
    suffix_window = Window.partitionBy("slice_no").orderBy(desc("position"))
    suffix_min = least(F.min(value).over(suffix_window), col("_later"))
    return (
        ranked.join(broadcast(minima_df), "slice_no")
        .withColumn(output_col, suffix_min)
        .drop("_later")
    )


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    tie_breaker: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``percent``, with the ``group_size`` and the exact percentile.

    The percentile is linearly interpolated at zero-based index ``(n - 1) * percent / 100`` of the
    sorted non-null values.
    """
    values = df.filter(col(value_col).isNotNull()).select(*by, value_col, tie_breaker)
    ranked = with_row_number(values, [value_col, tie_breaker], by)

    scaled_idx = (col("group_size") - 1) * col("percent")
    is_neighbour = F.abs((col("position") - 1) * 100 - scaled_idx) < 100
    neighbours = ranked.withColumn("percent", explode(lit(list(percents)))).filter(
        is_neighbour
    )
    lower, upper = F.min(value_col), F.max(value_col)
    interpolated = least(lower + (upper - lower) * (scaled_idx % 100 / 100), upper)
    return neighbours.groupBy(*by, "percent", "group_size").agg(
        interpolated.alias(value_col)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
