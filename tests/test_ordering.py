"""Verify that the distributed ranking operators match Spark's single-task window functions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    ntile,
    pmod,
    rank,
    sqrt,
    when,
)

from ratewatch.operators import ordering
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark, session_conf):
    """Yield a skewed DataFrame with three groups (one null); a third of rows share one value."""
    value = when(col("id") % 3 == 0, 40.0).otherwise(pmod(F.hash("id"), lit(100)))
    group = when(col("id") < 700, "large").when(col("id") < 999, "small")
    with session_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(1000).select("id", group.alias("group"), value.alias("value"))


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_number_matches_window_function(rows, by):
    window = Window.partitionBy(*by)
    row_number = F.row_number().over(window.orderBy(desc("value"), "id"))
    ranked_df = ordering.with_row_number(rows, [desc("value"), "id"], by)
    expected = rows.select("id", row_number, count("*").over(window))
    assert_same_rows(ranked_df.select("id", "position", "group_size"), expected)


def test_skewed_value_is_spread_across_partitions(rows):
    sizes_df = (
        ordering.with_row_number(rows, ["value", "id"]).groupBy("slice_no").count()
    )
    assert max(row["count"] for row in sizes_df.collect()) < 200


@pytest.mark.parametrize("n_rows", [1, 4, 5, 6, 13, 1000])
def test_ntile_matches_window_function(rows, n_rows):
    rows = rows.filter(col("id") < n_rows)
    ranked_df = ordering.with_row_number(rows, ["value", "id"])
    expected = rows.select("id", ntile(5).over(Window.orderBy("value", "id")))
    assert_same_rows(ranked_df.select("id", ordering.ntile_from_position(5)), expected)


def test_count_below_equals_rank_minus_one(rows):
    result_df = ordering.with_count_below(rows, "value", "id", "n_below", by=["group"])
    expected = rows.select(
        "id", rank().over(Window.partitionBy("group").orderBy("value")) - 1
    )
    assert_same_rows(result_df.select("id", "n_below"), expected)


def test_suffix_min_matches_window_function(rows):
    metric = col("value") * 3 + col("id")
    result_df = ordering.with_suffix_min(
        ordering.with_row_number(rows, ["id"]), metric, "least"
    )
    expected = rows.select("id", F.min(metric).over(Window.orderBy(desc("id"))))
    assert_same_rows(result_df.select("id", "least"), expected)


def test_exact_percentiles_match_numpy(rows):
    percents = [0, 10, 33, 50, 90, 100]
    rows = rows.withColumn("value", col("value") + sqrt("id"))
    groups = rows.groupBy("group").agg(collect_list("value")).collect()
    expected = [
        (group, percent, len(values), float(np.percentile(values, percent)))
        for group, values in groups
        for percent in percents
    ]
    assert_same_rows(
        ordering.exact_percentiles(rows, "value", "id", percents, ["group"]), expected
    )
