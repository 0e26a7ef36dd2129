"""Change detection and lineage audits for a delivery of files, before or after publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
)

from ratewatch.functions.months import calendar_month
from ratewatch.functions.values import (
    is_present,
    marker_to_null,
    number_or_zero,
    null_to_zero,
)
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY, is_in_measure, with_join_fanout
from ratewatch.workspace import materialize

# Absolute tolerance for comparing sums, so that rounding errors are not reported as revisions.
TOLERANCE = 1e-6


def reissue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the practices, months and drugs whose items were 'added', 'removed' or 'revised'.

    Only calendar months present in both inputs are compared. The number of months is bounded, so
    those in ``new`` are collected to the driver and used to filter ``old`` before the shuffle.
    """
    new = _items_by_drug(new, "new_items")
    new_months = new.agg(collect_set("month")).first()[0]
    old = _items_by_drug(old, "old_items").filter(col("month").isin(new_months))
    sums = old.unionByName(new, allowMissingColumns=True).groupBy(
        *PRACTICE_MONTH_KEY, "bnf_code"
    )
    sums = sums.agg(*(F.sum(name).alias(name) for name in ("old_items", "new_items")))
    sums = materialize(sums)

    common_months = sums.filter(col("old_items").isNotNull()).select("month").distinct()
    change_type = (
        when(col("old_items").isNull(), "added")
        .when(col("new_items").isNull(), "removed")
        .when(F.abs(col("new_items") - col("old_items")) > TOLERANCE, "revised")
    )
    compared = sums.join(broadcast(common_months), "month", "left_semi")
    return compared.select(*sums.columns, change_type.alias("change")).dropna(
        subset="change"
    )


def trace_manifest_lineage(
    loaded: DataFrame, list_sizes: DataFrame, lookup: DataFrame | None
) -> DataFrame:
    """Reconcile the loaded rows with the final totals for each manifest entry and practice.

    Rows are pre-aggregated by join key, so join fan-out is computed by multiplication.
    """
    in_measure = coalesce(is_in_measure(loaded), lit(False))
    is_counted = in_measure & col("items").isNotNull()
    lineage_keys = ("entry_no", "practice_code", "file_name")
    counts_by_key = loaded.groupBy(*lineage_keys, "month").agg(
        count("*").alias("n_loaded"),
        count_if(~in_measure).alias("n_filtered"),
        count_if(in_measure & ~is_counted).alias("n_no_items"),
        count_if(is_counted).alias("n_rows"),
        null_to_zero(F.sum(when(is_counted, number_or_zero("items")))).alias("items"),
    )
    n_rows = col("n_rows")
    n_copies = col("n_copies")
    return (
        with_join_fanout(counts_by_key, list_sizes, lookup)
        .groupBy(*lineage_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_loaded", "n_filtered", "n_no_items")
            ),
            F.sum(n_rows * (n_copies - 1)).alias("n_extra"),
            F.sum(n_rows * n_copies).alias("n_counted"),
            F.sum(col("items") * n_copies).alias("total_items"),
            F.sum(n_rows * col("summed_sizes")).alias("total_list_size"),
        )
    )


def _items_by_drug(df: DataFrame, output_col: str) -> DataFrame:
    return df.filter(is_present("practice_code")).select(
        "practice_code",
        calendar_month("month").alias("month"),
        marker_to_null("bnf_code").alias("bnf_code"),
        number_or_zero("items").alias(output_col),
    )
