"""Build the tidy table: one row per prescribed drug, with its practice's list size and quintile.

Joins are null-safe and compare keys as exact strings. Duplicate lookup keys cause join fan-out.
:mod:`ratewatch.operators.quality` reports how often keys are mismatched, null or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence

from ratewatch.functions.columns import quoted_col
from ratewatch.functions.drug_codes import ANTIBACTERIALS
from ratewatch.functions.values import marker_to_null, number_or_zero, null_to_zero
from ratewatch.operators.grouping import is_broadcastable, join_null_safe
from ratewatch.sources.tables import HAS_CODE_COLUMN
from ratewatch.workspace import materialize

PRACTICE_MONTH_KEY = ("practice_code", "month")


def replace_null_markers(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Replace null markers with nulls in the given columns, or in all string columns by default."""
    target_columns = columns or [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: marker_to_null(quoted_col(name)) for name in target_columns}
    )


def is_in_measure(df: DataFrame, prefix: str = ANTIBACTERIALS) -> Column:
    """Match rows whose untrimmed code has the prefix, or whose file is known to have no codes."""
    has_prefix = col("bnf_code").startswith(prefix)
    return (
        has_prefix | ~col(HAS_CODE_COLUMN)
        if HAS_CODE_COLUMN in df.columns
        else has_prefix
    )


def filter_antibacterial_rows(
    prescribing: DataFrame, prefix: str = ANTIBACTERIALS
) -> DataFrame:
    """Filter rows by :func:`is_in_measure`. The predicate is pushed down to the Parquet scan."""
    return prescribing.filter(is_in_measure(prescribing, prefix)).drop(HAS_CODE_COLUMN)


def join_list_size(df: DataFrame, list_sizes: DataFrame | None) -> DataFrame:
    """Add the ``list_size`` string for each row's practice and month, or null if unmatched."""
    if list_sizes is None:
        return df.withColumn("list_size", lit(None).cast("string"))
    sizes = replace_null_markers(list_sizes.select(*PRACTICE_MONTH_KEY, "list_size"))
    return join_null_safe(df, sizes, PRACTICE_MONTH_KEY)


def join_deprivation(df: DataFrame, imd_lookup: DataFrame | None) -> DataFrame:
    """Add the ``imd_quintile`` for each row's practice, or null if unmatched."""
    if imd_lookup is None:
        return df.withColumn("imd_quintile", lit(None).cast("int"))
    quintiles = replace_null_markers(imd_lookup.select("practice_code", "imd_quintile"))
    return join_null_safe(df, quintiles, ["practice_code"])


def build_tidy_rows(
    measure_rows: DataFrame,
    list_sizes: DataFrame | None = None,
    imd_lookup: DataFrame | None = None,
) -> DataFrame:
    """Join the prescribing rows of a measure to their list sizes and quintiles.

    The drug rows are shuffled at most once, by practice and month, and adaptive query execution
    handles any remaining skew. If the quintile lookup is too large to broadcast, both lookups are
    first joined to the distinct join keys to avoid a second shuffle.
    """
    drug_rows = replace_null_markers(measure_rows)
    if list_sizes is None or imd_lookup is None or is_broadcastable(imd_lookup):
        return join_deprivation(join_list_size(drug_rows, list_sizes), imd_lookup)
    keys = drug_rows.select(*PRACTICE_MONTH_KEY).distinct()
    enriched_keys = join_deprivation(join_list_size(keys, list_sizes), imd_lookup)
    return join_null_safe(drug_rows, enriched_keys, PRACTICE_MONTH_KEY)


def with_join_fanout(
    keys: DataFrame, list_sizes: DataFrame, imd_lookup: DataFrame | None
) -> DataFrame:
    """Add the combined fan-out of both lookup joins for each practice and month.

    ``n_copies`` is the number of tidy rows that one drug row produces, and ``summed_sizes`` is the
    sum of their list sizes.
    """
    sizes_by_key = replace_null_markers(list_sizes, PRACTICE_MONTH_KEY).groupBy(
        *PRACTICE_MONTH_KEY
    )
    size_sum = F.sum(number_or_zero("list_size"))
    sizes_by_key = sizes_by_key.agg(
        count("*").alias("n_copies"), size_sum.alias("summed_sizes")
    )
    keys = join_null_safe(keys, sizes_by_key, PRACTICE_MONTH_KEY)
    fanout_columns = dict(
        n_copies=coalesce("n_copies", lit(1)), summed_sizes=null_to_zero("summed_sizes")
    )
    if imd_lookup is None:
        return keys.withColumns(fanout_columns)
    imd_counts = replace_null_markers(imd_lookup).groupBy("practice_code")
    imd_counts = imd_counts.agg(count("*").alias("n_listings"))
    imd_fanout = coalesce("n_listings", lit(1))
    keys = join_null_safe(keys, imd_counts, ["practice_code"])
    combined_fanout = {
        name: column * imd_fanout for name, column in fanout_columns.items()
    }
    return keys.withColumns(combined_fanout).drop("n_listings")


def join_practice_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the ``total_list_size`` for each row's practice, preserving the row count."""
    sizes = totals.select("practice_code", "total_list_size")
    return join_null_safe(df, sizes, ["practice_code"])


def build_tidy_rows_with_totals(
    measure_rows: DataFrame, list_sizes: DataFrame, imd_lookup: DataFrame | None
) -> DataFrame:
    """Add each practice's ``total_list_size``, reproducing the fan-out of :func:`build_tidy_rows`.

    Totals and fan-out are computed on the materialized join keys. The drug rows are then joined
    once, by practice and month, and never by practice alone.
    """
    drug_rows = replace_null_markers(measure_rows)
    keys = drug_rows.groupBy(*PRACTICE_MONTH_KEY).agg(count("items").alias("n_counted"))
    keys = materialize(with_join_fanout(keys, list_sizes, imd_lookup))
    keys_with_items = keys.filter(
        col("practice_code").isNotNull() & (col("n_counted") > 0)
    )
    total_list_size = F.sum(col("n_counted") * col("summed_sizes")).alias(
        "total_list_size"
    )
    keys = join_practice_totals(
        keys, keys_with_items.groupBy("practice_code").agg(total_list_size)
    )
    copy_number = explode(sequence(lit(1), "n_copies"))
    joined = join_null_safe(drug_rows, keys, PRACTICE_MONTH_KEY).withColumn(
        "copy_no", copy_number
    )
    return joined.select(*drug_rows.columns, "total_list_size")
