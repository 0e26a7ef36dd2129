"""Aggregate items and list sizes using one of two denominators.

* **Per drug row** (:func:`practice_totals`): the list size is counted once per tidy row. This is
  the established headline figure. It understates the rate by a factor of k for a practice with k
  drug rows per month.
* **Per month** (:func:`practice_months`, then :func:`aggregate_pooled_rate`): the list size is
  counted once per month. All time series and area analyses use this denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, when

from ratewatch.functions.months import calendar_month
from ratewatch.functions.rates import rate_per_1000
from ratewatch.functions.values import (
    is_present,
    marker_to_null,
    number_or_zero,
    null_to_zero,
    parse_number,
)
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY

COUNT_COLUMNS = ("items", "list_size")
PER_ROW, PER_MONTH = "row", "practice_month"


def drop_null_items(df: DataFrame) -> DataFrame:
    """Drop rows with missing items. Unparseable values are kept and count in the denominator."""
    return df.filter(is_present("items"))


def filter_countable_rows(df: DataFrame) -> DataFrame:
    """Keep rows that have both ``items`` and ``practice_code``."""
    return drop_null_items(df).filter(is_present("practice_code"))


def parse_counts(tidy: DataFrame) -> DataFrame:
    """Parse ``items`` and ``list_size`` as numbers; unparseable values become null."""
    return tidy.withColumns({name: parse_number(name) for name in COUNT_COLUMNS})


def fill_missing_counts(df: DataFrame) -> DataFrame:
    return df.withColumns({name: null_to_zero(name) for name in COUNT_COLUMNS})


def sums() -> list[Column]:
    """Return the aggregate expressions for ``total_items`` and ``total_list_size``."""
    return [F.sum(name).alias(f"total_{name}") for name in COUNT_COLUMNS]


def total_sum_exprs() -> list[Column]:
    """Return the aggregate expressions that count practices and roll up their totals."""
    sum_exprs = [
        F.sum(f"total_{name}").alias(f"total_{name}") for name in COUNT_COLUMNS
    ]
    return [count("*").alias("n_practices"), *sum_exprs]


def with_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "rate_per_1000", rate_per_1000("total_items", "total_list_size")
    )


def aggregate_pooled_rate(
    df: DataFrame, by: Sequence[str] = ("practice_code",)
) -> DataFrame:
    """Sum numeric ``items`` and ``list_size`` per group and compute the rate from the sums."""
    return with_rate(df.groupBy(*by).agg(*sums()))


def practice_totals(tidy: DataFrame, denominator: str = PER_ROW) -> DataFrame:
    """Aggregate tidy rows into totals and a rate per practice, using the given denominator."""
    if denominator == PER_ROW:
        return aggregate_pooled_rate(
            fill_missing_counts(parse_counts(filter_countable_rows(tidy)))
        )
    if denominator == PER_MONTH:
        return aggregate_pooled_rate(practice_months_from_tidy(tidy))
    raise ValueError(
        f"The denominator is {PER_ROW!r} or {PER_MONTH!r}, not {denominator!r}"
    )


def aggregate_by_join_key(prescribing: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Aggregate both sides of the tidy join by practice and raw month string in one shuffle.

    ``n_rows`` and ``items`` summarise the countable drug rows; ``n_sizes``, ``summed_sizes`` and
    ``list_size`` (the maximum) summarise the list sizes.
    """
    items = drop_null_items(prescribing).select(
        *PRACTICE_MONTH_KEY, number_or_zero("items").alias("items")
    )
    sizes = list_sizes.select(
        *PRACTICE_MONTH_KEY, parse_number("list_size").alias("list_size")
    )
    unioned = items.unionByName(sizes, allowMissingColumns=True).filter(
        is_present("practice_code")
    )
    return unioned.groupBy("practice_code", marker_to_null("month").alias("month")).agg(
        count("items").alias("n_rows"),
        F.sum("items").alias("items"),
        (count("*") - count("items")).alias("n_sizes"),
        null_to_zero(F.sum("list_size")).alias("summed_sizes"),
        F.max("list_size").alias("list_size"),
    )


def practice_totals_from_key_sums(key_sums: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute per-row :func:`practice_totals` from the output of :func:`aggregate_by_join_key`.

    Multiplication reproduces the fan-out of the tidy join, which avoids building the tidy table
    and shuffling drug rows.
    """
    lookup_counts = lookup.groupBy("practice_code").agg(count("*").alias("n_listings"))
    months = key_sums.filter(col("n_rows") > 0).select(
        "practice_code",
        (col("items") * greatest("n_sizes", lit(1))).alias("items"),
        (col("n_rows") * col("summed_sizes")).alias("list_size"),
    )
    totals = (
        months.groupBy("practice_code")
        .agg(*sums())
        .join(lookup_counts, "practice_code", "left")
    )
    fanout = coalesce("n_listings", lit(1))
    scaled_totals = {
        f"total_{name}": col(f"total_{name}") * fanout for name in COUNT_COLUMNS
    }
    return with_rate(totals.withColumns(scaled_totals).drop("n_listings"))


def union_monthly_counts(
    prescribing: DataFrame, list_sizes: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Union both tables as ``practice_code``, calendar ``month``, ``items`` and ``list_size``.

    ``items`` is null if and only if the row does not count towards a practice-month.
    """
    items = parse_monthly_items(prescribing, *extra_cols)
    sizes = parse_monthly_list_sizes(list_sizes, *extra_cols)
    return items.unionByName(sizes, allowMissingColumns=True)


def parse_monthly_items(prescribing: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse ``month`` and ``items`` for countable rows; items are null if the month is invalid."""
    return _parse_monthly_values(
        drop_null_items(prescribing), "items", number_or_zero("items"), extra_cols
    )


def parse_monthly_list_sizes(
    list_sizes: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Parse ``month`` and ``list_size`` for rows with a practice code.

    ``list_size`` is null if either value is invalid.
    """
    return _parse_monthly_values(
        list_sizes, "list_size", parse_number("list_size"), extra_cols
    )


def practice_months(prescribing: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Compute ``items``, ``list_size`` and ``rate_per_1000`` per practice and calendar month.

    Uses the maximum list size, or 0 if there is none. Months with only a list size are dropped.
    The inputs are unioned rather than joined, so this needs a single shuffle of pre-aggregated
    rows, and either input may be a streaming DataFrame.
    """
    return aggregate_monthly_counts(union_monthly_counts(prescribing, list_sizes))


def practice_months_from_tidy(tidy: DataFrame) -> DataFrame:
    """Aggregate tidy rows into practice-months, including duplicates from join fan-out."""
    return aggregate_monthly_counts(
        parse_monthly_items(tidy, parse_number("list_size").alias("list_size"))
    )


def practice_months_from_key_sums(key_sums: DataFrame) -> DataFrame:
    """Derive :func:`practice_months` from :func:`aggregate_by_join_key`, for jobs needing both."""
    parsed = key_sums.withColumn("month", calendar_month("month"))
    return aggregate_monthly_counts(parsed.filter(col("month").isNotNull()))


def aggregate_monthly_counts(counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`union_monthly_counts` into practice-months."""
    months = counts.groupBy(*PRACTICE_MONTH_KEY).agg(
        F.sum("items").alias("items"),
        null_to_zero(F.max("list_size")).alias("list_size"),
    )
    months = months.filter(col("items").isNotNull())
    return months.withColumn("rate_per_1000", rate_per_1000("items", "list_size"))


def drop_null_rates(df: DataFrame) -> DataFrame:
    """Drop rows where ``rate_per_1000`` is null."""
    return df.filter(col("rate_per_1000").isNotNull())


def monthly_totals(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the practice count, totals, pooled rate and mean practice rate per month."""
    return months.groupBy(*by, "month").agg(
        count("*").alias("n_practices"),
        *sums(),
        rate_per_1000(F.sum("items"), F.sum("list_size")).alias("rate_per_1000"),
        avg("rate_per_1000").alias("mean_practice_rate"),
    )


def _parse_monthly_values(
    df: DataFrame,
    output_col: str,
    value_expr: Column,
    extra_cols: Sequence[Column | str],
) -> DataFrame:
    parsed = df.filter(is_present("practice_code")).withColumn(
        "month", calendar_month("month")
    )
    # Setting the value to null is cheaper than filtering, which would parse every month twice.
    value_expr = when(col("month").isNotNull(), value_expr)
    return parsed.select(*PRACTICE_MONTH_KEY, value_expr.alias(output_col), *extra_cols)
