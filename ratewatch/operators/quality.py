"""Data quality checks that report invalid, duplicate, missing and late data, and its impact."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    every,
    explode,
    lit,
    when,
)

from ratewatch.functions.drug_codes import is_well_formed
from ratewatch.functions.months import calendar_month, month_index, truncate_to_month
from ratewatch.functions.values import (
    is_present,
    number_or_zero,
    null_to_zero,
    parse_number,
)
from ratewatch.operators.grouping import consecutive_runs, join_null_safe
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY, replace_null_markers
from ratewatch.operators.totals import parse_monthly_list_sizes

REJECTION_REASONS = (
    "no_practice",
    "bad_month",
    "bad_code",
    "no_items",
    "bad_items",
    "negative_items",
)


def rejection_reason() -> Column:
    """Return the first of :data:`REJECTION_REASONS` that applies to a prescribing row, or null."""
    validation_rules = (
        is_present("practice_code"),
        calendar_month("month").isNotNull(),
        is_well_formed("bnf_code"),
        is_present("items"),
        parse_number("items").isNotNull(),
        col("items").try_cast("double") >= 0,
    )
    checks = zip(validation_rules, REJECTION_REASONS, strict=True)
    return coalesce(
        *(when(~is_valid.eqNullSafe(True), reason) for is_valid, reason in checks)
    )


def get_rejected_rows(prescribing: DataFrame) -> DataFrame:
    """Return the rows that fail validation, uncorrected, with their rejection ``reason``."""
    checked = prescribing.withColumn("reason", rejection_reason())
    return replace_null_markers(checked.filter(col("reason").isNotNull()))


def get_valid_rows(prescribing: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with ``month`` as a date and ``items`` as a number."""
    typed_columns = {
        "month": calendar_month("month"),
        "items": col("items").try_cast("double"),
    }
    return replace_null_markers(
        prescribing.filter(rejection_reason().isNull()).withColumns(typed_columns)
    )


def list_size_conflicts(measure_rows: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Return duplicate list size join keys and the ``extra_rows`` each adds to the tidy table."""
    size = parse_number("list_size").alias("size")
    size_counts = (
        replace_null_markers(list_sizes).groupBy(*PRACTICE_MONTH_KEY, size).count()
    )
    key_stats = size_counts.groupBy(*PRACTICE_MONTH_KEY).agg(
        F.sum("count").alias("n_rows"),
        count("size").alias("n_sizes"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
    )
    drug_row_counts = (
        replace_null_markers(measure_rows).groupBy(*PRACTICE_MONTH_KEY).count()
    )
    conflicts = join_null_safe(
        key_stats.filter(col("n_rows") > 1), drug_row_counts, PRACTICE_MONTH_KEY
    )
    extra_rows = (col("n_rows") - 1) * null_to_zero("count")
    return conflicts.withColumn("extra_rows", extra_rows).drop("count")


def list_size_jumps(list_sizes: DataFrame, factor: float = 1.25) -> DataFrame:
    """Return the months in which a practice's list size rose or fell by more than ``factor``."""
    positive_sizes = parse_monthly_list_sizes(list_sizes).filter(col("list_size") > 0)
    monthly_sizes = positive_sizes.groupBy(*PRACTICE_MONTH_KEY).agg(
        F.max("list_size").alias("list_size")
    )
    practice_window = Window.partitionBy("practice_code").orderBy(month_index("month"))
    with_previous = monthly_sizes.select(
        *PRACTICE_MONTH_KEY,
        F.max("list_size")
        .over(practice_window.rangeBetween(-1, -1))
        .alias("previous_size"),
        "list_size",
    )
    current = col("list_size")
    previous = col("previous_size")
    jumps = with_previous.filter(
        (current > factor * previous) | (previous > factor * current)
    )
    return jumps.withColumn("ratio", current / previous)


def denominator_coverage(measure_rows: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Count each month's drug rows by the outcome of the tidy table's list size join.

    ``n_unusable`` rows match list sizes, but none is a positive number. ``n_respelled`` rows would
    match a list size if both tables used the same month format.
    """
    drug_rows = measure_rows.select(*PRACTICE_MONTH_KEY, lit(1).alias("n_rows"))
    sizes = list_sizes.select(
        *PRACTICE_MONTH_KEY, (number_or_zero("list_size") > 0).alias("is_usable")
    )
    unioned = drug_rows.unionByName(sizes, allowMissingColumns=True)
    by_key = unioned.filter(is_present("practice_code")).groupBy(*PRACTICE_MONTH_KEY)
    by_key = by_key.agg(
        count("n_rows").alias("n_rows"), F.max("is_usable").alias("is_usable")
    )

    def sum_counts_if(condition: Column, count_column: str = "n_rows") -> Column:
        return F.sum(when(condition, col(count_column)).otherwise(0))

    is_usable = col("is_usable")
    practice_months = by_key.groupBy(
        "practice_code", calendar_month("month").alias("month")
    ).agg(
        sum_counts_if(calendar_month("month").isNotNull()).alias("n_rows"),
        sum_counts_if(is_usable).alias("n_matched"),
        sum_counts_if(~is_usable).alias("n_unusable"),
        sum_counts_if(is_usable.isNull()).alias("n_unjoined"),
        (count("is_usable") > 0).alias("is_listed"),
    )
    return (
        practice_months.filter(col("n_rows") > 0)
        .groupBy("month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_matched", "n_unusable")
            ),
            sum_counts_if(col("is_listed"), "n_unjoined").alias("n_respelled"),
            sum_counts_if(~col("is_listed"), "n_unjoined").alias("n_absent"),
        )
    )


def unmatched_codes(
    prescribing: DataFrame, lookups: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return the prescribing codes that are missing from each lookup, with their row counts.

    ``lookups`` maps a name to a table and the code column that it shares with prescribing. The
    codes in all these columns are counted in a single scan.
    """
    code_columns = sorted({column for _, column in lookups.values()})
    used_codes = prescribing.unpivot([], code_columns, "column", "code").filter(
        is_present("code")
    )
    used_codes = used_codes.groupBy("column", "code").agg(count("*").alias("n_rows"))
    lookup_names = array_compact(
        array(
            *(
                when(col("column") == column, name)
                for name, (_, column) in lookups.items()
            )
        )
    )
    codes_to_check = used_codes.select(
        explode(lookup_names).alias("missing_from"), "code", "n_rows"
    )
    known_codes = (
        table.select(lit(name).alias("missing_from"), col(column).alias("code"))
        for name, (table, column) in lookups.items()
    )
    known_codes = reduce(DataFrame.union, known_codes).distinct()
    return codes_to_check.join(known_codes, ["missing_from", "code"], "left_anti")


def reporting_gaps(prescribing: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Return runs of months in which a practice had patients but no prescribing rows at all."""
    with_patients = list_sizes.filter(parse_number("list_size") > 0)
    reported_keys = prescribing.select(*PRACTICE_MONTH_KEY, lit(True).alias("has_rows"))
    all_keys = reported_keys.union(
        with_patients.select(*PRACTICE_MONTH_KEY, lit(False))
    )
    parsed_keys = all_keys.filter(is_present("practice_code")).withColumn(
        "month", calendar_month("month")
    )
    practice_months = parsed_keys.groupBy(*PRACTICE_MONTH_KEY).agg(
        every(~col("has_rows") & col("month").isNotNull()).alias("is_silent")
    )
    return consecutive_runs(practice_months.filter("is_silent"), ["practice_code"])


def arrival_lag_profile(measure_rows: DataFrame) -> DataFrame:
    """Return the row count, items and cumulative share of rows per month and ``lag_months``."""
    arrivals = measure_rows.groupBy(
        calendar_month("month").alias("month"),
        truncate_to_month("received_at").alias("arrived"),
    ).agg(count("*").alias("n_rows"), F.sum(number_or_zero("items")).alias("items"))
    month_window = Window.partitionBy("month")
    cumulative_rows = F.sum("n_rows").over(month_window.orderBy("arrived"))
    return arrivals.filter(col("month").isNotNull()).select(
        "month",
        (month_index("arrived") - month_index("month")).alias("lag_months"),
        "n_rows",
        "items",
        (cumulative_rows / F.sum("n_rows").over(month_window)).alias("completeness"),
    )
