"""Drug-level analyses: the oral measure, the BNF code hierarchy and practices' prescribing mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
    year,
)

from ratewatch.functions import drug_codes as codes
from ratewatch.functions.months import calendar_month, parse_date
from ratewatch.functions.rates import HIGH, ratio
from ratewatch.functions.values import (
    is_finite,
    is_present,
    number_or_zero,
    null_to_zero,
    parse_number,
)
from ratewatch.operators.grouping import broadcast_if_small, with_group_aggregates
from ratewatch.operators.ordering import with_count_below
from ratewatch.operators.tidy import PRACTICE_MONTH_KEY
from ratewatch.operators.totals import (
    aggregate_monthly_counts,
    parse_monthly_items,
    parse_monthly_list_sizes,
    drop_null_items,
    drop_null_rates,
)
from ratewatch.workspace import materialize


def filter_measure_rows(
    prescribing: DataFrame,
    drug_codes: DataFrame | None = None,
    include: Sequence[str] = (codes.ANTIBACTERIALS,),
    exclude: Sequence[str] = (codes.ANTITUBERCULOSIS, codes.ANTILEPROTIC),
    route: str = "oral",
) -> DataFrame:
    """Filter to a measure's rows; by default antibacterials, except tuberculosis and leprosy drugs.

    BNF codes do not encode the route. If ``drug_codes`` (one row per code) is provided, only drugs
    with the given route are kept and the ``chemical`` column is added.
    """
    in_measure = codes.has_prefix("bnf_code", include) & ~codes.has_prefix(
        "bnf_code", exclude
    )
    rows = prescribing.filter(in_measure)
    if drug_codes is None:
        return rows
    drugs = broadcast_if_small(drug_codes).filter(col("route") == route)
    return rows.join(drugs, "bnf_code").select(*prescribing.columns, "chemical")


def hierarchy_rollup(prescribing: DataFrame) -> DataFrame:
    """Roll up monthly items, cost and share of parent by chapter, section, class and chemical.

    The input is aggregated once, by chemical; higher levels are derived from those subtotals.
    """
    rows = drop_null_items(prescribing).filter(codes.is_well_formed("bnf_code"))
    chemicals = rows.groupBy(
        calendar_month("month").alias("month"),
        codes.code_at_level("bnf_code", "chemical").alias("leaf"),
    ).agg(
        F.sum(number_or_zero("items")).alias("items"),
        F.sum(when(is_finite("cost"), col("cost")).otherwise(0.0)).alias("cost"),
    )
    prefixes = [codes.code_at_level("leaf", level) for level in codes.LEVEL_LENGTHS]
    ancestors = [
        struct(lit(level).alias("level"), code.alias("code"), parent.alias("parent"))
        for level, code, parent in zip(
            codes.LEVEL_LENGTHS, prefixes, [lit(""), *prefixes]
        )
    ]
    groups = (
        chemicals.filter(col("month").isNotNull())
        .select("*", inline(array(*ancestors)))
        .groupBy("month", "level", "code", "parent")
        .agg(F.sum("items").alias("total_items"), F.sum("cost").alias("total_cost"))
    )
    # Well-formed sibling codes differ in at most three characters, which bounds the window size.
    parent_items = F.sum("total_items").over(Window.partitionBy("month", "parent"))
    return groups.withColumn(
        "share_of_parent", ratio("total_items", parent_items)
    ).drop("parent")


def broad_spectrum_share(measure_rows: DataFrame, drug_codes: DataFrame) -> DataFrame:
    """Compute each practice's yearly broad-spectrum share and how many have a lower share."""
    lookup = broadcast_if_small(drug_codes.select("bnf_code", "broad_spectrum"))
    rows = measure_rows.filter(is_present("practice_code")).join(
        lookup, "bnf_code", "left"
    )
    rows = rows.withColumns(
        {"year": year(parse_date("month")), "items": parse_number("items")}
    )
    items = when(col("year").isNotNull() & (col("items") > 0), col("items"))
    yearly_totals = rows.groupBy("practice_code", "year").agg(
        F.sum(items).alias("total_items"),
        null_to_zero(F.sum(when(col("broad_spectrum"), items))).alias("broad_items"),
    )
    yearly_totals = yearly_totals.filter(col("total_items") > 0)
    shares = yearly_totals.withColumn("share", ratio("broad_items", "total_items"))
    ranked = with_count_below(shares, "share", "practice_code", "n_lower", by=["year"])
    national_aggs = {
        "national_share": ratio(F.sum("broad_items"), F.sum("total_items"))
    }
    compared = with_group_aggregates(ranked, ["year"], national_aggs)
    return compared.select(*shares.columns, *national_aggs, "n_lower")


def aggregate_months_and_classes(
    measure_rows: DataFrame, list_sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute practice-months and each practice's ``items`` per ``drug_class`` in a single scan."""
    rows = parse_monthly_items(
        measure_rows, codes.code_at_level("bnf_code", "class").alias("drug_class")
    )
    grouping_sets = [PRACTICE_MONTH_KEY, ("practice_code", "drug_class")]
    sums = rows.groupingSets(grouping_sets, *PRACTICE_MONTH_KEY, "drug_class")
    sums = materialize(sums.agg(F.sum("items").alias("items")).dropna(subset="items"))
    is_class = col("drug_class").isNotNull()
    counts = sums.filter(~is_class).unionByName(
        parse_monthly_list_sizes(list_sizes), allowMissingColumns=True
    )
    return aggregate_monthly_counts(counts), sums.filter(is_class).drop("month")


def excess_by_class(
    class_totals: DataFrame, metrics: DataFrame, n_classes: int = 3
) -> DataFrame:
    """Return the top drug classes by excess items for each high outlier in ``metrics``.

    A practice's expected share of each class's items equals its share of all patients.
    """
    all_patients = {"all_patients": F.sum("total_list_size")}
    practices = with_group_aggregates(
        drop_null_rates(metrics), [], all_patients
    ).select(
        "practice_code",
        "outlier",
        ratio("total_list_size", "all_patients").alias("share"),
    )
    by_class = class_totals.join(practices, "practice_code")
    by_class = with_group_aggregates(
        by_class, ["drug_class"], {"class_items": F.sum("items")}
    )
    expected = col("class_items") * col("share")
    excess = by_class.filter(col("outlier") == HIGH).withColumns(
        {"expected_items": expected, "excess_items": col("items") - expected}
    )
    practice_window = Window.partitionBy("practice_code")
    rank_window = practice_window.orderBy(desc("excess_items"), "drug_class")
    ranked = excess.withColumn("driver_no", row_number().over(rank_window))
    return ranked.filter(col("driver_no") <= n_classes).select(
        "practice_code",
        "driver_no",
        "drug_class",
        "items",
        "expected_items",
        "excess_items",
    )


def approx_practices_per_drug(
    prescribing: DataFrame, relative_error: float = 0.015
) -> DataFrame:
    """Estimate how many practices prescribe each drug, per year and over all years (null year).

    The HyperLogLog++ sketches have a fixed size, however common a drug is, and are unaffected by
    row order or duplicates.
    """
    dated = prescribing.withColumn("year", year(parse_date("month")))
    rows = dated.filter(
        is_present("bnf_code") & is_present("practice_code") & col("year").isNotNull()
    )
    return rows.groupingSets(
        [("bnf_code", "year"), ("bnf_code",)], "bnf_code", "year"
    ).agg(
        count("*").alias("n_rows"),
        approx_count_distinct("practice_code", relative_error).alias("n_practices"),
    )
