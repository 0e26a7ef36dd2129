"""Monthly rate time series: smoothing, seasonality, change points, trends and deciles.

A series has at most one row per calendar month, so its window partition stays small regardless
of data volume. ``by`` names the columns that identify a series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    desc,
    explode,
    last,
    least,
    lit,
    month,
    sequence,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from ratewatch.functions.months import month_index
from ratewatch.functions.rates import rate_per_1000, ratio
from ratewatch.operators.ordering import exact_percentiles
from ratewatch.operators.totals import (
    union_monthly_counts,
    aggregate_pooled_rate,
    drop_null_rates,
)

PRACTICE_KEY = ("practice_code",)
RATE_COLUMN = "rate_per_1000"


def calendar_month_window(by: Sequence[str]) -> WindowSpec:
    """Return a per-series window in month order. Range frames count months, including gaps."""
    return Window.partitionBy(*by).orderBy(month_index("month"))


def with_rolling_rate(
    series: DataFrame, by: Sequence[str] = PRACTICE_KEY, n_months: int = 3
) -> DataFrame:
    """Add ``rolling_rate``, the mean rate over the trailing ``n_months`` calendar months.

    The ``n_months`` output column is the number of non-null rates in that window.
    """
    trailing_window = calendar_month_window(by).rangeBetween(1 - n_months, 0)
    return series.withColumns(
        {
            "rolling_rate": avg(RATE_COLUMN).over(trailing_window),
            "n_months": count(RATE_COLUMN).over(trailing_window).cast("int"),
        }
    )


def impute_list_sizes(measure_rows: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Return practice-months with missing or unusable list sizes imputed from the known ones.

    ``source`` is 'reported', 'interpolated' between the nearest known sizes, 'carried' if forward-
    or back-filled, or 'none'. List sizes from months without prescribing are also used.
    """
    by_practice_month = union_monthly_counts(measure_rows, list_sizes).groupBy(
        *PRACTICE_KEY, "month"
    )
    size = F.max(when(col("list_size") > 0, col("list_size")))
    months = by_practice_month.agg(F.sum("items").alias("items"), size.alias("size"))

    current_index = month_index("month")
    window_ordered_by = Window.partitionBy(*PRACTICE_KEY).orderBy
    last_known = last(
        when(col("size").isNotNull(), struct(current_index.alias("at"), "size")), True
    )
    months = months.withColumns(
        {
            "before": last_known.over(window_ordered_by("month")),
            "after": last_known.over(window_ordered_by(desc("month"))),
        }
    )
    before, after = col("before"), col("after")
    weight = try_divide(current_index - before["at"], after["at"] - before["at"])
    interpolated_size = before["size"] + (after["size"] - before["size"]) * weight
    nearest_size = coalesce(before["size"], after["size"])
    source = (
        when(col("size").isNotNull(), "reported")
        .when(interpolated_size.isNotNull(), "interpolated")
        .when(nearest_size.isNotNull(), "carried")
        .otherwise("none")
    )
    imputed = months.filter(col("items").isNotNull()).select(
        *PRACTICE_KEY,
        "month",
        "items",
        coalesce(interpolated_size, nearest_size).alias("list_size"),
        source.alias("source"),
    )
    return imputed.withColumn(RATE_COLUMN, rate_per_1000("items", "list_size"))


def compute_year_on_year(
    months: DataFrame, by: Sequence[str] = PRACTICE_KEY
) -> DataFrame:
    """Compare each month's trailing 12-month pooled rate with that of the previous 12 months."""
    current_year_window = calendar_month_window(by).rangeBetween(-11, 0)
    previous_year_window = calendar_month_window(by).rangeBetween(-23, -12)

    def compute_pooled_rate(window: WindowSpec) -> Column:
        return rate_per_1000(
            F.sum("items").over(window), F.sum("list_size").over(window)
        )

    annual_rates = drop_null_rates(months).select(
        *by,
        "month",
        count("*").over(current_year_window).cast("int").alias("n_months"),
        compute_pooled_rate(current_year_window).alias("rate_12m"),
        compute_pooled_rate(previous_year_window).alias("previous_rate_12m"),
    )
    return annual_rates.withColumn("ratio", ratio("rate_12m", "previous_rate_12m"))


def compute_seasonal_indices(national_series: DataFrame) -> DataFrame:
    """Compute the ``seasonal_index`` per ``month_no`` (1 to 12) of a single series.

    Uses the ratio-to-moving-average method. A month needs six months of data on each side to
    contribute, so short series return fewer rows.
    """
    offset, rate = col("offset"), col(RATE_COLUMN)
    exploded = national_series.withColumn("offset", explode(sequence(lit(-6), lit(6))))
    moving_average = F.sum(when(F.abs(offset) == 6, rate / 2).otherwise(rate)) / 12
    seasonal_ratio = when(
        count(rate) == 13, ratio(F.max(when(offset == 0, rate)), moving_average)
    )
    by_centre_month = exploded.groupBy(add_months("month", offset).alias("centre"))
    seasonal_ratios = by_centre_month.agg(seasonal_ratio.alias("quotient")).dropna()
    by_month_no = seasonal_ratios.groupBy(month("centre").alias("month_no"))
    return by_month_no.agg(avg("quotient").alias("seasonal_index"))


def with_seasonal_index(df: DataFrame, indices: DataFrame) -> DataFrame:
    """Add the ``seasonal_index`` for each row's month of the year, defaulting to 1."""
    joined = df.join(broadcast(indices), month("month") == col("month_no"), "left")
    return joined.drop("month_no").fillna({"seasonal_index": 1.0})


def adjust_for_seasonality(months: DataFrame) -> DataFrame:
    """Drop null rates and add ``adjusted_rate``: the rate divided by the national seasonal index."""
    indices = compute_seasonal_indices(
        aggregate_pooled_rate(drop_null_rates(months), ["month"])
    )
    with_index = with_seasonal_index(drop_null_rates(months), indices)
    return with_index.withColumn("adjusted_rate", ratio(RATE_COLUMN, "seasonal_index"))


def compute_monthly_deciles(months: DataFrame) -> DataFrame:
    """Compute the nine exact deciles of practice rates for each month."""
    deciles = exact_percentiles(
        months, RATE_COLUMN, "practice_code", range(10, 100, 10), by=["month"]
    )
    return deciles.select(
        "month",
        (col("percent") / 10).cast("int").alias("decile"),
        col("group_size").alias("n_practices"),
        RATE_COLUMN,
    )


def detect_change_points(
    series: DataFrame,
    by: Sequence[str] = PRACTICE_KEY,
    min_segment_size: int = 6,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find the split in each series that minimises squared error around the two segment means.

    The error reduction depends only on the segment sizes and means, so two cumulative windows
    score all candidate splits. The earliest split within ``tolerance`` of the best is returned.
    """
    series_window = Window.partitionBy(*by)
    before_window = series_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = series_window.orderBy(desc("month"))
    segment_stats = {
        "n_before": count("*").over(before_window).cast("int"),
        "n_after": count("*").over(after_window).cast("int"),
        "mean_before": avg(RATE_COLUMN).over(before_window),
        "mean_after": avg(RATE_COLUMN).over(after_window),
    }
    n_before, n_after, mean_before, mean_after = map(col, segment_stats)
    candidates = (
        drop_null_rates(series)
        .withColumns(segment_stats)
        .filter(least(n_before, n_after) >= min_segment_size)
    )
    gain = (mean_after - mean_before) ** 2 * n_before * n_after / (n_before + n_after)
    scored = candidates.withColumn("shortfall", F.max(gain).over(series_window) - gain)
    change_point = struct(col("month").alias("change_month"), *segment_stats)
    best_splits = (
        scored.filter(col("shortfall") <= tolerance)
        .groupBy(*by)
        .agg(F.min(change_point).alias("cut"))
    )
    return best_splits.select(*by, "cut.*")


def fit_trend_slopes(
    series: DataFrame,
    by: Sequence[str] = PRACTICE_KEY,
    min_months: int = 18,
    zero_tolerance: float = 1e-6,
) -> DataFrame:
    """Fit a linear trend plus an annual harmonic, returning ``slope_per_year`` and ``rmse``.

    Solves least squares per series by Gram-Schmidt: the constant, sine and cosine are projected out
    of all later columns in turn, then the residual rate is regressed on the residual time.
    """
    series_window = Window.partitionBy(*by)
    year_fraction = (month("month") - 1) / 12
    terms = {
        "constant": lit(1.0),
        "sine": sin(2 * math.pi * year_fraction),
        "cosine": cos(2 * math.pi * year_fraction),
        "time": year("month") + year_fraction,
        "residual": col(RATE_COLUMN),
    }
    points = drop_null_rates(series).withColumns(terms)
    term_names = list(terms)
    for next_index, term in enumerate(term_names[:-1], 1):
        basis, later_terms = col(term), term_names[next_index:]
        squared_norm = F.sum(basis * basis).over(series_window)
        # Skip a term that is collinear with earlier ones, e.g. if a series has only January data.
        scale = when(squared_norm > 1e-12, 1 / squared_norm).otherwise(0.0)
        slopes = {
            f"{name}_slope": F.sum(basis * col(name)).over(series_window) * scale
            for name in later_terms
        }
        residuals = {
            name: col(name) - col(f"{name}_slope") * basis for name in later_terms
        }
        points = points.withColumns(slopes).withColumns(residuals)

    def zero_if_negligible(value: Column) -> Column:
        return when(F.abs(value) < zero_tolerance, 0.0).otherwise(value)

    fits = points.groupBy(*by).agg(
        count("*").cast("int").alias("n_months"),
        zero_if_negligible(F.max("residual_slope")).alias("slope_per_year"),
        zero_if_negligible(sqrt(avg(col("residual") ** 2))).alias("rmse"),
    )
    return fits.filter(col("n_months") >= min_months)
