"""Funnel variants that are robust to overdispersion, extreme outliers and small list sizes.

Each makes several passes over the practice totals, so it materializes them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    nullifzero,
    sqrt,
    transform,
    when,
)

from ratewatch.functions import rates
from ratewatch.functions.poisson import poisson_tails
from ratewatch.operators.funnel import (
    mean_rate,
    funnel_outlier_flag,
    with_mean_rate,
    with_outlier,
)
from ratewatch.operators.grouping import with_group_aggregates
from ratewatch.operators.ordering import (
    exact_percentiles,
    with_suffix_min,
    with_row_number,
)
from ratewatch.operators.totals import drop_null_rates
from ratewatch.workspace import materialize

MIN_P_VALUE = 1e-12


def overdispersed_funnel(
    totals: DataFrame, winsor_percent: int = 10, z998: float = rates.Z998
) -> DataFrame:
    """Widen the limits by ``sqrt(phi)``, where ``phi`` is the mean square of the winsorised ``z``.

    See Spiegelhalter, "Funnel plots for comparing institutional performance", Statistics in
    Medicine, 2005. The limits never narrow, and the result is empty unless the mean is positive.
    """
    se = rates.poisson_se("mean_rate", "total_list_size")
    z_score = rates.ratio(col("rate_per_1000") - col("mean_rate"), se)
    scored = materialize(with_mean_rate(drop_null_rates(totals))).filter(
        col("mean_rate") > 0
    )
    scored = scored.withColumn("z", z_score)

    bounds = exact_percentiles(
        scored, "z", "practice_code", [winsor_percent, 100 - winsor_percent]
    )
    lower_bound, upper_bound = bounds.agg(F.min("z"), F.max("z")).first()
    winsorised = least(greatest("z", lit(lower_bound)), lit(upper_bound))
    scored = with_group_aggregates(scored, [], {"phi": avg(winsorised**2)})
    ucl, lcl = rates.control_limits(
        "mean_rate", z998 * se * sqrt(greatest("phi", lit(1.0)))
    )
    return with_outlier(scored.withColumns({"ucl998": ucl, "lcl998": lcl}))


def compute_trimmed_funnel(totals: DataFrame, z998: float = rates.Z998) -> DataFrame:
    """Iteratively trim outliers to estimate a robust ``centre``, then flag practices against it.

    ``removed_in`` is the iteration that permanently excluded a practice. An iteration that would
    remove no practices or all of them is not applied and ends the loop. The only state is the list
    of centres, so each iteration is one aggregation without a join, and the lineage does not grow.
    """
    practices = materialize(drop_null_rates(totals))

    def is_within_limits(centre: Column | float | None) -> Column:
        return funnel_outlier_flag(lit(centre), z998) == rates.NO_FLAG

    def compute_count_and_mean(df: DataFrame) -> tuple[int, float | None]:
        return df.agg(count("*"), mean_rate()).first()

    previous_centres: list[float] = []
    n_inliers, centre = compute_count_and_mean(practices)
    while n_inliers:
        # A practice is within limits for an interval of centres, so checking min and max is enough.
        centres = [*previous_centres, centre]
        inliers = practices.filter(
            is_within_limits(min(centres)) & is_within_limits(max(centres))
        )
        next_n_inliers, next_centre = compute_count_and_mean(inliers)
        if centre < 0 or next_n_inliers in (0, n_inliers):
            break
        previous_centres, n_inliers, centre = centres, next_n_inliers, next_centre

    inlier_flags = transform(
        lit(previous_centres).cast("array<double>"), is_within_limits
    )
    final_centre = lit(centre).cast("double")
    return practices.withColumns(
        {
            "removed_in": nullifzero(array_position(inlier_flags, False)).cast("int"),
            "centre": final_centre,
            "outlier": funnel_outlier_flag(final_centre, z998),
        }
    )


def exact_poisson_test(
    totals: DataFrame, false_discovery_rate: float = 0.002
) -> DataFrame:
    """Run an exact two-sided Poisson test of each practice's items against the mean rate.

    ``q_value`` is the ``p_value`` after Benjamini-Hochberg (1995) adjustment. Practices are flagged
    if it is below the false discovery rate. Negative totals cannot be tested and are dropped.
    """
    items = col("total_items")
    expected = col("expected_items")
    testable = with_mean_rate(drop_null_rates(totals)).filter(
        (col("mean_rate") > 0) & (items >= 0)
    )
    doubled_tail = 2 * least("tails.at_most", "tails.at_least")
    p_value = least(greatest(doubled_tail, lit(MIN_P_VALUE)), lit(1.0))
    test_results = (
        testable.withColumn(
            "expected_items", rates.expected_items("mean_rate", "total_list_size")
        )
        .withColumn("whole_items", items - items % 1)
        .withColumn("tails", poisson_tails("whole_items", expected))
        .withColumn("p_value", p_value)
        .drop("whole_items", "tails")
    )
    ranked = with_row_number(materialize(test_results), ["p_value", "practice_code"])
    scaled_p_value = col("p_value") * col("group_size") / col("position")
    adjusted = with_suffix_min(ranked, scaled_p_value, "q_value")
    direction = when(items > expected, rates.HIGH).otherwise(rates.LOW)
    outlier = when(col("q_value") < false_discovery_rate, direction).otherwise(
        rates.NO_FLAG
    )
    return adjusted.select(*test_results.columns, "q_value", outlier.alias("outlier"))
