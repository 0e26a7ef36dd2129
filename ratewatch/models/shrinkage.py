"""Stabilise the rates of small practices with empirical Bayes shrinkage.

The method of moments follows Marshall, "Mapping disease and mortality rates using empirical Bayes
estimators", Applied Statistics, 1991.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from ratewatch.functions.rates import PER_PATIENTS, ratio
from ratewatch.functions.values import null_to_zero
from ratewatch.operators.grouping import with_group_aggregates


def shrunken_rates(monthly_df: DataFrame) -> DataFrame:
    """Shrink each non-negative rate towards its month's pooled rate.

    ``weight`` is the fraction of the deviation retained: the share of the rate's variance due to
    between-practice differences rather than Poisson noise, so it is low for small list sizes.
    """
    rate = col("rate_per_1000")
    exposure = col("list_size") / PER_PATIENTS
    pooled_rate = ratio(F.sum(exposure * rate), F.sum(exposure))
    total_variance = (
        ratio(F.sum(exposure * rate * rate), F.sum(exposure))
        - pooled_rate * pooled_rate
    )
    between_variance = greatest(
        total_variance - ratio(pooled_rate, avg(exposure)), lit(0.0)
    )
    with_prior_df = with_group_aggregates(
        monthly_df.filter(rate >= 0),
        ["month"],
        {"mean": pooled_rate, "between": between_variance},
    )

    weight = null_to_zero(ratio("between", col("between") + ratio("mean", exposure)))
    shrunken_rate = col("mean") + weight * (rate - col("mean"))
    return with_prior_df.select(
        "practice_code",
        "month",
        rate,
        weight.alias("weight"),
        shrunken_rate.alias("shrunken_rate"),
    )
