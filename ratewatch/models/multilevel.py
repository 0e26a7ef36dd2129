"""Decompose the variance in rates into region, network and practice components.

A deseasonalised monthly log rate is modelled as the sum of independent normal random effects for
region, network and practice, plus a residual. Their variances are estimated by nested ANOVA
(method I of Henderson, "Estimation of variance and covariance components", Biometrics, 1953).
Because the units are nested, the exact posterior of every effect needs only one aggregation
per level in a bottom-up pass and one join per level in a top-down pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    map_from_arrays,
    sqrt,
    var_pop,
)

from ratewatch.functions.rates import Z95, ratio
from ratewatch.functions.values import null_to_zero
from ratewatch.models.features import with_relative_log_rate
from ratewatch.operators.areas import HIERARCHY, LEVELS, with_areas
from ratewatch.operators.grouping import join_null_safe
from ratewatch.workspace import materialize

UNIT_LEVELS = LEVELS[1:]
RESIDUAL_LEVEL = "month"

# Keeps precisions finite when every practice's rate is constant.
_MIN_RESIDUAL_VARIANCE = 1e-12


def practice_summaries(monthly_df: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Return each practice's areas, ``n_months``, ``mean`` log rate and centred sum of ``squares``.

    Practices with an unknown network or region are grouped into a single unit at that level.
    """
    summaries_df = (
        with_relative_log_rate(monthly_df)
        .groupBy("practice_code")
        .agg(
            count("*").alias("n_months"),
            avg("log_rate").alias("mean"),
            (var_pop("log_rate") * count("*")).alias("squares"),
        )
    )
    return with_areas(summaries_df, practices_df)


def variance_components(summaries_df: DataFrame) -> dict[str, float]:
    """Estimate the random-effect variance at each level and the month-to-month residual variance.

    The expected sums of squares at each depth are linear in the variances, so they are equated to
    the observed sums and solved bottom-up from the practice level. An estimate is set to 0 if it
    is negative or the hierarchy has no units to compare at that level.
    """
    sums_by_depth = _sums_by_depth(summaries_df)
    practice_sums = sums_by_depth[-1]
    degrees_of_freedom = practice_sums.n_months - practice_sums.n_units
    variances = {
        RESIDUAL_LEVEL: (
            practice_sums.squares / degrees_of_freedom if degrees_of_freedom else 0.0
        )
    }
    for depth, level in reversed(list(enumerate(UNIT_LEVELS, 1))):
        child_sums, parent_sums = sums_by_depth[depth], sums_by_depth[depth - 1]
        deltas = {
            name: child_sums[name] - parent_sums[name]
            for name in ("observed", *UNIT_LEVELS)
        }
        deltas[RESIDUAL_LEVEL] = child_sums.n_units - parent_sums.n_units
        unexplained = deltas["observed"] - sum(
            deltas[lower_level] * variances[lower_level] for lower_level in variances
        )
        variances[level] = (
            max(0.0, unexplained / deltas[level]) if deltas[RESIDUAL_LEVEL] > 0 else 0.0
        )
    return variances


def unit_effects(summaries_df: DataFrame, variances: dict[str, float]) -> DataFrame:
    """Return the posterior mean ``effect`` and ``std_error`` of every unit, on the log scale.

    An effect is the unit's deviation from its parent area. Working top-down from the national
    level, each unit's estimate is shrunk towards its parent's posterior mean (``above``).
    """
    estimates_by_depth = _unit_estimates_by_depth(summaries_df, variances)
    national_row = estimates_by_depth[0].first()
    national_cols = {
        "above": lit(national_row["mean"]),
        "above_error": lit(national_row["error"]),
    }
    units_df = estimates_by_depth[1].withColumns(national_cols)
    effect_dfs = []
    for depth, level in enumerate(UNIT_LEVELS, 1):
        key_cols = HIERARCHY[:depth]
        reliability = variances[level] / (variances[level] + col("error"))
        effect = reliability * (col("mean") - col("above"))
        conditional_variance = reliability * col("error")
        effect_dfs.append(
            units_df.select(
                lit(level).alias("level"),
                *key_cols,
                *(lit(None).cast("string").alias(name) for name in HIERARCHY[depth:]),
                "n_months",
                effect.alias("effect"),
                sqrt(
                    conditional_variance + reliability**2 * col("above_error")
                ).alias("std_error"),
            )
        )
        if depth < len(HIERARCHY):
            parents_df = units_df.select(
                *key_cols,
                (col("above") + effect).alias("above"),
                (
                    conditional_variance + (1 - reliability) ** 2 * col("above_error")
                ).alias("above_error"),
            )
            units_df = join_null_safe(
                estimates_by_depth[depth + 1], parents_df, key_cols
            )
    return reduce(DataFrame.union, effect_dfs)


def multilevel_model(monthly_df: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Fit the model and return one row per region, network and practice.

    ``rate_ratio`` is the unit's multiplicative effect on the rate, with interval ``lower95`` to
    ``upper95``. ``level_variance`` and ``variance_share`` describe the unit's whole level; the
    remaining variance is the month-to-month residual. The intervals treat the variances as known.
    """
    summaries_df = materialize(practice_summaries(monthly_df, practices_df))
    variances = variance_components(summaries_df)
    variance_by_level = map_from_arrays(
        lit(list(variances)), lit(list(variances.values()))
    )
    effect = col("effect")
    half_width = Z95 * col("std_error")
    return unit_effects(summaries_df, variances).withColumns(
        {
            "rate_ratio": exp(effect),
            "lower95": exp(effect - half_width),
            "upper95": exp(effect + half_width),
            "level_variance": variance_by_level[col("level")],
            "variance_share": ratio(
                variance_by_level[col("level")], lit(sum(variances.values()))
            ),
        }
    )


def _sums_by_depth(summaries_df: DataFrame) -> list[Row]:
    """Collect the ANOVA sums at each depth, ordered from national to practice level.

    ``observed`` is the sum of each unit's squared total divided by its size. The field named after
    a level is the coefficient of that level's variance in the expectation of ``observed``.
    """
    n_months = col("n_months").cast("double")
    units_df = summaries_df.withColumn("total", n_months * col("mean"))
    sum_dfs = []
    for depth in reversed(range(len(HIERARCHY) + 1)):
        if depth < len(HIERARCHY):
            additive_cols = ["n_months", "total", "squares", *UNIT_LEVELS[depth:]]
            rollup_exprs = [F.sum(name).alias(name) for name in additive_cols]
            units_df = units_df.groupBy(*HIERARCHY[:depth]).agg(*rollup_exprs)
        # Each level's column counts the unit's pairs of months that share an effect at that level.
        units_df = units_df.withColumns(
            dict.fromkeys(UNIT_LEVELS[:depth], n_months * n_months)
        )
        terms = {
            "observed": col("total") ** 2 / n_months,
            "n_units": lit(1),
            "n_months": n_months,
            "squares": col("squares"),
            **{level: col(level) / n_months for level in UNIT_LEVELS},
        }
        sum_exprs = [
            null_to_zero(F.sum(term)).alias(name) for name, term in terms.items()
        ]
        sum_dfs.append(units_df.agg(lit(depth).alias("depth"), *sum_exprs))
    return sorted(reduce(DataFrame.union, sum_dfs).collect())


def _unit_estimates_by_depth(
    summaries_df: DataFrame, variances: dict[str, float]
) -> list[DataFrame]:
    """Estimate each unit's ``mean`` and ``error`` variance from its own data, at every depth."""
    residual_variance = max(variances[RESIDUAL_LEVEL], _MIN_RESIDUAL_VARIANCE)
    estimates_by_depth = [
        summaries_df.withColumn("error", residual_variance / col("n_months"))
    ]
    for depth, level in reversed(list(enumerate(UNIT_LEVELS))):
        precision = 1 / (col("error") + variances[level])
        parents_df = (
            estimates_by_depth[0]
            .groupBy(*HIERARCHY[:depth])
            .agg(
                F.sum("n_months").alias("n_months"),
                (F.sum(precision * col("mean")) / F.sum(precision)).alias("mean"),
                (1 / F.sum(precision)).alias("error"),
            )
        )
        estimates_by_depth.insert(0, parents_df)
    return estimates_by_depth
