"""Statistical process control: detect special-cause variation within each series.

These are Shewhart individuals (XmR) charts over the months with a non-null rate; points on either
side of a gap are treated as consecutive. The run rules are tests 2 and 3 of Nelson, "The Shewhart
Control Chart: Tests for Special Causes", Journal of Quality Technology, 1984. All steps of one
chart share a single shuffle on the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    greatest,
    lag,
    least,
    lit,
    median,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from ratewatch.functions.rates import NO_FLAG, outlier_flag, control_limits
from ratewatch.operators.series import PRACTICE_KEY, RATE_COLUMN, with_rolling_rate
from ratewatch.operators.totals import drop_null_rates

# Three standard deviations, in units of the mean moving range.
XMR_FACTOR = 2.66

# Rates within this tolerance are treated as equal, so rounding errors do not trigger signals.
TOLERANCE = 1e-9

BASELINE_POINTS = 12
SHIFT_POINTS = 9
TREND_POINTS = 6

# The median moving range of Gaussian noise, in standard deviations.
MEDIAN_MOVING_RANGE_FACTOR = 0.954

# In simulation, 3.5% of stable series exceed this in the two years after a one-year baseline.
CUSUM_THRESHOLD = 8.5


def build_control_chart(
    series: DataFrame,
    by: Sequence[str] = PRACTICE_KEY,
    baseline_points: int | None = None,
) -> DataFrame:
    """Drop null rates and add ``centre``, ``ucl``, ``lcl`` and ``signal`` to each series.

    The limits are computed from the whole series, or from its first ``baseline_points``, in which
    case only later points can signal. A single-point series has no limits.
    """
    return _with_control_limits(drop_null_rates(series), by, baseline_points)


def build_smoothed_chart(
    series: DataFrame, by: Sequence[str] = PRACTICE_KEY, n_months: int = 3
) -> DataFrame:
    """Add ``rolling_rate`` and the :func:`build_control_chart` columns, keeping null-rate months."""
    smoothed = with_rolling_rate(series, by, n_months).drop("n_months")
    # Months with a null rate go in a separate window partition, so they get no control limits.
    flagged = smoothed.withColumn("has_rate", col(RATE_COLUMN).isNotNull())
    return _with_control_limits(flagged, [*by, "has_rate"], None).drop("has_rate")


def apply_run_rules(
    series: DataFrame,
    by: Sequence[str] = PRACTICE_KEY,
    shift_points: int = SHIFT_POINTS,
    trend_points: int = TREND_POINTS,
) -> DataFrame:
    """Add the ``centre`` line and flag every point in a shift or trend as 'up' or 'down'.

    A ``shift`` is a run on one side of the centre line, and a ``trend`` is a strictly increasing or
    decreasing run. The turning point between two trends is flagged 'up'.
    """
    ordered_window = _month_window(by)
    points = drop_null_rates(series).withColumn(
        "centre", avg(RATE_COLUMN).over(Window.partitionBy(*by))
    )
    signs = points.withColumns(
        {
            "shift": _sign(col(RATE_COLUMN) - col("centre")),
            "trend": _sign(col(RATE_COLUMN) - lag(RATE_COLUMN).over(ordered_window)),
        }
    )
    # A run of n points has n deviations from the centre, but only n - 1 consecutive differences.
    rules = {
        "shift": (shift_points, shift_points),
        "trend": (trend_points, trend_points - 1),
    }
    mean_signs = signs.withColumns(
        {
            name: F.sum(name).over(ordered_window.rowsBetween(1 - n_signs, 0)) / n_signs
            for name, (_, n_signs) in rules.items()
        }
    )

    def get_run_direction(mean_sign_column: str, n_points: int) -> Column:
        """Look ahead for a mean sign of 1 or -1, which ends a full run containing this point."""
        lookahead_window = ordered_window.rowsBetween(0, n_points - 1)
        return (
            when(F.max(mean_sign_column).over(lookahead_window) == 1, "up")
            .when(F.min(mean_sign_column).over(lookahead_window) == -1, "down")
            .otherwise(NO_FLAG)
        )

    return mean_signs.withColumns(
        {name: get_run_direction(name, n) for name, (n, _) in rules.items()}
    )


def compute_cusum(
    series: DataFrame,
    by: Sequence[str] = PRACTICE_KEY,
    baseline_points: int = BASELINE_POINTS,
    allowance: float = 0.5,
    max_deviation: float = 2.0,
    threshold: float = CUSUM_THRESHOLD,
) -> DataFrame:
    """Compute the ``upward`` and ``downward`` CUSUM for the points after each series' baseline.

    CUSUM detects drift too small to breach the control limits in any one month (Page, "Continuous
    inspection schemes", Biometrika, 1954). Each sum accumulates deviations from the baseline centre
    beyond ``allowance`` and is floored at 0. Exceeding ``threshold`` raises a ``signal`` and resets
    both sums. All values are in standard deviations, estimated from the whole series' median moving
    range. Deviations are clipped to ``max_deviation`` in both the centre and the sums, so a single
    data entry error does not trigger a signal. Series with near-zero variation are dropped.
    """
    series_window = Window.partitionBy(*by)
    ordered_window = _month_window(by)
    rate = col(RATE_COLUMN)
    sigma = col("sigma")
    in_baseline = col("no") <= baseline_points

    def compute_clipped_deviation(reference_column: str) -> Column:
        deviation = (rate - col(reference_column)) / sigma
        return greatest(least(deviation, lit(max_deviation)), lit(-max_deviation))

    def update_sums(sums: Column, deviation: Column) -> Column:
        carry_over = (array_max(sums) <= threshold).cast("int")
        raw_sums = (sums[0] * carry_over + deviation, sums[1] * carry_over - deviation)
        return array(*(greatest(raw_sum - allowance, lit(0.0)) for raw_sum in raw_sums))

    points = drop_null_rates(series).withColumns(
        {
            "no": row_number().over(ordered_window),
            "range": F.abs(rate - lag(rate).over(ordered_window)),
        }
    )
    sigma_estimate = median("range").over(series_window) / MEDIAN_MOVING_RANGE_FACTOR
    baseline_median = median(when(in_baseline, rate)).over(series_window)
    points = points.withColumns(
        {"sigma": sigma_estimate, "middle": baseline_median}
    ).filter(sigma > TOLERANCE)
    centre_offset = avg(when(in_baseline, compute_clipped_deviation("middle"))).over(
        series_window
    )
    post_baseline = points.withColumn(
        "centre", col("middle") + sigma * centre_offset
    ).filter(~in_baseline)

    deviation_history = collect_list(compute_clipped_deviation("centre")).over(
        ordered_window
    )
    cusums = post_baseline.withColumn(
        "sums", aggregate(deviation_history, lit([0.0, 0.0]), update_sums)
    )
    upward = col("sums")[0].alias("upward")
    downward = col("sums")[1].alias("downward")
    signal = (
        when(upward > threshold, "up")
        .when(downward > threshold, "down")
        .otherwise(NO_FLAG)
    )
    return cusums.select(
        *series.columns, "centre", upward, downward, signal.alias("signal")
    )


def split_into_phases(
    series: DataFrame,
    by: Sequence[str] = PRACTICE_KEY,
    baseline_points: int = BASELINE_POINTS,
    shift_points: int = SHIFT_POINTS,
) -> DataFrame:
    """Split each series into phases, starting a new phase at the first point of each shift.

    A phase's ``centre`` is the mean of its first ``baseline_points``, and only later points can
    form a shift from it. Each phase depends on the previous one, so each series is processed in a
    single ordered fold.
    """
    if baseline_points < shift_points:
        raise ValueError(
            "A baseline must be at least as long as the shift that starts it"
        )
    candidate_centre = avg(RATE_COLUMN).over(
        _month_window(by).rowsBetween(0, baseline_points - 1)
    )
    points = drop_null_rates(series).withColumn(
        "point", struct("month", RATE_COLUMN, candidate_centre.alias("centre"))
    )
    collected = points.groupBy(*by).agg(
        sort_array(collect_list("point")).alias("points")
    )
    point_array = col("points")

    def build_state(phase_starts: Column, run_length: Column) -> Column:
        """Build the fold state: phase start indices and run length (negative below the centre)."""
        return struct(phase_starts.alias("starts"), run_length.alias("run"))

    def update_state(state: Column, index: Column) -> Column:
        start = element_at(state.starts, -1)
        sign = _sign(point_array[index][RATE_COLUMN] - point_array[start].centre)
        run_length = when(sign * state.run > 0, state.run + sign).otherwise(sign)
        new_phase_state = build_state(
            array_append(state.starts, index - shift_points + 1), lit(0)
        )
        return (
            when(index < start + baseline_points, state)
            .when(F.abs(run_length) == shift_points, new_phase_state)
            .otherwise(build_state(state.starts, run_length))
        )

    initial_state = build_state(array(lit(0)), lit(0))
    phase_starts = aggregate(
        sequence(lit(0), size(point_array) - 1), initial_state, update_state
    ).starts
    phases = collected.withColumn("starts", phase_starts)
    phases = phases.select("*", posexplode("starts").alias("no", "start"))
    start = col("start")
    end = coalesce(get("starts", col("no") + 1), size(point_array))
    return phases.select(
        *by,
        (col("no") + 1).alias("phase_no"),
        point_array[start].month.alias("first_month"),
        point_array[end - 1].month.alias("last_month"),
        (end - start).alias("n_points"),
        point_array[start].centre.alias("centre"),
    )


def _with_control_limits(
    points: DataFrame, by: Sequence[str], baseline_points: int | None
) -> DataFrame:
    series_window = Window.partitionBy(*by)
    ordered_window = _month_window(by)
    in_baseline = lit(True)
    if baseline_points is not None:
        in_baseline = row_number().over(ordered_window) <= baseline_points
    points = points.withColumns(
        {
            "moving_range": F.abs(
                col(RATE_COLUMN) - lag(RATE_COLUMN).over(ordered_window)
            ),
            "in_baseline": in_baseline,
        }
    )

    def compute_baseline_mean(column: str) -> Column:
        return avg(when(col("in_baseline"), col(column))).over(series_window)

    centre = compute_baseline_mean(RATE_COLUMN)
    ucl, lcl = control_limits(
        centre, XMR_FACTOR * compute_baseline_mean("moving_range")
    )
    signal = outlier_flag(RATE_COLUMN, "ucl", "lcl", TOLERANCE)
    if baseline_points is not None:
        signal = when(col("in_baseline"), NO_FLAG).otherwise(signal)
    chart = points.withColumns({"centre": centre, "ucl": ucl, "lcl": lcl})
    return chart.withColumn("signal", signal).drop("moving_range", "in_baseline")


def _month_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("month")


def _sign(difference: Column) -> Column:
    return (
        when(difference > TOLERANCE, 1).when(difference < -TOLERANCE, -1).otherwise(0)
    )
