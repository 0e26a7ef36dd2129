"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

import math
from statistics import fmean

import numpy as np


def poisson_tails(k, mean):
    """Return P(X <= k) and P(X >= k) by summing probabilities outwards from the mode."""
    mode = int(mean)
    radius = int(40 * math.sqrt(mean)) + 200
    weights = {mode: 1.0}
    for count in range(mode + 1, mode + radius):
        weights[count] = weights[count - 1] * mean / count
    for count in range(mode - 1, max(-1, mode - radius), -1):
        weights[count] = weights[count + 1] * (count + 1) / mean
    total = math.fsum(weights.values())
    lower_tail = math.fsum(weight for count, weight in weights.items() if count <= k)
    upper_tail = math.fsum(weight for count, weight in weights.items() if count >= k)
    return lower_tail / total, upper_tail / total


def exact_poisson_test(totals):
    """Run two-sided exact Poisson tests on (practice, items, list size) rows.

    Outliers are flagged using Benjamini-Hochberg q-values.
    """
    valid_totals = [(code, items, size) for code, items, size in totals if size > 0]
    mean = fmean(items / size * 1000 for _, items, size in valid_totals)
    tests = []
    for code, items, size in valid_totals:
        if mean > 0 and items >= 0:
            expected = mean * size / 1000
            p_value = min(1.0, max(1e-12, 2 * min(poisson_tails(int(items), expected))))
            tests.append((p_value, code, items, expected))
    tests.sort()
    scaled_p_values = [
        test[0] * len(tests) / rank for rank, test in enumerate(tests, 1)
    ]
    rows = []
    for i, (p_value, code, items, expected) in enumerate(tests):
        q_value = min(scaled_p_values[i:])
        outlier = "" if q_value >= 0.002 else "high" if items > expected else "low"
        rows.append((code, items, expected, p_value, q_value, outlier))
    return rows


def trimmed_funnel(totals):
    """Compute an iteratively trimmed funnel from (practice, items, list size) rows."""
    practices = {
        code: (items / size * 1000, size) for code, items, size in totals if size > 0
    }

    def classify_outlier(code, centre):
        rate, size = practices[code]
        width = 3.09 * math.sqrt(centre / (size / 1000)) if centre >= 0 else math.inf
        return (
            "high" if rate > centre + width else "low" if rate < centre - width else ""
        )

    inliers, removed_in_pass = set(practices), {}
    for pass_no in range(1, len(practices) + 1):
        centre = fmean(practices[code][0] for code in inliers)
        outliers = {code for code in inliers if classify_outlier(code, centre)}
        if outliers in (set(), inliers):
            break
        inliers -= outliers
        removed_in_pass |= dict.fromkeys(outliers, pass_no)
    return [
        (code, rate, removed_in_pass.get(code), centre, classify_outlier(code, centre))
        for code, (rate, _) in practices.items()
    ]


def phases(rates):
    """Yield the start index, exclusive end index and centre line of each phase of a series."""
    start = 0
    while start < len(rates):
        centre = fmean(rates[start : start + 12])
        shifts = (
            run_start
            for run_start in range(start + 12, len(rates) - 8)
            if min(rates[run_start : run_start + 9]) > centre + 1e-9
            or max(rates[run_start : run_start + 9]) < centre - 1e-9
        )
        end = next(shifts, len(rates))
        yield start, end, centre
        start = end


def fit_trend(months, rates):
    """Fit a linear trend with annual seasonality and return its slope and RMSE."""
    time = np.array([month.year - 2000 + (month.month - 1) / 12 for month in months])
    design = np.column_stack(
        [time, time**0, np.sin(2 * np.pi * time), np.cos(2 * np.pi * time)]
    )
    coefficients = np.linalg.lstsq(design, rates, rcond=1e-10)[0]
    metrics = coefficients[0], math.sqrt(np.mean((rates - design @ coefficients) ** 2))
    return [float(metric) if abs(metric) >= 1e-6 else 0.0 for metric in metrics]


def nearest_neighbours(vectors, n_neighbours):
    """Yield (key, rank, neighbour, Euclidean distance) rows from a dict of vectors."""
    keys = sorted(vectors)
    matrix = np.array([vectors[key] for key in keys])
    for i, key in enumerate(keys):
        distances = np.linalg.norm(matrix - matrix[i], axis=1)
        neighbour_indices = [j for j in np.argsort(distances, kind="stable") if j != i]
        for rank, j in enumerate(neighbour_indices[:n_neighbours], 1):
            yield key, rank, keys[j], float(distances[j])
