"""K-means clustering of practices by the mix of antibacterial classes they prescribe.

MLlib's k-means initialisation depends on how the rows are partitioned, and it does not accept
initial centroids. Cluster assignments should not depend on the input partitioning, so initial
centroids are sampled here by hashing. Multiple initialisations (starts) run together: each
sampling step and each Lloyd iteration is a single aggregation over all practices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from ratewatch.functions.columns import literal_array
from ratewatch.functions.drug_codes import ANTIBACTERIAL_CLASSES, code_at_level
from ratewatch.functions.values import is_present, null_to_zero, parse_number

# After this many iterations, only the start with the lowest squared error continues.
_TRIAL_ITERATIONS = 10

_CLASS_INDICES = range(len(ANTIBACTERIAL_CLASSES))


def class_profiles(measure_rows: DataFrame, min_items: float = 100) -> DataFrame:
    """Return each practice's ``total_items`` and ``profile`` (share per antibacterial class)."""
    rows = measure_rows.select(
        "practice_code",
        code_at_level("bnf_code", "class").alias("class"),
        parse_number("items").alias("items"),
    ).filter(is_present("practice_code") & col("class").isin(*ANTIBACTERIAL_CLASSES))
    items = greatest("items", lit(0.0))
    class_totals = [
        null_to_zero(F.sum(when(col("class") == code, items)))
        for code in ANTIBACTERIAL_CLASSES
    ]
    practices = rows.groupBy("practice_code").agg(
        F.sum(items).alias("total_items"), array(*class_totals).alias("profile")
    )
    total = col("total_items")
    shares = transform("profile", lambda class_items: class_items / total)
    return practices.filter((total >= min_items) & (total > 0)).withColumn(
        "profile", shares
    )


def fit_clusters(
    profiles: DataFrame,
    n_clusters: int = 4,
    n_starts: int = 30,
    tolerance: float = 1e-5,
    max_passes: int = 300,
) -> tuple[DataFrame, np.ndarray]:
    """Fit k-means and return the profiles with ``cluster`` and ``distance``, plus the centroids.

    ``profiles`` should be materialized. The fit converges when no centroid moves by more than
    ``tolerance`` times the root mean squared distance. Raises ``RuntimeError`` if it has not
    converged after ``max_passes`` iterations.
    """
    centroids = _init_centroids(profiles, n_clusters, n_starts)
    if not centroids.size:
        return (
            profiles.withColumns({"cluster": lit(1), "distance": lit(0.0)}),
            centroids[0],
        )
    for iteration in range(1, max_passes + 1):
        means, mse = _lloyd_iteration(profiles, centroids)
        max_shift = np.linalg.norm(means - centroids, axis=2).max(axis=1)
        has_converged = max_shift <= tolerance * np.sqrt(mse) + 1e-12
        if iteration >= _TRIAL_ITERATIONS or has_converged.all():
            best_start = np.flatnonzero(mse <= mse.min() * (1 + 1e-9))[0]
            if has_converged[best_start]:
                return _relabel_clusters(
                    profiles, centroids[best_start], means[best_start]
                )
            means = means[[best_start]]
        centroids = means
    raise RuntimeError(f"The clusters were still moving after {max_passes} passes.")


def _init_centroids(profiles: DataFrame, n_clusters: int, n_starts: int) -> np.ndarray:
    """Choose the initial centroids for every start with k-means++.

    Profiles are weighted by their squared distance to the nearest centroid chosen so far. Each
    distinct profile gets an exponential sampling key from its hash, and the smallest is selected.
    """
    profile_counts = profiles.groupBy("profile").count()
    centroids = np.empty((n_starts, 0, len(_CLASS_INDICES)))
    candidates = profile_counts.withColumns(
        {"start": explode(sequence(lit(0), lit(n_starts - 1))), "error": lit(1.0)}
    )
    for centroid_idx in range(n_clusters):
        hashed = xxhash64("profile", "start", lit(centroid_idx))
        uniform = (pmod(hashed, lit(2**52)) + 1) / 2**52
        key = -log(uniform) / (col("count") * col("error"))
        sample = (
            candidates.filter(col("error") > 0)
            .groupBy("start")
            .agg(min_by("profile", key))
        )
        selected = [profile for _, profile in sorted(sample.collect())]
        if len(selected) < n_starts:
            break
        centroids = np.concatenate([centroids, np.array(selected)[:, None]], axis=1)
        candidates = _with_nearest_centroid(profile_counts, centroids)
    return centroids


def _lloyd_iteration(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated centroids and the mean squared error for each start.

    Empty clusters are reseeded with the profile farthest from its nearest centroid.
    """
    assigned = _with_nearest_centroid(profiles, centroids)
    mean = expr(f"array({', '.join(f'avg(profile[{i}])' for i in _CLASS_INDICES)})")
    clusters = assigned.groupBy("start", "cluster").agg(
        mean, F.sum("error"), count("*")
    )
    means = np.full_like(centroids, np.nan)
    totals = np.zeros((len(centroids), 2))
    for start, cluster, cluster_mean, *cluster_totals in clusters.collect():
        means[start, cluster - 1] = cluster_mean
        totals[start] += cluster_totals
    if np.isnan(means).any():
        farthest = assigned.groupBy("start").agg(
            F.max(struct("error", "profile")).profile
        )
        for start, profile in farthest.collect():
            means[start, np.isnan(means[start, :, 0])] = profile
    return means, totals[:, 0] / totals[:, 1]


def _relabel_clusters(
    profiles: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    order = np.lexsort(np.round(means, 9).T[::-1])
    assigned = _with_nearest_centroid(profiles, centroids[None, order])
    assigned = assigned.withColumn(
        "mean", literal_array(means[order])[col("cluster") - 1]
    )
    distance = sqrt(_squared_distance("mean")).alias("distance")
    return assigned.select(*profiles.columns, "cluster", distance), means[order]


def _with_nearest_centroid(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per profile and ``start``, with nearest ``cluster`` and squared ``error``."""
    starts = profiles.select(
        "*", posexplode(literal_array(centroids)).alias("start", "centres")
    )
    errors = array(
        *(_squared_distance(f"centres[{i}]") for i in range(centroids.shape[1]))
    )
    min_error = array_min("errors")
    return starts.withColumn("errors", errors).withColumns(
        {"cluster": array_position("errors", min_error).cast("int"), "error": min_error}
    )


def _squared_distance(centroid: str) -> Column:
    return expr(
        " + ".join(f"pow(profile[{i}] - {centroid}[{i}], 2)" for i in _CLASS_INDICES)
    )
