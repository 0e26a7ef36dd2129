"""An exact k-nearest-neighbour join that uses spatial partitioning to avoid a cross join.

1. Partition the space into k-d tree cells until none exceeds a maximum number of vectors.
2. For each query vector, use its own cell to find a radius that bounds its nearest neighbours.
3. Search the cells within half of that radius, and use the candidates to tighten the radius.
4. Search the remaining cells within the tightened radius, and keep the top k across all cells.

Sampling affects only the split points, never the result. To handle skew, the queries for a hot
cell are salted across several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ratewatch.executors import ship_package
from ratewatch.operators.grouping import join_null_safe
from ratewatch.workspace import materialize

_SAMPLES_PER_CELL = 48
_PARTS_PER_PASS = 1024
_DISTANCES_PER_BLOCK = 250_000
_ROUNDING_TOLERANCE = 1e-12

_CELL_POINT_SCHEMA = "key string, vector array<double>, copy_no int, cell string"
_SPLIT_SCHEMA = "node string, axis bigint, threshold double"
_QUERY_SCHEMA = "seeker string, vector array<double>, radius double"
_CANDIDATE_SCHEMA = "seeker string, neighbour string, distance double"


def nearest_neighbours(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    n_neighbours: int,
    max_cell_size: int = 2048,
    visitors_per_task: int = 50_000,
) -> DataFrame:
    """Return each row's nearest other rows as ``neighbour_no``, ``neighbour`` and ``distance``.

    ``key_col`` must hold unique strings and is also the tie-breaker. Distances are Euclidean.
    """
    ship_package(df.sparkSession)
    k = n_neighbours + 1
    df = materialize(
        df.select(col(key_col).alias("key"), col(vector_col).alias("vector"))
    )
    # Duplicate vectors share one query, and only the first k duplicates can be neighbours.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("key"))
    points_df = materialize(
        df.withColumn("copy_no", duplicate_rank).filter(col("copy_no") <= k)
    )
    tree, cell_points_df = partition_into_cells(points_df, max(max_cell_size, 4 * k))
    candidates_df = _search_cells(cell_points_df, tree, k, visitors_per_task)

    queries_df = points_df.filter(col("copy_no") == 1).select(
        "vector", col("key").alias("seeker")
    )
    top_k_df = _keep_top_k(candidates_df, "seeker", k)
    matches_df = join_null_safe(
        df.join(queries_df, "vector"), top_k_df, ["seeker"], "inner"
    )
    neighbours_df = _keep_top_k(
        matches_df.filter(col("neighbour") != col("key")), "key", n_neighbours
    )
    return neighbours_df.select(
        col("key").alias(key_col), "neighbour_no", "neighbour", "distance"
    )


def partition_into_cells(
    points_df: DataFrame, max_cell_size: int
) -> tuple[KDTree, DataFrame]:
    """Return a k-d tree and the points with their assigned ``cell``.

    Each pass splits the oversized cells on the executors.
    """
    tree = KDTree(_principal_axes(points_df), {})
    while True:
        cell_points_df = materialize(
            points_df.mapInArrow(tree.locate, _CELL_POINT_SCHEMA)
        )
        oversized_df = (
            cell_points_df.groupBy("cell").count().filter(col("count") > max_cell_size)
        )
        n_parts = least(1.5 * col("count") / max_cell_size, lit(_PARTS_PER_PASS))
        oversized_df = oversized_df.withColumn("n_parts", n_parts)
        points_to_split_df = join_null_safe(
            cell_points_df, oversized_df, ["cell"], "inner"
        )
        hash_bucket = pmod(xxhash64("key", "cell"), "count")
        samples_by_cell = points_to_split_df.filter(
            hash_bucket < col("n_parts") * _SAMPLES_PER_CELL
        ).groupBy("cell")
        splits = samples_by_cell.applyInArrow(
            lambda sample: tree.cut(sample), _SPLIT_SCHEMA
        ).collect()
        if not splits:
            return tree, cell_points_df
        tree = KDTree(
            tree.axes, tree.cuts | {node: tuple(split) for node, *split in splits}
        )


def salt_cell_queries(
    cell_queries_df: DataFrame, cell_points_df: DataFrame, per_task: int
) -> list[DataFrame]:
    """Salt each cell's queries into buckets of about ``per_task`` rows.

    The salt is stored in ``share``, and a cell's points are replicated for each of its salt values.
    """
    salt_counts_df = cell_queries_df.groupBy("cell").agg(
        ceil(count("*") / per_task).alias("n_shares")
    )
    query_salt = pmod(xxhash64("seeker"), "n_shares")
    all_salts = explode(sequence(lit(0), col("n_shares") - 1))
    return [
        join_null_safe(df, salt_counts_df, ["cell"], "inner")
        .withColumn("share", salt)
        .drop("n_shares")
        for df, salt in ((cell_queries_df, query_salt), (cell_points_df, all_salts))
    ]


def _search_cells(
    cell_points_df: DataFrame, tree: KDTree, k: int, per_task: int
) -> DataFrame:
    """Return each query's top candidates from every cell that could contain a nearest neighbour."""

    def compute_initial_radii(cell_points: pa.Table) -> pa.Table:
        return _initial_search_radii(cell_points, k)

    def search_cell(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        return _query_cell(queries, cell_points, k)

    def find_candidates(queries_df: DataFrame) -> DataFrame:
        cell_queries_df = materialize(
            queries_df.mapInArrow(tree.visits, f"{_QUERY_SCHEMA}, cell string")
        )
        salted_dfs = salt_cell_queries(cell_queries_df, cell_points_df, per_task)
        grouped_queries, grouped_points = (
            df.groupBy("cell", "share") for df in salted_dfs
        )
        return grouped_queries.cogroup(grouped_points).applyInArrow(
            search_cell, _CANDIDATE_SCHEMA
        )

    queries_df = materialize(
        cell_points_df.groupBy("cell").applyInArrow(
            compute_initial_radii, _QUERY_SCHEMA
        )
    )
    half_radius = col("radius") / 2
    first_pass_df = find_candidates(
        queries_df.withColumns({"beyond": lit(-1.0), "within": half_radius})
    )
    first_pass_df = materialize(_keep_top_k(first_pass_df, "seeker", k))
    kth_distance_df = first_pass_df.filter(col("neighbour_no") == k).select(
        "seeker", "distance"
    )
    refined_radius = least("radius", "distance")
    queries_df = queries_df.join(kth_distance_df, "seeker", "left")
    second_pass_df = find_candidates(
        queries_df.withColumns(
            {"beyond": half_radius, "within": refined_radius, "radius": refined_radius}
        )
    )
    return first_pass_df.drop("neighbour_no").unionByName(second_pass_df)


def _keep_top_k(candidates_df: DataFrame, partition_col: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(partition_col).orderBy("distance", "neighbour")
    )
    return candidates_df.withColumn("neighbour_no", rank).filter(
        col("neighbour_no") <= k
    )


@dataclass(frozen=True)
class KDTree:
    """A k-d tree on the principal axes. A node's ID is its path from the root, such as "01"."""

    axes: np.ndarray
    cuts: dict[str, tuple[int, float]]

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, indices, _ in self._within_reach(_to_vector_matrix(batch), None):
                yield batch.take(indices).append_column(
                    "cell", pa.repeat(cell, len(indices))
                )

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query once per cell whose distance from it is in ``(beyond, within]``."""
        for batch in batches:
            inner_radii = batch["beyond"].to_numpy()
            outer_radii = batch["within"].to_numpy()
            queries = batch.select(["seeker", "vector", "radius"])
            for cell, indices, distances in self._within_reach(
                _to_vector_matrix(batch), outer_radii
            ):
                indices = indices[
                    distances > inner_radii[indices] + _ROUNDING_TOLERANCE
                ]
                yield queries.take(indices).append_column(
                    "cell", pa.repeat(cell, len(indices))
                )

    def cut(self, sample: pa.Table) -> pa.Table:
        """Repeatedly bisect a cell's sample on the highest-variance axis, targeting ``n_parts``."""
        target_size = len(sample) / sample["n_parts"][0].as_py()
        splits = []
        stack = [(sample["cell"][0].as_py(), _to_vector_matrix(sample) @ self.axes)]
        while stack:
            node, points = stack.pop()
            axis = int(points.std(axis=0).argmax())
            values = np.unique(points[:, axis])
            if len(points) > target_size and len(values) > 1:
                threshold = values[len(values) // 2]
                splits.append({"node": node, "axis": axis, "threshold": threshold})
                is_below = points[:, axis] < threshold
                stack += [
                    (f"{node}0", points[is_below]),
                    (f"{node}1", points[~is_below]),
                ]
        schema = pa.schema(
            {"node": pa.string(), "axis": pa.int64(), "threshold": pa.float64()}
        )
        return pa.Table.from_pylist(splits, schema)

    def _within_reach(
        self, vectors: np.ndarray, radii: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield each cell with the indices and distances of the vectors whose radius reaches it.

        If ``radii`` is None, each vector matches only the cell that contains it.
        """
        projected = vectors @ self.axes
        stack = [("", np.arange(len(vectors)), np.zeros_like(projected))]
        while stack:
            node, indices, offsets = stack.pop()
            if node not in self.cuts:
                yield node, indices, np.linalg.norm(offsets, axis=1)
                continue
            axis, threshold = self.cuts[node]
            split_offsets = projected[indices, axis] - threshold
            for child, mask in (
                (f"{node}0", split_offsets < 0),
                (f"{node}1", split_offsets >= 0),
            ):
                child_offsets = offsets.copy()
                child_offsets[~mask, axis] = split_offsets[~mask]
                if radii is not None:
                    mask = (
                        np.linalg.norm(child_offsets, axis=1)
                        <= radii[indices] + _ROUNDING_TOLERANCE
                    )
                if mask.any():
                    stack.append((child, indices[mask], child_offsets[mask]))


def _principal_axes(points_df: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the covariance matrix of all vectors."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            augmented = np.insert(_to_vector_matrix(batch), 0, 1.0, axis=1)
            products = (augmented.T @ augmented).ravel()
            yield pa.record_batch(
                {"place": np.arange(len(products)), "product": products}
            )

    partial_sums_df = points_df.select("vector").mapInArrow(
        compute_moments, "place bigint, product double"
    )
    sum_rows = partial_sums_df.groupBy("place").sum("product").collect()
    sums = [total for _, total in sorted(sum_rows)] or [1.0]
    moments = np.reshape(sums, (-1, round(len(sums) ** 0.5))) / sums[0]
    return np.linalg.eigh(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]))[1]


def _initial_search_radii(cell_points: pa.Table, k: int) -> pa.Table:
    """Return each query's distance to the k-th nearest point in its cell, or infinity if none."""
    queries = cell_points.filter(cell_points["copy_no"].to_numpy() == 1)
    radii = np.full(len(queries), np.inf)
    blocks = _iter_nearest_blocks(
        _to_vector_matrix(queries), _to_vector_matrix(cell_points), radii.copy(), k
    )
    for query_indices, _, distances, ranks in blocks:
        is_kth = ranks == k - 1
        radii[query_indices[is_kth]] = distances[is_kth]
    return pa.table(
        {"seeker": queries["key"], "vector": queries["vector"], "radius": radii}
    )


def _query_cell(queries: pa.Table, cell_points: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest points in one cell for each query, within its search radius."""
    cell_points = cell_points.sort_by("key")
    schema = pa.schema(
        {
            "seeker": queries["seeker"].type,
            "neighbour": cell_points["key"].type,
            "distance": pa.float64(),
        }
    )
    blocks = _iter_nearest_blocks(
        _to_vector_matrix(queries),
        _to_vector_matrix(cell_points),
        queries["radius"].to_numpy(),
        k,
    )
    candidate_tables = [
        pa.table(
            [
                queries["seeker"].take(query_indices),
                cell_points["key"].take(point_indices),
                distances,
            ],
            schema,
        )
        for query_indices, point_indices, distances, _ in blocks
    ]
    return pa.concat_tables([schema.empty_table(), *candidate_tables])


def _iter_nearest_blocks(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of query indices, point indices, distances and ranks; ties go to earlier points.

    Candidates are selected with a matrix product, then their distances are recomputed directly to
    avoid its cancellation error.
    """
    if not len(points):
        return
    centroid = points.mean(axis=0)
    centred = points - centroid
    point_sq_norms = (centred**2).sum(axis=1)
    block_size = max(1, _DISTANCES_PER_BLOCK // len(points))
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size] - centroid
        block_sq_norms = (block**2).sum(axis=1)
        partial_sq_distances = point_sq_norms - 2 * block @ centred.T
        bounds = radii[start : start + block_size] ** 2 - block_sq_norms
        if np.isinf(bounds).any() and len(points) >= k:
            bounds = np.minimum(
                bounds, np.partition(partial_sq_distances, k - 1, axis=1)[:, k - 1]
            )
        tolerance = _ROUNDING_TOLERANCE * (block_sq_norms + point_sq_norms.max())
        candidate_indices = np.flatnonzero(
            partial_sq_distances <= (bounds + tolerance)[:, None]
        )
        query_indices, point_indices = np.divmod(candidate_indices, len(points))
        query_indices += start
        distances = np.linalg.norm(
            queries[query_indices] - points[point_indices], axis=1
        )
        order = np.lexsort((distances, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(query_indices, query_indices)
        top_k = order[ranks < k]
        yield query_indices[top_k], point_indices[top_k], distances[top_k], ranks[
            ranks < k
        ]


def _to_vector_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(batch["vector"]).to_numpy()
    return values.reshape(len(batch), len(values) // max(len(batch), 1))
