import numpy as np
import pytest

from ratewatch.definitions import build_definition_sql
from ratewatch.executors import ship_package
from ratewatch.models.neighbours import (
    partition_into_cells,
    salt_cell_queries,
    nearest_neighbours,
)
from ratewatch.plans.models import similar_practices
from ratewatch.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, query_duckdb

RANDOM = np.random.default_rng(4)
POINT_CLOUDS = {
    "diffuse": RANDOM.dirichlet(np.ones(12), 3000),
    "clumps with strays": np.vstack(
        [RANDOM.normal(i, 10.0**-i, (10 + 100 * i, 3)) for i in range(8)]
    ),
    "a third are equal": np.vstack([np.full((400, 4), 0.5), RANDOM.random((800, 4))]),
    "many ties": RANDOM.integers(0, 6, (1500, 3)).astype(float),
    "all equal": np.ones((50, 2)),
    "one line": RANDOM.random((500, 1)),
    "fewer than wanted": RANDOM.random((4, 12)),
    "alone": RANDOM.random((1, 12)),
}


@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_nearest_neighbours_match_brute_force(spark, name):
    vectors = {f"P{i}": vector.tolist() for i, vector in enumerate(POINT_CLOUDS[name])}
    df = create_local_df(spark, vectors.items(), "code string, vector array<double>")
    actual = nearest_neighbours(
        df, "code", "vector", 10, max_cell_size=100, visitors_per_task=500
    )
    assert_same_rows(actual, brute_force.nearest_neighbours(vectors, 10))


def test_cell_sizes_and_queries_per_task_stay_bounded_under_skew(spark):
    ship_package(spark)
    vectors = POINT_CLOUDS["clumps with strays"].tolist()
    rows = [(f"P{i}", vector, 1) for i, vector in enumerate(vectors)]
    points_df = create_local_df(
        spark, rows, "key string, vector array<double>, copy_no int"
    )
    _, assigned_df = partition_into_cells(points_df, max_cell_size=50)
    assert max(size for _, size in assigned_df.groupBy("cell").count().collect()) <= 50

    hot_cell = assigned_df.first().cell
    queries_df = spark.range(20_000).selectExpr(
        "string(id) AS seeker", f"'{hot_cell}' AS cell"
    )
    salted_dfs = salt_cell_queries(queries_df, assigned_df, per_task=1000)
    query_counts, point_counts = (
        dict(df.groupBy("share").count().collect()) for df in salted_dfs
    )
    assert max(query_counts.values()) < 1200 and sum(query_counts.values()) == 20_000
    assert point_counts == dict.fromkeys(
        query_counts, assigned_df.filter(assigned_df.cell == hot_cell).count()
    )


def test_similar_practices_match_brute_force_on_source_data(spark, any_dir):
    patients = query_duckdb(
        "FROM population JOIN age_sex_weights USING (age_band, sex)", any_dir
    )
    counts = patients[patients.patients > 0].pivot_table(
        "patients", "practice_code", ["age_band", "sex"], "sum", 0
    )
    profiles = {code: (row / row.sum()).to_numpy() for code, row in counts.iterrows()}
    totals = query_duckdb(build_definition_sql("totals_by_month"), any_dir)
    rates = totals.dropna().set_index("practice_code").rate_per_1000
    expected = [
        (
            code,
            rank,
            peer,
            distance,
            (
                float(rates[code] - rates[peer])
                if code in rates and peer in rates
                else None
            ),
        )
        for code, rank, peer, distance in brute_force.nearest_neighbours(profiles, 10)
    ]
    assert_same_rows(similar_practices(spark, any_dir), expected)
