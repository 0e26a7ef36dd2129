import numpy as np
import pytest

from ratewatch.definitions import build_definition_sql
from ratewatch.functions.drug_codes import ANTIBACTERIAL_CLASSES
from ratewatch.models import styles
from ratewatch.plans.models import prescribing_style_clusters
from ratewatch.sources.tables import create_local_df
from tests.support import assert_same_rows, query_duckdb


def make_profiles_df(spark, profiles):
    return create_local_df(
        spark, enumerate(profiles.tolist()), "no int, profile array<double>"
    )


def get_cluster_labels(spark, profiles):
    clustered_df, _ = styles.fit_clusters(make_profiles_df(spark, profiles))
    return np.array([row.cluster for row in clustered_df.orderBy("no").collect()])


def best_of_many_restarts(profiles):
    rng = np.random.default_rng(9)
    best_inertia = np.inf
    for _ in range(100):
        centroids = rng.choice(profiles, 4, replace=False)
        for _ in range(20):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, squared_distances.min(axis=1).sum())
    return best_inertia


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_style_clusters_are_converged_and_near_optimal(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    class_totals = query_duckdb(
        f"""SELECT practice_code, left(bnf_code, 6) AS class, sum(n_items) AS n
            FROM ({build_definition_sql("antibacterials")}) WHERE n_items > 0 GROUP BY ALL""",
        data_dir,
    )
    items = class_totals.pivot_table("n", "practice_code", "class")
    items = items.reindex(columns=ANTIBACTERIAL_CLASSES).fillna(0)
    items = items[items.sum(axis=1) >= 100]
    profiles = items.div(items.sum(axis=1), axis=0)

    result = prescribing_style_clusters(spark, data_dir, str(tmp_path)).toPandas()
    result = result.set_index("practice_code").sort_index()
    assert result.total_items.to_dict() == items.sum(axis=1).to_dict()
    centroids = profiles.groupby(result.cluster).mean().loc[[1, 2, 3, 4]].to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(result.cluster) == list(distances.argmin(axis=1) + 1)
    assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=1e-12)
    assert (result.distance**2).sum() <= 1.02 * best_of_many_restarts(
        profiles.to_numpy()
    )
    stored_df = spark.read.parquet(str(tmp_path / "cluster_profiles.parquet"))
    assert [row.share for row in sorted(stored_df.collect())] == pytest.approx(
        centroids.ravel()
    )


def test_rare_style_among_many_practices_gets_its_own_cluster(spark):
    true_labels = np.repeat(range(4), [9000, 6000, 5000, 3])
    profiles = np.eye(13)[true_labels] + np.random.default_rng(0).normal(
        0, 1e-4, (len(true_labels), 13)
    )
    profiles[true_labels < 3] *= 0.1
    cluster_labels = get_cluster_labels(spark, profiles)
    assert len(set(zip(true_labels, cluster_labels))) == len(set(cluster_labels)) == 4


@pytest.mark.parametrize("n_different", [1, 3, 4, 5])
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(spark, n_different):
    true_labels = [0] * 5000 + list(range(n_different))
    cluster_labels = get_cluster_labels(spark, np.eye(13)[true_labels])
    assert set(cluster_labels) == set(range(1, min(n_different, 4) + 1))
    assert len(set(zip(true_labels, cluster_labels))) == n_different


def test_clusters_do_not_depend_on_partitioning(spark):
    profiles_df = make_profiles_df(
        spark, np.random.default_rng(1).dirichlet(np.ones(13), 600)
    )
    assert_same_rows(
        styles.fit_clusters(profiles_df)[0],
        styles.fit_clusters(profiles_df.repartition(3))[0],
    )


def test_fit_clusters_raises_when_not_converged(spark):
    profiles_df = make_profiles_df(
        spark, np.random.default_rng(1).dirichlet(np.ones(13), 600)
    )
    with pytest.raises(RuntimeError, match="still moving"):
        styles.fit_clusters(profiles_df, max_passes=2)
