"""Tests for the shared workspace and recovery from executor loss."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from ratewatch import workspace
from ratewatch.plans import areas, drugs, funnels
from tests.support import assert_same_rows


def make_stub_session(master, conf):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_outputs_and_checkpoints_use_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:/shared"})
    output_dirs = {workspace.resolve_output_folder(session) for _ in range(2)}
    assert len(output_dirs) == 2 and all(
        path.startswith("hdfs:/shared/") for path in output_dirs
    )
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:/shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session(master, {}))


def test_local_mode_does_not_require_checkpoint_dir():
    assert Path(workspace.get_shared_folder(make_stub_session("local[2]", {}))).is_dir()


@pytest.mark.parametrize(
    "job",
    [
        areas.resolve_successors,
        drugs.broad_spectrum_share,
        funnels.exact_poisson_outliers,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_that_truncate_lineage_survive_executor_loss(spark, sample_dir, job):
    expected = job(spark, sample_dir).collect()
    result_df = job(spark, sample_dir)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_same_rows(result_df, expected)
