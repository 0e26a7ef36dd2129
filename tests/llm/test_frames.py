from pathlib import Path

from pyspark.sql.functions import col, desc

from ratewatch.llm.frames import stored, with_exclusive_prefix_sum


def test_prefix_sum_accumulates_across_partitions(spark, session_conf):
    with session_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = with_exclusive_prefix_sum(
            spark.range(500), [desc("id")], col("id"), "before"
        ).collect()
    assert dict(rows) == {i: sum(range(i + 1, 500)) for i in range(500)}


def test_stored_cleans_up_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dir = Path(block_manager.localDirsString()[0])
    existing_files = set(local_dir.rglob("shuffle_*"))
    assert len(stored(spark.range(1000).repartition(4)).collect()) == 1000
    assert set(local_dir.rglob("shuffle_*")) <= existing_files
