"""Check the physical plan properties that large-scale runs depend on."""

import re

import pytest
from pyspark.sql.functions import col, concat, count, lit, md5, when

from ratewatch.definitions import build_definition_sql
from ratewatch.operators.tidy import join_practice_totals, build_tidy_rows
from ratewatch.plans import (
    areas,
    deprivation,
    drugs,
    funnels,
    headline,
    inputs,
    models,
    quality,
    steps,
    trends,
)
from tests.support import assert_matches_sql

SINGLE_SCAN_JOBS = [
    steps.outlier_flags,
    trends.practice_month_rates,
    trends.rolling_rate,
    trends.spc_limits,
    trends.spc_run_rules,
    trends.spc_rebaselined_phases,
    trends.practice_change_points,
    trends.practice_trend_slopes,
    funnels.practice_metrics_by_month,
    funnels.oral_measure_funnel,
    funnels.monthly_funnel,
    funnels.persistent_outliers,
    deprivation.funnel_within_deprivation,
    deprivation.deprivation_gap_trend,
    areas.geography_rollup,
    areas.area_funnel,
    areas.area_spc,
    areas.icb_rates_as_of,
    drugs.oral_measure_rows,
    quality.denominator_coverage,
    models.shrunken_rates,
]


def get_executed_plan_nodes(df):
    """Run the query and return its executed plan nodes in pre-order, including subqueries."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            yield node.simpleString(100)
            for child_nodes in (node.children(), node.subqueries()):
                for i in range(child_nodes.size()):
                    yield from walk(child_nodes.apply(i))

    df.collect()
    plan_nodes = walk(df._jdf.queryExecution().executedPlan())
    return [
        node
        for node in plan_nodes
        if not node.startswith(("WholeStageCodegen", "InputAdapter"))
    ]


@pytest.mark.parametrize("job", SINGLE_SCAN_JOBS, ids=lambda job: job.__name__)
def test_one_pruned_scan_and_no_single_partition_bottleneck(
    spark, sample_dir, session_conf, job
):
    with session_conf({"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan_nodes(job(spark, sample_dir))
    (scan,) = [node for node in plan if "prescribing.parquet" in node]
    assert "StringStartsWith(bnf_code,0501)" in scan
    assert "description" not in scan
    assert not re.search("Python|CartesianProduct|NestedLoop", "\n".join(plan))
    for node, child in zip(plan, plan[1:]):
        if node.startswith("Exchange SinglePartition"):
            assert "partial_" in child


def test_practice_month_rates_use_one_shuffle_and_no_join(spark, sample_dir):
    plan = get_executed_plan_nodes(trends.practice_month_rates(spark, sample_dir))
    assert sum(node.startswith("Exchange") for node in plan) == 1
    assert not any("Join" in node for node in plan)


def test_skew_join_optimization_applies_to_all_prescribing_joins(spark, session_conf):
    id_str = col("id").cast("string")
    practice = id_str.alias("practice_code")
    month = concat(lit("2024-"), col("id") % 3 + 1)
    # Skew the join key: a third of the rows belong to a single practice and month.
    skewed_key = when(col("id") % 3 == 0, "0").otherwise(id_str).alias("practice_code")
    prescribing = spark.range(90_000, numPartitions=12).select(
        skewed_key, month.alias("month"), md5(id_str).alias("items")
    )
    sizes = spark.range(900).select(
        practice, month.alias("month"), id_str.alias("list_size")
    )
    lookup = spark.range(900).select(practice, lit(1).alias("imd_quintile"))
    totals = sizes.groupBy("practice_code").agg(count("*").alias("total_list_size"))
    large_data_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_conf(large_data_conf):
        plan = get_executed_plan_nodes(
            join_practice_totals(build_tidy_rows(prescribing, sizes, lookup), totals)
        )
    # Joins, top down: prescribing to totals, prescribing to enriched keys, keys to each lookup.
    assert ["skew=true" in node for node in plan if "Join" in node] == [
        True,
        True,
        False,
        False,
    ]


def test_practice_totals_join_shuffles_prescribing_once(
    spark, sample_dir, session_conf
):
    # Simulate tables too large to broadcast or to build a Bloom filter from.
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "0",
    }
    with session_conf(large_data_conf):
        plan = get_executed_plan_nodes(
            headline.tidy_with_practice_totals(spark, sample_dir)
        )
    # Prescribing is always the left input, so every node listed before its scan is an ancestor.
    (scan_index,) = [
        i for i, node in enumerate(plan) if "bnf_code" in node and "FileScan" in node
    ]
    (exchange,) = [node for node in plan[:scan_index] if node.startswith("Exchange")]
    assert "practice_code" in exchange and "month" in exchange


def test_tidy_matches_sql_with_auto_broadcast_disabled(
    spark, awkward_dir, session_conf
):
    with session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            inputs.tidy(spark, awkward_dir), build_definition_sql("tidy"), awkward_dir
        )


def test_drug_list_is_broadcast_only_below_size_threshold(
    spark, awkward_dir, session_conf, monkeypatch
):
    def is_broadcast():
        plan = get_executed_plan_nodes(drugs.oral_measure_rows(spark, awkward_dir))
        return any("Broadcast" in node for node in plan)

    with session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast()
        monkeypatch.setattr("ratewatch.operators.grouping.SMALL_TABLE_BYTES", 100)
        assert not is_broadcast()
