"""Tests for the outputs that jobs write in addition to the DataFrames they return."""

import shutil
from collections import Counter

import pytest

from ratewatch.definitions import build_definition_sql
from ratewatch.plans import deprivation, files, quality
from ratewatch.sources.filesystem import MissingInputError
from ratewatch.sources.lookup import read_lookup
from ratewatch.sources.outputs import read_csv, read_tidy
from ratewatch.sources.tables import read_table, table_path
from ratewatch.streaming import replay
from tests.support import assert_matches_sql, assert_same_rows


def test_clean_and_quarantined_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    result_df = quality.quarantine_prescribing(spark, awkward_dir, str(tmp_path))
    source_df = read_table(spark, awkward_dir, "prescribing")
    clean_df = spark.read.parquet(str(tmp_path / "clean.parquet"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine.parquet"))

    assert quarantined_df.dtypes == [*source_df.dtypes, ("reason", "string")]
    assert dict(clean_df.dtypes) == dict(source_df.dtypes, month="date", items="double")
    assert clean_df.filter("month IS NULL OR items IS NULL OR items < 0").isEmpty()
    passthrough_cols = "quantity", "cost", "received_at"
    combined_df = clean_df.select(*passthrough_cols).union(
        quarantined_df.select(*passthrough_cols)
    )
    assert_same_rows(combined_df, source_df.select(*passthrough_cols))

    reasons_df = read_csv(
        spark, str(tmp_path / "quarantine_reasons.csv"), "reason string, n_rows int"
    )
    assert dict(reasons_df.collect()) == Counter(
        row.reason for row in result_df.collect()
    )


def test_derived_quintiles_are_readable_as_clean_stage_lookup(
    spark, awkward_dir, tmp_path
):
    quintiles_df = deprivation.deprivation_quintiles(spark, awkward_dir, str(tmp_path))
    expected_df = quintiles_df.select("practice_code", "imd_quintile").replace(
        "NA", None
    )
    assert_same_rows(read_lookup(spark, str(tmp_path / "quintiles.csv")), expected_df)


def test_rerun_over_landed_files_is_idempotent(spark, awkward_dir, tmp_path):
    tidy_rows_per_run = []
    for _ in range(2):
        metrics_df = files.run_all_stages(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            metrics_df, build_definition_sql("metrics_from_files"), awkward_dir
        )
        tidy_rows_per_run.append(read_tidy(spark, str(tmp_path / "tidy.csv")).collect())
    assert_same_rows(*tidy_rows_per_run)
    assert 'syrup "Kids", sugar free' in {
        row.Description for row in tidy_rows_per_run[0]
    }


def test_streaming_replay_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        streamed_df = replay.stream_files_to_tidy(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            streamed_df, build_definition_sql("tidy_by_file"), awkward_dir
        )
    assert {path.is_file() for path in tmp_path.rglob("landing/*")} == {True}


def test_report_stage_matches_sql_definition(spark, awkward_dir, tmp_path):
    project = files.build_project(spark, awkward_dir, str(tmp_path))
    project.run(["ingest", "clean", "analysis", "report"])
    assert_matches_sql(
        project.read_series(), build_definition_sql("report_series"), awkward_dir
    )


def test_tidy_from_files_is_empty_without_manifest_or_lookup(
    spark, awkward_dir, tmp_path
):
    for name in ("raw_files", "raw_lines"):
        shutil.copy(table_path(awkward_dir, name), tmp_path)
    assert files.build_tidy_from_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(MissingInputError, match="no manifest"):
        files.land_source_files(spark, str(tmp_path))
