"""Test the staged pipeline and its command-line interface."""

import json
from dataclasses import replace

import pytest

from ratewatch import cli
from ratewatch.definitions import build_definition_sql
from ratewatch.plans import headline
from ratewatch.plans.history_tables import ImportCounts
from ratewatch.plans.project import Project
from ratewatch.settings import Settings, load_settings
from ratewatch.sources.filesystem import MissingInputError
from tests.support import assert_matches_sql, assert_same_rows, column, month


@pytest.fixture
def work_dir(tmp_path):
    (tmp_path / "raw").mkdir()
    drugs_csv = (
        "Practice,BNF_CODE,Items,Note\nA,0501011,600,x\nB,0501011,200,\nB,0201011,5,\n"
    )
    (tmp_path / "raw" / "drugs.csv").write_text(drugs_csv)
    (tmp_path / "raw" / "sizes.csv").write_text("Practice,ListSize\nA,4000\nB,4000\n")
    entries = ["drugs.csv,prescribing", "sizes.csv,list_size", "gone.csv,prescribing"]
    (tmp_path / "manifest.csv").write_text(
        "".join(f"2024-01,,{entry}\n" for entry in entries)
    )
    (tmp_path / "imd.csv").write_text("practice_code,imd_quintile\nA,2\n")
    return tmp_path


@pytest.fixture
def project(spark, work_dir):
    return Project(spark, str(work_dir), lookup=str(work_dir / "imd.csv"))


def add_file(work_dir, month_str, file_name, content):
    (work_dir / "raw" / file_name).write_text(content)
    with (work_dir / "manifest.csv").open("a") as manifest:
        manifest.write(f"{month_str},,{file_name},prescribing\n")


def counts(report):
    return {output.name: output.n_rows for output in report}


def get_rewritten_outputs(report):
    return {output.name for output in report if not output.reused}


def test_all_stages(project):
    report = project.run()
    assert counts(report) == {
        "load_report": 3,
        "tidy": 2,
        "metrics": 2,
        "trend": 1,
        "funnel": 2,
    }
    expected_tidy = [
        ("A", "2024-01", "0501011", "600", "x", "4000", 2),
        ("B", "2024-01", "0501011", "200", None, "4000", None),
    ]
    assert_same_rows(project.read_tidy(), expected_tidy)
    assert column(project.read_metrics(), "outlier", "practice_code") == ["high", "low"]
    assert_same_rows(project.read_trend(), [(month(1), 100.0)])
    assert column(project.read_funnel(), "centre_line", "point_no") == [100, 100]
    assert project.run() == report


def test_resume_starts_at_failed_stage(project, work_dir, monkeypatch):
    def fail_after_partial_write(self):
        (work_dir / "metrics.csv").mkdir()
        (work_dir / "metrics.csv" / "part-0.csv").write_text("practice_code\nA\n")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Project, "analysis", fail_after_partial_write)
        project.run()
    tidy_parts = set((work_dir / "tidy.csv").iterdir())
    with pytest.raises(MissingInputError):
        project.read_metrics()

    assert get_rewritten_outputs(project.run(resume=True)) == {
        "metrics",
        "trend",
        "funnel",
    }
    assert set((work_dir / "tidy.csv").iterdir()) == tidy_parts
    assert project.read_metrics().count() == 2
    assert get_rewritten_outputs(project.run(resume=True)) == set()


def test_rerunning_stage_invalidates_downstream_stages(project):
    project.run()
    project.run(["clean"])
    assert get_rewritten_outputs(project.run(resume=True)) == {
        "metrics",
        "trend",
        "funnel",
    }


def test_resume_reruns_stages_with_changed_inputs(project, work_dir):
    project.run()
    add_file(work_dir, "2024-02", "more.csv", "Practice,Items\nA,7\n")
    report = project.run(resume=True)
    assert "tidy" in get_rewritten_outputs(report) and counts(report)["tidy"] == 3
    wide_limits_project = replace(project, settings=Settings(z998=20))
    assert get_rewritten_outputs(wide_limits_project.run(resume=True)) == {
        "metrics",
        "trend",
        "funnel",
    }


def test_report_uses_rolling_window_and_list_size_manifest(project, work_dir):
    add_file(work_dir, "2024-02", "more.csv", "Practice,Items\nA,100\nB,1\n")
    (work_dir / "raw" / "later.csv").write_text("Practice,ListSize\nA,2000\n")
    (work_dir / "sizes.csv").write_text("month,url,file_name\n2024-02,,later.csv\n")
    project = replace(project, list_size_manifest=str(work_dir / "sizes.csv"))
    project.run(["clean", "analysis"])
    for window, expected in ((1, [150, 50, 50, None]), (2, [150, 100, 50, 50])):
        report = replace(project, settings=Settings(rolling_window=window)).run(
            ["report"]
        )
        assert counts(report) == {
            "national_series": 2,
            "practice_series": 4,
            "manager_brief": 1,
        }
        practice_series = project.read_series().dropna(subset="practice_code")
        assert (
            column(practice_series, "rolling_rate", ["practice_code", "month"])
            == expected
        )


@pytest.mark.parametrize("has_lookup", [False, True])
def test_imported_table_metrics_match_staged_run(spark, project, work_dir, has_lookup):
    add_file(work_dir, "2024-01", "no codes.csv", "Practice,Items\nA,100\n")
    (work_dir / "imd.csv").write_text("practice_code,imd_quintile\nA,2\nA,3\n")
    project = project if has_lookup else replace(project, lookup=None)
    project.import_files(str(work_dir / "tables"))
    metrics = headline.practice_metrics(spark, str(work_dir / "tables"))
    assert column(metrics, "total_items", "practice_code") == [
        1400 if has_lookup else 700,
        200,
    ]
    project.run(["clean", "analysis"])
    assert_same_rows(metrics, project.read_metrics())


def test_import_is_idempotent_and_overwrites_reissued_months(spark, project, work_dir):
    tables_dir = work_dir / "tables"
    add_file(
        work_dir,
        "",
        "odd.csv",
        "Practice,Month,Items\n,2024-01,1\nA,soon,2\nA,2023-12,3\n",
    )
    project.import_files(str(tables_dir))
    initial_rows = spark.read.parquet(str(tables_dir / "prescribing.parquet")).collect()
    assert project.import_files(str(tables_dir))["prescribing"] == ImportCounts(0, 6, 6)
    assert_same_rows(
        spark.read.parquet(str(tables_dir / "prescribing.parquet")), initial_rows
    )

    original_files = set(tables_dir.glob("prescribing.parquet/period=2023-12/*"))
    (work_dir / "manifest.csv").write_text("")
    add_file(work_dir, "202401", "again.csv", "Practice,Items\nB,9\n")
    assert project.import_files(str(tables_dir))["prescribing"] == ImportCounts(4, 2, 1)
    assert (
        set(tables_dir.glob("prescribing.parquet/period=2023-12/*"))
        == original_files
        != set()
    )


def test_import_does_not_overwrite_externally_created_table(project, work_dir):
    (work_dir / "prescribing.parquet").write_text("precious")
    with pytest.raises(FileExistsError):
        project.import_files(str(work_dir))


def test_missing_inputs_and_unknown_stages_raise_clear_errors(spark, tmp_path):
    project = Project(spark, str(tmp_path))
    for stage, hint in (
        ("ingest", "manifest"),
        ("analysis", "clean"),
        ("figures", "analysis"),
    ):
        with pytest.raises(MissingInputError, match=hint):
            project.run([stage])
    with pytest.raises(ValueError, match="Unknown stages"):
        project.run(["tidy"])


def test_outputs_are_empty_without_manifest(spark, tmp_path):
    project = Project(spark, str(tmp_path))
    assert set(counts(project.run(["clean", "analysis", "figures"])).values()) == {0}
    columns = [
        "practice_code",
        "month",
        "bnf_code",
        "items",
        "list_size",
        "imd_quintile",
    ]
    assert project.read_tidy().columns == columns
    assert project.read_metrics().collect() == []


def test_trend_is_skipped_without_tidy_table(spark, project):
    project.run(["clean", "analysis"])
    without_tidy = Project(
        spark, project.work_dir, tidy=f"{project.work_dir}/elsewhere.csv"
    )
    assert counts(without_tidy.run(["figures"])) == {"funnel": 2}


def test_metrics_from_materialized_tidy_table(spark, awkward_dir, empty_dir, tmp_path):
    tidy_path = str(tmp_path / "tidy.parquet")
    with pytest.raises(MissingInputError, match="clean stage"):
        headline.practice_metrics(spark, empty_dir, tidy=tidy_path)
    headline.build_tidy(spark, awkward_dir, str(tmp_path))
    metrics = headline.practice_metrics(spark, empty_dir, tidy=tidy_path)
    assert_matches_sql(metrics, build_definition_sql("practice_metrics"), awkward_dir)


def test_settings_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "map.yaml").write_text("prescribing:\n  items: NO\n")
    (tmp_path / "z.yaml").write_text(
        "code_prefix: 0502\ncontrol_limits:\n  z998: 3\nother: 1\n"
    )
    settings = load_settings(
        spark, str(tmp_path / "map.yaml"), str(tmp_path / "z.yaml")
    )
    assert settings == Settings(
        {"prescribing": {"items": "NO"}}, "0502", "row", 1.96, 3.0
    )
    assert load_settings(spark) == Settings()


def test_cli_runs_stages_with_parameters(project, work_dir, capsys):
    (work_dir / "z.json").write_text(json.dumps({"control_limits": {"z998": 20}}))
    cli.main(
        ["run", "--work-dir", str(work_dir), "--parameters", str(work_dir / "z.json")]
    )
    assert "metrics: 2 rows" in capsys.readouterr().out
    assert_same_rows(
        project.read_metrics().select("ucl998", "outlier"), [(200.0, "")] * 2
    )


def test_cli_imports_files_and_runs_job(spark, work_dir):
    data_args = ["--data-dir", str(work_dir / "tables")]
    cli.main(["import", "--work-dir", str(work_dir), *data_args])
    cli.main(
        [
            "job",
            "rolling_rate",
            *data_args,
            "--output-dir",
            str(work_dir),
            "--set",
            "n_months=2",
        ]
    )
    result = spark.read.parquet(str(work_dir / "results" / "rolling_rate.parquet"))
    assert_same_rows(
        result, [("A", month(1), 150.0, 150.0, 1), ("B", month(1), 50.0, 50.0, 1)]
    )


def test_cli_reports_usage_errors(spark, tmp_path):
    job_args = [
        "job",
        "rolling_rate",
        "--data-dir",
        str(tmp_path),
        "--output-dir",
        str(tmp_path),
    ]
    error_cases = {
        "no manifest": ["run", "--work-dir", str(tmp_path)],
        "needs the table": job_args,
        "no parameter": [*job_args, "--set", "window=2"],
        "such as 3": [*job_args, "--set", "n_months=two"],
    }
    for message, args in error_cases.items():
        with pytest.raises(SystemExit, match=message):
            cli.main(args)


def test_cli_lists_jobs(capsys):
    cli.main(["jobs"])
    assert "practice_metrics_by_month [z95=1.96] [z998=3.09]" in capsys.readouterr().out
