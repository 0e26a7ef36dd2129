"""Check that every job with a reference SQL definition returns the same result as that SQL."""

import pytest

from ratewatch.cli import jobs
from ratewatch.definitions import build_definition_sql
from ratewatch.plans import (
    areas,
    deprivation,
    drugs,
    files,
    funnels,
    headline,
    incremental,
    models,
    quality,
    steps,
    trends,
)
from ratewatch.streaming import replay
from tests.support import assert_matches_sql

DEFINITIONS = {
    files.land_source_files: "landed_files",
    files.build_tidy_from_files: "tidy_from_files",
    files.run_all_stages: "metrics_from_files",
    files.resume_stopped_run: "resumed_row_counts",
    files.load_prescribing_files: "loaded_prescribing",
    files.load_list_size_files: "loaded_list_sizes",
    files.file_load_report: "file_load_report",
    files.file_column_profile: "file_column_profile",
    files.reconcile_reissued_months: "reissue_changes",
    files.trace_metrics_to_files: "totals_by_entry",
    incremental.import_into_history: "metrics_after_import",
    trends.fill_list_size_gaps: "filled_list_sizes",
    headline.build_tidy: "tidy",
    headline.practice_metrics: "practice_metrics",
    headline.trend_series: "trend_series",
    headline.funnel_series: "funnel_series",
    headline.tidy_with_practice_totals: "tidy_with_practice_totals",
    headline.outlier_review_list: "outlier_review_list",
    headline.icb_manager_brief: "icb_manager_brief",
    quality.quarantine_prescribing: "quarantined_rows",
    quality.list_size_conflicts: "list_size_conflicts",
    quality.list_size_jumps: "list_size_jumps",
    quality.denominator_coverage: "denominator_coverage",
    quality.unmatched_codes: "unmatched_codes",
    quality.reporting_gaps: "reporting_gaps",
    quality.arrival_lag_profile: "arrival_lag_profile",
    trends.practice_month_rates: "practice_month_rates",
    trends.monthly_totals: "monthly_totals",
    trends.rolling_rate: "rolling_rate",
    trends.year_on_year_change: "year_on_year_change",
    trends.monthly_rate_deciles: "monthly_rate_deciles",
    trends.seasonally_adjusted_rates: "seasonally_adjusted_rates",
    trends.practice_change_points: "practice_change_points",
    trends.spc_limits: "spc_limits",
    trends.spc_run_rules: "spc_run_rules",
    trends.cusum_signals: "cusum_signals",
    funnels.practice_metrics_by_month: "practice_metrics_by_month",
    funnels.denominator_sensitivity: "denominator_sensitivity",
    funnels.oral_measure_funnel: "oral_measure_funnel",
    funnels.monthly_funnel: "monthly_funnel",
    funnels.persistent_outliers: "persistent_outliers",
    funnels.overdispersed_funnel: "overdispersed_funnel",
    deprivation.deprivation_quintiles: "deprivation_quintiles",
    deprivation.rates_by_deprivation: "rates_by_deprivation",
    deprivation.funnel_within_deprivation: "funnel_within_deprivation",
    deprivation.age_sex_weighted_rates: "age_sex_weighted_rates",
    deprivation.deprivation_gap_trend: "deprivation_gap_trend",
    deprivation.age_sex_adjusted_funnel: "age_sex_adjusted_funnel",
    deprivation.inequality_index: "inequality_index",
    areas.geography_rollup: "geography_rollup",
    areas.area_funnel: "area_funnel",
    areas.area_spc: "area_spc",
    areas.icb_rates_as_of: "icb_rates_as_of",
    areas.resolve_successors: "final_successors",
    areas.merged_practice_metrics: "merged_practice_metrics",
    drugs.oral_measure_rows: "oral_measure_rows",
    drugs.drug_hierarchy_rollup: "drug_hierarchy_rollup",
    drugs.broad_spectrum_share: "broad_spectrum_share",
    drugs.outlier_drug_drivers: "excess_by_drug_class",
    incremental.refresh_from_files: "refreshed_practice_months",
    incremental.flag_changes_after_refresh: "flag_changes_after_refresh",
    incremental.upsert_list_sizes: "current_list_sizes",
    incremental.membership_history: "membership_history",
    incremental.incremental_metrics_history: "metrics_history",
    replay.stream_files_to_tidy: "tidy_by_file",
    replay.stream_practice_month_rates: "practice_month_rates",
    replay.stream_practice_metrics: "practice_metrics",
    replay.stream_deduplicated_rows: "distinct_antibacterial_rows",
    replay.stream_monthly_close: "monthly_close",
    replay.stream_spc_alerts: "baseline_alerts",
    models.shrunken_rates: "shrunken_rates",
    steps.lookup_as_csv: "lookup_rows",
    steps.tidy_as_csv: "tidy",
    steps.stage_row_counts: "stage_row_counts",
    steps.rows_with_code_prefix: "rows_with_code_prefix",
    steps.rows_without_excluded_classes: "rows_without_excluded_classes",
    steps.rows_with_list_size: "rows_with_list_size",
    steps.rows_with_quintile: "rows_with_quintile",
    steps.tidy_rows_with_items: "tidy_rows_with_items",
    steps.number_readings: "number_readings",
    steps.month_readings: "month_readings",
    steps.tidy_rows_as_summed: "tidy_rows_as_summed",
    steps.tidy_row_rates: "tidy_row_rates",
    steps.monthly_mean_of_practice_rates: "monthly_mean_of_practice_rates",
    steps.practice_totals: "practice_totals",
    steps.mean_rate: "mean_practice_rate",
    steps.totals_with_mean: "totals_with_mean",
    steps.standard_errors: "standard_errors",
    steps.control_limits: "control_limits",
    steps.outlier_flags: "practice_metrics",
    steps.centre_line: "centre_line",
    steps.metrics_without_lookups: "metrics_without_lookups",
}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", DEFINITIONS, ids=lambda job: job.__name__)
def test_job_matches_sql_definition(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        job(spark, data_dir), build_definition_sql(DEFINITIONS[job]), data_dir
    )


@pytest.mark.parametrize(
    "name", [name for name, job in jobs().items() if job not in DEFINITIONS]
)
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert jobs()[name](spark, empty_dir).collect() == []
