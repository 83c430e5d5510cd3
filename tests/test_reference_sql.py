"""Every job with a reference SQL statement equals it on the small and odd table sets."""

import pytest

from loadgrid import jobs
from loadgrid.plans import delivery, history, moments, profiling, refresh, rejections, reports, roadmap, series, tables, upsert
from tests.compare import assert_same, duck

CASES = [
    (jobs.projects_table, tables.PROJECTS_TABLE_SQL),
    (jobs.phases_table, tables.PHASES_TABLE_SQL),
    (jobs.contracts_table, tables.CONTRACTS_TABLE_SQL),
    (jobs.current_task_versions, history.CURRENT_TASK_VERSIONS_SQL),
    (jobs.phase_week_shares, series.PHASE_WEEK_SHARES_SQL),
    (jobs.contract_week_rows, series.CONTRACT_WEEK_ROWS_SQL),
    (jobs.work_load, series.WORK_LOAD_SQL),
    (jobs.work_capacity, series.WORK_CAPACITY_SQL),
    (jobs.load_vs_capacity, series.LOAD_VS_CAPACITY_SQL),
    (jobs.field_peaks, series.FIELD_PEAKS_SQL),
    (jobs.series_in_period, series.SERIES_IN_PERIOD_SQL),
    (jobs.field_series, series.FIELD_SERIES_SQL),
    (jobs.roadmap_timeline, roadmap.ROADMAP_TIMELINE_SQL),
    (jobs.phase_order_by_rank, roadmap.PHASE_ORDER_BY_RANK_SQL),
    (jobs.phase_order_by_label, roadmap.PHASE_ORDER_BY_LABEL_SQL),
    (jobs.phases_in_period, roadmap.PHASES_IN_PERIOD_SQL),
    (jobs.monthly_roadmap, roadmap.MONTHLY_ROADMAP_SQL),
    (jobs.month_marks, roadmap.MONTH_MARKS_SQL),
    (jobs.workload_labels, roadmap.WORKLOAD_LABELS_SQL),
    (jobs.short_project_names, roadmap.SHORT_PROJECT_NAMES_SQL),
    (jobs.priority_ranks, roadmap.PRIORITY_RANKS_SQL),
    (jobs.iso_week_labels, roadmap.ISO_WEEK_LABELS_SQL),
    (jobs.rejected_tasks, rejections.REJECTED_TASKS_SQL),
    (jobs.rejection_summary, rejections.REJECTION_SUMMARY_SQL),
    (jobs.weekly_load_by_project, reports.WEEKLY_LOAD_BY_PROJECT_SQL),
    (jobs.weekly_load_by_priority, reports.WEEKLY_LOAD_BY_PRIORITY_SQL),
    (jobs.monthly_load_capacity, reports.MONTHLY_LOAD_CAPACITY_SQL),
    (jobs.cumulative_field_load, reports.CUMULATIVE_FIELD_LOAD_SQL),
    (jobs.rolling_load_average, reports.ROLLING_LOAD_AVERAGE_SQL),
    (jobs.peak_weeks, reports.PEAK_WEEKS_SQL),
    (jobs.top_projects_by_load, reports.TOP_PROJECTS_BY_LOAD_SQL),
    (jobs.spread_remainder_loss, reports.SPREAD_REMAINDER_LOSS_SQL),
    (jobs.unscheduled_estimates, reports.UNSCHEDULED_ESTIMATES_SQL),
    (jobs.project_phase_summary, reports.PROJECT_PHASE_SUMMARY_SQL),
    (jobs.active_contracts_per_week, reports.ACTIVE_CONTRACTS_PER_WEEK_SQL),
    (jobs.projects_without_phases, reports.PROJECTS_WITHOUT_PHASES_SQL),
    (jobs.phase_length_histogram, reports.PHASE_LENGTH_HISTOGRAM_SQL),
    (jobs.wide_weekly_report, reports.WIDE_WEEKLY_REPORT_SQL),
    (jobs.weekly_totals_rollup, reports.WEEKLY_TOTALS_ROLLUP_SQL),
    (jobs.concurrent_phases, reports.CONCURRENT_PHASES_SQL),
    (jobs.out_of_calendar_load, reports.OUT_OF_CALENDAR_LOAD_SQL),
    (jobs.weekly_backlog_carryover, reports.WEEKLY_BACKLOG_CARRYOVER_SQL),
    (jobs.load_capacity_gap, reports.LOAD_CAPACITY_GAP_SQL),
    (jobs.overbooked_weeks, reports.OVERBOOKED_WEEKS_SQL),
    (jobs.estimate_changes, history.ESTIMATE_CHANGES_SQL),
    (jobs.late_arrivals, history.LATE_ARRIVALS_SQL),
    (jobs.duplicate_records, history.DUPLICATE_RECORDS_SQL),
    (jobs.contract_capacity_history, history.CONTRACT_CAPACITY_HISTORY_SQL),
    (jobs.project_field_changes, history.PROJECT_FIELD_CHANGES_SQL),
    (jobs.work_load_as_of, history.WORK_LOAD_AS_OF_SQL),
    (jobs.plan_drift, history.PLAN_DRIFT_SQL),
    (jobs.task_validity_periods, moments.TASK_VALIDITY_PERIODS_SQL),
    (jobs.plan_drift_causes, moments.PLAN_DRIFT_CAUSES_SQL),
    (jobs.capacity_forecast, delivery.CAPACITY_FORECAST_SQL),
    (jobs.custom_field_lookup, profiling.CUSTOM_FIELD_LOOKUP_SQL),
    (jobs.custom_field_profile, profiling.CUSTOM_FIELD_PROFILE_SQL),
    (jobs.field_option_sets, profiling.FIELD_OPTION_SETS_SQL),
    (jobs.option_labels, profiling.OPTION_LABELS_SQL),
    (jobs.capacity_numbers, profiling.CAPACITY_NUMBERS_SQL),
    (jobs.utc_day_bounds, profiling.UTC_DAY_BOUNDS_SQL),
    (jobs.whole_hour_durations, profiling.WHOLE_HOUR_DURATIONS_SQL),
    (jobs.project_links, profiling.PROJECT_LINKS_SQL),
    (jobs.task_upsert, upsert.TASK_UPSERT_SQL),
    (jobs.planning_refresh, refresh.PLANNING_REFRESH_SQL),
]


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_equals_reference_sql(spark, data_root, tables_set, job, sql):
    folder = f"{data_root}/{tables_set}"
    assert_same(job(spark, folder), duck(folder).sql(sql).df())
