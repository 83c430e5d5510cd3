"""Ready-to-run planning jobs: each takes a session and the folder holding the
three task-list tables (``project_tasks``, ``phase_tasks``, ``contract_tasks``
as parquet) and returns a lazy DataFrame with default parameters.

The functions in :mod:`loadgrid.plans` take DataFrames and parameters; these
wrappers only bind them to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgrid.config import DEFAULT
from loadgrid.session import new_folder, stored, work_dir
from loadgrid.plans import current_tables, dashboard, delivery, history, moments, profiling, rejections, reports, roadmap, series, sketches
from loadgrid.plans.refresh import run_id
from loadgrid.plans.run import PlanningRun
from loadgrid.plans.tables import order_phases
from loadgrid.sources.task_tables import read_task_lists


def _run(spark: SparkSession, tables_dir: str) -> PlanningRun:
    return PlanningRun(spark, read_task_lists(spark, tables_dir), DEFAULT)


# Typed tables ---------------------------------------------------------------

def projects_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed projects from the current project versions."""
    return _run(spark, tables_dir).projects


def phases_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed phases linked to a known project, in roadmap order."""
    return order_phases(_run(spark, tables_dir).phases)


def contracts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed contracts with UTC day bounds and whole-hour weekly capacity."""
    return _run(spark, tables_dir).contracts


def current_task_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each list's current tasks as tables; returns version, first fetch and counts per list and task."""
    prefix = f"current_{run_id(tables_dir, DEFAULT)}"
    current_tables.keep_current_tables(spark, read_task_lists(spark, tables_dir), prefix, new_folder(spark, "current-tables"))
    return current_tables.current_versions(spark, prefix)


# Weekly series --------------------------------------------------------------

def phase_week_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated, linked phases expanded to one row per Monday with their estimate share."""
    return _run(spark, tables_dir).phase_week_shares


def contract_week_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated contracts expanded to one row per Monday with their weekly capacity."""
    return _run(spark, tables_dir).contract_week_rows


def work_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned seconds per line of work and week, zero-padded over the calendar."""
    return _run(spark, tables_dir).work_load


def work_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracted seconds per line of work and week, zero-padded over the calendar."""
    return _run(spark, tables_dir).work_capacity


def load_vs_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly planned and contracted hours side by side."""
    return _run(spark, tables_dir).load_vs_capacity


def field_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak weekly hours per line of work and a 5% padded ceiling."""
    return _run(spark, tables_dir).field_peaks


def series_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly comparison inside the reporting period."""
    return series.in_period(_run(spark, tables_dir).load_vs_capacity, DEFAULT.period)


def field_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Engineering weekly series in week order."""
    return series.field_series(_run(spark, tables_dir).load_vs_capacity, "Engineering")


# Roadmap --------------------------------------------------------------------

def roadmap_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled roadmap row per dated phase."""
    return roadmap.roadmap_timeline(_run(spark, tables_dir).linked_phases)


def phase_order_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roadmap positions by declared priority rank."""
    p = roadmap.phase_positions(_run(spark, tables_dir).phases, "rank")
    return p.select("position", "id", "priority_order", "project_id", "start_date")


def phase_order_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roadmap positions by the priority label's alphabetical order."""
    p = roadmap.phase_positions(_run(spark, tables_dir).phases, "label")
    return p.select("position", "id", "priority", "project_id", "start_date")


def phases_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roadmap phases overlapping the reporting period."""
    return roadmap.phases_in_period(
        roadmap.roadmap_timeline(_run(spark, tables_dir).linked_phases), DEFAULT.period
    )


def monthly_roadmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases per project overlapping each month of the reporting period."""
    return roadmap.monthly_roadmap(
        roadmap.roadmap_timeline(_run(spark, tables_dir).linked_phases), DEFAULT.period
    )


def month_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What runs, is planned and is contracted per line of work at every month start."""
    run = _run(spark, tables_dir)
    return roadmap.month_marks(roadmap.roadmap_timeline(run.linked_phases), run.load_vs_capacity)


def workload_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hover text of each dated phase's estimate."""
    return roadmap.workload_labels(roadmap.roadmap_timeline(_run(spark, tables_dir).linked_phases))


def short_project_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project names cut to 30 characters for legends."""
    return roadmap.short_project_names(_run(spark, tables_dir).projects)


def iso_week_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO week number and month labels of every week of the comparison."""
    return roadmap.iso_week_labels(_run(spark, tables_dir).load_vs_capacity)


def priority_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current projects per priority label with its rank."""
    return roadmap.priority_ranks(_run(spark, tables_dir).projects)


# Rejections -----------------------------------------------------------------

def rejected_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tasks breaking the planning preconditions, one row per reason."""
    r = _run(spark, tables_dir)
    return rejections.rejected_tasks(rejections.rejection_rows(r.lists))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected tasks per list and reason with the phase hours they hold back."""
    r = _run(spark, tables_dir)
    return rejections.rejection_summary(rejections.rejection_rows(r.lists))


# Reports --------------------------------------------------------------------

def weekly_load_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned seconds per project and week."""
    return reports.weekly_load_by_project(_run(spark, tables_dir).shares_by_project)


def weekly_load_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned seconds per line of work, project priority and week."""
    return reports.weekly_load_by_priority(series.phase_week_shares(_run(spark, tables_dir).load_phases, "priority"))


def monthly_load_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned and contracted hours per line of work and month."""
    return reports.monthly_load_capacity(_run(spark, tables_dir).load_vs_capacity)


def cumulative_field_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of planned and contracted hours per line of work."""
    return reports.cumulative_field_load(_run(spark, tables_dir).load_vs_capacity)


def rolling_load_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-week trailing averages of planned and contracted hours."""
    return reports.rolling_load_average(_run(spark, tables_dir).load_vs_capacity)


def peak_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week of each line of work's highest planned load."""
    return reports.peak_weeks(_run(spark, tables_dir).load_vs_capacity)


def top_projects_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten projects with the most planned hours per line of work in the period."""
    r = _run(spark, tables_dir)
    return reports.top_projects_by_load(r.shares_by_project, r.projects, DEFAULT.period)


def spread_remainder_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds lost per phase to integer division and whole-hour truncation."""
    return reports.spread_remainder_loss(_run(spark, tables_dir).linked_phases)


def unscheduled_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated hours that never reach the weekly load, by cause."""
    return reports.unscheduled_estimates(_run(spark, tables_dir).linked_phases)


def project_phase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: phase counts, total estimate and span."""
    r = _run(spark, tables_dir)
    return reports.project_phase_summary(r.projects, r.current_phases)


def active_contracts_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts supplying each line of work and week."""
    return reports.active_contracts_per_week(_run(spark, tables_dir).contract_week_rows)


def projects_without_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects without phases, and phase links to no project."""
    r = _run(spark, tables_dir)
    return reports.projects_without_phases(r.projects, r.current_phases)


def phase_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated phases per line of work and length in weeks."""
    return reports.phase_length_histogram(_run(spark, tables_dir).linked_phases)


def wide_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per week with both calendar lines of work side by side."""
    return reports.wide_weekly_report(_run(spark, tables_dir).load_vs_capacity)


def weekly_totals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per line of work and week, per week, and in total."""
    return reports.weekly_totals_rollup(_run(spark, tables_dir).load_vs_capacity)


def concurrent_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: most phases running in one week and the busiest week."""
    return reports.concurrent_phases(_run(spark, tables_dir).shares_by_project)


def out_of_calendar_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours outside the zero-filled calendar."""
    return reports.out_of_calendar_load(_run(spark, tables_dir).load_vs_capacity, DEFAULT.calendar)


def weekly_backlog_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmet planned hours carried week to week per line of work."""
    return reports.weekly_backlog_carryover(_run(spark, tables_dir).load_vs_capacity)


def approx_active_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct projects and phases per line of work and week."""
    return reports.approx_active_projects(_run(spark, tables_dir).phase_week_shares)


def projects_over_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many projects each line of work has in every run of months, from stored sketches."""
    kept = stored(sketches.project_sketches(_run(spark, tables_dir).load_phases), "project-sketches")
    return sketches.projects_over_periods(kept, DEFAULT.period)


def estimate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate estimate quartiles and 90th percentile per line of work."""
    return reports.estimate_quantiles(_run(spark, tables_dir).linked_phases)


def load_capacity_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracted minus planned hours and utilisation per line of work and week."""
    return reports.load_capacity_gap(_run(spark, tables_dir).load_vs_capacity)


def overbooked_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overbooked weeks of the period with streak lengths."""
    gap = reports.load_capacity_gap(_run(spark, tables_dir).load_vs_capacity)
    return reports.overbooked_weeks(gap, DEFAULT.period)


# History --------------------------------------------------------------------

def estimate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase estimate and due-date changes from version to version."""
    return history.estimate_changes(read_task_lists(spark, tables_dir).phases)


def contract_capacity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract capacity and end-date changes from version to version."""
    return history.contract_capacity_history(read_task_lists(spark, tables_dir).contracts)


def project_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose line of work changed between versions."""
    return history.project_field_changes(read_task_lists(spark, tables_dir).projects)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows fetched after a newer version of their task."""
    return history.late_arrivals(read_task_lists(spark, tables_dir))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies and refetched versions per list."""
    return history.duplicate_records(read_task_lists(spark, tables_dir))


def work_load_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly planned load as it stood at 2025-01-01 00:00 UTC."""
    lists = read_task_lists(spark, tables_dir)
    return history.work_load_as_of(spark, lists, history.utc("2025-01-01 00:00"))


def plan_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the weekly planned load from 2024-07-01 to 2025-01-01."""
    lists = read_task_lists(spark, tables_dir)
    return history.plan_drift(
        spark, lists, history.utc("2024-07-01 00:00"), history.utc("2025-01-01 00:00")
    )


def task_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each list's history table; returns when every version was in force."""
    return moments.task_validity_periods(spark, read_task_lists(spark, tables_dir), new_folder(spark, "task-history"))


def plan_accuracy_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly load as planned 0, 4, 13 and 26 weeks ahead, against the final one."""
    return moments.plan_accuracy_by_lead(spark, read_task_lists(spark, tables_dir))


def plan_drift_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the weekly planned load changed from 2024-07-01 to 2025-01-01."""
    lists = read_task_lists(spark, tables_dir)
    return moments.plan_drift_causes(lists, history.utc("2024-07-01 00:00"), history.utc("2025-01-01 00:00"))


# Forecasts --------------------------------------------------------------------

def delivery_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each phase is finished if contracted hours are served in roadmap order."""
    run = _run(spark, tables_dir)
    return delivery.delivery_forecast(run.load_phases, run.work_capacity)


def capacity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly capacity from contracts signed but not yet started at 2025-01-01 00:00 UTC."""
    lists = read_task_lists(spark, tables_dir)
    return delivery.capacity_forecast(spark, lists.contracts, history.utc("2025-01-01 00:00"))


# Profiles -------------------------------------------------------------------

def custom_field_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw entry of each custom field the planning reads, per current task."""
    return profiling.custom_field_lookup(read_task_lists(spark, tables_dir))


def custom_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, use and repetition of every custom field per list."""
    return profiling.custom_field_profile(read_task_lists(spark, tables_dir))


def field_option_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drop-down option lists and their use."""
    return profiling.field_option_sets(read_task_lists(spark, tables_dir))


def option_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-down positions decoded with each entry's own options."""
    return profiling.option_labels(read_task_lists(spark, tables_dir))


def capacity_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly capacity texts parsed into hours and whole-hour seconds."""
    return profiling.capacity_numbers(read_task_lists(spark, tables_dir).contracts)


def utc_day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and due texts as UTC days with an exclusive end."""
    return profiling.utc_day_bounds(read_task_lists(spark, tables_dir))


def whole_hour_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase estimates as hours and whole-hour seconds."""
    return profiling.whole_hour_durations(read_task_lists(spark, tables_dir).phases)


def project_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current phase's project link resolved."""
    return profiling.project_links(read_task_lists(spark, tables_dir))


# Stores and published runs ------------------------------------------------------

def task_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each list month by month into a resumable keyed store; returns the store."""
    from loadgrid.plans.upsert import upsert_lists

    root = work_dir(spark, f"task-store/{run_id(tables_dir, DEFAULT)}")
    return upsert_lists(spark, read_task_lists(spark, tables_dir), root)


def planning_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every planning output atomically; returns the comparison in the period."""
    from loadgrid.plans.refresh import planning_refresh as refresh

    return refresh(
        spark, read_task_lists(spark, tables_dir), work_dir(spark, "planning"), tables_dir, DEFAULT
    )


def publish_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dashboard's reports; returns how many rows readers find and how many differ."""
    return dashboard.publish_dashboard(spark, read_task_lists(spark, tables_dir), work_dir(spark, "dashboard"))
