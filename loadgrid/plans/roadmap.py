"""Roadmap rows for dated phases, roadmap order and labels.

The roadmap (a Gantt chart in a dashboard) becomes a table: one labelled row
per dated phase with ISO week labels of its ends, the project's name and a
short legend label, the line of work, priority and hover text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgrid.config import DEFAULT, Period, PlanningConfig
from loadgrid.functions.dates import iso_week_label, month_year_label
from loadgrid.functions.units import priority_rank, short_label, workload_label
from loadgrid.operators.ordering import with_position
from loadgrid.operators.weeks import month_calendar
from loadgrid.plans.series import dated, overlapping_period
from loadgrid.plans.series import WEEKLY_SERIES_SQL
from loadgrid.plans.tables import TYPED_TABLES_SQL

TIMELINE_COLUMNS = [
    "id", "name", "start_date", "due_date", "start_week", "due_week", "project_id",
    "project_name", "project_label", "field", "priority", "priority_order", "workload",
]


def roadmap_timeline(linked: DataFrame) -> DataFrame:
    """One labelled row per dated phase (see module docstring)."""
    return dated(linked).select(
        "id",
        "name",
        "start_date",
        "due_date",
        iso_week_label(F.col("start_date")).alias("start_week"),
        iso_week_label(F.col("due_date")).alias("due_week"),
        "project_id",
        "project_name",
        short_label(F.col("project_name")).alias("project_label"),
        "field",
        "priority",
        "priority_order",
        workload_label(F.col("time_estimate_s")).alias("workload"),
    )


def phase_positions(phases: DataFrame, by: str = "rank") -> DataFrame:
    """Every phase with its 1-based roadmap position.

    ``by='rank'``: declared priority rank (urgent, high, normal, low) ascending,
    nulls last. ``by='label'``: the label's code-point order (high, low, normal,
    urgent), nulls last. Then project id, latest start first, id.
    """
    first = F.col("priority_order") if by == "rank" else F.col("priority")
    order = [
        first.asc_nulls_last(),
        F.col("project_id").asc(),
        F.col("start_date").desc_nulls_last(),
        F.col("id").asc(),
    ]
    return with_position(phases, order)


def phases_in_period(timeline: DataFrame, period: Period = Period()) -> DataFrame:
    """Roadmap phases overlapping the half-open period."""
    return overlapping_period(timeline, period).select("id", "project_id", "start_date", "due_date")


def monthly_roadmap(timeline: DataFrame, period: Period = Period()) -> DataFrame:
    """Per project and month of the period, the number of its phases overlapping the month.

    A phase overlaps month m when start_date < next month and due_date > m; each
    phase emits the months from the one holding its start to the one holding
    its last day, clipped to the period, and a partial aggregate counts them.
    """
    first = F.greatest(F.trunc("start_date", "month"), F.lit(period.start))
    last = F.least(
        F.trunc(F.date_sub("due_date", 1), "month"),
        F.trunc(F.date_sub(F.lit(period.end), 1), "month"),
    )
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    rows = timeline.select("project_id", "project_label", F.explode(months).alias("month"))
    # the label depends on the project alone; grouping by it keeps a hash aggregate
    return rows.groupBy("project_id", "month", "project_label").agg(
        F.count(F.lit(1)).alias("phases")
    ).select("project_id", "month", "project_label", "phases")


def workload_labels(timeline: DataFrame) -> DataFrame:
    return timeline.select("id", "workload")


def short_project_names(projects: DataFrame, length: int = 30) -> DataFrame:
    """Legend names: each project name cut to its first ``length`` characters."""
    return projects.select(
        "id",
        "name",
        short_label(F.col("name"), length).alias("label"),
        (F.char_length("name") > length).alias("long"),
    )


def iso_week_labels(comparison: DataFrame) -> DataFrame:
    """Axis labels of every week of the weekly comparison."""
    weeks = comparison.select("week").distinct()
    return weeks.select(
        "week",
        iso_week_label(F.col("week")).alias("week_no"),
        month_year_label(F.col("week")).alias("month_label"),
    )


def priority_ranks(projects: DataFrame) -> DataFrame:
    """Current projects per priority label, with the rank each label maps to."""
    return projects.groupBy("priority").agg(F.count(F.lit(1)).alias("projects")).select(
        "priority", priority_rank(F.col("priority")).alias("rank"), "projects"
    )


def month_marks(timeline: DataFrame, comparison: DataFrame, config: PlanningConfig = DEFAULT) -> DataFrame:
    """What runs, is planned and is contracted in each line of work at every month start.

    One row per mark of the period (both ends included) and calendar field, also
    where nothing runs. Hours are those of the week that holds the mark.
    """
    marks = month_calendar(timeline.sparkSession, config.period.start, config.period.end).select(
        "month", F.explode(F.array(*[F.lit(f) for f in config.calendar.fields])).alias("field")
    )
    # A phase's own marks, so that nothing is compared with every mark.
    first = F.greatest(F.add_months(F.trunc(F.date_sub("start_date", 1), "month"), 1), F.trunc(F.lit(config.period.start), "month"))
    last = F.least(F.trunc(F.date_sub("due_date", 1), "month"), F.lit(config.period.end))
    running = (
        timeline.where(first <= last)
        .select("field", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .groupBy("month", "field").agg(F.count("*").alias("running"))
    )
    week = F.date_sub(F.next_day("month", "Mon"), 7)
    out = marks.join(running, ["month", "field"], "left").withColumn("week", week)
    return out.join(comparison, ["field", "week"], "left").select(
        "month", "field", F.coalesce("running", F.lit(0)).cast("bigint").alias("running"), "load_h", "capacity_h"
    )


# Reference SQL (DuckDB).
ROADMAP_SQL = f"""
{TYPED_TABLES_SQL},
timeline AS (
  SELECT id, name, start_date, due_date, lpad(CAST(weekofyear(start_date) AS VARCHAR), 2, '0') AS start_week,
         lpad(CAST(weekofyear(due_date) AS VARCHAR), 2, '0') AS due_week, project_id, project_name,
         substring(project_name, 1, 30) AS project_label, field, priority, priority_order,
         CAST(time_estimate_s // 3600 AS VARCHAR) || '.0 hours' AS workload
  FROM linked WHERE start_date IS NOT NULL AND due_date IS NOT NULL)
"""
ROADMAP_TIMELINE_SQL = f"WITH {ROADMAP_SQL} SELECT * FROM timeline"
PHASES_IN_PERIOD_SQL = f"""WITH {ROADMAP_SQL}
SELECT id, project_id, start_date, due_date FROM timeline
WHERE start_date < DATE '2025-01-01' AND due_date > DATE '2024-01-01'"""
MONTHLY_ROADMAP_SQL = f"""WITH {ROADMAP_SQL},
months AS (SELECT CAST(g AS DATE) AS month, CAST(g + INTERVAL 1 MONTH AS DATE) AS month_end
           FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(g))
SELECT t.project_id, m.month, any_value(t.project_label) AS project_label, count(*) AS phases
FROM timeline t JOIN months m ON t.start_date < m.month_end AND t.due_date > m.month
GROUP BY t.project_id, m.month"""
WORKLOAD_LABELS_SQL = f"WITH {ROADMAP_SQL} SELECT id, workload FROM timeline"
PHASE_ORDER_BY_RANK_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT row_number() OVER (ORDER BY priority_order ASC NULLS LAST, project_id ASC,
                                   start_date DESC NULLS LAST, id ASC) AS position,
       id, priority_order, project_id, start_date FROM linked"""
PHASE_ORDER_BY_LABEL_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT row_number() OVER (ORDER BY priority ASC NULLS LAST, project_id ASC,
                                   start_date DESC NULLS LAST, id ASC) AS position,
       id, priority, project_id, start_date FROM linked"""
SHORT_PROJECT_NAMES_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT id, name, substring(name, 1, 30) AS label, length(name) > 30 AS long FROM projects"""
PRIORITY_RANKS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT priority, CASE priority WHEN 'urgent' THEN 0 WHEN 'high' THEN 1 WHEN 'normal' THEN 2
                               WHEN 'low' THEN 3 END AS rank, count(*) AS projects
FROM projects GROUP BY priority"""
ISO_WEEK_LABELS_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT DISTINCT week, lpad(CAST(weekofyear(week) AS VARCHAR), 2, '0') AS week_no,
       strftime(week, '%b %Y') AS month_label FROM load_vs_capacity"""
MONTH_MARKS_SQL = f"""WITH {WEEKLY_SERIES_SQL},
marks AS (
  SELECT CAST(m AS DATE) AS month, field
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(m),
       (VALUES ('Engineering'), ('Artificial Intelligent')) f(field)),
running AS (
  SELECT m.month, m.field, count(*) AS n FROM marks m
  JOIN dated_phases p ON p.field = m.field AND p.start_date <= m.month AND m.month < p.due_date GROUP BY ALL)
SELECT m.month, m.field, coalesce(r.n, 0) AS running, c.load_h, c.capacity_h
FROM marks m LEFT JOIN running r ON r.month = m.month AND r.field = m.field
LEFT JOIN load_vs_capacity c ON c.field = m.field AND c.week = CAST(date_trunc('week', m.month) AS DATE)"""
