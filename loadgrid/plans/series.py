"""Weekly load and capacity series and their comparison.

Load: each dated phase's whole-hour estimate divided evenly (integer seconds)
over the Mondays it spans. Capacity: each dated contract's weekly hours
repeated on every Monday it covers. Both are summed per line of work and week
and padded with zero weeks of a calendar; other fields and weeks survive
unpadded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgrid.config import Period
from loadgrid.functions.units import padded_peak, to_hours
from loadgrid.operators.weeks import repeat_rate, spread_sum, spread_total, weekly_sum
from loadgrid.plans.tables import TYPED_TABLES_SQL

WEEK_KEYS = ("field", "week")


def dated(df: DataFrame) -> DataFrame:
    """Rows with both a start and a due date."""
    return df.where(F.col("start_date").isNotNull() & F.col("due_date").isNotNull())


def phase_week_shares(linked: DataFrame, *others: str) -> DataFrame:
    """One row per dated, linked phase and Monday it spans, with its share of the estimate."""
    rows = spread_total(
        dated(linked).select("id", "project_id", "field", *others, "start_date", "due_date", "time_estimate_s"),
        "time_estimate_s",
        "share_s",
    )
    return rows.select("id", "project_id", "field", *others, "week", "weeks", "share_s")


def work_load(shares: DataFrame, calendar_rows: DataFrame | None) -> DataFrame:
    """Planned seconds per field and week from share rows, zero-padded over the calendar."""
    return weekly_sum(shares, "share_s", "load_s", calendar_rows, WEEK_KEYS)


def work_load_from_phases(linked: DataFrame, calendar_rows: DataFrame | None) -> DataFrame:
    """Planned seconds per field and week straight from dated, linked phases.

    Same result as :func:`work_load` over :func:`phase_week_shares`, but each
    phase emits two events instead of one row per week (see
    :func:`loadgrid.operators.weeks.spread_sum`).
    """
    return spread_sum(dated(linked), "time_estimate_s", "load_s", ["field"], calendar_rows=calendar_rows)


def work_capacity_from_contracts(contracts: DataFrame, calendar_rows: DataFrame | None) -> DataFrame:
    """Contracted seconds per field and week straight from dated contracts (two events each)."""
    return spread_sum(
        dated(contracts), "weekly_capacity_s", "capacity_s", ["field"],
        calendar_rows=calendar_rows, divide=False,
    )


def contract_week_rows(contracts: DataFrame) -> DataFrame:
    """One row per dated contract and Monday it covers, with the full weekly capacity."""
    rows = repeat_rate(
        dated(contracts).select("id", "field", "start_date", "due_date", "weekly_capacity_s"),
        "weekly_capacity_s",
        "capacity_s",
    )
    return rows.select("id", "field", "week", "capacity_s")


def work_capacity(week_rows: DataFrame, calendar_rows: DataFrame | None) -> DataFrame:
    """Contracted seconds per field and week, zero-padded over the calendar."""
    return weekly_sum(week_rows, "capacity_s", "capacity_s", calendar_rows, WEEK_KEYS)


def load_vs_capacity(load: DataFrame, capacity: DataFrame) -> DataFrame:
    """Both series side by side in hours; a side without a row for the pair is null."""
    joined = load.join(capacity, list(WEEK_KEYS), "full")
    return joined.select(
        "field",
        "week",
        to_hours(F.col("load_s")).alias("load_h"),
        to_hours(F.col("capacity_s")).alias("capacity_h"),
    )


def field_peaks(comparison: DataFrame, factor: float = 1.05) -> DataFrame:
    """Per field, the highest weekly load and capacity over all weeks, and a ceiling."""
    peaks = comparison.groupBy("field").agg(
        F.max("load_h").alias("peak_load_h"), F.max("capacity_h").alias("peak_capacity_h")
    )
    return peaks.withColumn(
        "ceiling_h", padded_peak(F.col("peak_load_h"), F.col("peak_capacity_h"), factor)
    )


def in_period(df: DataFrame, period: Period, column: str = "week") -> DataFrame:
    """Rows whose ``column`` lies in the half-open period."""
    c = F.col(column)
    return df.where((c >= F.lit(period.start)) & (c < F.lit(period.end)))


def overlapping_period(df: DataFrame, period: Period) -> DataFrame:
    """Ranges ``[start_date, due_date)`` that overlap the half-open period."""
    return df.where(
        (F.col("start_date") < F.lit(period.end)) & (F.col("due_date") > F.lit(period.start))
    )


def field_series(comparison: DataFrame, field: str = "Engineering") -> DataFrame:
    """One line of work's weekly hours, in week order (fields match exactly)."""
    return (
        comparison.where(F.col("field") == field)
        .select("week", "load_h", "capacity_h")
        .orderBy("week")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Weeks come from a range join to a table of Mondays and
# the divisor from a window count, rather than from generated arrays.

WEEKLY_SERIES_SQL = f"""
{TYPED_TABLES_SQL},
dated_phases AS (SELECT * FROM linked WHERE start_date IS NOT NULL AND due_date IS NOT NULL),
dated_contracts AS (SELECT * FROM contracts WHERE start_date IS NOT NULL AND due_date IS NOT NULL),
bounds AS (
  SELECT least(min(s), DATE '2023-01-01') AS lo, greatest(max(e), DATE '2026-01-01') AS hi
  FROM (SELECT start_date AS s, due_date AS e FROM dated_phases
        UNION ALL SELECT start_date, due_date FROM dated_contracts)),
mondays AS (
  SELECT CAST(unnest(generate_series(CAST(lo - CAST((isodow(lo) + 6) % 7 AS INTEGER) AS TIMESTAMP),
                                     CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week
  FROM bounds),
phase_weeks AS (
  SELECT p.id, p.project_id, p.field, m.week, p.time_estimate_s,
         count(*) OVER (PARTITION BY p.id) AS n
  FROM dated_phases p JOIN mondays m ON m.week >= p.start_date AND m.week < p.due_date),
shares AS (
  SELECT id, project_id, field, week, CAST(n AS INTEGER) AS weeks,
         time_estimate_s // n AS share_s
  FROM phase_weeks),
contract_weeks AS (
  SELECT c.id, c.field, m.week, c.weekly_capacity_s AS capacity_s
  FROM dated_contracts c JOIN mondays m ON m.week >= c.start_date AND m.week < c.due_date),
calendar AS (
  SELECT f AS field, CAST(g AS DATE) AS week
  FROM unnest(['Engineering', 'Artificial Intelligent']) u(f),
       generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2025-12-29', INTERVAL 7 DAY) s(g)),
work_load AS (
  SELECT field, week, CAST(coalesce(sum(v), 0) AS BIGINT) AS load_s
  FROM (SELECT field, week, share_s AS v FROM shares UNION ALL SELECT field, week, 0 FROM calendar)
  WHERE field IS NOT NULL GROUP BY field, week),
work_capacity AS (
  SELECT field, week, CAST(coalesce(sum(v), 0) AS BIGINT) AS capacity_s
  FROM (SELECT field, week, capacity_s AS v FROM contract_weeks
        UNION ALL SELECT field, week, 0 FROM calendar)
  WHERE field IS NOT NULL GROUP BY field, week),
load_vs_capacity AS (
  SELECT coalesce(l.field, c.field) AS field, coalesce(l.week, c.week) AS week,
         l.load_s / 3600.0 AS load_h, c.capacity_s / 3600.0 AS capacity_h
  FROM work_load l FULL JOIN work_capacity c ON l.field = c.field AND l.week = c.week)
"""

PHASE_WEEK_SHARES_SQL = f"WITH {WEEKLY_SERIES_SQL} SELECT * FROM shares"
CONTRACT_WEEK_ROWS_SQL = f"WITH {WEEKLY_SERIES_SQL} SELECT * FROM contract_weeks"
WORK_LOAD_SQL = f"WITH {WEEKLY_SERIES_SQL} SELECT * FROM work_load"
WORK_CAPACITY_SQL = f"WITH {WEEKLY_SERIES_SQL} SELECT * FROM work_capacity"
LOAD_VS_CAPACITY_SQL = f"WITH {WEEKLY_SERIES_SQL} SELECT * FROM load_vs_capacity"
FIELD_PEAKS_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT field, max(load_h) AS peak_load_h, max(capacity_h) AS peak_capacity_h,
       1.05 * greatest(max(load_h), max(capacity_h)) AS ceiling_h
FROM load_vs_capacity GROUP BY field"""
SERIES_IN_PERIOD_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT * FROM load_vs_capacity WHERE week >= DATE '2024-01-01' AND week < DATE '2025-01-01'"""
FIELD_SERIES_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT week, load_h, capacity_h FROM load_vs_capacity WHERE field = 'Engineering'"""
