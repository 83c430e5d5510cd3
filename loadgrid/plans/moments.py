"""The plan at many moments: validity periods of task versions, accuracy and drift causes.

At any moment the greatest version fetched so far is in force, so every version has
one period (:func:`loadgrid.operators.versions.validity_periods`). What a phase version
adds to the weekly load, as seen from a fixed number of weeks before, is then a plain
range of weeks, and no moment needs a pass of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgrid.config import DEFAULT, PlanningConfig
from loadgrid.functions.dates import monday_count, utc_day_of_instant
from loadgrid.functions.units import int_div
from loadgrid.operators.joins import join_dimension
from loadgrid.operators.versions import VERSION, validity_periods, with_version
from loadgrid.operators.weeks import spread_sum, week_calendar
from loadgrid.plans.history import as_of_sql, versions_at
from loadgrid.plans.series import WEEKLY_SERIES_SQL, dated
from loadgrid.plans.tables import PHASE_LOAD_COLUMNS, decode_phases, decode_projects
from loadgrid.sources.task_tables import LISTS, TaskLists

# Stands for "no end" among the years in which periods end.
OPEN = 9999
# The lead under which the load of the current versions is summed.
FINAL = -1


def write_history(lists: TaskLists, root: str) -> None:
    """Write each list's versions with their periods and all their columns to ``root/<list>``.

    The folders below are named after the year in which a period ended, and rows lie
    by ``valid_from``, so a reader of one moment skips most of what was over before.
    """
    for name in LISTS:
        ended = F.coalesce(F.year(utc_day_of_instant(F.col("valid_to"))), F.lit(OPEN))
        periods = validity_periods(with_version(lists.get(name))).withColumn("ended", ended)
        periods.sortWithinPartitions("ended", "valid_from").write.partitionBy("ended").parquet(f"{root.rstrip('/')}/{name}")


def read_history(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The history table of list ``name`` that :func:`write_history` wrote."""
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in LISTS[name][1].fields if f.name != "fetched_at"]
    schema = ", ".join([*columns, f"{VERSION} bigint", "valid_from timestamp", "valid_to timestamp", "ended int"])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}")


def lists_at(spark: SparkSession, root: str, moment: dt.datetime) -> TaskLists:
    """The task lists as they stood at ``moment`` (with a time zone): one row per task."""
    year = moment.astimezone(dt.timezone.utc).year

    def at(name: str) -> DataFrame:
        rows = read_history(spark, root, name).where(F.col("ended") >= year)
        rows = rows.where((F.col("valid_from") < F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(moment))))
        return rows.withColumnRenamed("valid_from", "fetched_at").select(*LISTS[name][1].fieldNames())

    return TaskLists(**{name: at(name) for name in LISTS})


def task_validity_periods(spark: SparkSession, lists: TaskLists, root: str) -> DataFrame:
    """Write the history tables to ``root``; returns the period of every version from there."""
    write_history(lists, root)
    out = None
    for name in LISTS:
        part = read_history(spark, root, name).select(
            F.lit(name).alias("list"), "id", F.col(VERSION).alias("date_updated"), "valid_from", "valid_to"
        )
        out = part if out is None else out.unionByName(part)
    return out


def plan_accuracy_by_lead(
    spark: SparkSession, lists: TaskLists, leads: Sequence[int] = (0, 4, 13, 26), config: PlanningConfig = DEFAULT
) -> DataFrame:
    """Per calendar week and lead: the load planned ``lead_weeks`` before it, and the final one.

    A version in force from ``valid_from`` to ``valid_to`` is seen, ``n`` weeks ahead, in the
    weeks that lie ``n`` weeks after that period. Cut to the phase's own weeks this is
    one range for each lead, so all moments are summed in one pass.
    """
    phases = validity_periods(decode_phases(lists.phases, config.names, config.truncate_hours), "id", PHASE_LOAD_COLUMNS)
    projects = validity_periods(decode_projects(lists.projects, config.names), "id", ["field"])
    # A project has few versions, so they travel in one row.
    fields = projects.groupBy("id").agg(F.collect_list(F.struct("field", "valid_from", "valid_to")).alias("fields"))
    linked = join_dimension(dated(phases), fields, "project_id", "id")
    weeks = monday_count(F.col("start_date"), F.col("due_date")).cast("bigint")
    seen = linked.where(weeks > 0).select(
        "start_date", "due_date", int_div(F.col("time_estimate_s"), weeks).alias("share_s"), "valid_from", "valid_to",
        F.explode("fields").alias("at"),
    ).select(
        "start_date", "due_date", "share_s", "at.field",
        F.greatest("valid_from", "at.valid_from").alias("valid_from"), F.least("valid_to", "at.valid_to").alias("valid_to"),
    ).where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))

    # Midnights after valid_from, up to valid_to, see the version.
    first, last = F.date_add(utc_day_of_instant(F.col("valid_from")), 1), utc_day_of_instant(F.col("valid_to"))
    ahead = lambda lead: F.struct(
        F.lit(lead).alias("lead"),
        F.greatest("start_date", F.date_add(first, 7 * lead)).alias("start_date"),
        F.least("due_date", F.date_add(last, 7 * lead + 1)).alias("due_date"),
    )
    final = F.when(F.col("valid_to").isNull(), F.struct(F.lit(FINAL).alias("lead"), "start_date", "due_date"))
    ranges = seen.select("field", "share_s", F.explode(F.array(final, *[ahead(n) for n in leads])).alias("r"))
    loads = spread_sum(ranges.select("field", "share_s", "r.*"), "share_s", "load_s", ["lead", "field"], divide=False)

    idle = week_calendar(spark, config.calendar).select(F.lit(None).cast("int").alias("lead"), "field", "week", F.lit(0).cast("bigint").alias("load_s"))
    load_at = lambda lead: F.coalesce(F.sum(F.when(F.col("lead") == lead, F.col("load_s"))), F.lit(0).cast("bigint"))
    by_week = loads.select(*idle.columns).union(idle).groupBy("field", "week").agg(
        F.max(F.col("lead").isNull()).alias("in_calendar"),
        load_at(FINAL).alias("final_s"),
        F.array(*[F.struct(F.lit(n).alias("lead_weeks"), load_at(n).alias("planned_s")) for n in leads]).alias("plans"),
    )
    rows = by_week.where("in_calendar").select("field", "week", "final_s", F.explode("plans").alias("plan"))
    return rows.select(
        "field", "week", "plan.lead_weeks", "plan.planned_s", "final_s", (F.col("plan.planned_s") - F.col("final_s")).alias("error_s")
    )


def _cause(before: Column, after: Column) -> Column:
    """Why a phase's rows differ between two states; null if they don't."""
    differs = lambda c: ~before[c].eqNullSafe(after[c])
    dates = differs("start_date") | differs("due_date")
    return (
        F.when(before.isNull() & after.isNotNull(), "added")
        .when(before.isNotNull() & after.isNull(), "removed")
        .when(differs("field"), "field")
        .when(differs("time_estimate_s") & dates, "estimate_and_dates")
        .when(differs("time_estimate_s"), "estimate")
        .when(dates, "dates")
    )


def plan_drift_causes(lists: TaskLists, before: dt.datetime, after: dt.datetime, config: PlanningConfig = DEFAULT) -> DataFrame:
    """The change of the weekly load between two moments by cause, per field and week.

    Each phase's states at both moments come from one aggregation and are compared;
    a phase that changed counts under one cause in all weeks of both states.
    """
    moments = {"before": before, "after": after}
    seen = lists.fetched_before(max(before, after))
    phases = versions_at(decode_phases(seen.phases, config.names, config.truncate_hours), PHASE_LOAD_COLUMNS, moments)
    projects = versions_at(decode_projects(seen.projects, config.names), ["field"], moments)
    for m in moments:
        phases = phases.withColumn("_project", F.col(m)["project_id"])
        phases = join_dimension(phases, projects.select("id", F.col(m)["field"].alias("field")), "_project", "id", "left")
        state = F.col(m)
        weeks = monday_count(state["start_date"], state["due_date"])
        share = F.coalesce(int_div(state["time_estimate_s"], weeks.cast("bigint")), F.lit(0).cast("bigint"))
        counted = F.when((weeks > 0) & F.col("field").isNotNull(), state.withField("field", F.col("field")).withField("share_s", share))
        phases = phases.withColumn(m, counted).drop("_project", "field")
    changed = phases.withColumn("cause", _cause(F.col("before"), F.col("after"))).where("cause is not null")

    def part(measure: str, value: Column, state: str, start: Column | None = None, end: Column | None = None) -> Column:
        s = F.col(state)
        return F.when(s.isNotNull(), F.struct(
            F.lit(measure).alias("measure"), s["field"].alias("field"), value.cast("bigint").alias("value"),
            (s["start_date"] if start is None else start).alias("start_date"), (s["due_date"] if end is None else end).alias("due_date"),
        ))

    b, a = F.col("before"), F.col("after")
    # Weeks that both states have in one field would count the phase twice.
    both = F.when(b["field"] == a["field"], part(
        "phases", F.lit(-1), "before", F.greatest(b["start_date"], a["start_date"]), F.least(b["due_date"], a["due_date"])
    ))
    parts = F.array(
        part("change", -b["share_s"], "before"), part("change", a["share_s"], "after"),
        part("phases", F.lit(1), "before"), part("phases", F.lit(1), "after"), both,
    )
    rows = changed.select("cause", F.explode(parts).alias("part")).where("part is not null").select("cause", "part.*")
    sums = spread_sum(rows, "value", "value", ["measure", "field", "cause"], divide=False)
    measure = lambda name: F.coalesce(F.sum(F.when(F.col("measure") == name, F.col("value"))), F.lit(0).cast("bigint"))
    return sums.groupBy("field", "week", "cause").agg(measure("phases").alias("phases"), measure("change").alias("change_s"))


# Reference SQL (DuckDB).
TASK_VALIDITY_PERIODS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS list, a.id, a.v AS date_updated, a.f AS valid_from,
       (SELECT min(b.f) FROM {name}_versions b WHERE b.id = a.id AND b.v > a.v) AS valid_to
FROM {name}_versions a
WHERE NOT EXISTS (SELECT 1 FROM {name}_versions b WHERE b.id = a.id AND b.v > a.v AND b.f <= a.f)"""
    for name in LISTS
)
TASK_VALIDITY_PERIODS_SQL = f"""WITH {', '.join(
    f"{name}_versions AS (SELECT id, CAST(trim(date_updated) AS BIGINT) AS v, min(fetched_at) AS f FROM {table} GROUP BY 1, 2)"
    for name, (table, _) in LISTS.items())}
{TASK_VALIDITY_PERIODS_SQL}"""

_PHASE_STATES_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT s.id, s.field, s.week, coalesce(s.share_s, 0) AS share_s, p.time_estimate_s, p.start_date, p.due_date
FROM shares s JOIN dated_phases p ON p.id = s.id WHERE s.field IS NOT NULL"""
PLAN_DRIFT_CAUSES_SQL = f"""
WITH a AS ({as_of_sql(_PHASE_STATES_SQL, "2024-07-01 00:00:00+00")}),
b AS ({as_of_sql(_PHASE_STATES_SQL, "2025-01-01 00:00:00+00")}),
before_ AS (SELECT DISTINCT id, field, time_estimate_s AS e, start_date AS s, due_date AS d FROM a),
after_ AS (SELECT DISTINCT id, field, time_estimate_s AS e, start_date AS s, due_date AS d FROM b),
causes AS (
  SELECT coalesce(x.id, y.id) AS id,
         CASE WHEN x.id IS NULL THEN 'added' WHEN y.id IS NULL THEN 'removed' WHEN x.field <> y.field THEN 'field'
              WHEN x.e IS DISTINCT FROM y.e AND (x.s <> y.s OR x.d <> y.d) THEN 'estimate_and_dates'
              WHEN x.e IS DISTINCT FROM y.e THEN 'estimate' WHEN x.s <> y.s OR x.d <> y.d THEN 'dates' END AS cause
  FROM before_ x FULL JOIN after_ y ON x.id = y.id)
SELECT r.field, r.week, c.cause, count(DISTINCT r.id) AS phases, CAST(sum(r.v) AS BIGINT) AS change_s
FROM (SELECT id, field, week, -share_s AS v FROM a UNION ALL SELECT id, field, week, share_s FROM b) r
JOIN causes c ON c.id = r.id WHERE c.cause IS NOT NULL GROUP BY ALL"""
