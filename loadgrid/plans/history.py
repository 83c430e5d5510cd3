"""The fetched history of the task lists: versions, copies, late rows, plans as of a moment.

Copies and refetches are collapsed by ``groupBy`` (map-side combined) before
versions are compared, so a window partition holds one task's distinct versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgrid.config import DEFAULT, PlanningConfig
from loadgrid.functions.custom_fields import custom_field, number_value, option_label
from loadgrid.functions.dates import exclusive_end
from loadgrid.functions.units import whole_hour_seconds_from_hours
from loadgrid.operators.joins import join_dimension
from loadgrid.operators.versions import VERSION, distinct_versions, version_summary, with_previous, with_version
from loadgrid.operators.weeks import spread_sum, week_calendar
from loadgrid.plans.series import WORK_LOAD_SQL, dated
from loadgrid.plans.tables import FIELDS, PHASE_LOAD_COLUMNS, decode_phases, decode_projects
from loadgrid.sources.task_tables import LISTS, TaskLists


def current_task_versions(lists: TaskLists) -> DataFrame:
    """Per list and id: current version, its first fetch, number of versions and rows."""
    out = None
    for name in LISTS:
        part = version_summary(lists.get(name)).select(F.lit(name).alias("list"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def _not_same(a, b):
    return ~a.eqNullSafe(b)


def estimate_changes(raw_phases: DataFrame) -> DataFrame:
    """Each distinct phase version with the previous version's estimate and due text."""
    v = distinct_versions(with_version(raw_phases), "id", ["time_estimate", "due_date"])
    h = with_previous(v, "id", ["time_estimate", "due_date"])
    first = F.col("version") == 1
    return h.select(
        "id",
        F.col(VERSION).alias("date_updated"),
        F.col("version").cast("int"),
        "time_estimate",
        F.col("prev_time_estimate").alias("prev_estimate"),
        (F.col("time_estimate") - F.col("prev_time_estimate")).alias("estimate_delta_ms"),
        "due_date",
        "prev_due_date",
        F.when(first, F.lit(False))
        .otherwise(_not_same(F.col("due_date"), F.col("prev_due_date")))
        .alias("due_moved"),
    )


def contract_capacity_history(raw_contracts: DataFrame, config: PlanningConfig = DEFAULT) -> DataFrame:
    """Each distinct contract version with the previous weekly capacity and end date."""
    cap = number_value(custom_field(FIELDS, config.names.capacity)["value"])
    decoded = with_version(raw_contracts).select(
        "id", VERSION, "fetched_at",
        whole_hour_seconds_from_hours(cap, config.truncate_hours).alias("weekly_capacity_s"),
        exclusive_end(F.col("due_date")).alias("due_date"),
    )
    v = distinct_versions(decoded, "id", ["weekly_capacity_s", "due_date"])
    h = with_previous(v, "id", ["weekly_capacity_s", "due_date"])
    changed = _not_same(F.col("weekly_capacity_s"), F.col("prev_weekly_capacity_s")) | _not_same(
        F.col("due_date"), F.col("prev_due_date")
    )
    return h.select(
        "id",
        F.col(VERSION).alias("date_updated"),
        F.col("version").cast("int"),
        "weekly_capacity_s",
        F.col("prev_weekly_capacity_s").alias("prev_capacity_s"),
        "due_date",
        "prev_due_date",
        F.when(F.col("version") == 1, F.lit(False)).otherwise(changed).alias("changed"),
    )


def project_field_changes(raw_projects: DataFrame, config: PlanningConfig = DEFAULT) -> DataFrame:
    """Consecutive project versions whose line of work differs."""
    decoded = with_version(raw_projects).select(
        "id", VERSION, "fetched_at",
        option_label(custom_field(FIELDS, config.names.field)).alias("field"),
    )
    v = distinct_versions(decoded, "id", ["field"])
    h = with_previous(v, "id", ["field"])
    return h.where(
        (F.col("version") > 1) & _not_same(F.col("field"), F.col("prev_field"))
    ).select(
        "id",
        F.col(VERSION).alias("date_updated"),
        F.col("prev_field").alias("from_field"),
        F.col("field").alias("to_field"),
    )


def late_arrivals(lists: TaskLists) -> DataFrame:
    """Rows fetched after a newer version of the same task had already been fetched."""
    out = None
    for name in LISTS:
        rows = with_version(lists.get(name)).select("id", VERSION, "fetched_at").distinct()
        # A task's versions are few, however often each was fetched.
        versions = (
            rows.where(F.col(VERSION).isNotNull()).groupBy("id", VERSION).agg(F.min("fetched_at").alias("first"))
            .groupBy("id").agg(F.collect_list(F.struct(VERSION, "first")).alias("versions"))
            .where(F.size("versions") > 1)
        )
        earlier = F.filter("versions", lambda v: v["first"] < F.col("fetched_at"))
        rows = join_dimension(rows, versions, "id", "id").withColumn(
            "newer_date_updated", F.array_max(F.transform(earlier, lambda v: v[VERSION]))
        )
        late = rows.where(F.col("newer_date_updated") > F.col(VERSION)).select(
            F.lit(name).alias("list"),
            "id",
            F.col(VERSION).alias("date_updated"),
            "fetched_at",
            "newer_date_updated",
            F.floor(
                (F.unix_millis("fetched_at") - F.col(VERSION)) / F.lit(86_400_000)
            ).cast("bigint").alias("delay_days"),
        )
        out = late if out is None else out.unionByName(late)
    return out


def duplicate_records(lists: TaskLists) -> DataFrame:
    """Per list: rows, exact copies, refetched versions, versions and tasks.

    Rows are compared by a 256-bit digest, so no long field is shuffled.
    """
    out = None
    for name in LISTS:
        df = lists.get(name)
        keys = ["id", "date_updated", "fetched_at"]
        rest = F.struct(*[c for c in df.columns if c not in keys])
        whole = df.groupBy(*keys, F.sha2(F.to_json(rest), 256).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
        per_version = whole.groupBy("id", "date_updated").agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        per_task = per_version.groupBy("id").agg(
            F.sum("_rows").alias("_rows"),
            F.sum("_distinct").alias("_distinct"),
            F.count(F.lit(1)).alias("_versions"),
        )
        stats = per_task.agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_distinct").alias("_distinct"),
            F.sum("_versions").alias("versions"),
            F.count(F.lit(1)).alias("tasks"),
        )
        part = stats.select(
            F.lit(name).alias("list"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.col("row_count") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("exact_copies"),
            F.coalesce(F.col("_distinct") - F.col("versions"), F.lit(0)).cast("bigint").alias("refetched"),
            F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
            F.col("tasks").cast("bigint"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def work_load_as_of(
    spark: SparkSession, lists: TaskLists, moment: dt.datetime, config: PlanningConfig = DEFAULT
) -> DataFrame:
    """The weekly planned load from the rows fetched strictly before ``moment``."""
    from loadgrid.plans.run import PlanningRun

    return PlanningRun(spark, lists.fetched_before(moment), config).work_load


def plan_drift(
    spark: SparkSession,
    lists: TaskLists,
    before: dt.datetime,
    after: dt.datetime,
    config: PlanningConfig = DEFAULT,
) -> DataFrame:
    """Change of the weekly planned load between two moments, per field and week.

    Each list is read once: a task's versions at both moments come from one
    aggregation, and both loads from one weekly sum keyed by the moment.
    """
    seen = lists.fetched_before(max(before, after))
    moments = {"before": before, "after": after}
    projects = versions_at(decode_projects(seen.projects, config.names), ["field"], moments)
    phases = versions_at(
        decode_phases(seen.phases, config.names, config.truncate_hours), PHASE_LOAD_COLUMNS, moments
    )
    phases = phases.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("moment"), F.col(m).alias("phase")) for m in moments])).alias("at")
    ).select("at.moment", "at.phase.*")
    linked = join_dimension(phases, projects, "project_id", "id").select(
        *phases.columns, F.when(F.col("moment") == "before", F.col("before.field")).otherwise(F.col("after.field")).alias("field")
    )
    loads = spread_sum(dated(linked), "time_estimate_s", "load_s", ["moment", "field"])
    idle = week_calendar(spark, config.calendar).select(F.lit(None).cast("string").alias("moment"), "field", "week", F.lit(0).cast("bigint").alias("load_s"))
    load_at = lambda m: F.coalesce(F.sum(F.when(F.col("moment") == m, F.col("load_s"))), F.lit(0).cast("bigint"))
    both = loads.select(*idle.columns).union(idle).groupBy("field", "week").agg(
        load_at("before").alias("before_s"), load_at("after").alias("after_s")
    )
    return both.withColumn("change_s", F.col("after_s") - F.col("before_s"))


def versions_at(decoded: DataFrame, columns: list[str], moments: dict[str, dt.datetime]) -> DataFrame:
    """Per id, a struct of ``columns`` for each moment: the version current then (null if none was fetched)."""
    order = F.struct(F.col(VERSION), F.negative(F.unix_micros("fetched_at")))
    return decoded.groupBy("id").agg(*[
        F.max_by(F.struct(*columns), F.when(F.col("fetched_at") < F.lit(moment), order)).alias(name)
        for name, moment in moments.items()
    ])


def utc(ts: str) -> dt.datetime:
    """Parse 'YYYY-MM-DD HH:MM' as a UTC instant."""
    return dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)


# Reference SQL (DuckDB).
_DU = "TRY_CAST(trim(date_updated) AS BIGINT)"
CURRENT_TASK_VERSIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{lst}' AS list, id, max({_DU}) AS date_updated,
       min(fetched_at) FILTER (WHERE {_DU} = mx) AS first_fetched_at,
       count(DISTINCT {_DU}) AS versions, count(*) AS copies
FROM (SELECT *, max({_DU}) OVER (PARTITION BY id) AS mx FROM {tbl}) GROUP BY id"""
    for lst, tbl in (("projects", "project_tasks"), ("phases", "phase_tasks"), ("contracts", "contract_tasks"))
)
ESTIMATE_CHANGES_SQL = f"""
WITH v AS (SELECT id, date_updated, time_estimate, due_date FROM (
             SELECT id, {_DU} AS date_updated, time_estimate, due_date,
                    row_number() OVER (PARTITION BY id, {_DU} ORDER BY fetched_at) AS rn
             FROM phase_tasks) WHERE rn = 1),
h AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date_updated) AS version,
             lag(time_estimate) OVER (PARTITION BY id ORDER BY date_updated) AS prev_estimate,
             lag(due_date) OVER (PARTITION BY id ORDER BY date_updated) AS prev_due_date FROM v)
SELECT id, date_updated, CAST(version AS INTEGER) AS version, time_estimate, prev_estimate,
       time_estimate - prev_estimate AS estimate_delta_ms, due_date, prev_due_date,
       CASE WHEN version = 1 THEN false ELSE due_date IS DISTINCT FROM prev_due_date END AS due_moved
FROM h"""
LATE_ARRIVALS_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{lst}' AS list, a.id, {_DU.replace('date_updated', 'a.date_updated')} AS date_updated,
       a.fetched_at,
       (SELECT max(TRY_CAST(trim(b.date_updated) AS BIGINT)) FROM {tbl} b
        WHERE b.id = a.id AND b.fetched_at < a.fetched_at) AS newer_date_updated,
       CAST(floor((epoch_ms(a.fetched_at) - TRY_CAST(trim(a.date_updated) AS BIGINT)) / 86400000) AS BIGINT)
         AS delay_days
FROM {tbl} a
WHERE EXISTS (SELECT 1 FROM {tbl} b WHERE b.id = a.id AND b.fetched_at < a.fetched_at
              AND TRY_CAST(trim(b.date_updated) AS BIGINT) > TRY_CAST(trim(a.date_updated) AS BIGINT))"""
    for lst, tbl in (("projects", "project_tasks"), ("phases", "phase_tasks"), ("contracts", "contract_tasks"))
)
DUPLICATE_RECORDS_SQL = " UNION ALL ".join(
    f"""SELECT '{lst}' AS list, (SELECT count(*) FROM {tbl}) AS row_count,
       (SELECT count(*) FROM {tbl}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {tbl})) AS exact_copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {tbl}))
         - (SELECT count(*) FROM (SELECT DISTINCT id, date_updated FROM {tbl})) AS refetched,
       (SELECT count(*) FROM (SELECT DISTINCT id, date_updated FROM {tbl})) AS versions,
       (SELECT count(DISTINCT id) FROM {tbl}) AS tasks"""
    for lst, tbl in (("projects", "project_tasks"), ("phases", "phase_tasks"), ("contracts", "contract_tasks"))
)

_FIRST_OF_VERSION = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id,
    TRY_CAST(trim(date_updated) AS BIGINT) ORDER BY fetched_at) AS rn FROM {t}) WHERE rn = 1)"""
CONTRACT_CAPACITY_HISTORY_SQL = f"""
WITH v AS (
  SELECT id, {_DU} AS date_updated,
         CASE WHEN regexp_full_match(trim(w.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trunc(TRY_CAST(trim(w.value) AS DOUBLE)) AS BIGINT) * 3600 END AS weekly_capacity_s,
         CASE WHEN regexp_full_match(trim(due_date), '-?[0-9]+') THEN DATE '1970-01-01' +
              CAST(floor(TRY_CAST(trim(due_date) AS BIGINT) / 86400000) AS INTEGER) + 1 END AS due_date
  FROM (SELECT *, list_filter(custom_fields, lambda c: c.name = 'Weekly work capacity')[1] AS w
        FROM {_FIRST_OF_VERSION.format(t='contract_tasks')})),
h AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date_updated) AS version,
             lag(weekly_capacity_s) OVER (PARTITION BY id ORDER BY date_updated) AS prev_capacity_s,
             lag(due_date) OVER (PARTITION BY id ORDER BY date_updated) AS prev_due_date FROM v)
SELECT id, date_updated, CAST(version AS INTEGER) AS version, weekly_capacity_s, prev_capacity_s,
       due_date, prev_due_date,
       CASE WHEN version = 1 THEN false
            ELSE weekly_capacity_s IS DISTINCT FROM prev_capacity_s OR due_date IS DISTINCT FROM prev_due_date
       END AS changed
FROM h"""
PROJECT_FIELD_CHANGES_SQL = f"""
WITH v AS (
  SELECT id, {_DU} AS date_updated,
         CASE WHEN regexp_full_match(trim(f.value), '-?[0-9]+') AND TRY_CAST(trim(f.value) AS BIGINT) >= 0
                   AND TRY_CAST(trim(f.value) AS BIGINT) < len(f.type_config.options)
              THEN f.type_config.options[TRY_CAST(trim(f.value) AS BIGINT) + 1].name END AS field
  FROM (SELECT *, list_filter(custom_fields, lambda c: c.name = 'Field')[1] AS f
        FROM {_FIRST_OF_VERSION.format(t='project_tasks')})),
h AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date_updated) AS version,
             lag(field) OVER (PARTITION BY id ORDER BY date_updated) AS prev_field FROM v)
SELECT id, date_updated, prev_field AS from_field, field AS to_field
FROM h WHERE version > 1 AND field IS DISTINCT FROM prev_field"""


def as_of_sql(sql: str, moment: str) -> str:
    """``sql`` over the task lists as they had been fetched before ``moment``."""
    for t in ("project_tasks", "phase_tasks", "contract_tasks"):
        sql = sql.replace(f"FROM {t}", f"FROM (SELECT * FROM {t} WHERE fetched_at < TIMESTAMPTZ '{moment}')")
    return sql


WORK_LOAD_AS_OF_SQL = as_of_sql(WORK_LOAD_SQL, "2025-01-01 00:00:00+00")
PLAN_DRIFT_SQL = f"""
SELECT coalesce(a.field, b.field) AS field, coalesce(a.week, b.week) AS week,
       coalesce(a.load_s, 0) AS before_s, coalesce(b.load_s, 0) AS after_s,
       coalesce(b.load_s, 0) - coalesce(a.load_s, 0) AS change_s
FROM ({as_of_sql(WORK_LOAD_SQL, "2024-07-01 00:00:00+00")}) a
FULL JOIN ({as_of_sql(WORK_LOAD_SQL, "2025-01-01 00:00:00+00")}) b ON a.field = b.field AND a.week = b.week"""
