"""Tasks that break the planning inputs' preconditions, listed instead of failing.

Decoding never stops a run: a value that cannot be read becomes null and the
task is listed here with the reason, one row per (list, id, reason).

Reasons:
  missing_field   a needed custom field entry is absent
  bad_value       a needed entry, or a start or due date, holds a value that
                  does not decode
  missing_dates   a contract without a decoded start or due date
  bad_priority    a phase whose project's priority is not urgent, high,
                  normal or low
  inverted_dates  an estimated phase whose due day is not after its start
  no_week         an estimated, dated phase spanning no Monday
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgrid.config import CustomFieldNames
from loadgrid.functions.custom_fields import custom_field, first_link, number_value, option_label
from loadgrid.functions.dates import epoch_ms, exclusive_end, monday_count, start_day
from loadgrid.functions.units import priority_rank, whole_hour_seconds_from_hours, whole_hour_seconds_from_ms
from loadgrid.operators.joins import join_dimension
from loadgrid.operators.versions import VERSION, latest_versions, with_version
from loadgrid.plans.tables import FIELDS, TYPED_TABLES_SQL
from loadgrid.sources.task_tables import TaskLists


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.array_distinct(
        F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in pairs]))
    )


def _drop_down_bad(entry: Column) -> Column:
    return entry["value"].isNotNull() & option_label(entry).isNull()


def _date_bad(text: Column) -> Column:
    return text.isNotNull() & epoch_ms(text).isNull()


def project_reason_records(raw: DataFrame, names: CustomFieldNames = CustomFieldNames()) -> DataFrame:
    """Per project record: its own reasons and its priority label."""
    t, f = custom_field(FIELDS, names.type), custom_field(FIELDS, names.field)
    return with_version(raw).select(
        "id", VERSION, "fetched_at",
        _reasons(
            (t.isNull() | f.isNull(), "missing_field"),
            (_drop_down_bad(t) | _drop_down_bad(f), "bad_value"),
        ).alias("reasons"),
        F.col("priority.priority").alias("priority"),
    )


def contract_reason_records(raw: DataFrame, names: CustomFieldNames = CustomFieldNames()) -> DataFrame:
    """Per contract record: its reasons."""
    cap, f = custom_field(FIELDS, names.capacity), custom_field(FIELDS, names.field)
    start, due = start_day(F.col("start_date")), exclusive_end(F.col("due_date"))
    return with_version(raw).select(
        "id", VERSION, "fetched_at",
        _reasons(
            (cap.isNull() | f.isNull(), "missing_field"),
            (
                (cap["value"].isNotNull() & whole_hour_seconds_from_hours(number_value(cap["value"])).isNull())
                | _drop_down_bad(f)
                | _date_bad(F.col("start_date"))
                | _date_bad(F.col("due_date")),
                "bad_value",
            ),
            (start.isNull() | due.isNull(), "missing_dates"),
        ).alias("reasons"),
    )


def phase_reason_records(raw: DataFrame, names: CustomFieldNames = CustomFieldNames()) -> DataFrame:
    """Per phase record: its own reasons and what the project-dependent checks need."""
    link = custom_field(FIELDS, names.project, names.project_type)
    return with_version(raw).select(
        "id", VERSION, "fetched_at",
        _reasons(
            (link.isNull(), "missing_field"),
            (
                (link["value"].isNotNull() & first_link(link["value"]).isNull())
                | _date_bad(F.col("start_date"))
                | _date_bad(F.col("due_date")),
                "bad_value",
            ),
        ).alias("reasons"),
        whole_hour_seconds_from_ms(F.col("time_estimate")).alias("time_estimate_s"),
        start_day(F.col("start_date")).alias("start_date"),
        exclusive_end(F.col("due_date")).alias("due_date"),
        first_link(link["value"]).alias("project_id"),
    )


PROJECT_REASON_COLUMNS = ["reasons", "priority"]
PHASE_REASON_COLUMNS = ["reasons", "time_estimate_s", "start_date", "due_date", "project_id"]
CONTRACT_REASON_COLUMNS = ["reasons"]


def reasons_of_current(
    projects: DataFrame,
    phases: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """(list, id, reason, time_estimate_s) from the current reason records of each list.

    Priority and week checks apply to phases whose project exists.
    """
    dims = projects.select("id", "priority", F.lit(True).alias("known"))
    j = join_dimension(phases, dims, "project_id", "id", "left")
    linked = F.coalesce(F.col("known"), F.lit(False))
    estimated = F.col("time_estimate_s").isNotNull()
    both = F.col("start_date").isNotNull() & F.col("due_date").isNotNull()
    inverted = F.col("due_date") <= F.col("start_date")
    weeks = monday_count(F.col("start_date"), F.col("due_date"))
    extra = _reasons(
        (linked & priority_rank(F.col("priority")).isNull(), "bad_priority"),
        (linked & estimated & both & inverted, "inverted_dates"),
        (linked & estimated & both & ~inverted & (weeks == 0), "no_week"),
    )
    none = F.lit(None).cast("bigint")
    per_task = (
        projects.select(F.lit("projects").alias("list"), "id", "reasons", none.alias("time_estimate_s"))
        .unionByName(
            j.select(
                F.lit("phases").alias("list"), "id",
                F.array_union(F.col("reasons"), extra).alias("reasons"), "time_estimate_s",
            )
        )
        .unionByName(
            contracts.select(F.lit("contracts").alias("list"), "id", "reasons", none.alias("time_estimate_s"))
        )
    )
    return per_task.select("list", "id", F.explode("reasons").alias("reason"), "time_estimate_s")


def rejection_rows(
    lists: TaskLists,
    names: CustomFieldNames = CustomFieldNames(),
) -> DataFrame:
    """(list, id, reason, time_estimate_s) for every reason of every current task."""
    return reasons_of_current(
        latest_versions(project_reason_records(lists.projects, names), "id", PROJECT_REASON_COLUMNS),
        latest_versions(phase_reason_records(lists.phases, names), "id", PHASE_REASON_COLUMNS),
        latest_versions(contract_reason_records(lists.contracts, names), "id", CONTRACT_REASON_COLUMNS),
    )


def rejected_tasks(rows: DataFrame) -> DataFrame:
    return rows.select("list", "id", "reason")


def rejection_summary(rows: DataFrame) -> DataFrame:
    """Per list and reason: distinct tasks, and for phases the estimated hours held back."""
    hours = F.sum(F.col("time_estimate_s") / F.lit(3600.0))
    return rows.groupBy("list", "reason").agg(
        F.count_distinct("id").alias("tasks"),
        F.when(F.col("list") == "phases", F.coalesce(hours, F.lit(0.0))).alias("hours"),
    )


# Reference SQL (DuckDB).
_INT = "'-?[0-9]+'"
REJECTED_SQL = f"""
{TYPED_TABLES_SQL},
pr_raw AS (SELECT id, list_filter(custom_fields, lambda c: c.name = 'Type')[1] AS t,
                  list_filter(custom_fields, lambda c: c.name = 'Field')[1] AS f
           FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
                   TRY_CAST(trim(date_updated) AS BIGINT) DESC, fetched_at) AS rn FROM project_tasks) WHERE rn = 1),
pr_labels AS (SELECT r.*, p.type AS tl, p.field AS fl FROM pr_raw r JOIN projects p USING (id)),
ph_raw AS (SELECT id, start_date AS s, due_date AS d,
                  list_filter(custom_fields, lambda c: c.name = 'Project'
                              AND c.type = 'list_relationship')[1] AS l
           FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
                   TRY_CAST(trim(date_updated) AS BIGINT) DESC, fetched_at) AS rn FROM phase_tasks) WHERE rn = 1),
co_raw AS (SELECT id, start_date AS s, due_date AS d,
                  list_filter(custom_fields, lambda c: c.name = 'Weekly work capacity')[1] AS w,
                  list_filter(custom_fields, lambda c: c.name = 'Field')[1] AS f
           FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
                   TRY_CAST(trim(date_updated) AS BIGINT) DESC, fetched_at) AS rn FROM contract_tasks) WHERE rn = 1),
reasons AS (
  SELECT 'projects' AS list, id, 'missing_field' AS reason FROM pr_labels WHERE t IS NULL OR f IS NULL
  UNION ALL
  SELECT 'projects', id, 'bad_value' FROM pr_labels
  WHERE (t.value IS NOT NULL AND tl IS NULL) OR (f.value IS NOT NULL AND fl IS NULL)
  UNION ALL
  SELECT 'phases', id, 'missing_field' FROM ph_raw WHERE l IS NULL
  UNION ALL
  SELECT 'phases', r.id, 'bad_value' FROM ph_raw r JOIN current_phases c USING (id)
  WHERE (r.l.value IS NOT NULL AND c.project_id IS NULL)
     OR (r.s IS NOT NULL AND NOT regexp_full_match(trim(r.s), {_INT}))
     OR (r.d IS NOT NULL AND NOT regexp_full_match(trim(r.d), {_INT}))
  UNION ALL
  SELECT 'phases', id, 'bad_priority' FROM linked WHERE priority_order IS NULL
  UNION ALL
  SELECT 'phases', id, 'inverted_dates' FROM linked
  WHERE time_estimate_s IS NOT NULL AND due_date <= start_date
  UNION ALL
  SELECT 'phases', id, 'no_week' FROM linked
  WHERE time_estimate_s IS NOT NULL AND due_date > start_date
    AND start_date + CAST((7 - (isodow(start_date) - 1)) % 7 AS INTEGER) >= due_date
  UNION ALL
  SELECT 'contracts', id, 'missing_field' FROM co_raw WHERE w IS NULL OR f IS NULL
  UNION ALL
  SELECT 'contracts', r.id, 'bad_value' FROM co_raw r JOIN contracts c USING (id)
  WHERE (r.w.value IS NOT NULL AND c.weekly_capacity_s IS NULL)
     OR (r.f.value IS NOT NULL AND c.field IS NULL)
     OR (r.s IS NOT NULL AND NOT regexp_full_match(trim(r.s), {_INT}))
     OR (r.d IS NOT NULL AND NOT regexp_full_match(trim(r.d), {_INT}))
  UNION ALL
  SELECT 'contracts', id, 'missing_dates' FROM contracts WHERE start_date IS NULL OR due_date IS NULL)
"""
REJECTED_TASKS_SQL = f"WITH {REJECTED_SQL} SELECT DISTINCT list, id, reason FROM reasons"
REJECTION_SUMMARY_SQL = f"""WITH {REJECTED_SQL},
rej AS (SELECT DISTINCT list, id, reason FROM reasons)
SELECT r.list, r.reason, count(DISTINCT r.id) AS tasks,
       CASE WHEN r.list = 'phases' THEN coalesce(sum(c.time_estimate_s / 3600.0), 0) END AS hours
FROM rej r LEFT JOIN current_phases c ON r.list = 'phases' AND r.id = c.id
GROUP BY r.list, r.reason"""
