"""Profiles of the raw inputs: custom-field entries, drop-down option lists, parsers.

These jobs explain what the decoders see: which entries exist, how option
positions resolve, which capacity or date texts parse. Per-row work is done
before any shuffle, and every distinct-value listing is a map-side combined
``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgrid.config import DEFAULT, CustomFieldNames, PlanningConfig
from loadgrid.functions.custom_fields import (
    custom_field,
    first_link,
    link_count,
    matching_entries,
    number_value,
    option_label,
    option_names,
)
from loadgrid.functions.dates import exclusive_end, start_day
from loadgrid.functions.units import estimate_hours, whole_hour_seconds_from_hours, whole_hour_seconds_from_ms
from loadgrid.operators.joins import join_dimension
from loadgrid.operators.versions import VERSION, latest_versions, with_version
from loadgrid.plans.tables import FIELDS
from loadgrid.sources.task_tables import TaskLists


def wanted_fields(names: CustomFieldNames = CustomFieldNames()) -> dict[str, list[tuple[str, str | None]]]:
    """The (name, type) of each custom field the planning reads, per list."""
    return {
        "projects": [(names.type, None), (names.field, None)],
        "phases": [(names.project, names.project_type)],
        "contracts": [(names.capacity, None), (names.field, None)],
    }


def _lookup(name: str, type_: str | None) -> Column:
    hits = matching_entries(FIELDS, name, type_)
    first = F.get(hits, 0)
    return F.struct(
        F.lit(name).alias("field_name"),
        (F.size(hits) > 0).alias("present"),
        first["type"].alias("type"),
        first["value"].alias("value"),
        F.size(hits).cast("int").alias("matches"),
    )


def custom_field_lookup(lists: TaskLists, names: CustomFieldNames = CustomFieldNames()) -> DataFrame:
    """Per current task and wanted field: presence, first entry's type and value, match count."""
    out = None
    for lst, wanted in wanted_fields(names).items():
        decoded = with_version(lists.get(lst)).select(
            "id", VERSION, "fetched_at", F.array(*[_lookup(n, t) for n, t in wanted]).alias("lookups")
        )
        cur = latest_versions(decoded, "id", ["lookups"])
        part = cur.select(F.lit(lst).alias("list"), "id", F.inline("lookups"))
        out = part if out is None else out.unionByName(part)
    return out


def custom_field_profile(lists: TaskLists) -> DataFrame:
    """Per list, field name and type: tasks having it, set, repeated, longest value."""
    out = None
    for lst in ("projects", "phases", "contracts"):
        slim = F.transform(
            FIELDS,
            lambda c: F.struct(
                c["name"].alias("name"),
                c["type"].alias("type"),
                c["value"].isNotNull().alias("has_value"),
                F.char_length(c["value"]).alias("chars"),
            ),
        )
        decoded = with_version(lists.get(lst)).select("id", VERSION, "fetched_at", slim.alias("entries"))
        cur = latest_versions(decoded, "id", ["entries"])
        entries = cur.select("id", F.posexplode("entries").alias("pos", "e")).select(
            "id", "pos", "e.*"
        )
        per_task = entries.groupBy("id", "name", "type").agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("has_value", "pos").alias("first_set"),
            F.max("chars").alias("chars"),
        )
        part = per_task.groupBy("name", "type").agg(
            F.count(F.lit(1)).alias("tasks"),
            F.count(F.when(F.col("first_set"), F.lit(1))).alias("with_value"),
            F.count(F.when(F.col("n") >= 2, F.lit(1))).alias("repeated"),
            F.max("chars").cast("int").alias("max_value_chars"),
        ).select(F.lit(lst).alias("list"), F.col("name").alias("field_name"), "*").drop("name")
        out = part if out is None else out.unionByName(part)
    return out


def _drop_down_entries(lists: TaskLists) -> DataFrame:
    out = None
    for lst in ("projects", "contracts"):
        e = lists.get(lst).select(
            F.lit(lst).alias("list"), "id", "fetched_at",
            F.explode(F.filter(FIELDS, lambda c: c["type"] == "drop_down")).alias("e"),
        )
        out = e if out is None else out.unionByName(e)
    return out


def field_option_sets(lists: TaskLists) -> DataFrame:
    """Distinct ordered option lists per list and drop-down field, with their use."""
    e = _drop_down_entries(lists).select(
        "list", F.col("e.name").alias("field_name"), option_names(F.col("e")).alias("options"),
        "id", "fetched_at",
    )
    return e.groupBy("list", "field_name", "options").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("id").alias("tasks"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def option_labels(lists: TaskLists) -> DataFrame:
    """Every distinct (raw value, option list) of drop-down entries and the label it decodes to."""
    e = _drop_down_entries(lists).select("e")
    pairs = e.groupBy(
        F.col("e.value").alias("value"), option_names(F.col("e")).alias("options")
    ).agg(F.first("e").alias("e"))
    return pairs.select("value", "options", option_label(F.col("e")).alias("label"))


def capacity_numbers(raw_contracts: DataFrame, config: PlanningConfig = DEFAULT) -> DataFrame:
    """Every distinct raw weekly-capacity value, parsed into hours and whole-hour seconds."""
    v = raw_contracts.select(custom_field(FIELDS, config.names.capacity)["value"].alias("value"))
    distinct = v.distinct()
    hours = number_value(F.col("value"))
    return distinct.select(
        "value",
        hours.alias("hours"),
        whole_hour_seconds_from_hours(hours, config.truncate_hours).alias("capacity_s"),
        hours.isNotNull().alias("parsed"),
    )


def utc_day_bounds(lists: TaskLists) -> DataFrame:
    """Every distinct (start, due) text pair of phases and contracts as UTC days."""
    pairs = (
        lists.phases.select("start_date", "due_date")
        .unionByName(lists.contracts.select("start_date", "due_date"))
        .distinct()
    )
    return pairs.select(
        "start_date",
        "due_date",
        start_day(F.col("start_date")).alias("start_day"),
        exclusive_end(F.col("due_date")).alias("due_end"),
    )


def whole_hour_durations(raw_phases: DataFrame) -> DataFrame:
    """Every distinct estimate (ms) as hours, whole-hour seconds and seconds dropped."""
    d = raw_phases.select("time_estimate").distinct()
    secs = whole_hour_seconds_from_ms(F.col("time_estimate"))
    return d.select(
        "time_estimate",
        estimate_hours(F.col("time_estimate")).alias("hours"),
        secs.alias("time_estimate_s"),
        (F.col("time_estimate") / F.lit(1000.0) - secs).alias("lost_s"),
    )


def project_links(
    lists: TaskLists,
    names: CustomFieldNames = CustomFieldNames(),
) -> DataFrame:
    """Each current phase's first project link, link count, and whether it is a project."""
    link = custom_field(FIELDS, names.project, names.project_type)["value"]
    decoded = with_version(lists.phases).select(
        "id", VERSION, "fetched_at",
        link_count(link).cast("int").alias("links"),
        first_link(link).alias("project_id"),
    )
    cur = latest_versions(decoded, "id", ["links", "project_id"])
    ids = lists.projects.select("id").distinct().withColumn("known", F.lit(True))
    j = join_dimension(cur, ids, "project_id", "id", "left")
    return j.select("id", "links", "project_id", F.coalesce("known", F.lit(False)).alias("known"))


# Reference SQL (DuckDB).
def _cur(tbl: str) -> str:
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
        f"TRY_CAST(trim(date_updated) AS BIGINT) DESC, fetched_at) AS rn FROM {tbl}) WHERE rn = 1)"
    )


def _lookup_sql(lst: str, tbl: str, name: str, type_: str | None) -> str:
    cond = f"c.name = '{name}'" + (f" AND c.type = '{type_}'" if type_ else "")
    hits = f"list_filter(custom_fields, lambda c: {cond})"
    return (
        f"SELECT '{lst}' AS list, id, '{name}' AS field_name, len({hits}) > 0 AS present, "
        f"{hits}[1].type AS type, {hits}[1].value AS value, CAST(len({hits}) AS INTEGER) AS matches "
        f"FROM {_cur(tbl)}"
    )


CUSTOM_FIELD_LOOKUP_SQL = " UNION ALL ".join(
    [
        _lookup_sql("projects", "project_tasks", "Type", None),
        _lookup_sql("projects", "project_tasks", "Field", None),
        _lookup_sql("phases", "phase_tasks", "Project", "list_relationship"),
        _lookup_sql("contracts", "contract_tasks", "Weekly work capacity", None),
        _lookup_sql("contracts", "contract_tasks", "Field", None),
    ]
)
CUSTOM_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{lst}' AS list, name AS field_name, type, count(*) AS tasks,
       count(*) FILTER (WHERE first_set) AS with_value, count(*) FILTER (WHERE n >= 2) AS repeated,
       CAST(max(chars) AS INTEGER) AS max_value_chars
FROM (SELECT id, e.name, e.type, count(*) AS n, arg_min(e.value IS NOT NULL, pos) AS first_set,
             max(length(e.value)) AS chars
      FROM (SELECT id, unnest(custom_fields) AS e, unnest(range(len(custom_fields))) AS pos FROM {_cur(tbl)})
      GROUP BY id, e.name, e.type)
GROUP BY name, type"""
    for lst, tbl in (("projects", "project_tasks"), ("phases", "phase_tasks"), ("contracts", "contract_tasks"))
)
_DROP_DOWNS = " UNION ALL ".join(
    f"SELECT '{lst}' AS list, id, fetched_at, unnest(list_filter(custom_fields, lambda c: c.type = 'drop_down')) AS e FROM {tbl}"
    for lst, tbl in (("projects", "project_tasks"), ("contracts", "contract_tasks"))
)
FIELD_OPTION_SETS_SQL = f"""
SELECT list, e.name AS field_name, list_transform(e.type_config.options, lambda o: o.name) AS options,
       count(*) AS entries, count(DISTINCT id) AS tasks, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM ({_DROP_DOWNS}) GROUP BY ALL"""
OPTION_LABELS_SQL = f"""
SELECT DISTINCT e.value AS value, list_transform(e.type_config.options, lambda o: o.name) AS options,
       CASE WHEN regexp_full_match(trim(e.value), '-?[0-9]+')
                 AND TRY_CAST(trim(e.value) AS BIGINT) >= 0
                 AND TRY_CAST(trim(e.value) AS BIGINT) < len(e.type_config.options)
            THEN e.type_config.options[TRY_CAST(trim(e.value) AS BIGINT) + 1].name END AS label
FROM ({_DROP_DOWNS})"""
CAPACITY_NUMBERS_SQL = """
SELECT value, hours, CAST(trunc(hours) AS BIGINT) * 3600 AS capacity_s, hours IS NOT NULL AS parsed
FROM (SELECT value, CASE WHEN regexp_full_match(trim(value),
                     '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(trim(value) AS DOUBLE) END AS hours
      FROM (SELECT DISTINCT list_filter(custom_fields, lambda c: c.name = 'Weekly work capacity')[1].value AS value
            FROM contract_tasks))"""
UTC_DAY_BOUNDS_SQL = """
SELECT start_date, due_date,
       CASE WHEN regexp_full_match(trim(start_date), '-?[0-9]+') THEN DATE '1970-01-01' +
            CAST(floor(TRY_CAST(trim(start_date) AS BIGINT) / 86400000) AS INTEGER) END AS start_day,
       CASE WHEN regexp_full_match(trim(due_date), '-?[0-9]+') THEN DATE '1970-01-01' +
            CAST(floor(TRY_CAST(trim(due_date) AS BIGINT) / 86400000) AS INTEGER) + 1 END AS due_end
FROM (SELECT start_date, due_date FROM phase_tasks UNION SELECT start_date, due_date FROM contract_tasks)"""
WHOLE_HOUR_DURATIONS_SQL = """
SELECT time_estimate, time_estimate / 3600000.0 AS hours, (time_estimate // 3600000) * 3600 AS time_estimate_s,
       time_estimate / 1000.0 - (time_estimate // 3600000) * 3600 AS lost_s
FROM (SELECT DISTINCT time_estimate FROM phase_tasks)"""
PROJECT_LINKS_SQL = f"""
SELECT id, links, CASE WHEN links > 0 THEN json_extract_string(v, '$[0].id') END AS project_id,
       coalesce((CASE WHEN links > 0 THEN json_extract_string(v, '$[0].id') END)
                IN (SELECT id FROM project_tasks), false) AS known
FROM (SELECT id, v, CASE WHEN json_valid(v) AND json_type(v) = 'ARRAY'
                         THEN CAST(json_array_length(v) AS INTEGER) END AS links
      FROM (SELECT id, list_filter(custom_fields, lambda c: c.name = 'Project'
                                   AND c.type = 'list_relationship')[1].value AS v
            FROM {_cur('phase_tasks')}))"""
