"""Typed projects, phases and contracts decoded from the current task versions.

Every list row is decoded first (a narrow projection that also drops the bulky
custom-field array), then the current version per id is picked, so only the
few decoded columns travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgrid.config import CustomFieldNames
from loadgrid.functions.custom_fields import custom_field, first_link, number_value, option_label
from loadgrid.functions.dates import exclusive_end, start_day
from loadgrid.functions.units import (
    priority_rank,
    whole_hour_seconds_from_hours,
    whole_hour_seconds_from_ms,
)
from loadgrid.operators.joins import join_dimension
from loadgrid.operators.versions import VERSION, latest_versions, with_version

PROJECT_COLUMNS = ["id", "name", "status", "type", "field", "priority"]
PHASE_COLUMNS = [
    "id", "name", "status", "time_estimate_s", "start_date", "due_date",
    "project_id", "priority", "priority_order",
]
CONTRACT_COLUMNS = [
    "id", "name", "status", "start_date", "due_date", "weekly_capacity_s", "field",
]

FIELDS = "custom_fields"


def decode_projects(raw: DataFrame, names: CustomFieldNames = CustomFieldNames()) -> DataFrame:
    """Decode every project record (all versions): labels of Type and Field, priority."""
    return with_version(raw).select(
        "id",
        VERSION,
        "fetched_at",
        "name",
        F.col("status.status").alias("status"),
        option_label(custom_field(FIELDS, names.type)).alias("type"),
        option_label(custom_field(FIELDS, names.field)).alias("field"),
        F.col("priority.priority").alias("priority"),
    )


def projects_table(
    raw: DataFrame, names: CustomFieldNames = CustomFieldNames(), columns: list[str] | None = None
) -> DataFrame:
    """The typed projects table: one row per project id, from its current version.

    ``columns`` limits the decoded columns carried through the version choice.
    """
    return latest_versions(decode_projects(raw, names), "id", columns or PROJECT_COLUMNS[1:])


def decode_phases(
    raw: DataFrame, names: CustomFieldNames = CustomFieldNames(), truncate_hours: bool = True
) -> DataFrame:
    """Decode every phase record: whole-hour estimate, UTC day bounds, first project link."""
    link = custom_field(FIELDS, names.project, names.project_type)
    return with_version(raw).select(
        "id",
        VERSION,
        "fetched_at",
        "name",
        F.col("status.status").alias("status"),
        "time_estimate",
        whole_hour_seconds_from_ms(F.col("time_estimate"), truncate_hours).alias("time_estimate_s"),
        start_day(F.col("start_date")).alias("start_date"),
        exclusive_end(F.col("due_date")).alias("due_date"),
        first_link(link["value"]).alias("project_id"),
    )


PHASE_DECODED = [
    "name", "status", "time_estimate", "time_estimate_s", "start_date", "due_date", "project_id",
]
# What the weekly load needs of a phase; a narrower shuffle than the full row.
PHASE_LOAD_COLUMNS = ["time_estimate_s", "start_date", "due_date", "project_id"]


def current_phases(
    raw: DataFrame,
    names: CustomFieldNames = CustomFieldNames(),
    truncate_hours: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """Current version of every phase, decoded, before the project join.

    ``columns`` limits the decoded columns carried through the version choice.
    """
    return latest_versions(
        decode_phases(raw, names, truncate_hours), "id", columns or PHASE_DECODED
    )


def linked_phases(
    phases: DataFrame,
    projects: DataFrame,
    with_name: bool = True,
) -> DataFrame:
    """Current phases joined to their known project, with the project's priority,
    rank, field and (``with_name``) name; phases with no or an unknown project
    are dropped."""
    cols = [
        F.col("id"),
        F.col("priority"),
        priority_rank(F.col("priority")).alias("priority_order"),
        F.col("field"),
    ]
    if with_name:
        cols.append(F.col("name").alias("project_name"))
    return join_dimension(
        phases, projects.select(*cols), "project_id", "id", "inner",
    )


def phases_table(linked: DataFrame) -> DataFrame:
    """The typed phases table columns of :func:`linked_phases` (unordered)."""
    return linked.select(*PHASE_COLUMNS)


def order_phases(phases: DataFrame, by: str = "rank") -> DataFrame:
    """Roadmap order: priority rank (or label, ``by='label'``) ascending nulls last,
    project id, latest start first, then id."""
    first = F.col("priority_order") if by == "rank" else F.col("priority")
    return phases.orderBy(
        first.asc_nulls_last(),
        F.col("project_id").asc(),
        F.col("start_date").desc_nulls_last(),
        F.col("id").asc(),
    )


def decode_contracts(
    raw: DataFrame, names: CustomFieldNames = CustomFieldNames(), truncate_hours: bool = True
) -> DataFrame:
    """Decode every contract record: UTC day bounds, whole-hour weekly capacity, field."""
    capacity = number_value(custom_field(FIELDS, names.capacity)["value"])
    return with_version(raw).select(
        "id",
        VERSION,
        "fetched_at",
        "name",
        F.col("status.status").alias("status"),
        start_day(F.col("start_date")).alias("start_date"),
        exclusive_end(F.col("due_date")).alias("due_date"),
        whole_hour_seconds_from_hours(capacity, truncate_hours).alias("weekly_capacity_s"),
        option_label(custom_field(FIELDS, names.field)).alias("field"),
    )


# What the weekly capacity needs of a contract.
CONTRACT_CAPACITY_COLUMNS = ["start_date", "due_date", "weekly_capacity_s", "field"]


def contracts_table(
    raw: DataFrame,
    names: CustomFieldNames = CustomFieldNames(),
    truncate_hours: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """The typed contracts table: one row per contract id, from its current version.

    ``columns`` limits the decoded columns carried through the version choice.
    """
    return latest_versions(
        decode_contracts(raw, names, truncate_hours), "id", columns or CONTRACT_COLUMNS[1:]
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw list tables project_tasks, phase_tasks and
# contract_tasks. It states the same results another way: window-ranked
# current versions and 1-based list indexing. Used by the tests.

# Label of a drop-down entry ``e``: the option at zero-based position value.
def _option_label_sql(e: str) -> str:
    p = f"TRY_CAST(trim({e}.value) AS BIGINT)"
    return (
        f"CASE WHEN regexp_full_match(trim({e}.value), '-?[0-9]+') AND {p} >= 0 "
        f"AND {p} < len({e}.type_config.options) "
        f"THEN {e}.type_config.options[{p} + 1].name END"
    )


def _utc_day_sql(text: str, plus: int = 0) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({text}), '-?[0-9]+') THEN DATE '1970-01-01' + "
        f"CAST(floor(TRY_CAST(trim({text}) AS BIGINT) / 86400000) AS INTEGER) + {plus} END"
    )


def _current_sql(table: str, extra: str = "") -> str:
    return (
        f"SELECT * {extra} FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
        f"TRY_CAST(trim(date_updated) AS BIGINT) DESC, fetched_at) AS rn FROM {table}) WHERE rn = 1"
    )


# Typed current projects.
CURRENT_PROJECTS_SQL = f"""
SELECT id, name, status.status AS status, {_option_label_sql('t')} AS type,
       {_option_label_sql('f')} AS field, priority.priority AS priority
FROM (SELECT *, list_filter(custom_fields, lambda c: c.name = 'Type')[1] AS t,
             list_filter(custom_fields, lambda c: c.name = 'Field')[1] AS f
      FROM ({_current_sql('project_tasks')}))
"""

# Typed current phases before the project join.
CURRENT_PHASES_SQL = f"""
SELECT id, name, status.status AS status, time_estimate,
       (time_estimate // 3600000) * 3600 AS time_estimate_s,
       {_utc_day_sql('start_date')} AS start_date, {_utc_day_sql('due_date', 1)} AS due_date,
       CASE WHEN json_valid(l.value) AND json_type(l.value) = 'ARRAY'
                 AND json_array_length(l.value) > 0
            THEN json_extract_string(l.value, '$[0].id') END AS project_id
FROM (SELECT *, list_filter(custom_fields,
                            lambda c: c.name = 'Project' AND c.type = 'list_relationship')[1] AS l
      FROM ({_current_sql('phase_tasks')}))
"""

# Typed current contracts.
CURRENT_CONTRACTS_SQL = f"""
SELECT id, name, status.status AS status, {_utc_day_sql('start_date')} AS start_date,
       {_utc_day_sql('due_date', 1)} AS due_date,
       CASE WHEN regexp_full_match(trim(w.value),
                 '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trunc(TRY_CAST(trim(w.value) AS DOUBLE)) AS BIGINT) * 3600 END
         AS weekly_capacity_s,
       {_option_label_sql('f')} AS field
FROM (SELECT *, list_filter(custom_fields, lambda c: c.name = 'Weekly work capacity')[1] AS w,
             list_filter(custom_fields, lambda c: c.name = 'Field')[1] AS f
      FROM ({_current_sql('contract_tasks')}))
"""

# Common table expressions: projects, current phases, linked phases, contracts.
TYPED_TABLES_SQL = f"""
projects AS ({CURRENT_PROJECTS_SQL}),
current_phases AS ({CURRENT_PHASES_SQL}),
linked AS (
  SELECT ph.*, pr.priority,
         CASE pr.priority WHEN 'urgent' THEN 0 WHEN 'high' THEN 1 WHEN 'normal' THEN 2
                          WHEN 'low' THEN 3 END AS priority_order,
         pr.field, pr.name AS project_name
  FROM current_phases ph JOIN projects pr ON ph.project_id = pr.id),
contracts AS ({CURRENT_CONTRACTS_SQL})
"""

PROJECTS_TABLE_SQL = f"WITH {TYPED_TABLES_SQL} SELECT * FROM projects"
PHASES_TABLE_SQL = (
    f"WITH {TYPED_TABLES_SQL} SELECT id, name, status, time_estimate_s, start_date, due_date, "
    "project_id, priority, priority_order FROM linked"
)
CONTRACTS_TABLE_SQL = f"WITH {TYPED_TABLES_SQL} SELECT * FROM contracts"
