"""Declared schemas of the raw task lists and of the typed outputs.

Task lists are read with these schemas, never inferred, so a drifting export
fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

OPTION = T.StructType([T.StructField("name", T.StringType())])

CUSTOM_FIELD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "type_config",
            T.StructType([T.StructField("options", T.ArrayType(OPTION))]),
        ),
        # Raw JSON value as text: a position, a number or a JSON array.
        T.StructField("value", T.StringType()),
    ]
)

_ID = T.StructField("id", T.StringType())
_NAME = T.StructField("name", T.StringType())
_STATUS = T.StructField("status", T.StructType([T.StructField("status", T.StringType())]))
_PRIORITY = T.StructField(
    "priority", T.StructType([T.StructField("priority", T.StringType())])
)
_FIELDS = T.StructField("custom_fields", T.ArrayType(CUSTOM_FIELD))
_UPDATED = T.StructField("date_updated", T.StringType())
_FETCHED = T.StructField("fetched_at", T.TimestampType())
_ESTIMATE = T.StructField("time_estimate", T.LongType())
_START = T.StructField("start_date", T.StringType())
_DUE = T.StructField("due_date", T.StringType())

PROJECT_TASK = T.StructType([_ID, _NAME, _STATUS, _PRIORITY, _FIELDS, _UPDATED, _FETCHED])
PHASE_TASK = T.StructType(
    [_ID, _NAME, _STATUS, _PRIORITY, _ESTIMATE, _START, _DUE, _FIELDS, _UPDATED, _FETCHED]
)
CONTRACT_TASK = T.StructType([_ID, _NAME, _STATUS, _START, _DUE, _FIELDS, _UPDATED, _FETCHED])

# One saved list response: {"tasks": [...]}; a task carries every key any list uses.
TASK = T.StructType(
    [_ID, _NAME, _STATUS, _PRIORITY, _ESTIMATE, _START, _DUE, _FIELDS, _UPDATED]
)
RESPONSE = T.StructType([T.StructField("tasks", T.ArrayType(TASK))])

# Typed outputs, as DDL.
PROJECTS = "id STRING, name STRING, status STRING, type STRING, field STRING, priority STRING"
PHASES = (
    "id STRING, name STRING, status STRING, time_estimate_s BIGINT, start_date DATE, "
    "due_date DATE, project_id STRING, priority STRING, priority_order INT"
)
CONTRACTS = (
    "id STRING, name STRING, status STRING, start_date DATE, due_date DATE, "
    "weekly_capacity_s BIGINT, field STRING"
)
WORK_LOAD = "field STRING, week DATE, load_s BIGINT"
WORK_CAPACITY = "field STRING, week DATE, capacity_s BIGINT"
LOAD_VS_CAPACITY = "field STRING, week DATE, load_h DOUBLE, capacity_h DOUBLE"
