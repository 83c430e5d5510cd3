"""Scan the three task lists (projects, phases, contracts) with declared schemas.

Each list is a table of fetched task versions: one row per task record a list
fetch returned, so an id repeats once per version and copies occur. Readers
here only scan; choosing the current version is an operator
(:mod:`loadgrid.operators.versions`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgrid import schemas

# List name -> (table name, declared schema)
LISTS: dict[str, tuple[str, object]] = {
    "projects": ("project_tasks", schemas.PROJECT_TASK),
    "phases": ("phase_tasks", schemas.PHASE_TASK),
    "contracts": ("contract_tasks", schemas.CONTRACT_TASK),
}


def read_task_table(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """Scan ``{folder}/{table}.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{table}.parquet")


@dataclass(frozen=True)
class TaskLists:
    """The raw projects, phases and contracts lists of one data set."""

    projects: DataFrame
    phases: DataFrame
    contracts: DataFrame

    def get(self, list_name: str) -> DataFrame:
        return getattr(self, list_name)

    def map(self, fn) -> "TaskLists":
        """Apply ``fn(list_name, df)`` to every list."""
        return TaskLists(**{name: fn(name, self.get(name)) for name in LISTS})

    def fetched_before(self, moment) -> "TaskLists":
        """Only the rows fetched strictly before ``moment`` (a timestamp literal or Column)."""
        m = moment if hasattr(moment, "_jc") else F.lit(moment).cast("timestamp")
        return self.map(lambda _, df: df.where(F.col("fetched_at") < m))


def read_task_lists(spark: SparkSession, folder: str) -> TaskLists:
    """Scan the three task lists stored as parquet tables under ``folder``."""
    return TaskLists(
        **{
            name: read_task_table(spark, folder, table, schema)
            for name, (table, schema) in LISTS.items()
        }
    )
