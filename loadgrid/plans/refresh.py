"""The whole planning run: typed tables, weekly series, roadmap, peaks, rejections.

The typed tables are written first and everything else is built from what was
written, so each task list is read and decoded once. Every run has a folder of
its own, ``runs/<id>/``; only when all its tables are written does ``current``
(a small file naming the run) move to it. Readers resolve ``current``, so they
see one whole run, also while another is being written or after it has stopped.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from loadgrid.config import DEFAULT, PlanningConfig
from loadgrid.plans import rejections, roadmap, series
from loadgrid.plans.run import PlanningRun
from loadgrid.plans.tables import order_phases
from loadgrid.sources.reports import point_to, target_of
from loadgrid.sources.task_tables import TaskLists

# What a run publishes.
OUTPUTS = (
    "projects", "linked_phases", "contracts", "phases", "work_load", "work_capacity", "load_vs_capacity",
    "timeline", "field_peaks", "rejected_tasks",
)


def run_id(source: str, config: PlanningConfig) -> str:
    """An id for runs over ``source`` with ``config``."""
    return hashlib.sha1(f"{source}|{config!r}".encode()).hexdigest()[:16]


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Output ``name`` of the run ``current`` points at."""
    run = target_of(spark, f"{root.rstrip('/')}/current")
    if run is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/runs/{run}/{name}")


def write_output(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``folder/name``; returns what was written."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def planning_refresh(
    spark: SparkSession,
    lists: TaskLists,
    out_root: str,
    source: str,
    config: PlanningConfig = DEFAULT,
) -> DataFrame:
    """Compute and publish every planning output; returns the comparison in the period.
    """
    root = out_root.rstrip("/")
    name = f"{run_id(source, config)}-{uuid.uuid4().hex}"

    def written(output: str, df: DataFrame) -> DataFrame:
        return write_output(df, f"{root}/runs/{name}", output)

    run = PlanningRun(spark, lists, config)
    run.projects = written("projects", run.projects)
    run.linked_phases = run.load_phases = written("linked_phases", run.linked_phases)
    run.contracts = run.capacity_contracts = written("contracts", run.contracts)
    written("phases", order_phases(run.phases))
    run.work_load = written("work_load", run.work_load)
    run.work_capacity = written("work_capacity", run.work_capacity)
    run.load_vs_capacity = written("load_vs_capacity", run.load_vs_capacity)
    written("timeline", roadmap.roadmap_timeline(run.linked_phases))
    written("field_peaks", run.field_peaks)
    written("rejected_tasks", rejections.rejected_tasks(rejections.rejection_rows(lists, names=config.names)))
    point_to(spark, f"{root}/current", name)
    return series.in_period(run.load_vs_capacity, config.period)


# Reference SQL (DuckDB): the returned rows are the weekly comparison inside the period.
PLANNING_REFRESH_SQL = series.SERIES_IN_PERIOD_SQL
