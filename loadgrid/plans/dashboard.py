"""The data behind the dashboard page, published as named reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgrid.config import DEFAULT, PlanningConfig
from loadgrid.plans import roadmap
from loadgrid.plans.run import PlanningRun
from loadgrid.session import stored
from loadgrid.sources.reports import publish, read_report, unmatched_rows
from loadgrid.sources.task_tables import TaskLists


def dashboard_reports(spark: SparkSession, lists: TaskLists, config: PlanningConfig = DEFAULT) -> dict[str, DataFrame]:
    """The page's roadmap, weekly comparison, peaks and month marks.

    The first two are computed once and the others from them.
    """
    run = PlanningRun(spark, lists, config)
    timeline = stored(roadmap.roadmap_timeline(run.linked_phases), "timeline")
    run.load_vs_capacity = stored(run.load_vs_capacity, "comparison")
    return {
        "roadmap_timeline": timeline,
        "load_vs_capacity": run.load_vs_capacity,
        "field_peaks": run.field_peaks,
        "month_marks": roadmap.month_marks(timeline, run.load_vs_capacity, config),
    }


def publish_dashboard(spark: SparkSession, lists: TaskLists, root: str, config: PlanningConfig = DEFAULT) -> DataFrame:
    """Publish each report below ``root``, and compare what readers find with the result.

    Returns ``report``, the ``rows`` found and how many rows of either side are
    ``mismatched``, which should be 0.
    """
    found = []
    for name, result in dashboard_reports(spark, lists, config).items():
        publish(result, root, name)
        there = read_report(spark, root, name)
        found.append((name, there.count(), unmatched_rows(result, there)))
    return spark.createDataFrame(found, "report string, rows bigint, mismatched bigint")
