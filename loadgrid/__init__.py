"""loadgrid: workload and capacity planning on Apache Spark.

Task-tracker exports (projects, phases and work contracts, one row per fetched
task version) become typed tables; phase estimates are spread over the Mondays
they span and contract hours repeated on every Monday they cover, giving
weekly load and capacity series per line of work, a roadmap table, peak
summaries and a list of rejected tasks. Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

from loadgrid.config import Calendar, CustomFieldNames, Period, PlanningConfig
from loadgrid.sources.task_tables import TaskLists, read_task_lists

__all__ = [
    "Calendar",
    "CustomFieldNames",
    "Period",
    "PlanningConfig",
    "TaskLists",
    "read_task_lists",
]
