"""One planning run over the three task lists.

:class:`PlanningRun` builds each derived table once, as a lazy DataFrame, and
hands the same plan objects to every consumer, so a query that needs both
the load and the capacity shares scans and decodes each list once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadgrid.config import DEFAULT, PlanningConfig
from loadgrid.operators.weeks import week_calendar
from loadgrid.plans import series, tables
from loadgrid.sources.task_tables import TaskLists


class PlanningRun:
    """Lazy typed tables and weekly series of one set of task lists."""

    def __init__(
        self,
        spark: SparkSession,
        lists: TaskLists,
        config: PlanningConfig = DEFAULT,
    ):
        self.spark = spark
        self.lists = lists
        self.config = config

    @cached_property
    def projects(self) -> DataFrame:
        return tables.projects_table(self.lists.projects, self.config.names)

    @cached_property
    def current_phases(self) -> DataFrame:
        return tables.current_phases(
            self.lists.phases, self.config.names, self.config.truncate_hours
        )

    @cached_property
    def linked_phases(self) -> DataFrame:
        """Phases with a known project plus its priority, rank, field and name."""
        return tables.linked_phases(
            self.current_phases, self.projects,
        )

    @cached_property
    def load_phases(self) -> DataFrame:
        """Linked phases with only what the weekly load needs (narrower shuffles)."""
        current = tables.current_phases(
            self.lists.phases, self.config.names, self.config.truncate_hours,
            tables.PHASE_LOAD_COLUMNS,
        )
        dims = tables.projects_table(self.lists.projects, self.config.names, ["field", "priority"])
        return tables.linked_phases(
            current, dims, with_name=False
        )

    @cached_property
    def phases(self) -> DataFrame:
        return tables.phases_table(self.linked_phases)

    @cached_property
    def contracts(self) -> DataFrame:
        return tables.contracts_table(
            self.lists.contracts, self.config.names, self.config.truncate_hours
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return week_calendar(self.spark, self.config.calendar)

    @cached_property
    def phase_week_shares(self) -> DataFrame:
        return series.phase_week_shares(self.load_phases)

    @cached_property
    def shares_by_project(self) -> DataFrame:
        """The rows of :attr:`phase_week_shares`, dealt out for sums per project and week.

        A phase becomes a row for each of its weeks, so partitions of phases that look
        small hold very many sums. More of them keep each task's sums few; they are
        dealt after the join, so that Spark can still split the phases of a large project.
        """
        n = 8 * int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return series.phase_week_shares(self.load_phases.repartition(n, "project_id"))

    @cached_property
    def work_load(self) -> DataFrame:
        return series.work_load_from_phases(self.load_phases, self.calendar)

    @cached_property
    def contract_week_rows(self) -> DataFrame:
        return series.contract_week_rows(self.capacity_contracts)

    @cached_property
    def capacity_contracts(self) -> DataFrame:
        """Contracts with only what the weekly capacity needs (narrower shuffles)."""
        return tables.contracts_table(
            self.lists.contracts, self.config.names, self.config.truncate_hours,
            tables.CONTRACT_CAPACITY_COLUMNS,
        )

    @cached_property
    def work_capacity(self) -> DataFrame:
        return series.work_capacity_from_contracts(self.capacity_contracts, self.calendar)

    @cached_property
    def load_vs_capacity(self) -> DataFrame:
        return series.load_vs_capacity(self.work_load, self.work_capacity)

    @cached_property
    def field_peaks(self) -> DataFrame:
        return series.field_peaks(self.load_vs_capacity)
