"""Current versions chosen once and kept as tables for later jobs.

Phases and projects are bucketed alike by project, so joining them needs no shuffle.
One project may own a large share of all phases; its phases are therefore dealt over
:data:`SALTS` numbers, with a copy of each project for every number, and buckets
follow both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgrid.config import DEFAULT, PlanningConfig
from loadgrid.functions.units import priority_rank
from loadgrid.operators.versions import version_summary
from loadgrid.plans import tables
from loadgrid.plans.run import PlanningRun
from loadgrid.sources.task_tables import LISTS, TaskLists

SALTS = 16
COUNTS = ["date_updated", "first_fetched_at", "versions", "copies"]


def keep_current_tables(
    spark: SparkSession, lists: TaskLists, prefix: str, root: str, config: PlanningConfig = DEFAULT, buckets: int | None = None
) -> None:
    """Write the decoded current tasks of each list as table ``<prefix>_<list>``, with version and copy counts.

    The files go to ``root``, which must be new. A table of that name is replaced in
    the catalog; its files stay. ``buckets`` is the number of shuffle partitions by default.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    decoded = {
        "projects": (tables.decode_projects(lists.projects, config.names), tables.PROJECT_COLUMNS[1:]),
        "phases": (tables.decode_phases(lists.phases, config.names, config.truncate_hours), tables.PHASE_DECODED),
        "contracts": (tables.decode_contracts(lists.contracts, config.names, config.truncate_hours), tables.CONTRACT_COLUMNS[1:]),
    }
    salt = {
        "projects": F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))),
        "phases": F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"),
        "contracts": F.lit(0),
    }
    for name, (rows, columns) in decoded.items():
        keys = ["project_id" if name == "phases" else "id", "salt"]
        # Dealt out as the buckets are, so that each is one file.
        current = version_summary(rows, "id", columns).withColumn("salt", salt[name]).repartition(buckets, *keys)
        spark.sql(f"DROP TABLE IF EXISTS {prefix}_{name}")
        writer = current.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
        writer.option("path", f"{root.rstrip('/')}/{name}").saveAsTable(f"{prefix}_{name}")


def current_versions(spark: SparkSession, prefix: str) -> DataFrame:
    """Per list and id: current version, its first fetch, number of versions and rows, from the kept tables."""
    out = None
    for name in LISTS:
        kept = spark.table(f"{prefix}_{name}")
        part = kept.where("salt = 0" if name == "projects" else "true").select(F.lit(name).alias("list"), "id", *COUNTS)
        out = part if out is None else out.unionByName(part)
    return out


def run_from_tables(spark: SparkSession, prefix: str, config: PlanningConfig = DEFAULT) -> PlanningRun:
    """A planning run over the kept tables, which reads no history and chooses no versions."""
    projects, phases, contracts = (spark.table(f"{prefix}_{name}") for name in LISTS)
    run = PlanningRun(spark, None, config)
    run.projects = projects.where("salt = 0").select(*tables.PROJECT_COLUMNS)
    run.current_phases = phases.select("id", *tables.PHASE_DECODED)
    run.contracts = run.capacity_contracts = contracts.select(*tables.CONTRACT_COLUMNS)
    owners = projects.select(
        F.col("id").alias("owner"), F.col("salt").alias("copy"), "priority", priority_rank(F.col("priority")).alias("priority_order"),
        "field", F.col("name").alias("project_name"),
    )
    linked = phases.join(owners, (F.col("project_id") == F.col("owner")) & (F.col("salt") == F.col("copy")))
    run.linked_phases = run.load_phases = linked.select(
        "id", *tables.PHASE_DECODED, "priority", "priority_order", "field", "project_name"
    )
    return run
