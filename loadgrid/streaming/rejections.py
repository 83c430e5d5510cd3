"""Rejected tasks kept current while the three task lists stream in.

Each record is decoded into its own reasons plus what the project-dependent
checks need, the three lists are unioned into one stream, and a streaming
aggregation keeps the current record per (list, id) in the state store. A
micro-batch affects the tasks it touched and, since a phase's reasons depend on whether
its project exists and has a valid priority, the phases of projects where that changed.
Only those are judged again; their reasons, possibly none, are appended and replace
what was known of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadgrid.config import DEFAULT, PlanningConfig
from loadgrid.functions.units import priority_rank
from loadgrid.operators.versions import VERSION
from loadgrid.plans import rejections as batch
from loadgrid.streaming.sinks import append_batch, latest, read_log, start_updates

RECORD = T.StructType(
    [
        T.StructField("list", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("date_updated", T.LongType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("priority", T.StringType()),
        T.StructField("time_estimate_s", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("project_id", T.StringType()),
    ]
)
REASONS = T.StructType([*RECORD.fields[:2], RECORD["reasons"]])
KEYS = ["list", "id"]
_PAYLOAD = ["reasons", "priority", "time_estimate_s", "start_date", "due_date", "project_id"]


def _common(df: DataFrame, list_name: str) -> DataFrame:
    cols = []
    for f in RECORD.fields[3:]:
        cols.append(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(F.lit(list_name).alias("list"), "id", VERSION, "fetched_at", *cols)


def reason_records(projects: DataFrame, phases: DataFrame, contracts: DataFrame,
                   config: PlanningConfig = DEFAULT) -> DataFrame:
    """All three lists' records as one stream of reason records."""
    names = config.names
    return (
        _common(batch.project_reason_records(projects, names), "projects")
        .unionByName(_common(batch.phase_reason_records(phases, names), "phases"))
        .unionByName(_common(batch.contract_reason_records(contracts, names), "contracts"))
    )


def rejections_from_records(current: DataFrame) -> DataFrame:
    """The rejected-task table from current reason records of all lists."""
    def part(name, cols):
        return current.where(F.col("list") == name).select("id", *cols)

    rows = batch.reasons_of_current(
        part("projects", batch.PROJECT_REASON_COLUMNS),
        part("phases", batch.PHASE_REASON_COLUMNS),
        part("contracts", batch.CONTRACT_REASON_COLUMNS),
    )
    return batch.rejected_tasks(rows)


def start_rejections(
    projects: DataFrame,
    phases: DataFrame,
    contracts: DataFrame,
    root: str,
    checkpoint: str,
    config: PlanningConfig = DEFAULT,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the reasons below ``root`` current from the three streams (see :func:`read_rejections`)."""
    records = reason_records(projects, phases, contracts, config)
    order = F.struct(F.col(VERSION), F.negative(F.unix_micros("fetched_at")))
    current = (
        records.groupBy("list", "id")
        .agg(F.max_by(F.struct(F.col(VERSION).alias("date_updated"), *_PAYLOAD), order).alias("_c"))
        .select("list", "id", "_c.*")
    )
    spark = records.sparkSession

    def sink(df: DataFrame, batch_id: int) -> None:
        append_batch(df, f"{root}/records", batch_id)
        log = read_log(spark, f"{root}/records", RECORD)
        append_batch(affected_reasons(log, batch_id), f"{root}/reasons", batch_id)

    return start_updates(current, sink, checkpoint, available_now)


def _moved_projects(earlier: DataFrame, touched: DataFrame) -> DataFrame:
    """``project_id`` of the touched projects that are new, or whose priority became valid or invalid."""
    def judged(log, name):
        projects = latest(log.where("list = 'projects'").select(*KEYS, "priority", "batch"), KEYS)
        return projects.select(F.col("id").alias("project_id"), priority_rank(F.col("priority")).isNull().alias(name))

    both = judged(touched, "bad").join(judged(earlier, "was_bad"), "project_id", "left")
    return both.where("was_bad is null or bad != was_bad").select("project_id")


def affected_reasons(log: DataFrame, batch_id: int) -> DataFrame:
    """The reasons of every task that batch ``batch_id`` of the record log affects, none being an empty list."""
    earlier, touched = log.where(F.col("batch") < batch_id), log.where(F.col("batch") == batch_id)
    phases = earlier.where("list = 'phases'")
    linked = phases.join(_moved_projects(earlier, touched), "project_id", "left_semi").select(*KEYS)
    again = latest(phases.join(linked.join(touched, KEYS, "left_anti"), KEYS, "left_semi"), KEYS)
    # Judging a phase takes its project's record too.
    projects = latest(log.where((F.col("batch") <= batch_id) & (F.col("list") == "projects")), KEYS)
    tasks = touched.where("list != 'projects'").drop("batch").unionByName(again)
    found = rejections_from_records(tasks.unionByName(projects)).withColumn("affected", F.lit(False))
    affected = touched.select(*KEYS).union(again.select(*KEYS))
    affected = affected.select(*KEYS, F.lit(None).cast("string").alias("reason"), F.lit(True).alias("affected"))
    reasons = found.unionByName(affected).groupBy(*KEYS).agg(F.collect_set("reason").alias("reasons"), F.bool_or("affected").alias("affected"))
    return reasons.where("affected").select(*KEYS, "reasons")


def read_rejections(spark: SparkSession, root: str) -> DataFrame:
    """The rejected tasks as of the last batch: ``list``, ``id`` and ``reason``."""
    known = latest(read_log(spark, f"{root}/reasons", REASONS), KEYS)
    return known.select(*KEYS, F.explode("reasons").alias("reason"))
