"""A keyed store of current task records, merged batch by batch and resumable.

Fetched rows are applied in batches (calendar months of ``fetched_at`` in UTC,
oldest first). A row replaces the stored record of its id only when its
``date_updated`` is greater, so late rows and repeats never overwrite and
applying a batch twice changes nothing.

The store is a log: each batch adds the newest record of every task it holds, and
reading takes the newest of all. So no batch rewrites what earlier ones stored, and
one that was stopped halfway can simply be added again. Names of applied batches stand
in one small file that is replaced after each batch; a stopped run resumes after the
last. A batch is named after its place in the order of application, its month and a digest of its
rows: a month whose rows have changed since, because late rows arrived or an older
month was filled in, has a new digest and is added again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgrid import schemas
from loadgrid.functions.dates import utc_month_of_instant
from loadgrid.operators.versions import VERSION, latest_versions, with_version
from loadgrid.sources.task_tables import LISTS, TaskLists
from loadgrid.sources.reports import point_to, target_of
from loadgrid.streaming.sinks import append_batch, read_log


def month_batches(df: DataFrame, keys: list[str]) -> list[tuple[dt.date, str]]:
    """The UTC months of ``fetched_at`` in ``df``, oldest first, each with a digest of its rows."""
    row = F.xxhash64(*keys, "date_updated", "fetched_at").cast("decimal(38,0)")
    months = df.groupBy(utc_month_of_instant(F.col("fetched_at")).alias("m")).agg(F.count("*").alias("n"), F.sum(row).alias("h"))
    return [(r.m, f"{r.n}-{int(r.h) % (1 << 64):016x}") for r in months.orderBy("m").collect()]


class TaskStore:
    """Current records of one task list, persisted under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema, key: str | list[str] = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = [key] if isinstance(key, str) else list(key)

    def applied(self) -> list[str]:
        """Names of the batches already applied, in order: ``<number>_<month>_<digest>``."""
        return (target_of(self.spark, f"{self.root}/applied") or "").split()

    def read(self, batch: str | None) -> DataFrame:
        """The store after ``batch`` (empty before the first)."""
        columns = [*self.schema.fieldNames(), VERSION]
        names = self.applied()
        names = names[: names.index(batch) + 1] if batch in names else []
        log = read_log(self.spark, f"{self.root}/batches", T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())]), False)
        log = log.where(F.col("batch").isin(names))
        # The greater version wins; on a tie the record stored first stays, then the earliest fetched.
        place = F.array_position(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.col("batch"))
        order = F.struct(F.col(VERSION), -place, F.negative(F.unix_micros("fetched_at")))
        return latest_versions(log, self.keys, [c for c in columns if c not in self.keys], order).select(*columns)

    def apply(self, batch: str, rows: DataFrame) -> None:
        """Add the newest records in ``rows`` to the store as ``batch``."""
        columns = [c for c in self.schema.fieldNames() if c not in self.keys]
        append_batch(latest_versions(with_version(rows), self.keys, [*columns, VERSION]), f"{self.root}/batches", batch)
        names = [n for n in self.applied() if n != batch]
        point_to(self.spark, f"{self.root}/applied", "\n".join([*names, batch]))

    def run(self, rows: DataFrame) -> str | None:
        """Apply every month of ``rows`` that isn't applied as it is now; returns the last batch."""
        names = self.applied()
        last, done = (names[-1] if names else None), {n.split("_", 1)[1] for n in names}
        for month, digest in month_batches(rows, self.keys):
            batch = f"{month:%Y-%m}_{digest}"
            if batch in done:
                continue
            start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
            end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
            batch_rows = rows.where((F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end)))
            name = f"{int(last.split('_')[0]) + 1 if last else 0:06d}_{batch}"
            self.apply(name, batch_rows)
            last = name
        return last


def all_lists(lists: TaskLists) -> DataFrame:
    """The three lists as one table with a ``list`` column (missing columns null)."""
    wide = schemas.PHASE_TASK
    out = None
    for name in LISTS:
        df = lists.get(name)
        cols = [
            F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in wide.fields
        ]
        part = df.select(F.lit(name).alias("list"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def store_schema():
    return T.StructType([T.StructField("list", T.StringType())] + list(schemas.PHASE_TASK.fields))


def upsert_lists(spark: SparkSession, lists: TaskLists, root: str) -> DataFrame:
    """Run one store keyed by (list, id) over all three lists, month by month.

    Returns (list, id, date_updated) after the last batch.
    """
    store = TaskStore(spark, root, store_schema(), ["list", "id"])
    last = store.run(all_lists(lists))
    return store.read(last).select("list", "id", F.col(VERSION).alias("date_updated"))


def _store_sql() -> str:
    from loadgrid.plans.history import CURRENT_TASK_VERSIONS_SQL

    return f"SELECT list, id, date_updated FROM ({CURRENT_TASK_VERSIONS_SQL})"


# Reference SQL (DuckDB): the store after the last batch holds each task's current version.
TASK_UPSERT_SQL = _store_sql()
