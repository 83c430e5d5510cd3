"""Keep the current record per task from a stream of fetched task records.

The stream is reduced with a streaming aggregation (``groupBy(id)`` with
``max_by``), whose per-id state Spark keeps in its checkpointed state store.
In update mode each micro-batch emits the ids that it touched; a ``foreachBatch``
sink appends their current records to a changelog. The current table is the
latest changelog row per id. Late rows (older
``date_updated``) and copies never change the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadgrid.operators.versions import VERSION, with_version
from loadgrid.streaming.sinks import append_batch, latest, read_log, start_updates

RAW_PHASE_COLUMNS = ["time_estimate", "start_date", "due_date"]


def current_records(stream: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Streaming aggregation: the current record per key (greatest version, earliest fetch)."""
    order = F.struct(F.col(VERSION), F.negative(F.unix_micros("fetched_at")))
    return (
        with_version(stream)
        .groupBy(key)
        .agg(F.max_by(F.struct(F.col(VERSION).alias("date_updated"), *columns), order).alias("_c"))
        .select(key, "_c.*")
    )


def start_current_records(
    stream: DataFrame,
    columns: Sequence[str],
    changelog: str,
    checkpoint: str,
    key: str = "id",
    available_now: bool = True,
) -> StreamingQuery:
    """Run :func:`current_records` into a changelog folder; returns the query."""
    sink = lambda df, batch_id: append_batch(df, changelog, batch_id)
    return start_updates(current_records(stream, columns, key), sink, checkpoint, available_now)


def read_current(
    spark: SparkSession, changelog: str, schema, key: str | Sequence[str] = "id"
) -> DataFrame:
    """The current table: per key, the row of the latest batch that changed it."""
    keys = [key] if isinstance(key, str) else list(key)
    return latest(read_log(spark, changelog, schema), keys)
