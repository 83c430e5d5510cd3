"""Running streams that keep state, and append-only logs of what micro-batches changed.

Every micro-batch appends its rows to a folder of its number. A batch that is tried
again after a stop appends the same rows once more, so readers that take one row per
batch and key see each batch once, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

_STORE = "spark.sql.streaming.stateStore"
# Every task that ever arrived has state, so it lies on the executors' disks and only a bounded part in memory.
STATE_CONF = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}
_PARTITIONS = "spark.sql.shuffle.partitions"
LEAST_STATE_PARTITIONS = 24


def state_partitions(spark: SparkSession) -> int:
    """Into how many partitions a new query's state is split: two per core, or the session's shuffle partitions if fewer.

    Every micro-batch saves every partition, also those without new rows, so their
    number must not follow the size of the tables as that of a shuffle does. It holds
    as long as the checkpoint, so a cluster that starts small gets
    :data:`LEAST_STATE_PARTITIONS`.
    """
    enough = max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return min(int(spark.conf.get(_PARTITIONS)), enough)


def start_updates(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Start a query that hands the rows each micro-batch changed to ``sink``.

    It takes :data:`STATE_CONF` where the session names no other state store, and
    :func:`state_partitions`; the session's own settings are as before afterwards.
    """
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    added = {} if conf.get(f"{_STORE}.providerClass", None) else {k: v for k, v in STATE_CONF.items() if conf.get(k, None) is None}
    partitions = conf.get(_PARTITIONS)
    conf.set(_PARTITIONS, str(state_partitions(stream.sparkSession)))
    for key, value in added.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        conf.set(_PARTITIONS, partitions)
        for key in added:
            conf.unset(key)


def append_batch(df: DataFrame, root: str, batch: int | str) -> None:
    """Add the rows of ``batch`` to the log at ``root``."""
    df.write.mode("append").parquet(f"{root.rstrip('/')}/batch={batch}")


def read_log(spark: SparkSession, root: str, schema: T.StructType, numbered: bool = True) -> DataFrame:
    """All rows of the log with their ``batch`` (a text unless ``numbered``); empty before the first."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType() if numbered else T.StringType())])
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the last batch that has one."""
    others = [c for c in log.columns if c not in (*keys, "batch")]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_c"))
    return picked.select(*keys, "_c.*")
