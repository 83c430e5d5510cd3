"""Spark session settings suited to planning jobs, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a planning job relies on; values a cluster already sets are kept.
RECOMMENDED_CONF: dict[str, str] = {
    # Re-plan at run time: coalesce small shuffles, split skewed join partitions,
    # switch to broadcast joins once a side's real size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates are computed from epoch values and never depend on this, but
    # timestamps are shown in UTC.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, app_name: str = "loadgrid", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist state (stores, stream checkpoints, staged outputs) write
    below it; it must be set, since a machine-local folder would not survive the
    loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return d.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """The folder for a job's persistent outputs, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/loadgrid/{name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read from there.

    What follows can use the rows more than once without computing them again,
    also after executors are lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
