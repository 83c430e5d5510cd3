"""Helpers that the operators of this package share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgrid.session import checkpoint_dir

# A word is a run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (case is ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, below the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read from there.

    What follows can use the rows more than once without computing them again,
    also after executors are lost.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut, for loops; the files lie in the shared folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def hashed_sample(rows: DataFrame, size: int, total: int, *key: str) -> DataFrame:
    """The ``size`` rows of ``rows`` with the smallest hashes of ``key``.

    ``total`` is the number of rows. A filter on the hash, twice as wide as needed,
    comes before the sort, so that the sort sees a few times ``size`` rows at any
    scale; put costly conditions after it.
    """
    hashed = F.xxhash64(*key)
    return rows.where(hash_share(hashed) <= (2 * size + 100) / max(total, 1)).orderBy(hashed, *key).limit(size)


def hash_share(hashed: Column) -> Column:
    """A hash as a number from 0 to 1, ascending with it."""
    return hashed / F.lit(float(1 << 64)) + 0.5
