"""Publish any result as a named report, and read it.

Every publication is written to a folder of its own. Only when that is complete does
the report's pointer, one small file, move to it in a single rename. Readers follow
the pointer, so they find the earlier report until the new one is whole, also if the
writing stops. Earlier folders stay for readers that are still at work; removing them
is left to whoever owns the storage.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def point_to(spark: SparkSession, pointer: str, target: str) -> None:
    """Make the file ``pointer`` hold ``target``, replacing what it held in one step."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    new, old = hadoop.Path(f"{pointer}.{uuid.uuid4().hex}"), hadoop.Path(pointer)
    out = new.getFileSystem(conf).create(new)
    try:
        out.write(bytearray(target.encode()))
    finally:
        out.close()
    files = new.getFileSystem(conf)
    new, old = files.makeQualified(new), files.makeQualified(old)
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(new.toUri(), conf).rename(new, old, options)


def target_of(spark: SparkSession, pointer: str) -> str | None:
    """What the file ``pointer`` holds; None if there is none."""
    try:
        return spark.read.text(pointer, wholetext=True).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{quote(name, safe='')}.report"


def publish(df: DataFrame, root: str, name: str) -> None:
    """Publish ``df`` under ``name`` below the folder ``root``, in place of what had that name.

    Column names and order, types, nulls and text stay exactly as they are; a result
    without rows keeps its columns.
    """
    version = uuid.uuid4().hex
    df.write.parquet(f"{_folder(root, name)}/{version}")
    point_to(df.sparkSession, f"{_folder(root, name)}/current", version)


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The report last published under ``name``."""
    version = target_of(spark, f"{_folder(root, name)}/current")
    if version is None:
        raise FileNotFoundError(f"no report {name!r} under {root}")
    return spark.read.parquet(f"{_folder(root, name)}/{version}")


def unmatched_rows(a: DataFrame, b: DataFrame) -> int:
    """Rows of either table without an equal row in the other, copies counted one by one.

    Nulls equal nulls. Tables whose columns differ in name, order or type share no row.
    """
    columns = lambda df: [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if columns(a) != columns(b):
        return a.count() + b.count()
    side = lambda df, n: df.toDF(*[f"c{i}" for i in range(len(df.columns))]).withColumn("side", F.lit(n))
    both = side(a, 1).unionAll(side(b, -1))
    rest = both.groupBy(*both.columns[:-1]).agg(F.abs(F.sum("side")).alias("n"))
    return rest.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
