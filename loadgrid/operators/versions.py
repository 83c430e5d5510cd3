"""Choose task versions from a fetched history.

A list table holds one row per fetched task record: every version of a task
(``date_updated``, epoch ms as text) and repeated copies of a version. The
current version of a task is its row with the greatest ``date_updated`` read as
an integer; rows tied there are equal except for ``fetched_at``, so late rows
(fetched after a newer version) never become current.

All selections are ``groupBy`` aggregations, which Spark pre-aggregates on the
map side: a task with very many copies collapses to one row per input
partition before the shuffle, so no single task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = "version_ms"


def version_ms(col: str | Column = "date_updated") -> Column:
    """``date_updated`` text as BIGINT epoch ms."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("bigint")


def with_version(df: DataFrame) -> DataFrame:
    """Add the integer version column used to order a task's records."""
    return df.withColumn(VERSION, version_ms())


def latest_versions(
    df: DataFrame,
    key: str | Sequence[str] = "id",
    columns: Sequence[str] | None = None,
    order: Column | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest version.

    ``df`` must carry :data:`VERSION` (see :func:`with_version`) unless
    ``order`` is given. Columns not listed are dropped, so decode and prune
    before calling: only the listed columns travel through the shuffle.
    Among rows tied on the version the earliest fetched one is taken (they are
    copies, so any would do; this keeps the choice deterministic).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    if order is None:
        order = F.col(VERSION)
        if "fetched_at" in df.columns:
            order = F.struct(F.col(VERSION), F.negative(F.unix_micros("fetched_at")))
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_current")
    )
    return picked.select(*keys, "_current.*")


def distinct_versions(
    df: DataFrame, key: str = "id", columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per (key, version): copies and refetches of a version count once."""
    return latest_versions(df, [key, VERSION], columns)


def with_previous(
    versions: DataFrame, key: str, columns: Sequence[str], order: str = VERSION
) -> DataFrame:
    """Add a 1-based ``version`` rank and ``prev_<c>`` for each column, per key.

    Runs on distinct versions (a task's few updates), so each window partition
    is one task's version list.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(order)
    out = versions.withColumn("version", F.row_number().over(w))
    for c in columns:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def validity_periods(df: DataFrame, key: str = "id", columns: Sequence[str] | None = None) -> DataFrame:
    """Every version that was ever in force, with ``columns`` and its period.

    At any moment the greatest version fetched so far is in force. A version's
    period runs from ``valid_from``, its first fetch, to ``valid_to``, the first fetch
    of a greater one (null while there is none). The periods of a key leave no gap.
    ``df`` must carry :data:`VERSION` and ``fetched_at``; ``columns`` (all others by
    default) come from the version's earliest row.
    """
    from pyspark.sql import Window

    if columns is None:
        columns = [c for c in df.columns if c not in (key, VERSION, "fetched_at")]
    versions = distinct_versions(df, key, ["fetched_at", *columns])
    arrival = Window.partitionBy(key).orderBy("fetched_at", F.col(VERSION).desc())
    newest = F.max(VERSION).over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    in_force = versions.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col(VERSION) > F.col("_newest")))
    return in_force.select(
        key, VERSION, *columns, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(arrival).alias("valid_to")
    )


def version_summary(df: DataFrame, key: str = "id", columns: Sequence[str] = ()) -> DataFrame:
    """Per key: ``columns`` of the current version, the version, its first fetch, number of versions and of rows.

    Two aggregations: per (key, version) then per key, both pre-aggregated on
    the map side.
    """
    df = df if VERSION in df.columns else with_version(df)
    row = F.struct(F.col("fetched_at").alias("first_fetched_at"), *columns)
    per_version = df.groupBy(key, VERSION).agg(F.min_by(row, "fetched_at").alias("_row"), F.count(F.lit(1)).alias("copies"))
    per_key = per_version.groupBy(key).agg(
        F.max(VERSION).alias("date_updated"),
        F.max_by("_row", F.struct(VERSION)).alias("_row"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("copies"),
    )
    return per_key.select(key, *[f"_row.{c}" for c in columns], "date_updated", "_row.first_fetched_at", "versions", "copies")
