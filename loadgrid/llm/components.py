"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgrid.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` but the roots themselves.

    ``edges`` has two columns of one orderable type; the root of a component is
    its smallest node. Edges with a null end and loops link nothing.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. A path shrinks by a
    constant factor each time, and both steps are joins with a pre-aggregated
    minimum, so no node's neighbours ever meet in one row.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = checkpointed(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    seen = _signature(now)
    while seen[0]:
        now = checkpointed(_move_smaller(_move_larger(now)))
        before, seen = seen, _signature(now)
        if seen == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _move_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.where("b > a").join(lowest, "a")
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _move_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest).distinct()
