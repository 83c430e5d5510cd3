"""Sharding through fixed virtual slots.

Rows are hashed into thousands of slots, which never change. A small, versioned
map says which shard holds each slot; it is made from the bytes in each slot and
edited when shards fill unevenly or are added, so that only whole slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgrid.llm.common import free_name

SLOTS = 4096
SLOT_MAP = "version int, slot int, shard int, bytes long"


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(rows: DataFrame, slot: Column, size: Column, slots: int = SLOTS) -> dict[int, int]:
    """Bytes in each slot; at most ``slots`` numbers come to the driver."""
    found = rows.groupBy(slot.alias("slot")).agg(F.sum(size).alias("bytes")).collect()
    return {s: 0 for s in range(slots)} | {r.slot: r.bytes or 0 for r in found}


def balance(sizes: dict[int, int], shards: int, old: dict[int, int] | None = None, slack: float = 0.0) -> dict[int, int]:
    """A shard for each slot, near equal in bytes.

    Without an ``old`` map, the largest slots go first, each to the emptiest shard.
    With one, slots stay where they are, but for those that must leave a shard to
    bring it within ``slack`` of the mean, and those of shards that are gone.
    """
    mean = sum(sizes.values()) / shards
    of, load, homeless = {}, [0] * shards, []
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        shard = (old or {}).get(slot, shards)
        if shard < shards and load[shard] + sizes[slot] <= mean * (1 + slack):
            of[slot] = shard
            load[shard] += sizes[slot]
        else:
            homeless.append(slot)
    heap = [(n, s) for s, n in enumerate(load)]
    heapq.heapify(heap)
    for slot in homeless:
        n, shard = heapq.heappop(heap)
        of[slot] = shard
        heapq.heappush(heap, (n + sizes[slot], shard))
    return of


def save_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int], sizes: dict[int, int]) -> None:
    """Store a version of the slot map; older versions stay readable."""
    rows = [(version, s, k, sizes.get(s, 0)) for s, k in sorted(shard_of.items())]
    spark.createDataFrame(rows, SLOT_MAP).coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(SLOT_MAP).parquet(f"{path}/version={version}")


def grow_map(spark: SparkSession, path: str, version: int, sizes: dict[int, int], shards: int, slack: float = 0.0) -> DataFrame:
    """Edit the stored map ``version`` for new ``sizes`` or ``shards`` and store it as the next version.

    Only slots that must move do (see :func:`balance`). At most a row per slot is read here.
    """
    old = {r.slot: r.shard for r in load_map(spark, path, version).collect()}
    save_map(spark, path, version + 1, balance(sizes, shards, old, slack), sizes)
    return load_map(spark, path, version + 1)


def place_rows(rows: DataFrame, slot_map: DataFrame, key: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with their ``virtual_slot``, ``shard`` and ``place`` in the shard.

    Places count from 0 without a gap, slot by slot and by key within a slot, so
    numbering needs no task that sees a whole shard. Rows with equal or null keys
    share a slot. Names that are taken are lengthened.
    """
    slot, shard, place = (free_name(rows, n) for n in ("virtual_slot", "shard", "place"))
    earlier = free_name(rows, "earlier")
    out = rows.withColumn(slot, slot_of(*[F.col(f"`{k}`") for k in key], slots=slots))
    counts = slot_map.select(F.col("slot").alias(slot), F.col("shard").alias(shard)).join(
        out.groupBy(slot).agg(F.count("*").alias("n")), slot
    )
    before = F.sum("n").over(Window.partitionBy(shard).orderBy(slot)) - F.col("n")
    starts = counts.select(slot, shard, before.alias(earlier))  # at most one row per slot
    number = F.row_number().over(Window.partitionBy(slot).orderBy(*[F.col(f"`{k}`") for k in key])) - 1
    out = out.withColumn(place, number.cast("long")).join(F.broadcast(starts), slot)
    return out.withColumn(place, F.col(place) + F.col(earlier)).select(
        *[f"`{c}`" for c in rows.columns], slot, shard, place
    )
