"""Near-duplicate vectors through random directions.

In each of several tables a vector goes into the bucket of the random direction that
it is closest to, and vectors that share a bucket are compared exactly. The directions
are spread evenly over the sphere and drawn anew for each table, so every pair at a
given cosine has the same chance to meet in a table, however the data are spread. The
number of tables follows from that chance and the wanted recall. Where comparing all
vectors takes no more work than the tables, all are compared and no link is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgrid.llm.common import stored
from loadgrid.llm.components import connected_components

# Vectors that a bucket holds on average.
BUCKET_ROWS = 256
# Directions that a vector is tried against at once; more buckets combine several such choices.
DIRECTIONS = 2048
# Vectors of a bucket that are compared at once; fuller buckets are split into blocks.
BLOCK = 512


def bucket_of(unit: np.ndarray, size: int, choices: int, rng: np.random.Generator) -> np.ndarray:
    """The bucket of each unit vector: ``choices`` times the closest of ``size`` directions from ``rng``."""
    out = np.zeros(len(unit), dtype=np.int64)
    for _ in range(choices):
        book = rng.normal(size=(unit.shape[1], size))
        book /= np.linalg.norm(book, axis=0)
        for at in range(0, len(unit), 1024):
            part = slice(at, at + 1024)
            out[part] = out[part] * size + (unit[part] @ book).argmax(axis=1)
    return out


@lru_cache(maxsize=64)
def meeting_chance(dims: int, size: int, choices: int, cosine: float) -> float:
    """How often two vectors at ``cosine`` share a bucket of a table, from random pairs."""
    rng, met = np.random.default_rng(0), []
    for _ in range(32):
        x, y = rng.normal(size=(2, 512, dims))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(axis=1, keepdims=True) * x
        y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
        buckets = bucket_of(np.concatenate([x, cosine * x + math.sqrt(1 - cosine**2) * y]), size, choices, rng)
        met.append((buckets[:512] == buckets[512:]).mean())
    # Two standard errors less, so that chance in this estimate doesn't cost recall.
    return float(np.mean(met) - 2 * np.std(met) / math.sqrt(len(met)))


def table_design(rows: int, dims: int, cosine: float, recall: float) -> tuple[int, int, int]:
    """Directions per choice, choices per table, and tables for so many vectors."""
    if rows <= BLOCK:
        return 1, 1, 1
    buckets, choices = math.ceil(rows / BUCKET_ROWS), 1
    while buckets > DIRECTIONS**choices:
        choices += 1
    size = max(2, math.ceil(buckets ** (1 / choices)))
    chance = min(max(meeting_chance(dims, size, choices, cosine), 1e-6), 1 - 1e-6)
    tables = math.ceil(math.log(1 - recall) / math.log(1 - chance)) if recall < 1 else math.inf
    # Among all rows, a vector meets one block after another: no more work than so many tables.
    return (size, choices, tables) if rows > BLOCK * tables else (1, 1, 1)


def buckets_of(unit: np.ndarray, design: tuple[int, int, int], seed: int) -> np.ndarray:
    """The bucket of each unit vector (row) in each table (column)."""
    size, choices, tables = design
    return np.stack([bucket_of(unit, size, choices, np.random.default_rng((seed, t))) for t in range(tables)], axis=1)


def _local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through ``linked`` (a symmetric matrix)."""
    roots, top = ids.copy(), np.iinfo(np.int64).max
    while True:
        lower = np.minimum(roots, np.where(linked, roots, top).min(axis=1))
        if (lower == roots).all():
            return roots
        roots = lower


def compare(block: pd.DataFrame, table: int, cosine: float) -> pd.DataFrame:
    """Links between a block pair's vectors that share a bucket in ``table`` and in none before it.

    For each vector: its number of such links, counting copies, and the smallest
    id it reaches. ``side`` tells the two blocks apart; a block is also compared
    with itself where it is the only one.
    """
    x = np.stack(block["unit"].to_numpy())
    ids, n = block["vec_id"].to_numpy(dtype=np.int64), block["copies"].to_numpy()
    side = block["side"].to_numpy()
    linked = (x @ x.T >= cosine) & (ids[:, None] != ids)
    if side.any():
        linked &= side[:, None] != side
    some = np.flatnonzero(linked.any(axis=1))
    if not some.size:
        return pd.DataFrame({"vec_id": [], "n": [], "root": []})
    linked = linked[np.ix_(some, some)]
    for earlier in np.stack(block["buckets"].iloc[some].to_numpy())[:, :table].T:
        linked &= earlier[:, None] != earlier
    found = pd.DataFrame({"vec_id": ids[some], "n": linked @ n[some], "root": _local_roots(linked, ids[some])})
    return found[found["n"] > 0]


def link_vectors(vectors: DataFrame, cosine: float = 0.9, seed: int = 0, recall: float = 0.999) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    Links join rows whose ``embedding`` has a cosine of at least ``cosine``, in
    double precision. Vectors that are null, zero, or hold null or non-finite
    components link with nothing, nor do ones of different lengths. Equal vectors
    are compared once and counted as often as they occur. A row without an id has
    no component.

    A link at exactly ``cosine`` is found with a probability of at least ``recall``,
    closer ones with a higher one, and all links of small tables (see
    :func:`table_design`). With a ``recall`` of 1 all vectors are compared at any size.

    Nothing is emitted per pair: a task compares two blocks of a bucket and returns
    counts and reachable ids per vector. Buckets that hold more than a block are
    split, so their work spreads over tasks.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(
        "embedding", lambda v: v != 0
    )
    rows = rows.withColumn("key", F.when(usable, F.transform("embedding", lambda v: v + F.lit(0.0))))
    single = stored(
        rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.xxhash64("key")),
        "vectors",
    )
    lengths = single.groupBy(F.size("key").alias("dims")).count().collect()
    designs = {r["dims"]: table_design(r["count"], r["dims"], cosine, recall) for r in lengths}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["key"].str.len()):
                x = np.stack(part["key"].to_numpy())
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                yield pd.DataFrame({
                    "vec_id": part["node"], "copies": part["copies"], "dims": x.shape[1],
                    "unit": list(x), "buckets": list(buckets_of(x, designs[x.shape[1]], seed)),
                })

    held = single.select("node", "copies", "key").mapInPandas(
        decode, "vec_id long, copies long, dims int, unit array<double>, buckets array<long>"
    )
    held = stored(held, "vector-buckets")
    inside = held.select("*", F.posexplode("buckets").alias("table", "bucket"))
    full = inside.groupBy("dims", "table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("m"))
    inside = inside.join(full.where("m > 1"), ["dims", "table", "bucket"]).withColumn("own", F.expr("cast(pmod(xxhash64(vec_id, 7), blocks) as int)"))
    # A vector meets every block of its bucket, its own included.
    inside = inside.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
        "dims", "table", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.expr("cast(own > other as int)").alias("side"), "vec_id", "copies", "unit", "buckets",
    )

    def compare_group(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return compare(block, key[1], cosine)

    found = stored(
        inside.groupBy("dims", "table", "bucket", "i", "j").applyInPandas(compare_group, "vec_id long, n long, root long"), "vector-links"
    )
    roots = connected_components(found.select("vec_id", "root").distinct())
    first = single.select("key", "node", "first", "copies")
    root = F.coalesce("root", "node")
    by_node = (
        first.join(found.groupBy(F.col("vec_id").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
        .join(roots, "node", "left").withColumn("root", root)
    )
    lowest = by_node.groupBy("root").agg(F.min("first").alias("component_id"))
    by_node = by_node.join(lowest, "root").select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(by_node, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
