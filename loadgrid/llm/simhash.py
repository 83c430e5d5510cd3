"""SimHash near-duplicates through an inverted index over fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``k`` bits share at least ``8 - k``
of their eight positional bytes. The index lists fingerprints under groups of
positional bytes, chosen so that such a pair meets in at least one list. Pairs
that meet have their shared bytes tallied; those that reach the guaranteed
minimum are verified by bit distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgrid.llm.common import free_name, stored
from loadgrid.llm.components import connected_components

SEED = 42
# Longer lists would cost the square of their length in pairs; they link through meeting values.
LONG_LIST = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``; 0 without words."""
    ws = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not ws:
        return 0
    parts = zip(*(ws[i:] for i in range(shingle))) if len(ws) >= shingle else [ws]
    n, ones = 0, np.zeros(64, dtype=np.int64)
    digests = (xxhash.xxh64_intdigest(b" ".join(p), SEED) for p in parts)
    while (h := np.fromiter((d for _, d in zip(range(1 << 15), digests)), dtype="<u8")).size:
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += h.size
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _byte_groups(max_bits: int) -> list[int]:
    """Masks of positional bytes such that any ``max_bits`` changed bits leave one whole.

    Each mask leaves out one byte more than can change (two bytes at least stay), and
    masks are added until every choice of changed bytes is left out by one of them. So
    a list's fingerprints agree in most bytes, and lists stay short among near copies.
    """
    left_out, uncovered, masks = min(max_bits + 1, 6), set(combinations(range(8), max_bits)), []
    while uncovered:
        best = max(combinations(range(8), left_out), key=lambda c: len(uncovered.intersection(combinations(c, max_bits))))
        uncovered -= set(combinations(best, max_bits))
        masks.append(sum(255 << 8 * i for i in range(8) if i not in best))
    return masks


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct values of ``prints.fp`` within ``max_bits``.

    Every pair at that distance is connected, directly or, in long lists, through
    the value in the middle: two fingerprints are at most two bits apart exactly
    if changing at most one bit of each can make them equal. So a list of any
    length costs 65 rows per fingerprint there, never a row per pair.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must lie in 0 to 6")
    lists = prints.select(
        "fp",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("g"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("v"))
            for i, m in enumerate(_byte_groups(max_bits))
        ])).alias("at"),
    ).select("fp", "at.g", "at.v")
    sizes = lists.groupBy("g", "v").agg(F.count("*").alias("n")).where("n > 1")
    lists = stored(lists.join(sizes, ["g", "v"]), "fingerprint-lists")
    by_pair = lists if max_bits != 2 else lists.where(F.col("n") <= LONG_LIST)
    pairs = by_pair.select("g", "v", F.col("fp").alias("a")).join(
        by_pair.select("g", "v", F.col("fp").alias("b")), ["g", "v"]
    ).where("a < b")
    x = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(F.when(x.bitwiseAND(F.lit(_signed(255 << 8 * i))) == 0, 1).otherwise(0) for i in range(8))
    edges = pairs.where(shared >= 8 - max_bits).where(F.bit_count(x) <= max_bits).select("a", "b").distinct()
    if max_bits != 2:
        return edges
    middle = lists.where(F.col("n") > LONG_LIST).select("fp").distinct().select(
        "fp",
        F.explode(F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])).alias("at"),
    )
    # At most 65 fingerprints can meet at a value.
    met = middle.groupBy("at").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("all")).where(F.size("all") > 1)
    return edges.union(met.select("a", F.explode("all").alias("b")).where("a != b").distinct())


def _printed(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and fingerprint ``fp`` of every row, stored."""
    return stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), shingle).alias("fp")),
        "fingerprints",
    )


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """``fp``, ``component`` and ``component_id`` of every distinct fingerprint in ``rows``."""
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(rows.select("fp").distinct(), max_bits))
    linked = roots.select(F.col("node").alias("fp"), "root").union(roots.select("root", "root").distinct())
    linked = linked.join(first, "fp")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(lowest, "root").select("fp", F.col("root").alias("component"), "component_id")
    return first.join(linked, "fp", "left").select(
        "fp",
        F.coalesce("component", "fp").alias("component"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fp``, ``component`` and ``component_id`` of every row.

    Rows with equal fingerprints, or ones linked within ``max_bits``, form a
    component. ``component`` is its smallest fingerprint and ``component_id`` its
    smallest ``doc_id`` (null only if no row in it has an id). Texts without words
    share fingerprint 0. Repeated rows stay.
    """
    rows = _printed(docs, shingle)
    return rows.join(_components(rows, max_bits), "fp").select("doc_id", "text_hash", "fp", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each component: that with the smallest ``doc_id``.

    Rows without an id stay only where their component has none with one. Among
    rows that share the id, the one with the smallest text hash stays, and of
    repeated rows one.
    """
    rows = _printed(docs, shingle)
    # The best row of each fingerprint first: a large group of copies never meets in one task.
    best = rows.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("k"))
    keep = best.join(_components(rows, max_bits), "fp").groupBy("component").agg(F.min("k").alias("k"))
    text_hash, k_id, k_hash = (free_name(docs, c) for c in ("text_hash", "k_id", "k_hash"))
    keep = keep.select(F.col("k.doc_id").alias(k_id), F.col("k.text_hash").alias(k_hash))
    kept = docs.withColumn(text_hash, F.xxhash64("text")).join(
        keep, F.col("doc_id").eqNullSafe(F.col(k_id)) & (F.col(text_hash) == F.col(k_hash)), "left_semi"
    )
    return kept.dropDuplicates(["doc_id", text_hash]).drop(text_hash)
