"""Benchmark passages in training texts, found through an FM-index of each shard.

A shard is a batch of texts. Of these, the index holds the stretches of words that
the benchmark has too, if they are long enough for a phrase: no other word can be
part of one. All phrases are searched backwards at once, what they hit is located,
and the hits of a text merge into spans that can be cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgrid.llm.common import free_name, stored
from loadgrid.llm.word_index import WordIndex
from loadgrid.llm.words import ALPHANUMERIC, LOWER, by_parts, split_words

FOUND = "n_words long, spans array<struct<start long, stop long>>, items array<string>"
# The words that both sides are compared by, after A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bytes of benchmark text that are searched for in one pass over the documents.
BLOCK_BYTES = 1 << 26


@dataclass
class Phrases:
    """Windows of benchmark items, without repeats.

    ``words`` lists the benchmark's words; a row of ``windows`` has their numbers, from
    1, in its last ``sizes`` places. Window ``i`` occurs in the items from ``ends[i]`` to
    ``ends[i + 1]`` of ``owners``, which number the ``items``.
    """

    words: pa.Array
    windows: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    ends: np.ndarray
    items: pa.Array


def phrases_of(items: pa.Array, texts: pa.Array, window: int = 10) -> Phrases:
    """All stretches of ``window`` words in ``texts``; a shorter text is one phrase."""
    words = split_words(texts, ALPHANUMERIC, LOWER)
    counts = np.diff(words.ends)
    sizes = np.minimum(counts, window)
    owner = np.repeat(np.arange(len(counts)), np.where(counts > 0, counts - sizes + 1, 0))
    first = np.searchsorted(owner, owner)
    stop = words.ends[owner] + np.arange(len(owner)) - first + sizes[owner]
    at = stop[:, None] - np.arange(window, 0, -1)
    codes = np.append(words.codes.astype(np.int64) + 1, 0)
    rows = np.where(np.arange(window, 0, -1) <= sizes[owner][:, None], codes[np.maximum(at, -1)], 0)
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), owner], axis=1), axis=0)
    return Phrases(
        words.distinct, rows, (rows > 0).sum(axis=1), pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)), items
    )


def find_phrases(texts: pa.Array, phrases: Phrases) -> pa.Array:
    """For each text a struct of :data:`FOUND`."""
    words = split_words(texts, ALPHANUMERIC, LOWER)
    n, ends = len(words.codes), words.ends
    known = pc.index_in(words.distinct, value_set=phrases.words).fill_null(-1).to_numpy().astype(np.int64) + 1
    # A 0 after each text, and one for every word that the benchmark doesn't have.
    text = np.zeros(n + len(texts), dtype=np.int64)
    text[np.arange(n) + np.repeat(np.arange(len(texts)), np.diff(ends))] = known[words.codes]
    inside = np.concatenate([[False], text > 0, [False]])
    start, stop = (np.flatnonzero(inside[a] & ~inside[b]) for a, b in ((slice(1, None), slice(None, -1)), (slice(None, -1), slice(1, None))))
    long = stop - start >= phrases.sizes.min(initial=np.iinfo(np.int64).max)
    start, stop = start[long], stop[long]
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    owner, item = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    if len(start):
        # The stretches end to end, each with the 0 that follows it.
        shift = np.repeat(start - np.concatenate([[0], np.cumsum(stop - start + 1)[:-1]]), stop - start + 1)
        at = np.arange(len(shift)) + shift
        index = WordIndex(text[at], len(phrases.words))
        low, high = index.search(phrases.windows, phrases.sizes)
        hits = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(hits)) + np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)
        places = at[index.locate(rows)]
        np.add.at(edges, places, 1)
        np.add.at(edges, places + phrases.sizes[hits], -1)
        # Which items each text has phrases of.
        found = np.unique(np.stack([np.searchsorted(ends[1:] + np.arange(len(texts)), places), hits], axis=1), axis=0)
        times = np.diff(phrases.ends)[found[:, 1]]
        from_ = np.repeat(phrases.ends[found[:, 1]] - np.concatenate([[0], np.cumsum(times)[:-1]]), times)
        both = np.stack([np.repeat(found[:, 0], times), phrases.owners[np.arange(len(from_)) + from_]], axis=1)
        owner, item = np.unique(both, axis=0).T
    hit = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    start, stop = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    of = np.searchsorted(ends[1:] + np.arange(len(texts)), start)
    spans = pa.StructArray.from_arrays([pa.array(x - ends[of] - of) for x in (start, stop)], names=["start", "stop"])
    offsets = lambda owners: pa.array(np.searchsorted(owners, np.arange(len(texts) + 1)), type=pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(ends)),
            pa.ListArray.from_arrays(offsets(of), spans),
            pa.ListArray.from_arrays(offsets(owner), phrases.items.take(pa.array(item))),
        ],
        names=["n_words", "spans", "items"],
    )


def _search(spark: SparkSession, text: Column, phrases: Phrases) -> Column:
    shared = spark.sparkContext.broadcast(phrases)

    @F.arrow_udf(FOUND)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_parts(batches, lambda texts: find_phrases(texts, shared.value))

    return of(text)


def _merged(spans: Column) -> Column:
    """Sorted spans of which those that touch are one."""
    empty = F.array().cast("array<struct<start: bigint, stop: bigint>>")
    last = lambda done: F.element_at(done, -1)

    def add(done: Column, span: Column) -> Column:
        joined = F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["stop"], span["stop"]).alias("stop"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["stop"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(F.array_sort(spans), empty, add)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, out: str = "found") -> DataFrame:
    """``docs`` with a struct ``out`` of :data:`FOUND`: which benchmark passages each text holds.

    Words are runs of letters, digits and characters beyond ASCII, in lower case
    (A-Z only). A passage is any ``window`` consecutive words of a benchmark text, or
    the whole text if it is shorter. ``spans`` are the word numbers that passages
    cover, ``stop`` being the word after; ``items`` has the ``item_id`` of each text with
    a passage there, as strings, without repeats or nulls. Null and wordless texts, on
    either side, match nothing; repeated rows each get their result.

    A benchmark of more than :data:`BLOCK_BYTES` is searched for in blocks, one pass
    over the documents each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(-(-size // BLOCK_BYTES), 1)
    before = free_name(docs, out + "_before")
    for i in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow()
        phrases = phrases_of(mine["item_id"].combine_chunks(), mine["text"].combine_chunks(), window)
        if not i:
            docs = docs.withColumn(out, _search(spark, F.col("text"), phrases))
        else:
            now, old = F.col(out), F.col(before)
            both = F.struct(
                now["n_words"].alias("n_words"), _merged(F.concat(old["spans"], now["spans"])).alias("spans"),
                F.array_union(old["items"], now["items"]).alias("items"),
            )
            docs = docs.withColumnRenamed(out, before).withColumn(out, _search(spark, F.col("text"), phrases))
            docs = docs.withColumn(out, both).drop(before)
        if blocks > 1:
            docs = stored(docs, "contamination")
    named = F.filter(F.array_distinct(F.col(out)["items"]), lambda x: x.isNotNull())
    return docs.withColumn(out, F.col(out).withField("items", named))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the words of benchmark passages (see :func:`find_contamination`).

    A text with a passage keeps its other words in lower case, joined by single
    spaces; texts without one, null ones too, stay as they are.
    """
    found = free_name(docs, "found")
    rows = find_contamination(docs, benchmark, window, found)
    words = F.regexp_extract_all(F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(f"({WORD})"), F.lit(1))
    spans = F.col(found)["spans"]
    # What lies between the end of one span and the start of the next.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["stop"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.col(found)["n_words"]))
    rest = F.flatten(F.zip_with(starts, stops, lambda a, b: F.slice(words, (a + 1).cast("int"), (b - a).cast("int"))))
    return rows.withColumn("text", F.when(F.size(spans) > 0, F.array_join(rest, " ")).otherwise(F.col("text"))).drop(found)
