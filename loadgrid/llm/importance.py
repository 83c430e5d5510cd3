"""Draws the documents that look most like a target set: importance resampling.

Words and pairs of neighbouring words are hashed into buckets. How much more often
a bucket occurs in the target than in the documents is its gain; a document's weight
is the mean gain of its features, and random noise on top turns the highest scores
into a sample without replacement.

A corpus has few frequent words and endless rare ones. The frequent ones, its head,
are broadcast with their CRC states, and the pairs of the most frequent among them
with their buckets. Features of the tail take their CRC from their bytes. Both give
the same buckets, so the head's choice changes the speed only, and the totals are
exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgrid.llm.common import stored
from loadgrid.llm.words import ALPHANUMERIC, LOWER, by_parts, split_words
from loadgrid.operators.ordering import with_position

HEAD_WORDS = 1 << 15
# Among so many of the most frequent words, each pair's bucket is listed.
HEAD_PAIRS = 1 << 9
FEATURES = "n_words long, n_features long, buckets binary"
# Words of more bytes go through zlib one by one.
LONG_WORD = 64


def _crc_table() -> np.ndarray:
    """What the reversed CRC-32 polynomial does to each byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def continued_crc(crc: np.ndarray, words: pa.Array, which: np.ndarray) -> np.ndarray:
    """The CRC-32 of what has ``crc`` so far, followed by word ``which``, for each row."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    at, sizes = offsets[:-1][which], np.diff(offsets)[which]
    out = np.empty(len(which), dtype=np.uint32)
    for i in np.flatnonzero(sizes > LONG_WORD):
        out[i] = zlib.crc32(data[at[i] : at[i] + sizes[i]], int(crc[i]))
    # The others byte by byte, all rows at once, the shortest being done first.
    order = np.argsort(sizes, kind="stable")[: int((sizes <= LONG_WORD).sum())]
    state, at, sizes = ~crc[order], at[order], sizes[order]
    for i in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(sizes, i, side="right"))
        now = state[live:]
        state[live:] = CRC_TABLE[(now ^ data[at[live:] + i]) & np.uint32(255)] ^ (now >> np.uint32(8))
    out[order] = ~state
    return out


@dataclass
class Head:
    """Frequent words, most frequent first, their CRCs, and the buckets of pairs of the first ``len(pairs)``."""

    words: pa.Array
    crcs: np.ndarray
    pairs: np.ndarray


def _binary(words: list[bytes]) -> pa.Array:
    return pa.array(words, type=pa.large_binary())


def head_of(words: list[bytes], buckets: int) -> Head:
    crcs = np.array([zlib.crc32(w) for w in words], dtype=np.uint32)
    first = words[:HEAD_PAIRS]
    pairs = [[zlib.crc32(b, zlib.crc32(b" ", zlib.crc32(a))) % buckets for b in first] for a in first]
    return Head(_binary(words), crcs, np.array(pairs, dtype=np.uint16).reshape(len(first), len(first)))


def frequent_words(text: DataFrame, limit: int = HEAD_WORDS) -> list[bytes]:
    """About the ``limit`` most frequent words of a table with a column ``text``.

    Each batch reports only words that have a share of its words that some word of
    the head could have; rarer ones would fill the shuffle for nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"], ALPHANUMERIC, LOWER)
            times = np.bincount(words.codes, minlength=len(words.distinct))
            often = np.flatnonzero(times > max(len(words.codes) // (4 * limit), 1))
            yield pa.RecordBatch.from_arrays([words.distinct.take(pa.array(often)).cast(pa.binary()), pa.array(times[often])], names=["word", "n"])

    counts = text.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r.word) for r in counts.orderBy(F.desc("n"), "word").limit(limit).collect()]


def hashed_features(texts: pa.Array, head: Head, buckets: int) -> pa.Array:
    """For each text a struct of :data:`FEATURES`: buckets as little-endian unsigned 16-bit integers."""
    words = split_words(texts, ALPHANUMERIC, LOWER)
    codes, counts = words.codes, np.diff(words.ends)
    place = pc.index_in(words.distinct, value_set=head.words).fill_null(len(head.words)).to_numpy().astype(np.int64)
    crcs = np.append(head.crcs, np.uint32(0))[place]
    tail = np.flatnonzero(place == len(head.words))
    crcs[tail] = continued_crc(np.zeros(len(tail), dtype=np.uint32), words.distinct, tail)
    found = np.empty((len(codes), 2), dtype="<u2")
    found[:, 0] = (crcs % np.uint32(buckets))[codes]
    valid = np.ones((len(codes), 2), dtype=bool)
    valid[words.ends[1:][counts > 0] - 1, 1] = False
    first = np.flatnonzero(valid[:, 1])
    a, b = codes[first], codes[first + 1]
    frequent = (place[a] < len(head.pairs)) & (place[b] < len(head.pairs))
    found[first[frequent], 1] = head.pairs[place[a[frequent]], place[b[frequent]]]
    a, b, rare = a[~frequent], b[~frequent], first[~frequent]
    spaced = continued_crc(crcs, _binary([b" "]), np.zeros(len(crcs), dtype=np.int64))
    found[rare, 1] = continued_crc(spaced[a], words.distinct, b) % np.uint32(buckets)
    sizes = np.maximum(2 * counts - 1, 0)
    ends = np.concatenate([[0], np.cumsum(2 * sizes)]).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(found[valid])])
    return pa.StructArray.from_arrays([pa.array(counts), pa.array(sizes), packed], names=["n_words", "n_features", "buckets"])


def features(text: Column, head: Head, buckets: int) -> Column:
    @F.arrow_udf(FEATURES)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_parts(batches, lambda texts: hashed_features(texts, head, buckets))

    return of(text)


def bucket_totals(rows: DataFrame, buckets: int, out: str) -> DataFrame:
    """``bucket`` and how many features of ``rows.buckets`` are in it, for buckets with any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for ids in batch["buckets"]:
                totals += np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u2"), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    return rows.select("buckets").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias(out))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Each bucket's gain: 1000 times the logarithm of its smoothed share in ``target`` over that in ``docs``."""
    spark = docs.sparkSession
    both = spark.range(buckets).withColumnRenamed("id", "bucket")
    for rows, name in ((docs, "s"), (target, "t")):
        both = both.join(bucket_totals(rows, buckets, name), "bucket", "left")
    both = both.fillna(0).toPandas().sort_values("bucket")  # a row per bucket
    s, t = both["s"].to_numpy(dtype=float), both["t"].to_numpy(dtype=float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def mean_gain(buckets: Column, gains: np.ndarray) -> Column:
    """The mean gain of a row's features, rounded down; 0 without any."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (np.frombuffer(x.as_buffer(), dtype="<u2") for x in batch)
            yield pa.array([int(gains[x].sum()) // max(len(x), 1) for x in rows], type=pa.int64())

    return of(buckets)


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel number, rounded down, that ``seed`` and ``doc_id`` decide."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_by_importance(
    docs: DataFrame, target: DataFrame, percent: int, columns: list[str] | None = None,
    min_words: int = 20, buckets: int = 10_000, seed: int = 7, out: str = "draw",
) -> DataFrame:
    """``columns`` of every row of ``docs`` (all by default) and a struct ``out``.

    It has ``n_features``, ``weight``, ``score`` and ``rank``. Of the rows with at least
    ``min_words`` words, the ``percent`` with the highest scores are drawn: they have
    ranks from 1 on, the others null. Equal scores go to the smaller ``doc_id``, rows
    without one last; copies of a row are drawn one by one. Both tables have a column
    ``text``, whose words are runs of letters, digits and characters beyond ASCII in
    lower case (A-Z only); null and wordless texts have no features and weight 0.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must lie in 1 to 65536")
    head = head_of(frequent_words(docs), buckets)
    of = features(F.col("text"), head, buckets)
    payload = F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("payload")
    hashed = stored(docs.select(payload, F.col("doc_id").alias("doc_id"), of.alias("f")).select("payload", "doc_id", "f.*"), "features")
    wanted = stored(target.select(of.alias("f")).select("f.*"), "target-features")
    weight = mean_gain(F.col("buckets"), bucket_gains(hashed, wanted, buckets))
    scored = hashed.select(
        "payload", "doc_id", "n_features", weight.alias("weight"), (F.col("n_words") >= min_words).alias("long_enough")
    )
    scored = stored(scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    drawn = scored.where("long_enough").count() * percent // 100
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = with_position(scored, order, "position")
    rank = F.when(F.col("position") <= drawn, F.col("position"))
    return placed.select("payload.*", F.struct("n_features", "weight", "score", rank.alias("rank")).alias(out))
