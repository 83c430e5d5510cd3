"""Token ids in compact files: Simple-8b words with offsets for block-wise reading.

A 64-bit word holds a selector in its top four bits and as many ids as fit the
selector's width below. The last selector is the escape: one id of up to 60 bits.
The files are Parquet, one row per page of whole documents, so writing is atomic
and pages can be read apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgrid.llm.tokens import word_encoder

# Ids in a word by selector, and the bits that each gets.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
# Bits that a 16-bit id needs.
SMALL_BITS = np.array([x.bit_length() for x in range(1 << 16)], dtype=np.uint8)
# For every so many words, a page lists how many ids come before.
BLOCK = 512
# A page is closed once it holds this many ids.
PAGE_IDS = 1 << 18

PAGE = (
    "file long, page long, first long, n_ids long, words binary, blocks binary, doc_ids array<long>, doc_ends array<long>"
)
PAGE_SCHEMA = pa.schema(
    [(n, pa.int64()) for n in ("file", "page", "first", "n_ids")]
    + [("words", pa.binary()), ("blocks", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64()))]
)


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Where words start, if one that starts at ``i`` holds ``counts[i]`` ids."""
    n = len(counts)
    ahead = [np.append(np.arange(n) + counts, n)]  # ahead[k][i]: the start 2**k words after i
    for _ in range(6):
        ahead.append(ahead[-1][ahead[-1]])
    far, at, starts = ahead.pop(), 0, []
    while at < n:
        starts.append(at)
        at = far.item(at)
    starts = np.array(starts)
    for step in reversed(ahead):
        starts = np.stack([starts, step[starts]], axis=1).ravel()
    return starts[starts < n]


def pack_words(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of ``ids`` (each below 2**60)."""
    n = len(ids)
    if not n:
        return np.zeros(0, dtype="<u8")
    if ids.max() < len(SMALL_BITS):
        bits = SMALL_BITS[ids]
    else:
        bits = np.searchsorted(2 ** np.arange(61, dtype=np.uint64), ids.astype(np.uint64), side="right").astype(np.uint8)
    ids = ids.astype(np.uint64)
    if bits.max() > 60:
        raise ValueError("an id needs more than 60 bits")
    # selector[i]: the one that packs the most ids from position i on
    selector = np.full(n, len(COUNTS) - 1, dtype=np.uint8)
    widest, have = bits.copy(), 1  # widest[i]: bits of the largest among `have` ids from i on
    for s in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[s])
        if count > n:
            break
        while have < count:
            step = min(have, count - have)
            widest = np.maximum(widest[:-step], widest[step:])
            have += step
        fits = widest <= WIDTHS[s]
        if not fits.any():
            break  # what doesn't fit fewer ids of more bits can't fit more of fewer
        selector[: len(fits)][fits] = s
    starts = _word_starts(COUNTS[selector])
    chosen = selector[starts]
    words = np.empty(len(starts), dtype=np.uint64)
    for s in np.unique(chosen):
        mine = np.flatnonzero(chosen == s)
        own = starts[mine]
        word = np.full(len(mine), int(s) << 60, dtype=np.uint64)
        for k in range(COUNTS[s]):
            word |= ids[own + k] << np.uint64(k * WIDTHS[s])
        words[mine] = word
    return words.astype("<u8")


def unpack_words(words: np.ndarray) -> np.ndarray:
    """The ids in Simple-8b words, all words of a selector at once."""
    chosen = (words >> np.uint64(60)).astype(np.intp)
    counts = COUNTS[chosen]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), dtype=np.uint64)
    for s in np.unique(chosen):
        mine = chosen == s
        own, at, mask = words[mine], starts[mine], np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[at + k] = own >> np.uint64(k * WIDTHS[s]) & mask
    return out


def read_ids(words: bytes, blocks: bytes, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a page, unpacking only the blocks that hold them."""
    before = np.frombuffer(blocks, dtype="<u4")
    lo = max(int(np.searchsorted(before, start, side="right")) - 1, 0)
    hi = int(np.searchsorted(before, stop, side="left"))
    own = np.frombuffer(words, dtype="<u8")[lo * BLOCK : hi * BLOCK]
    base = int(before[lo]) if len(before) else 0
    return unpack_words(own)[start - base : stop - base]


def _page(file: int, page: int, first: int, docs: list[tuple]) -> dict:
    ids = np.concatenate([x for _, x in docs])
    words = pack_words(ids)
    counts = COUNTS[(words >> np.uint64(60)).astype(np.intp)]
    return {
        "file": file, "page": page, "first": first, "n_ids": len(ids), "words": words.tobytes(),
        "blocks": (np.cumsum(counts) - counts)[::BLOCK].astype("<u4").tobytes(),
        "doc_ids": [d for d, _ in docs], "doc_ends": np.cumsum([len(x) for _, x in docs]).tolist(),
    }


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, leading_space: bool = True
) -> None:
    """Write the ids of all ``docs`` to ``path``, in ascending ``doc_id`` order.

    ``end_id`` follows each document; a null or empty text is just that. Rows
    without an id come first, and rows that share one lie in order of their text's
    hash. Files follow each other in the order of their ``file`` number, and
    ``first`` says how many ids of the file come before a page.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file = word_encoder(tokenizer, leading_space), TaskContext.get().partitionId()
        end, page, first, waiting, n = np.array([end_id], dtype=encoder.dtype), 0, 0, [], 0
        batch_of = lambda *row: pa.RecordBatch.from_pylist([_page(*row)], schema=PAGE_SCHEMA)
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                waiting.append((doc, np.concatenate([ids, end])))
                n += len(ids) + 1
                if n >= PAGE_IDS:
                    yield batch_of(file, page, first, waiting)
                    page, first, waiting, n = page + 1, first + n, [], 0
        if waiting:
            yield batch_of(file, page, first, waiting)

    keys = ["doc_id", F.xxhash64("text")]
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(encode, PAGE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in ``path``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                ids = read_ids(p.words, p.blocks, 0, p.n_ids).astype("<u4")
                ends = np.asarray(p.doc_ends)
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "file": p.file, "doc_id": pd.array(list(p.doc_ids), dtype="object"), "start": p.first + starts,
                    "n_tokens": ends - starts, "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                })

    pages = spark.read.schema(PAGE).parquet(path)
    sizes = pages.groupBy("file").agg(F.sum("n_ids").alias("n"))  # a row per file
    offsets = sizes.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    rows = pages.mapInPandas(decode, "file long, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )

