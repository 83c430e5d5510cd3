"""Periodic runs of words, found through the squares that dyadic catchers report.

The words of a text are read in blocks of every power-of-two length. A block that
is complete gets a catcher: it compares the block with the suffixes of that length
that end at the words appended afterwards, from one to about four lengths further
on. Equal content at a distance ``q`` is a square of period ``q`` in the making;
squares that touch merge into a run, which is followed word by word to its ends. A
square of period ``q`` always holds a complete block of a quarter of ``q`` or more, so no
run is missed, and a text of ``n`` words costs about ``n log n`` comparisons. The
catchers of all texts in a batch advance together, as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadgrid.llm.words import NOT_BLANK, by_parts, split_words

RUNS = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"
# Comparisons that are made at once.
GRID = 1 << 21


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number, in which every bit depends on every other."""
    for factor in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def _follow(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """The first position from ``at`` on, going by ``step``, that differs from the one ``period`` later."""
    at, live = at.copy(), np.arange(len(at))
    while live.size:
        now = at[live]
        live = live[words[now] == words[now + period[live]]]
        at[live] += step
    return at


def find_runs(codes: np.ndarray, ends: np.ndarray, min_length: int = 12) -> np.ndarray:
    """Rows ``text, start, length, period`` of all runs, by text, start and period.

    ``codes`` are the words of all texts, text ``i`` having those from ``ends[i]`` to
    ``ends[i + 1]``. A run is a longest stretch with smallest period ``q`` that has
    ``max(min_length, 2 * q)`` words or more.
    """
    sizes = np.diff(ends)
    text = np.repeat(np.arange(len(sizes)), sizes)
    # A code of its own after each text: nothing equals it.
    words = np.empty(len(codes) + len(sizes), dtype=np.int64)
    place = np.arange(len(codes)) + text
    words[place] = codes
    words[ends[1:] + np.arange(len(sizes))] = -1 - np.arange(len(sizes))
    text_at = np.repeat(np.arange(len(sizes)), sizes + 1)

    periods = np.arange(1, sizes.max(initial=0) // 2 + 1)
    # The words of a run that have a copy one period later hold a whole block of this length's power of two.
    level = np.log2((np.maximum(periods, min_length - periods) + 1) // 2).astype(int)
    found = [np.empty((3, 0), dtype=np.int64)]
    # The known run at each word that reaches furthest, and its period.
    reach, known = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    content = _mix(words.astype(np.uint64))
    for k in range(level.max(initial=-1) + 1):
        size, mine = 1 << k, periods[level == k]
        if k:
            half = size // 2
            content = _mix(content[:-half] * np.uint64(3) + content[half:])
        if not mine.size:
            continue
        blocks = np.arange(0, len(content), size)
        blocks = blocks[sizes[text_at[blocks]] >= 2 * mine[0]]
        rows = max(GRID // len(mine), 1)
        hits = []
        for i in range(0, len(blocks), rows):
            own = blocks[i : i + rows]
            later = np.minimum(own[:, None] + mine, len(content) - 1)
            b, q = np.nonzero(content[later] == content[own][:, None])
            b, q = own[b], mine[q]
            ahead = np.minimum(b + q, len(words) - 1)
            new = (text_at[b] == text_at[ahead]) & (b + q < len(content))
            new &= (reach[b] < b + q + size) | (q % known[b] != 0)
            hits.append(np.stack([q[new], b[new]]))
        q, b = np.concatenate(hits, axis=1) if hits else np.empty((2, 0), dtype=np.int64)
        if not q.size:
            continue
        order = np.lexsort((b, q))
        q, b = q[order], b[order]
        # Squares of one period in neighbouring blocks are one run.
        first = np.ones(len(q), dtype=bool)
        first[1:] = (q[1:] != q[:-1]) | (b[1:] != b[:-1] + size)
        last = np.append(first[1:], True)
        q, start, stop = q[first], b[first], b[last] + size
        start = _follow(words, start - 1, q, -1) + 1
        stop = _follow(words, stop, q, 1) + q
        whole = stop - start >= np.maximum(2 * q, min_length)
        runs = np.stack([start[whole], stop[whole], q[whole]])
        found.append(runs)
        for s, e, p in runs[:, np.lexsort((-runs[2], runs[1]))].T.tolist():
            further = reach[s:e] <= e
            reach[s:e][further], known[s:e][further] = e, p
    start, stop, period = np.concatenate(found, axis=1)
    # A stretch also has all multiples of its smallest period.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    smallest = np.ones(len(start), dtype=bool)
    smallest[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[smallest], stop[smallest], period[smallest]
    order = np.lexsort((period, start))
    owner = text_at[start]
    return np.stack([owner, start - ends[owner] - owner, stop - start, period], axis=1)[order]


def _runs_of(texts: pa.Array, min_length: int) -> pa.Array:
    words = split_words(texts, NOT_BLANK)
    runs = find_runs(words.codes, words.ends, min_length)
    owner, start, length, period = runs.T
    # Words after a run's first period repeat it.
    edges = np.zeros(len(words.codes) + 1, dtype=np.int64)
    np.add.at(edges, words.ends[owner] + start + period, 1)
    np.add.at(edges, words.ends[owner] + start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    left = words.distinct.cast(pa.binary()).take(pa.array(words.codes[kept]))
    left = pa.ListArray.from_arrays(pa.array(before[words.ends], type=pa.int32()), left)
    found = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], names=["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(words.ends)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), type=pa.int32()), found),
            pc.binary_join(left, b" ").cast(pa.string()),
        ],
        names=["n_words", "runs", "collapsed"],
    )


def periodic_runs(text: Column, min_length: int = 12) -> Column:
    """What repeats in ``text``: a struct of :data:`RUNS`.

    Words are runs of characters other than ASCII white space, numbered from 0.
    ``runs`` lists each longest stretch of at least ``min_length`` words that repeats
    its first ``period`` words at least once more, by start and period. ``collapsed``
    has the words that are left if each run keeps its first period only, joined by
    single spaces. A null text counts as an empty one: no words, no runs.
    """

    @F.arrow_udf(RUNS)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_parts(batches, lambda texts: _runs_of(texts, min_length))

    return of(text)
