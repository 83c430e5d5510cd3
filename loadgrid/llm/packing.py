"""Sum-of-squares packing of tokenized documents into fixed training windows.

Every partition packs its own documents as they come, so nothing is shuffled. A
document goes to the fill level that minimises the sum, over levels, of the squared
count of windows open there; this keeps all levels in supply, so that later documents
find an exact fit. Memory holds a batch, the level array and at most :data:`MAX_OPEN`
part-filled windows: a document that would open one more is cut to complete a window
of the commonest level, which lowers the sum of squares most. What is still open at
the end is poured together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loadgrid.llm.tokens import word_encoder

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
# Sequence ids count up from this multiple of the partition's number.
PARTITION_IDS = 1 << 36
# At the end, windows filled to less than this share are poured together.
FULL_ENOUGH = 0.98
# Part-filled windows that a task holds at most.
MAX_OPEN = 128
# Pieces that leave a task at once.
BATCH_PIECES = 1000


class LevelPacker:
    """Places items of 1 to ``window`` tokens into windows of that size, with at most ``max_open`` part-filled."""

    def __init__(self, window: int, first_id: int = 0, max_open: int | None = None):
        self.window, self.next_id, self.max_open, self.n_open = window, first_id, max_open, 0
        self.counts = np.zeros(window + 1, dtype=np.int64)  # open windows at each fill level
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def share(self, size: int) -> int:
        """How many tokens of an item to place next: all, unless they would open one window too many."""
        w = self.window
        if size == w or self.max_open is None or self.n_open < self.max_open or self.counts[1 : w + 1 - size].any():
            return size
        fuller = self.counts[w + 1 - size : w]
        return size - 1 - int(np.argmax(fuller))

    def place(self, size: int) -> tuple[int, int]:
        """The window's id and the offset in it for an item of ``size`` tokens."""
        w = self.window
        full = self.max_open is not None and self.n_open >= self.max_open
        if size == w:
            level = 0
        else:
            # Moving a window from level h to h + size changes the sum of squares by
            # 2 * (N[h + size] - N[h]) + 2; full and empty windows don't count.
            counts = self.counts
            change = 2 * (counts[size:] - counts[: w + 1 - size]) + 2
            change[0] = 2 * counts[size] + 1 if not full else np.iinfo(np.int64).max
            change[-1] = 1 - 2 * counts[w - size]
            change[1:][counts[1 : w + 1 - size] == 0] = np.iinfo(np.int64).max
            # Of equal changes the fullest window wins.
            level = len(change) - 1 - int(np.argmin(change[::-1]))
        self.n_open += (level + size < w) - (level > 0)
        if level:
            self.counts[level] -= 1
            window_id = self.open[level].pop()
        else:
            window_id, self.next_id = self.next_id, self.next_id + 1
        if level + size < w:
            self.counts[level + size] += 1
            self.open[level + size].append(window_id)
        return window_id, level


def _pour(pieces: list[tuple], window: int, next_id: int) -> Iterator[tuple]:
    """Lay pieces end to end in new windows, cutting them where a window is full."""
    offset = 0
    for doc, start, length, total, _, _, ids in pieces:
        at = 0
        while at < length:
            size = min(length - at, window - offset)
            yield doc, start + at, size, total, next_id, offset, ids[4 * at : 4 * (at + size)]
            at, offset = at + size, offset + size
            if offset == window:
                next_id, offset = next_id + 1, 0


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, leading_space: bool = False
) -> DataFrame:
    """Pieces of documents with their place in a training sequence.

    Columns: :data:`PIECES`. ``ids`` holds the piece's ids as little-endian
    unsigned 32-bit integers; ``sequence_id`` and ``offset`` say where they go, and
    ``start`` how many ids of the document come before. A document, with ``end_id``
    after it, is cut where it is longer than ``window``: into whole windows and a
    rest; it is cut otherwise only to complete a window when too many are open, and
    where a partition's last, part-filled windows are poured together. A null or
    empty text is just ``end_id``. Repeated rows are packed each.
    """
    names = [c.split()[0] for c in PIECES.split(", ")]
    types = [pa.binary() if n == "ids" else pa.int64() for n in names]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, leading_space)
        packer = LevelPacker(window, TaskContext.get().partitionId() * PARTITION_IDS, MAX_OPEN)
        open_windows: dict[int, list[tuple]] = {}
        done = []
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                ids = np.append(ids, ids.dtype.type(end_id)).astype("<u4")
                start = 0
                while start < len(ids):
                    piece = ids[start : start + packer.share(min(window, len(ids) - start))]
                    window_id, offset = packer.place(len(piece))
                    row = (doc, start, len(piece), len(ids), window_id, offset, piece.tobytes())
                    if offset + len(piece) == window:
                        done += [*open_windows.pop(window_id, []), row]
                    else:
                        open_windows.setdefault(window_id, []).append(row)
                    start += len(piece)
                if len(done) >= BATCH_PIECES:
                    yield batch_of(done)
                    done = []
        yield batch_of(done)
        filled = lambda rows: rows[-1][5] + rows[-1][2]
        last = sorted(open_windows.values(), key=filled, reverse=True)
        kept = [r for rows in last if filled(rows) >= FULL_ENOUGH * window for r in rows]
        rest = [r for rows in last if filled(rows) < FULL_ENOUGH * window for r in rows]
        yield batch_of([*kept, *_pour(rest, window, packer.next_id)])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
