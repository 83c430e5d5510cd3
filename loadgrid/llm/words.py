"""Words of many texts at once, as numbers into the list of their distinct words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What each byte becomes in a word, and which bytes belong to words.
SAME = np.arange(256, dtype=np.uint8)
NOT_BLANK = ~np.isin(SAME, [32, *range(9, 14)])
LOWER = np.where((SAME >= 65) & (SAME <= 90), SAME + 32, SAME).astype(np.uint8)
# Letters, digits and all that isn't ASCII.
ALPHANUMERIC = (SAME >= 128) | np.isin(LOWER, [*range(48, 58), *range(97, 123)])
# Bytes of text that are worked on at once (a longer text goes alone).
PART_BYTES = 1 << 22


@dataclass
class Words:
    """``codes`` number the words of all texts, one text after the other, in ``distinct``.

    Text ``i`` has the words from ``ends[i]`` to ``ends[i + 1]``.
    """

    codes: np.ndarray
    distinct: pa.Array
    ends: np.ndarray


def split_words(texts: pa.Array, belongs: np.ndarray, becomes: np.ndarray = SAME) -> Words:
    """The words of ``texts``: longest runs of bytes that ``belongs`` has, each replaced by ``becomes``."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = belongs[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # Two texts lie side by side without a blank.
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[1:-1][edges]
    last[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    letters = becomes[data[inside[1:-1]]]
    at = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, np.searchsorted(starts, offsets))


def by_parts(texts: Iterator[pa.Array], work: Callable[[pa.Array], pa.Array]) -> Iterator[pa.Array]:
    """``work`` done on each array of ``texts``, a bounded number of bytes at a time."""
    for batch in texts:
        part = np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy().astype(np.int64)) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        done = [work(batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
        yield done[0] if len(done) == 1 else pa.concat_arrays(done)
