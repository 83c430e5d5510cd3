"""An FM-index over word numbers: which phrases a text holds, and where.

The suffixes of the text are sorted; the word before each of them, in that order,
is kept in a wavelet matrix, whose ranks narrow a phrase's range of suffixes from
its last word to its first. Only every so many suffixes keep their position; from
the others, the text is walked back to one that does.
"""

from __future__ import annotations

import numpy as np

# One text position in so many is kept.
SAMPLED = 8


class BitRanks:
    """A row of bits that tells how many are set before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletMatrix:
    """Numbers that can be read and counted by position, one row of bits for each binary digit."""

    def __init__(self, numbers: np.ndarray, distinct: int):
        self.levels = []
        for shift in range(max(distinct - 1, 1).bit_length() - 1, -1, -1):
            bits = (numbers >> shift) & 1 == 1
            self.levels.append((shift, BitRanks(bits), int(len(bits) - bits.sum())))
            numbers = np.concatenate([numbers[~bits], numbers[bits]])
        self.first = self._down(np.arange(distinct), np.zeros(distinct, dtype=np.int64))

    def _down(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where((number >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``number`` stands before position ``at``."""
        return self._down(number, at) - self.first[number]

    def get(self, at: np.ndarray) -> np.ndarray:
        number = np.zeros(len(at), dtype=np.int64)
        for shift, bits, zeros in self.levels:
            one, ones = bits.get(at), bits.rank(at)
            number |= one.astype(np.int64) << shift
            at = np.where(one, zeros + ones, at - ones)
        return number


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order; every 0 in it is a break.

    Suffixes count up to their first break, and earlier breaks are smaller. Sorting
    looks at 1, 2, 4, ... words; only suffixes that are still tied are sorted again.
    """
    n = len(text)
    key = np.where(text == 0, np.arange(n) - n, text)
    order = np.argsort(key, kind="stable")
    rank, tied, reach = np.empty(n, dtype=np.int64), order, 1
    base, second = np.zeros(n, dtype=np.int64), key[order]
    while True:
        # `tied` lies in order of (base, second): a group's rank is the place of its first suffix.
        group = np.ones(len(tied), dtype=bool)
        group[1:] = (base[1:] != base[:-1]) | (second[1:] != second[:-1])
        of_base = np.ones(len(tied), dtype=bool)
        of_base[1:] = base[1:] != base[:-1]
        at = np.arange(len(tied))
        new = base + np.maximum.accumulate(np.where(group, at, 0)) - np.maximum.accumulate(np.where(of_base, at, 0))
        rank[tied] = new
        alone = group & np.append(group[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
        base, second = rank[tied], rank[tied + reach]
        order = np.argsort(base * n + second, kind="stable")
        tied, base, second, reach = tied[order], base[order], second[order], 2 * reach
    out = np.empty(n, dtype=np.int64)
    out[rank] = np.arange(n)
    return out


class WordIndex:
    """The index of one text of word numbers from 1 to ``distinct``, with a 0 after each stretch."""

    def __init__(self, text: np.ndarray, distinct: int):
        suffixes = sorted_suffixes(text)
        self.size = len(text)
        self.before = WaveletMatrix(text[suffixes - 1], distinct + 1)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=distinct + 1))])
        # The walk back never crosses a break.
        kept = (suffixes % SAMPLED == 0) | (text[suffixes - 1] == 0)
        self.kept, self.positions = BitRanks(kept), suffixes[kept]

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of ``phrases``, of which the last ``sizes`` words count."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size)
        live, width = np.arange(len(phrases)), phrases.shape[1]
        for i in range(width):
            live = live[(high[live] > low[live]) & (sizes[live] > i)]
            if not live.size:
                break
            word = phrases[live, width - 1 - i]
            ends = self.before.rank(np.tile(word, 2), np.concatenate([low[live], high[live]]))
            low[live], high[live] = self.smaller[word] + ends.reshape(2, -1)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes at ``rows`` of the sorted order."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        live = np.arange(len(rows))
        while (live := live[~self.kept.get(rows[live])]).size:
            word = self.before.get(rows[live])
            rows[live] = self.smaller[word] + self.before.rank(word, rows[live])
            steps[live] += 1
        return self.positions[self.kept.rank(rows)] + steps
