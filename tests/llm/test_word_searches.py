"""Runs, benchmark passages and importance draws against plain versions on small invented rows."""

import math
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from loadgrid.llm import contamination, importance, periodic_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_runs(words, min_length):
    """Start, length and period of all runs, by comparing the words at every distance."""
    periods = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_length, 2 * q):
                periods.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((s, e - s, q) for (s, e), q in periods.items())


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_equal_those_found_word_by_word(min_length):
    rng = random.Random(min_length)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(0, 4)):
            block = [rng.randint(0, 3) for _ in range(rng.randint(1, 20))]
            noise = [rng.randint(0, rng.choice([1, 30])) for _ in range(rng.randint(0, 60))]
            texts.append([*noise, *(block * rng.randint(0, 5))[: rng.randint(0, 90)], *noise[:7]])
        ends = np.cumsum([0, *map(len, texts)])
        got = periodic_runs.find_runs(np.array(sum(texts, []), dtype=np.int32), ends, min_length)
        want = [(i, *r) for i, t in enumerate(texts) for r in sorted(plain_runs(t, min_length), key=lambda r: (r[0], r[2]))]
        assert [tuple(r) for r in got.tolist()] == want


def plain_passages(text, items, window):
    words, hit, found = lower_words(text), set(), set()
    for item, passage in items:
        passage = lower_words(passage)
        size = min(window, len(passage))
        for a in range(len(passage) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == passage[a : a + size]:
                    hit |= set(range(b, b + size))
                    found |= {item} - {None}
    return len(words), hit, found


def test_phrases_equal_those_found_word_by_word():
    rng = random.Random(2)
    for _ in range(300):
        vocabulary = ["a", "B", "c", "é", "d1", "zz", "É"][: rng.randint(1, 7)]
        text = lambda n: None if rng.random() < 0.05 else "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "\x00"]) for _ in range(rng.randint(0, n)))
        texts, items = [text(60) for _ in range(rng.randint(0, 5))], [(str(i), text(15)) for i in range(rng.randint(0, 4))]
        window = rng.choice([3, 5, 10])
        ids, passages = (pa.array([x[i] for x in items], pa.string()) for i in (0, 1))
        got = contamination.find_phrases(pa.array(texts, pa.string()), contamination.phrases_of(ids, passages, window)).to_pylist()
        for t, r in zip(texts, got, strict=True):
            hit = {i for s in r["spans"] for i in range(s["start"], s["stop"])}
            assert (r["n_words"], hit, set(r["items"])) == plain_passages(t, items, window)


def plain_draw(docs, target, percent, min_words, buckets, seed):
    def hashed(text):
        words = [w.encode() for w in lower_words(text)]
        return len(words), [zlib.crc32(f) % buckets for f in [*words, *(a + b" " + b for a, b in zip(words, words[1:]))]]

    rows = [(i, *hashed(t)) for i, t in docs]
    s, t = (np.bincount([b for fs in side for b in fs], minlength=buckets) for side in ([r[2] for r in rows], [hashed(x)[1] for x in target]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.sum() + buckets) / ((s[b] + 1) * (t.sum() + buckets)))) for b in range(buckets)]
    scored = []
    for i, n, fs in rows:
        weight = sum(gain[b] for b in fs) // max(len(fs), 1)
        h = int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in scored if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    ranks = [*range(1, percent * len(order) // 100 + 1)]
    drawn = [(*r[:1], *r[2:], k) for r, k in zip(order, ranks)]
    rest = [*order[len(ranks) :], *(r for r in scored if r[1] < min_words)]
    return sorted([*drawn, *((*r[:1], *r[2:], None) for r in rest)], key=str)


def test_draw_from_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_by_importance(empty, empty, 25).count() == 0
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert importance.draw_by_importance(one, empty, 100).first().draw.rank == 1
