"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes in both directions and labels
every position; a document's probabilities are the mean over all its positions.
Training is backpropagation through time in numpy on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgrid.llm.common import hash_share

UNKNOWN = "und"
BATCH = 1024  # windows that are read side by side


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.tanh(np.multiply(x, 0.5, out=x), out=x)
    x *= 0.5
    x += 0.5
    return x


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


@dataclass
class ByteGRU:
    """Weights of both directions (first axis) and the labels they predict.

    ``inputs`` maps a byte to what it adds to the reset, update and candidate
    values, ``state`` does so for the hidden state; ``out`` maps both directions'
    states at a position to label scores.
    """

    labels: list[str]
    hidden: int = 12
    window: int = 128
    seed: int = 0
    inputs: np.ndarray = field(init=False)
    state: np.ndarray = field(init=False)
    out: np.ndarray = field(init=False)
    bias: np.ndarray = field(init=False)

    def __post_init__(self):
        rng, h, f = np.random.default_rng(self.seed), self.hidden, np.float32
        self.inputs = rng.normal(0, 0.3, (2, 256, 3 * h)).astype(f)
        self.inputs[..., h : 2 * h] += 1  # start out remembering
        self.state = rng.normal(0, h**-0.5, (2, h, 3 * h)).astype(f)
        self.out = rng.normal(0, 0.1, (2, h, len(self.labels))).astype(f)
        self.bias = np.zeros(len(self.labels), dtype=f)

    def _read(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States ``(time, direction, window, hidden)`` in reading order for bytes ``x`` (window, time)."""
        n, steps = x.shape
        h = self.hidden
        cols = np.stack([x.T, x[:, ::-1].T]).astype(np.intp)
        states = np.empty((steps, 2, n, h), dtype=np.float32)
        s = np.zeros((2, n, h), dtype=np.float32)
        for t in range(steps):
            from_state = s @ self.state
            new = np.empty_like(from_state)
            for d in (0, 1):
                np.take(self.inputs[d], cols[d, t], axis=0, out=new[d], mode="clip")
            gates = _sigmoid(new[..., : 2 * h] + from_state[..., : 2 * h])
            cand = gates[..., :h] * from_state[..., 2 * h :]
            cand += new[..., 2 * h :]
            np.tanh(cand, out=cand)
            if trace is not None:
                trace.append((s, gates, cand, from_state[..., 2 * h :]))
            s = np.subtract(s, cand, out=states[t])
            s *= gates[..., h:]
            s += cand
        return states

    def position_scores(self, states: np.ndarray) -> np.ndarray:
        """Label scores ``(time, window, label)`` from the states of :meth:`_read`."""
        return states[:, 0] @ self.out[0] + states[::-1, 1] @ self.out[1] + self.bias

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient for each weight."""
        h, trace = self.hidden, []
        states = self._read(x, trace)
        p = _softmax(self.position_scores(states))
        steps, n = p.shape[:2]
        rows = np.arange(n)
        loss = -float(np.log(p[:, rows, y] + 1e-9).mean())
        p[:, rows, y] -= 1
        p /= steps * n
        back = p[::-1]
        g_out = np.stack([np.einsum("tnh,tnk->hk", states[:, 0], p), np.einsum("tnh,tnk->hk", states[:, 1], back)])
        above = np.stack([p @ self.out[0].T, back @ self.out[1].T], axis=1)
        g_state, g_in = np.zeros_like(self.state), np.empty((steps, 2, n, 3 * h), dtype=np.float32)
        ds = np.zeros((2, n, h), dtype=np.float32)
        turned = self.state.transpose(0, 2, 1)
        for t in range(steps - 1, -1, -1):
            s, gates, cand, from_state = trace[t]
            reset, update = gates[..., :h], gates[..., h:]
            ds = ds + above[t]
            d_cand = ds * (1 - update) * (1 - cand * cand)
            g = g_in[t]
            g[..., :h] = d_cand * from_state * reset * (1 - reset)
            g[..., h : 2 * h] = ds * (s - cand) * update * (1 - update)
            g[..., 2 * h :] = d_cand
            to_state = g.copy()
            to_state[..., 2 * h :] *= reset
            g_state += s.transpose(0, 2, 1) @ to_state
            ds = ds * update + to_state @ turned
        g_inputs = np.zeros_like(self.inputs)
        for d, read in enumerate((x.T, x[:, ::-1].T)):
            for k in range(3 * h):
                g_inputs[d, :, k] = np.bincount(read.ravel(), weights=g_in[:, d, :, k].ravel(), minlength=256)
        return loss, [g_inputs, g_state, g_out, p.sum((0, 1))]

    def fit(self, texts: list[bytes], labels: list[str], steps: int = 500, batch: int = 128, rate: float = 0.02) -> "ByteGRU":
        """Adam on random windows, drawn evenly over the labels."""
        rng, length = np.random.default_rng(self.seed + 1), self.window // 2
        of = {k: i for i, k in enumerate(self.labels)}
        by_label = [[t for t, k in zip(texts, labels) if of[k] == i and t] for i in range(len(self.labels))]
        weights = [self.inputs, self.state, self.out, self.bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            y = rng.integers(0, len(self.labels), batch)
            x = np.full((batch, length), 32, dtype=np.uint8)
            for row, k in zip(x, y):
                if by_label[k]:
                    text = by_label[k][rng.integers(len(by_label[k]))]
                    at = rng.integers(0, max(len(text) - length, 0) + 1)
                    part = np.frombuffer(text[at : at + length], dtype=np.uint8)
                    row[: len(part)] = part
            _, grads = self.gradients(x, y)
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, g, m, v in zip(weights, grads, mean, square):
                g = g / max(norm, 1.0)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        return self

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean label probabilities over all byte positions of each text (none empty)."""
        w = self.window
        sizes = np.array([len(t) for t in texts])
        windows = -(-sizes // w)
        x = np.frombuffer(b"".join(t.ljust(k * w) for t, k in zip(texts, windows.tolist())), dtype=np.uint8).reshape(-1, w)
        ends = np.cumsum(windows)
        used = np.full(len(x), w)
        used[ends - 1] = sizes - (windows - 1) * w
        sums = np.empty((len(x), len(self.labels)))
        for at in range(0, len(x), BATCH):
            part = slice(at, at + BATCH)
            scores = self.position_scores(self._read(x[part]))
            # Labels first: numpy is slow along an axis of a few elements.
            p = np.ascontiguousarray(np.moveaxis(scores, -1, 0))
            np.exp(p - p.max(0), out=p)
            p *= (np.arange(w)[:, None] < used[part]) / p.sum(0)
            sums[part] = p.sum(1).T
        return np.add.reduceat(sums, ends - windows, axis=0) / sizes[:, None]


def rows_per_language(counts: list[int], max_rows: int) -> int:
    """The most rows that each language may give, so that all together give ``max_rows`` where they can."""
    left, most = max_rows, 1
    for i, n in enumerate(sorted(counts)):
        most = max(left // (len(counts) - i), 1)
        left -= min(n, most)
    return most


def train(sample: DataFrame, max_rows: int = 3000, excerpt: int = 1000, **network) -> ByteGRU | None:
    """Fit a network on at most ``max_rows`` rows of ``sample`` (``doc_id``, ``text``, ``lang``).

    Languages share these rows evenly, as far as they have so many, and each has one
    at least, even if that makes more than ``max_rows``. The rows with the smallest
    hashes are taken, and of each a passage of up to ``excerpt`` characters from the
    middle. Rows with a null or without a letter are left out; without any row there
    is no network (``None``).
    """
    given = sample.where(r"text is not null and lang is not null and text rlike '\\p{L}'").select("doc_id", "lang", "text")
    middle = F.greatest(F.lit(1), ((F.length("text") - excerpt) / 2).cast("int"))
    counts = given.groupBy("lang").count().collect()
    if not counts:
        return None
    most = rows_per_language([r["count"] for r in counts], max_rows)
    hashed = F.xxhash64("doc_id", "text", "lang")
    # Twice as many as needed pass this filter, so that the window sees few rows at any scale.
    shares = sample.sparkSession.createDataFrame([(r["lang"], (2 * most + 100) / r["count"]) for r in counts], "lang string, share double")
    few = given.withColumn("hash", hashed).join(F.broadcast(shares), "lang").where(hash_share(F.col("hash")) <= F.col("share"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id", "text"))
    rows = few.withColumn("place", place).where(F.col("place") <= most).orderBy("hash", "doc_id", "text", "lang").select(
        "lang", F.substr("text", middle, F.lit(excerpt)).alias("text")
    ).collect()
    net = ByteGRU(sorted({r.lang for r in rows}), **network)
    return net.fit([r.text.encode() for r in rows], [r.lang for r in rows])


def language_of(text: Column, net: ByteGRU | None) -> Column:
    """A struct of the predicted ``lang`` and the ``score`` it got (0 to 1).

    ``und`` with score 0 for a null text, one without a letter, or without a network.
    """
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return none

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
        given = texts.notna() & (texts != "")
        encoded = texts[given].str.encode("utf-8", "surrogatepass").tolist()
        if encoded:
            p = net.probabilities(encoded)
            out.loc[given, "lang"] = np.array(net.labels, dtype=object)[p.argmax(1)]
            out.loc[given, "score"] = p.max(1).clip(0, 1)
        return out

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(none)
