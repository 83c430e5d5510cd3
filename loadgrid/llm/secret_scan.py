"""Secrets in texts: known forms, and strings that look random.

Known forms are patterns (assignments to secret names, access keys, long hex
runs). Other long tokens are scored by two character Markov models, one of random
strings and one of ordinary identifiers and words; the log-likelihood ratio
decides. Only DataFrame functions: models are counts made by Spark, and scoring is
a table lookup per pair of characters.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgrid.llm.common import free_name, hashed_sample

# The value of an assignment, its second group, must be this long.
MIN_VALUE = 6
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

# What the models tell apart; every other character counts as one more symbol.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
SYMBOLS = len(ALPHABET) + 1
# Tokens that are scored, and the ratio (in nats for each pair of characters) from which one is a secret.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
MIN_RATIO = 0.5

SPANS = "array<struct<start:int,kind:int,end:int>>"
# Neighbours in an array that one lambda goes through.
BLOCK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where lambdas in ``use`` refer to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(items: Column, use: Callable[[Column, Column], Column]) -> Column:
    """An array of ``use(block, number)`` for every :data:`BLOCK` neighbours in ``items``.

    A lambda that gathers results copies what it has at every step, so it must not
    go through a long array at once.
    """
    numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / BLOCK).cast("int"))
    return F.transform(numbers, lambda i: use(F.slice(items, i * BLOCK + 1, BLOCK), i))


def spans_of(
    text: Column, pattern: str, kind: int, group: int = 0, passes: Callable[[Column], Column] = lambda x: F.lit(True)
) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches whose ``group`` passes.

    Positions count code points; the end is exclusive. ``split`` finds the same
    matches as ``regexp_extract_all`` and gives the text between them.
    """
    none = F.array().cast(SPANS)
    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    parts = F.arrays_zip(F.split(text, pattern, -1), found(0), found(group))
    length = lambda part: F.length(part["0"]) + F.coalesce(F.length(part["1"]), F.lit(0))
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda n, x: n + x)

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        good = part["1"].isNotNull() & passes(part["2"])
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def walked(parts: Column, sizes: Column) -> Column:
        start = lambda i: F.struct(total(F.slice(sizes, 1, i)).alias("at"), none.alias("spans"))
        return F.flatten(_blocks(parts, lambda block, i: F.aggregate(block, start(i), step, lambda done: done["spans"])))

    sizes = lambda parts: _blocks(parts, lambda block, i: total(F.transform(block, length)))
    spans = _once(parts, lambda p: _once(sizes(p), lambda n: walked(p, n)))
    return F.when(text.rlike(pattern), spans).otherwise(none)


def apart_from(spans: Column, known: Column) -> Column:
    """Those of ``spans`` that overlap none of ``known``; ``spans`` are in order and don't overlap each other."""
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def free(block: Column, known: Column) -> Column:
        reach = F.struct(F.get(block, 0)["start"].alias("start"), F.get(block, F.size(block) - 1)["end"].alias("end"))
        near = _once(reach, lambda r: F.filter(known, lambda k: overlap(k, r)))
        return _once(near, lambda near: F.filter(block, lambda s: ~F.exists(near, lambda k: overlap(k, s))))

    return _once(known, lambda k: _once(spans, lambda all_: F.flatten(_blocks(all_, lambda block, i: _once(block, lambda b: free(b, k))))))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start and then by kind."""
    return F.array_sort(F.concat(
        spans_of(text, ASSIGN, 0, 2, lambda value: F.length(value) >= MIN_VALUE),
        spans_of(text, ACCESS, 1),
        spans_of(text, HEX, 2),
    ))


def labelled_samples(docs: DataFrame, max_docs: int = 1000) -> DataFrame:
    """Training strings ``(value, secret)`` from two bounded samples of documents.

    Secrets are the values in known forms; ordinary strings are all other tokens of
    four characters or more. Each sample has the ``max_docs`` documents with the
    smallest hashes.
    """
    known = "|".join((ASSIGN, ACCESS, HEX))
    has = F.col("text").rlike(known)
    n, n_known = docs.agg(F.count("text"), F.count_if(has)).first()
    take = lambda rows, total: hashed_sample(rows.select("doc_id", "text"), max_docs, total, "doc_id", "text")
    values = F.transform(
        F.regexp_extract_all("text", F.lit(known), F.lit(0)), lambda m: F.regexp_extract(m, r"[A-Za-z0-9+/_-]+$", 0)
    )
    secrets = take(docs.where(has), n_known).select(F.explode(values).alias("value")).where("length(value) >= 16")
    ordinary = take(docs.where("text is not null"), n).select(
        F.explode(F.regexp_extract_all(F.regexp_replace("text", known, " "), F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value")
    )
    return secrets.withColumn("secret", F.lit(True)).union(ordinary.withColumn("secret", F.lit(False)))


def log_ratios(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """For each pair of symbols, how much likelier it is in secrets than in ordinary strings.

    Two Markov models, counted by Spark; a row per pair of symbols and label comes
    to the driver. Smoothing makes a pair that neither label has even, and without
    samples every ratio is 0.
    """
    at = lambda i: F.expr(f"instr('{ALPHABET}', substring(value, {i}, 1))")
    pairs = samples.where("length(value) > 1").select(
        "secret", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i")
    )
    counts = {True: {}, False: {}}
    for r in pairs.groupBy("secret", at("i").alias("a"), at("i + 1").alias("b")).count().collect():
        counts[r.secret][r.a, r.b] = r["count"]
    total = {k: [sum(c.get((a, b), 0) for b in range(SYMBOLS)) for a in range(SYMBOLS)] for k, c in counts.items()}

    def share(k: bool, a: int, b: int) -> float:
        return (counts[k].get((a, b), 0) + smoothing) / (total[k][a] + smoothing * SYMBOLS)

    return [math.log(share(True, a, b) / share(False, a, b)) for a in range(SYMBOLS) for b in range(SYMBOLS)]


def mean_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over a string's pairs of characters."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    symbol = lambda i: F.instr(F.lit(ALPHABET), F.substr(value, i, F.lit(1)))
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
        lambda n, i: n + F.get(table, symbol(i) * SYMBOLS + symbol(i + 1)),
    )
    return total / (F.length(value) - 1)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``docs`` with the array columns ``known`` and ``spans`` (lengthened where taken).

    Each span has a ``start``, the number of its ``kind`` in :data:`KINDS` and an
    ``end``. ``known`` has those of known forms; ``spans`` adds random-looking tokens
    that overlap none of them. A null or empty text has none.
    """
    known, spans = free_name(docs, "known"), free_name(docs, "spans")
    given = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    out = docs.withColumn(known, known_secrets(given))
    random = spans_of(given, TOKEN, 3, 0, lambda t: mean_ratio(t, ratios) >= MIN_RATIO)
    new = F.when(F.size(known) > 0, apart_from(random, F.col(known))).otherwise(random)
    return out.withColumn(spans, F.array_sort(F.concat(F.col(known), new)))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kind = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans get one."""
    piece = lambda a, b: F.substr(text, a + 1, b - a)

    def step(done: Column, s: Column) -> Column:
        new = F.concat(done["out"], piece(done["at"], s["start"]), F.lit(mark))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], new).otherwise(done["out"]).alias("out"),
        )

    walked = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda done: F.concat(done["out"], piece(done["at"], F.length(text))),
    )
    return F.when(F.size(spans) > 0, walked).otherwise(text)


def redact_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """``docs`` with secrets replaced and ``n_chars`` counted anew; no document is dropped.

    The models learn from ``samples`` (see :func:`labelled_samples`, the default).
    """
    out = find_secrets(docs, log_ratios(labelled_samples(docs) if samples is None else samples))
    name = free_name(out, "redacted")
    out = out.withColumn(name, redacted(F.col("text"), F.col(out.columns[-1])))
    new = {"text": F.col(name), "n_chars": F.length(name).cast("long")}
    return out.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])
