"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings it to its share. A document's
number of copies is the value of a Poisson distribution with that mean at a
uniform number taken from the document's hash, so it never depends on order or
partitions and a rerun gives the same mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgrid.llm.common import free_name

# Larger means are drawn as sums of Poisson numbers with at most this mean.
LARGEST_MEAN = 32.0


def repetition_rates(
    docs: DataFrame, weights: dict[str, float], epochs: float = 1.0, keep_others: bool = False
) -> tuple[dict[str, float], float]:
    """The mean repetitions of each source in ``weights``, and of all others.

    Weights are shares of the mixture's characters; the sources that aren't named
    share the rest in proportion to their size. The mixture has ``epochs`` times the
    characters of ``docs``. A source without text gets rate 0.

    With ``keep_others``, sources that aren't named are repeated ``epochs`` times,
    and the weights divide the others' characters in proportion.
    """
    if min(weights.values(), default=0) < 0 or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must not be negative and add up to 1 at most")
    named = F.when(F.col("source").isin(list(weights)), F.col("source"))
    sizes = {r.s: r.n or 0 for r in docs.groupBy(named.alias("s")).agg(F.sum(F.length("text")).alias("n")).collect()}
    rest = max(0.0, 1 - sum(weights.values()))
    rate = lambda share, size: share * total / size if size else 0.0
    if keep_others:
        named = [s for s in weights if sizes.get(s)]
        total = epochs * sum(sizes[s] for s in named) / max(sum(weights[s] for s in named), 1e-300)
        return {s: rate(w, sizes.get(s, 0)) for s, w in weights.items()}, epochs
    total = epochs * sum(sizes.values())
    return {s: rate(w, sizes.get(s, 0)) for s, w in weights.items()}, rate(rest, sizes.get(None, 0))


def poisson(mean: float, *key: Column, seed: int = 0) -> Column:
    """A Poisson number for ``key``: the distribution inverted at the key's hash."""
    parts = max(1, math.ceil(mean / LARGEST_MEAN))
    part = mean / parts
    term = total = math.exp(-part)
    below = []
    while term > 1e-17 or len(below) < part:
        below.append(total)
        term *= part / (len(below))
        total += term
    table = F.split(F.lit(",".join(map(repr, below))), ",").cast("array<double>")

    def draw(i: Column) -> Column:
        u = F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed), i), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(table, lambda p: p <= u))

    return F.aggregate(F.sequence(F.lit(1), F.lit(parts)), F.lit(0), lambda n, i: n + draw(i))


def mix_sources(
    docs: DataFrame, weights: dict[str, float], epochs: float = 1.0, seed: int = 0, keep_others: bool = False
) -> DataFrame:
    """``docs`` repeated to the target ``weights`` and shuffled, with the number of each copy.

    The last column, ``copy`` (lengthened where taken), counts a document's copies
    from 0. A document may get none. Rows without a source belong to the sources
    that aren't named; equal rows get equally many copies. See :func:`repetition_rates`
    for ``keep_others``.
    """
    rates, others = repetition_rates(docs, weights, epochs, keep_others)
    key = [F.col("doc_id"), F.xxhash64("text")]
    copies = poisson(others, *key, seed=seed)
    for source, rate in rates.items():
        copies = F.when(F.col("source") == source, poisson(rate, *key, seed=seed)).otherwise(copies)
    copy, place = free_name(docs, "copy"), free_name(docs, "place")
    out = docs.select("*", F.explode(F.sequence(F.lit(0), copies)).alias(copy)).where(F.col(f"`{copy}`") > 0)
    out = out.withColumn(copy, F.col(f"`{copy}`") - 1)
    out = out.withColumn(place, F.xxhash64(*key, F.col(f"`{copy}`"), F.lit(~seed)))
    return out.repartition(F.col(place)).sortWithinPartitions(place).drop(place)
