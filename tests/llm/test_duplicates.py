import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash

from loadgrid.llm import simhash, vector_links
from loadgrid.llm.components import connected_components


def roots_of(nodes, links):
    """Smallest node reachable from each."""
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_paths_and_stars(spark):
    rng = random.Random(1)
    path = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)]
    some = [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    edges = [*path, *star, *some, (7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = roots_of({x for e in edges for x in e if x is not None}, [e for e in edges if e[0] is not None])
    assert got == {n: r for n, r in want.items() if n != r}


def plain_simhash(text):
    ws = (text or "").encode().lower().split()
    shingles = [b" ".join(ws[i : i + 3]) for i in range(max(1, len(ws) - 2))] if ws else []
    hs = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hs) > len(hs))


@pytest.mark.parametrize("long_list", [2, 64])
def test_fingerprint_links_equal_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            x = centre
            for _ in range(rng.randint(0, 5)):
                x ^= 1 << rng.randrange(64)
            prints.add(simhash._signed(x))
    close = [(a, b) for a in prints for b in prints if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    edges = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    assert {(min(e), max(e)) for e in edges} <= {(min(e), max(e)) for e in close}
    assert roots_of(prints, edges) == roots_of(prints, close)


def vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 24))
    near = base[:60] + rng.normal(size=(60, 24)) * 0.25  # some above a cosine of 0.9, some below
    group = base[0] + rng.normal(size=(80, 24)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, group]))]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [], [1.0, 2.0], [2.0, 4.0]]
    copies = [(2000 + i, rows[5][1]) for i in range(4)]
    return [*rows, *copies, *[(1000 + i, v) for i, v in enumerate(odd)]]


@pytest.mark.parametrize("block", [32, 512])
def test_vector_links_reach_recall(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rows = vectors()
    usable = {i: np.array(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = [
        (a, b) for a, x in usable.items() for b, y in usable.items()
        if a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9
    ]
    count = defaultdict(int)
    for a, _ in links:
        count[a] += 1
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert all(r.n_links <= count[k] for k, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.97 * len(links)
    root = roots_of(got, links)
    assert sum(r.component_id == root[k] for k, r in got.items()) >= 0.97 * len(got)
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vector_links_reach_recall_in_a_large_table(spark, scratch):
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    far = unit(rng.normal(size=(98_000, 64)))
    side = rng.normal(size=(2000, 64))
    side = unit(side - (side * far[:2000]).sum(axis=1, keepdims=True) * far[:2000])
    x = np.concatenate([far, 0.901 * far[:2000] + (1 - 0.901**2) ** 0.5 * side])
    asked = np.arange(98_000, 100_000)
    links = np.concatenate([(x[part] @ x.T >= 0.9).sum(axis=1) - 1 for part in np.split(asked, 10)])
    assert links.sum() >= 2000
    pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": list(x)}).to_parquet(f"{scratch}/vectors.parquet")
    got = vector_links.link_vectors(spark.read.parquet(scratch)).where("vec_id >= 98000").orderBy("vec_id").toPandas()
    assert (got["n_links"].to_numpy() <= links).all()
    assert got["n_links"].sum() >= 0.995 * links.sum()
    assert (got["component_id"] == got["vec_id"] - 98_000).mean() >= 0.995


def test_one_of_each_group_stays_on_a_table_with_clashing_names(spark):
    rows = [(3, "a b c d", 1, 2, 3, 4), (1, "a b c d", 1, 2, 3, 4), (2, "quite another text here", 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, k_id int, k_hash int, fp int, component int")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [1, 2]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
