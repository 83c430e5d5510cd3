import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadgrid.llm import mixing, packing, sharding, token_files
from loadgrid.llm.common import new_folder

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def whole_ids(name, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(os.path.join(FOLDER, name)).encode(text or "", add_special_tokens=False).ids, end]


def test_documents_go_where_squares_grow_least():
    rng, packer = np.random.default_rng(0), packing.LevelPacker(64)
    fill = {}
    for s in rng.integers(1, 33, 3000):
        levels = Counter(f for f in fill.values() if f < 64)
        options = {}
        for level in [0, *levels]:
            if level + s <= 64:
                after = levels.copy()
                after[level] -= level > 0
                after[level + s] += level + s < 64
                options[level] = sum(n * n for n in after.values())
        window, offset = packer.place(int(s))
        assert fill.get(window, 0) == offset and options[offset] == min(options.values())
        fill[window] = offset + int(s)
    assert sum(fill.values()) / (64 * len(fill)) > 0.97


def test_words_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [0], [0] * 500, [2**60 - 1, 0, 5], rng.integers(0, 50257, 5000), 2 ** rng.integers(0, 59, 3000), rng.integers(0, 3, 4000)):
        ids = np.array(ids, dtype=np.int64)
        assert (token_files.unpack_words(token_files.pack_words(ids)) == ids.astype(np.uint64)).all()
    page = token_files._page(0, 0, 0, [(1, rng.integers(0, 50257, 9000)), (2, rng.integers(0, 9, 9000))])
    whole = token_files.read_ids(page["words"], page["blocks"], 0, 18000)
    for a, b in ((0, 1), (8999, 9001), (17999, 18000), (5000, 5000), (3000, 15000)):
        assert (token_files.read_ids(page["words"], page["blocks"], a, b) == whole[a:b]).all()


def test_words_start_where_the_one_before_ends():
    rng = np.random.default_rng(3)
    for n in (1, 2, 63, 64, 65, 5000):
        counts = np.minimum(rng.choice(token_files.COUNTS, n), np.arange(n, 0, -1))
        at, want = 0, []
        while at < n:
            want.append(at)
            at += int(counts[at])
        assert token_files._word_starts(counts).tolist() == want


def test_shards_are_even_and_places_have_no_gap(spark):
    rows = spark.range(20000).select("id", (F.pmod(F.xxhash64("id"), F.lit(900)) + 16).alias("size"))
    rows = rows.union(rows.where("id < 10"))
    sizes = sharding.slot_sizes(rows, sharding.slot_of(F.col("id")), F.col("size"))
    first, path = sharding.balance(sizes, 10), new_folder(spark, "slot-test")
    sharding.save_map(spark, path, 1, first, sizes)
    got = sharding.place_rows(rows, sharding.load_map(spark, path, 1), ["id"]).collect()
    load, places = Counter(), defaultdict(list)
    for r in got:
        load[r.shard] += r.size
        places[r.shard].append(r.place)
    assert max(load.values()) < 1.005 * min(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(got) == 20010
    grown = sharding.balance(sizes, 11, first)
    assert sum(sizes[s] for s in first if grown[s] != first[s]) < 0.12 * sum(sizes.values())
    assert {grown[s] for s in first if grown[s] != first[s]} >= {10}
    edited = {r.slot: r.shard for r in sharding.grow_map(spark, path, 1, sizes, 11).collect()}
    assert edited == grown and {r.slot: r.shard for r in sharding.load_map(spark, path, 1).collect()} == first


def test_mixture_has_target_shares(spark):
    docs = spark.range(30000).selectExpr(
        "id doc_id", "repeat('x', cast(10 + id % 50 as int)) text", "if(id % 3 = 0, 'big', if(id % 30 = 1, 'rare', null)) source", "1 copy"
    )
    out = mixing.mix_sources(docs, {"big": 0.1, "rare": 0.5}, epochs=2.0)
    size = {r.source: r.n for r in out.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    total = docs.agg(F.sum(F.length("text"))).first()[0]
    assert [size[k] / total / 2 for k in ("big", "rare", None)] == pytest.approx([0.1, 0.5, 0.4], rel=0.05)
    copies = out.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(out.columns[-1]).alias("top")).where("n != top + 1")
    assert copies.count() == 0
    assert mixing.mix_sources(docs.limit(0), {"big": 0.1}).count() == 0


def test_mixture_of_named_sources_keeps_the_others(spark):
    docs = spark.range(60000).selectExpr("id doc_id", "repeat('x', 20) text", "elt(1 + id % 4, 'a', 'b', 'a', null) source")
    rates, others = mixing.repetition_rates(docs, {"a": 0.25, "b": 0.5, "absent": 0.25}, 2.0, keep_others=True)
    assert rates == pytest.approx({"a": 1.0, "b": 4.0, "absent": 0.0}) and others == 2.0
    out = mixing.mix_sources(docs, {"a": 0.25, "b": 0.75}, keep_others=True)
    n = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert [n[k] for k in ("a", "b", None)] == pytest.approx([11250, 33750, 15000], rel=0.05)


@pytest.mark.parametrize("mean", [0.0, 0.3, 4.0, 90.0])
def test_poisson_moments(spark, mean):
    r = spark.range(20000).select(mixing.poisson(mean, F.col("id")).alias("k")).agg(F.avg("k"), F.var_pop("k")).first()
    assert r[0] == pytest.approx(mean, rel=0.05) and r[1] == pytest.approx(mean, rel=0.08)


def test_few_windows_stay_open_when_no_two_documents_fit_together():
    sizes, packer, fill, cut = np.random.default_rng(2).integers(1100, 1901, 5000), packing.LevelPacker(2048, max_open=64), {}, 0
    for size in sizes.tolist():
        while size:
            now = packer.share(size)
            window, offset = packer.place(now)
            assert fill.get(window, 0) == offset and offset + now <= 2048
            fill[window] = offset + now
            cut, size = cut + (now < size), size - now
        assert packer.n_open == sum(packer.counts[1:2048]) <= 64
    unfinished = sum(f for f in fill.values() if f < 2048)
    assert unfinished < 0.05 * sizes.sum() and 2048 * len(fill) < 1.02 * sizes.sum() and cut < len(sizes)


def test_places_on_tables_with_the_same_column_names(spark):
    rows = spark.createDataFrame([(i, 1, 2, 3, 4) for i in range(50)], "doc_id long, before int, earlier int, n int, slot int")
    sizes = sharding.slot_sizes(rows, sharding.slot_of(F.col("doc_id")), F.lit(1))
    path = new_folder(spark, "test-slot-maps")
    sharding.save_map(spark, path, 1, sharding.balance(sizes, 3), sizes)
    for table, n in ((rows, 50), (rows.limit(0), 0)):
        placed = sharding.place_rows(table, sharding.load_map(spark, path, 1), ["doc_id"]).collect()
        assert len(placed) == n and all((r.before, r.earlier, r.n, r.slot) == (1, 2, 3, 4) for r in placed)
        assert Counter((r.shard, r.place) for r in placed) == Counter((s, i) for s, k in Counter(r.shard for r in placed).items() for i in range(k))
