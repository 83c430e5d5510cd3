import numpy as np
from pyspark.sql import functions as F

from loadgrid.llm import language, url_filter
from loadgrid.llm.url_filter import UrlRule


def test_gradients_match_differences():
    net = language.ByteGRU(["a", "b", "c"], hidden=4, window=12)
    for name in ("inputs", "state", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    rng = np.random.default_rng(0)
    x, y = rng.integers(97, 103, (5, 12), dtype=np.uint8), rng.integers(0, 3, 5)
    _, grads = net.gradients(x, y)
    for w, g in zip((net.inputs, net.state, net.out, net.bias), grads):
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        old, step = w[at], 1e-2
        w[at] = old + step
        up = net.gradients(x, y)[0]
        w[at] = old - step
        down = net.gradients(x, y)[0]
        w[at] = old
        assert abs((up - down) / (2 * step) - g[at]) < 0.02 * abs(g[at]) + 1e-5


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 4 == 1
    net = language.train(docs.where(~held_out))
    r = docs.where(held_out).select(F.avg((language.language_of(F.col("text"), net)["lang"] == F.col("lang")).cast("int"))).first()
    assert r[0] >= 0.95


def test_texts_without_letters(spark):
    net = language.ByteGRU(["en", "fr"])
    rows = spark.createDataFrame([(None,), ("",), ("12 !?",), ("é",), ("x" * 1000,)], "text string")
    got = [r[0] for r in rows.select(language.language_of(F.col("text"), net)).collect()]
    assert [r.lang for r in got[:3]] == ["und"] * 3 and all(r.lang != "und" and 0 <= r.score <= 1 for r in got[3:])
    assert language.train(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_training_rows_of_sparse_and_rare_languages(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language.ByteGRU, "fit", lambda net, texts, labels: seen.extend(labels) or net)
    lang = F.expr("case when id = 7 then 'fi' when id % 100 = 0 then 'en' when id % 100 = 1 then 'fr' end")
    rows = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), lang.alias("lang"))
    assert language.train(rows, max_rows=1001).labels == ["en", "fi", "fr"]
    assert [seen.count(k) for k in ("en", "fi", "fr")] == [500, 1, 500]


RULES = [UrlRule("net", "/", False), UrlRule("example.net", "/en/", True), UrlRule("example.com", "/de/", False), UrlRule("org", "/fr/", True)]


def test_url_verdicts(spark):
    link = '<html><LINK href="{}" rel="canonical"><p>'
    rows = [
        (1, "https://a.Example.NET/en/1?x=1", "", "example.net/en/", "allow"),
        (2, "http://x.net/a", "", "net/", "block"),
        (3, "http://x.net", "", None, "allow"),
        (4, "http://shop.test/1", link.format("http://example.com/de/7"), None, "block"),
        (5, "http://shop.test/2", link.format("/1"), None, "block"),
        (6, "http://other.test/", '<meta http-equiv="refresh" content="0; url=http://b.org/fr/9">', None, "allow"),
        (7, "http://spam.net/x", link.format("http://b.org/fr/9"), "net/", "block"),
        (8, "http://third.test/x", link.format("http://spam.net/x"), None, "allow"),
        (9, None, None, None, "allow"),
        (10, "no scheme/de/", "", None, "allow"),
        (11, "http://notexample.com/de/", "", None, "allow"),
        (11, "http://notexample.com/de/", "", None, "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    got = url_filter.judge_urls(pages, RULES, url_filter.page_links(pages)).orderBy("page_id").collect()
    assert [(r.page_id, r.rule, r.verdict) for r in got] == [(r[0], r[3], r[4]) for r in rows]
    assert got[0].host == "a.example.net" and got[0].path == "/en/1" and got[8].host == got[8].path == "" and got[9].host == ""


def test_links_are_resolved_against_the_page(spark):
    cases = [
        ("http://a.test/x/y?q=1", "index.html", "http://a.test/x/index.html"),
        ("http://a.test", "index.html", "http://a.test/index.html"),
        ("https://a.test/x/y", "//b.test/z", "https://b.test/z"),
        ("http://a.test/x/y", "/z?k=1", "http://a.test/z?k=1"),
        ("http://a.test/x/y?q=1", "?q=2", "http://a.test/x/y?q=2"),
        ("http://a.test/x/y?q=1", "#top", "http://a.test/x/y?q=1"),
        ("http://a.test/x/y/z", "../../../v/./w/..?k=../1", "http://a.test/v/?k=../1"),
        ("http://a.test/x", "HTTP://b.test/y", "HTTP://b.test/y"),
        ("http://a.test/x", "javascript:void(0)", None),
        ("no scheme", "index.html", None),
    ]
    rows = spark.createDataFrame(cases, "url string, link string, want string")
    got = rows.select("want", url_filter.resolved(F.col("link"), F.col("url")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_relative_links_stay_on_their_site(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://b.org/fr/1", link.format("index.html"), "allow"),
        (2, "http://shop.test/1", link.format("index.html"), "block"),
        (3, "http://shop.test/2", link.format("//b.org/fr/7"), "allow"),
        (4, "http://shop.test/3", '<base href="http://b.org/fr/">' + link.format("8"), "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    got = url_filter.judge_urls(pages, RULES, url_filter.page_links(pages), default_allow=False).orderBy("page_id").collect()
    assert [r.verdict for r in got] == [r[3] for r in rows]


def test_rules_fit_link_targets_that_end_in_a_slash(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://shop.test/1", link.format("http://spam.net/"), "block"),
        (2, "http://shop.test/2", link.format("http://example.com/de/"), "block"),
        (3, "http://example.com/de", link.format("/de/"), "block"),
        (4, "http://shop.test/4", link.format("http://example.com/en/"), "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    got = url_filter.judge_urls(pages, RULES, url_filter.page_links(pages)).orderBy("page_id").collect()
    assert [r.verdict for r in got] == [r[3] for r in rows]
