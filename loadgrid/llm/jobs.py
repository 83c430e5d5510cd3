"""Training-data jobs over a folder of tables (``documents``, ``embeddings``, ``pages``).

Each takes a session and the folder and returns one row per input row (or per copy,
or piece) with what the operator decided, in numbers and digests that are easy to
compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgrid.llm import (
    contamination, importance, language, mixing, packing, periodic_runs, quality_rules, secret_scan, sharding, simhash, token_files,
    url_filter, vector_links,
)
from loadgrid.llm.common import new_folder, read_table, stored

# Shares of the training mixture; other sources, and rows without one, keep their size.
SOURCE_WEIGHTS = {"src0": 0.24} | {f"src{i}": 0.04 for i in range(1, 20)}
SHARDS = 40
ADDED_SHARDS = 8  # of these, added to a map that was made without them
URL_RULES = [
    url_filter.UrlRule("net", "/", allow=False),
    url_filter.UrlRule("example.net", "/en/", allow=True),
    url_filter.UrlRule("example.com", "/de/", allow=False),
    url_filter.UrlRule("org", "/fr/", allow=True),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.document_measures(docs, shared=quality_rules.shared_lines(docs)).select(
        "doc_id",
        *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share")],
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    net = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), net).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the near-duplicate component it is in."""
    rows = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that each source has its share, in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, keep_others=True)


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each embedding at a cosine of 0.9 or more, and its component."""
    out = vector_links.link_vectors(read_table(spark, tables_dir, "embeddings"), 0.9)
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that fits each page's url, and whether the page is allowed."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.page_links(pages)).drop("url")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token ids to compact files and lists what reading them gives."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of each document, with shards near equal in bytes.

    A map for fewer shards is stored first and then edited, as when shards are added
    to a running store: slots that fit stay where they were.
    """
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows, key = stored(rows, "document-sizes"), ["doc_id", "text_crc32"]
    sizes = sharding.slot_sizes(rows, sharding.slot_of(*key), F.col("size"))
    path = new_folder(spark, "slot-maps")
    sharding.save_map(spark, path, 1, sharding.balance(sizes, SHARDS - ADDED_SHARDS), sizes)
    placed = sharding.place_rows(rows, sharding.grow_map(spark, path, 1, sizes, SHARDS), key)
    return placed.select(
        *rows.columns, F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.log_ratios(secret_scan.labelled_samples(docs)))
    count = lambda k: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{secret_scan.KINDS[k]}") for k in range(3)],
        F.sha2(secret_scan.span_text(F.col("known")), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"),
    )


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn for their likeness to the benchmark texts."""
    docs, target = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    rows = importance.draw_by_importance(docs.select("doc_id", "text"), target, percent=25, columns=["doc_id"])
    return rows.select("doc_id", "draw.*")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: how many, the longest, and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    rows = found.withColumn("longest", longest)
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"longest.{c}").alias(c) for c in ("start", "length", "period")],
        F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and from which items."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = contamination.find_contamination(docs.select("doc_id", "text"), benchmark).select("doc_id", "found.*")
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    rows = found.withColumn("n_hit", covered)
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
