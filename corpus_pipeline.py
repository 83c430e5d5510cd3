"""From crawled documents to packed training sequences, in five stages.

Each stage is ``(spark, docs, tables_dir) -> DataFrame`` and works on all that the
one before it kept. :func:`run` writes every stage's result to shared storage and
reads it back, so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgrid.llm import jobs, mixing, packing, quality_rules, secret_scan, simhash
from loadgrid.llm.common import read_table, stored


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove bad lines, and documents that fail the quality rules."""
    return quality_rules.clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that each source has its share, in random order."""
    return mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS, keep_others=True).select(*[f"`{c}`" for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and lay the documents out in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("secrets", redact),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
