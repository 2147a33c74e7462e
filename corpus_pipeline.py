"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the session's shared work folder and reads it back,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm import packing, quality, secret_scan, simhash, source_mix
from tabfit.llm.jobs import held_out, table
from tabfit.llm.scratch import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly good ones."""
    votes = quality.fit_quality(docs, table(spark, sf_dir, "labels"), ~held_out(5))
    return quality.good_documents(docs, votes, least=0.3)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.distinct_documents(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    found = secret_scan.find_secrets(docs)
    clean = secret_scan.masked(F.col("doc.text"), F.col("spans"))
    return found.select(F.col("doc").withField("text", clean).withField("n_chars", F.length(clean)).alias("doc")).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, whole if it takes half of one or more."""
    mixed = source_mix.mix_sources(docs).withColumn("copies", F.expr("copies + int(part > 0 and 2 * part >= size)")).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training, as one row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("secrets", mask_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{i}")
        if i > 1:
            scratch.drop(f"stage-{i - 2}")
    return docs
