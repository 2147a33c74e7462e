"""The operators applied to whole tables, one function ``(spark, data_dir)`` per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm import (
    collocations, packing, passages, quality, repeats, secret_scan, simhash, source_mix, text_model, token_files, vectors,
)
from tabfit.workspace import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from the labels of four fifths of them."""
    docs = table(spark, data_dir, "documents")
    votes = quality.fit_quality(docs, table(spark, data_dir, "labels"), ~held_out(5))
    scored = quality.score_quality(docs, votes)
    return scored.select(
        "doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def tokenizer_file() -> str:
    """``word_bpe_49k.json`` in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 4,096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer or tokenizer_file(), with_ids=False)


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to compressed files, read them back and list the documents."""
    path = fresh_path(spark, "tokens", "documents")
    token_files.write_tokens(table(spark, data_dir, "documents"), tokenizer or tokenizer_file(), path)
    return token_files.read_documents(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, access keys and other secrets."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_base = F.filter("spans", lambda s: s["kind"].isin(base))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc.doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of_base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mixed = source_mix.mix_sources(table(spark, data_dir, "documents"))
    taken = F.col("copies") * F.col("size") + F.col("part")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return vectors.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.98 or more."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occurred earlier."""
    return repeats.without_repeats(table(spark, data_dir, "documents")).drop("kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that nearly repeat one in an earlier document."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most strongly associated phrases of each language."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under models trained on nine tenths of them."""
    return text_model.score_texts(table(spark, data_dir, "documents"), held_out(10))
