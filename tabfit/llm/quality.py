"""Text quality by a vote of the nearest labelled documents.

Documents become vectors of character trigrams and of how much they repeat
themselves.  A singular value decomposition of labelled examples gives a
latent space; the examples in it are small enough to send to every task, and
each document is compared with all of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIGRAMS = 1024
REPEATS = 8
WINDOW = 100
BLOCK = 1024


def term_vector(text: str) -> np.ndarray:
    """Unit vector: root shares of hashed byte trigrams, and the level of repetition.

    Repetition is the share of words that occurred before in the same window
    of ``WINDOW`` words.  A text under three bytes and without words is zero.
    """
    out = np.zeros(TRIGRAMS + REPEATS, np.float32)
    b = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(b) > 2:
        h = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) >> 22
        out[:TRIGRAMS] = np.sqrt(np.bincount(h, minlength=TRIGRAMS) / len(h))
    words = text.split()
    if words:
        distinct = sum(len(set(words[i : i + WINDOW])) for i in range(0, len(words), WINDOW))
        out[TRIGRAMS + min(REPEATS - 1, int(REPEATS * (1 - distinct / len(words))))] = 0.5
    return out / max(np.linalg.norm(out), 1e-9)


@dataclass(frozen=True)
class QualityVotes:
    """Labelled examples in latent space, and the projection into it."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int = 15
    sharpness: float = 8.0

    def latent(self, terms: np.ndarray) -> np.ndarray:
        low = terms @ self.projection
        return low / np.maximum(np.linalg.norm(low, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of similarity-weighted votes for label 1; the labels' mean if nothing is similar."""
        prior = self.labels.mean() if len(self.labels) else 0.5
        out, k = np.full(len(texts), prior), min(self.neighbours, len(self.labels))
        for at in range(0, len(texts) if k else 0, BLOCK):
            latent = self.latent(np.stack([term_vector(t) for t in texts[at : at + BLOCK]]))
            cosine = latent @ self.examples.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(float) ** self.sharpness
            total = weight.sum(axis=1)
            votes = (weight * self.labels[near]).sum(axis=1)
            out[at : at + BLOCK] = np.where(total > 0, votes / np.where(total > 0, total, 1), prior)
        return np.clip(out, 0, 1)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    use: Column,
    text: str = "text",
    key: str = "doc_id",
    label: str = "quality",
    examples: int = 4000,
    dimensions: int = 64,
) -> QualityVotes:
    """Learn from at most ``examples`` labelled documents, chosen by a hash of their key.

    ``use`` is a condition on the key column that training rows must meet.
    Rows without key or label are ignored, and keys with contradicting labels.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & use).groupBy(F.col(key).alias("id"))
    known = known.agg(F.min(label).alias("low"), F.max(label).alias("label")).where("low = label")
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(examples).select("id", "label")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("text is not null")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [term_vector(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"].astype(float), "terms": terms})

    # At most ``examples`` rows are sent to every task.
    rows = texts.join(F.broadcast(chosen), "id").mapInPandas(vectors, "id string, label double, terms binary")
    rows = rows.groupBy("id").agg(F.min(F.struct("terms", "label")).alias("row")).select("row.*").toPandas()
    rows = rows.sort_values("terms")
    terms = np.frombuffer(b"".join(rows["terms"]), np.float32).reshape(len(rows), TRIGRAMS + REPEATS)
    values, axes = np.linalg.eigh((terms.T @ terms).astype(float))
    projection = axes[:, np.argsort(-values)[:dimensions]].astype(np.float32)
    votes = QualityVotes(projection, np.empty((0, dimensions), np.float32), rows["label"].to_numpy())
    return QualityVotes(projection, votes.latent(terms), votes.labels)


def score_quality(docs: DataFrame, votes: QualityVotes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The key and ``score`` (0 to 1, higher is better) of every document.

    Null and empty texts resemble no example and get the examples' mean label.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "score": votes.scores(batch["text"].tolist())})

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.mapInPandas(score, f"key {kind}, score double").withColumnRenamed("key", key)


def good_documents(docs: DataFrame, votes: QualityVotes, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, scored in place without a shuffle."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(votes.scores(texts.tolist()))

    return docs.where(score(F.coalesce(F.col(text), F.lit(""))) >= least)
