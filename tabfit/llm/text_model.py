"""Score texts by context mixing, beside a plain word-frequency score.

A text's words are spelled as bytes, and each byte as a few binary decisions.
For every decision, several hashed contexts look up how it went in the
training texts.  Their predictions are added on the logistic scale with
weights chosen by a gate; the weights adapt within each text, block by block,
and a last table corrects the result.  The sum of the decisions' log
probabilities is the text's.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.scratch import Scratch
from tabfit.llm.simhash import LOWER

SLOT_BITS = 22
CONTEXTS = 3
SHARDS = 16
GATES = 9
LEVELS = 33
BLOCK = 256
# Bytes whose decisions are counted together, and bytes that are scored together.
PIECE, SCORED = 50_000, 100_000
# Predictions are kept in steps of 1/16, and those that weights are learned from in steps of a half.
STEPS, CELL, CELLS = 16, 8, 33
# Of a slot's two counts, a large one takes up to 16 bits.  From this bit on, one text makes no difference.
LARGE = np.uint32(2**15 | 2**31)
WORD_CHUNK = 8_000_000
FACTOR = 0x9E3779B97F4A7C15
END = b" \n"


def spelled(text: str) -> bytes:
    """The lower-cased words of a text with a space after each, and an end mark."""
    words = text.encode().translate(LOWER).split()
    return b" ".join([*words, b"\n"]) if words else END


def pieces(texts: list[bytes], most: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Groups of about ``most`` bytes with the texts' numbers; longer texts are cut after a space."""
    held, of, total = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = len(text) if len(text) - at <= most else text.rfind(b" ", at, at + most) + 1 or at + most
            end = end if end > at else at + most
            held.append(text[at:end])
            of.append(i)
            total += end - at
            at = end
            if total >= most:
                yield np.array(of), held
                held, of, total = [], [], 0
    if held:
        yield np.array(of), held


@dataclass(frozen=True)
class BitCode:
    """A Huffman code of bytes: for each byte its number of decisions, and their tree nodes and outcomes."""

    size: np.ndarray
    begin: np.ndarray
    node: np.ndarray
    bit: np.ndarray

    @staticmethod
    def fit(counts: np.ndarray) -> BitCode:
        codes: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        heap = [(int(c) + 1, b, [b]) for b, c in enumerate(counts)]
        heapq.heapify(heap)
        for node in range(255):
            (n, _, zeros), (m, _, ones) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, side in enumerate((zeros, ones)):
                for b in side:
                    codes[b].append((node, bit))
            heapq.heappush(heap, (n + m, 256 + node, zeros + ones))
        size = np.array([len(c) for c in codes])
        flat = np.array([x for c in codes for x in reversed(c)])
        return BitCode(size, np.cumsum(size) - size, flat[:, 0].copy(), flat[:, 1].astype(bool))


def contexts(parts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The bytes of ``parts`` and, for each context, the slot of every byte."""
    data = np.frombuffer(END + b"".join(parts), np.uint8)
    n = len(data)
    power = np.full(n, FACTOR, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    back = np.full(n, pow(FACTOR, -1, 2**64), np.uint64)
    back[0] = 1
    back = np.multiply.accumulate(back)
    total = np.zeros(n, np.uint64)
    total[1:] = np.cumsum((data[:-1].astype(np.uint64) + np.uint64(1)) * power[:-1])
    place = np.arange(n)
    begins = np.zeros(n, bool)
    begins[2 + np.cumsum([0, *map(len, parts[:-1])])] = True
    word = np.concatenate([[True], data[:-1] == 32]) | begins
    start = np.maximum.accumulate(np.where(word, place, 0))
    prefix = (total - total[start]) * back[start]
    before = np.where(begins[start], 0, prefix[np.maximum(start - 1, 0)]).astype(np.uint64)
    wide = data.astype(np.uint64)
    near = np.zeros(n, np.uint64)
    near[2:] = wide[1:-1] | wide[:-2] << np.uint64(8)
    far = near.copy()
    far[4:] |= near[2:-2] << np.uint64(16)
    # No context reaches back into another part.
    for i, first in enumerate((begins, np.roll(begins, 1), np.roll(begins, 2), np.roll(begins, 3))):
        far[first] &= np.uint64(256**i - 1)
    found = [prefix, prefix ^ (before + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F), far]

    slots = []
    for context in found:
        mixed = context[2:] * np.uint64(FACTOR)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x165667B19E3779F9)
        slots.append((mixed >> np.uint64(64 - SLOT_BITS)).view(np.int64))
    return data[2:], slots


def decisions(spelt: np.ndarray, slots: list[np.ndarray], code: BitCode) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each decision of the bytes: its byte's place, its outcome, and its slot per context.

    Slots of a byte's decisions lie close together, so that they are looked up fast.
    """
    size = code.size[spelt]
    at = np.repeat(np.arange(len(spelt)), size)
    nth = np.arange(len(at)) + (code.begin[spelt] - np.cumsum(size) + size)[at]
    node = code.node[nth]
    return at, code.bit[nth], [s[at] ^ node for s in slots]


def predictions(counts: np.ndarray) -> np.ndarray:
    """What a slot's counts (ones in the upper half, zeros in the lower) say, on the logistic scale in steps."""
    ones, zeros = (counts >> np.uint32(16)).astype(np.float32), (counts & np.uint32(2**16 - 1)).astype(np.float32)
    steps = np.log((ones + np.float32(0.3)) / (zeros + np.float32(0.3))) * np.float32(STEPS)
    return np.clip(np.rint(steps), -127, 127).astype(np.int8)


def gate(steps: list[np.ndarray]) -> np.ndarray:
    """Which weights apply: by how sure the two word contexts are."""
    sure = [np.abs(s) for s in steps[:2]]
    one, other = ((s > STEPS // 2).view(np.int8) + (s > 3 * STEPS).view(np.int8) for s in sure)
    return one * np.int8(3) + other


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -11, 11)))


@dataclass(frozen=True)
class ContextMixer:
    code: BitCode
    tables: np.ndarray
    weights: np.ndarray
    correction: np.ndarray
    rate: float = 0.002

    def corrected(self, p: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """The mean of the mixed probability and what it stood for in training."""
        level = np.rint(p * (LEVELS - 1)).astype(np.int64) + gates * LEVELS
        better = p + self.correction.astype(np.float32).ravel()[level]
        return (p + np.clip(better, np.float32(1e-5), np.float32(1 - 1e-5))) / 2

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """Log probability of each spelled text."""
        out = np.zeros(len(texts))
        # Texts of about the same length have the same number of blocks.
        order = np.argsort([len(t) for t in texts], kind="stable")
        for of, parts in pieces([texts[i] for i in order], SCORED):
            spelt, slots = contexts(parts)
            sizes = np.array([len(p) for p in parts])
            part = np.repeat(np.arange(len(parts)), sizes)
            block = (np.arange(len(spelt)) - (np.cumsum(sizes) - sizes)[part]) // BLOCK
            by_block = np.argsort(block.astype(np.int16), kind="stable")
            edges = np.cumsum([0, *np.bincount(block)])
            weights = np.tile(self.weights.astype(np.float32), (len(parts), 1)).T.copy()
            total = np.zeros(len(parts))
            for low, high in itertools.pairwise(edges.tolist()):
                here = by_block[low:high]
                at, bit, places = decisions(spelt[here], [s[here] for s in slots], self.code)
                steps = [t[s] for t, s in zip(self.tables, places, strict=True)]
                gates, whose = gate(steps).astype(np.int64), part[here][at]
                which = whose * GATES + gates
                inputs = [s * np.float32(1 / STEPS) for s in steps]
                p = sigmoid(sum(w[which] * v for w, v in zip(weights, inputs, strict=True)))
                fine = self.corrected(p, gates)
                total += np.bincount(whose, np.log(np.where(bit, fine, 1 - fine)), len(parts))
                miss = np.float32(self.rate) * (bit - p)
                for w, v in zip(weights, inputs, strict=True):
                    w += np.bincount(which, miss * v, len(w)).astype(np.float32)
            out += np.bincount(order[of], total, len(texts))
        return out / np.log(10)


def fit_weights(cells: np.ndarray, n: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and correction of each gate, from how many decisions of a cell there were, and how many were ones."""
    gates, *places = np.unravel_index(cells, (GATES, *[CELLS] * CONTEXTS))
    inputs = (np.column_stack(places) - CELLS // 2) * (CELL / STEPS)
    weights, correction = np.full((GATES, CONTEXTS), 0.35), np.zeros((GATES, LEVELS))
    for g in range(GATES):
        x, m, y = (v[gates == g] for v in (inputs, n, ones))
        for _ in range(10):
            p = sigmoid(x @ weights[g])
            curve = (x * (m * p * (1 - p))[:, None]).T @ x + 10 * np.eye(CONTEXTS)
            weights[g] += np.linalg.solve(curve, x.T @ (y - m * p) - 10 * (weights[g] - 0.35))
        p = sigmoid(x @ weights[g])
        level = np.rint(p * (LEVELS - 1)).astype(int)
        correction[g] = np.bincount(level, y - m * p, LEVELS) / (np.bincount(level, m, LEVELS) + 50)
    return weights, correction


def packed(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(a.tobytes() for a in arrays))


def unpacked(data: bytes, *kinds: str) -> list[np.ndarray]:
    """Arrays of equal length from ``packed``."""
    raw = zstandard.ZstdDecompressor().decompress(data)
    n = len(raw) // sum(np.dtype(k).itemsize for k in kinds)
    ends = np.cumsum([0, *(n * np.dtype(k).itemsize for k in kinds)])
    return [np.frombuffer(raw, k, n, int(a)) for k, a in zip(kinds, ends, strict=False)]


def byte_counts(texts: DataFrame) -> np.ndarray:
    """How often each byte occurs in the training texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(np.frombuffer(spelled(text), np.uint8), minlength=256)
        yield pd.DataFrame({"byte": np.arange(256), "n": total})

    rows = texts.where("not held_out").select("text").mapInPandas(count, "byte int, n long").groupBy("byte").agg(F.sum("n"))
    out = np.zeros(256, np.int64)
    for byte, n in rows.collect():
        out[byte] = n
    return out


def context_counts(texts: DataFrame, code: BitCode, scratch: Scratch) -> np.ndarray:
    """How often each slot of each context was met with a one and with a zero, over all training texts.

    Both counts share 32 bits, ones in the upper half.  Where one does not fit, both are halved until it does.
    """
    size = 2**SLOT_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, once = np.zeros((CONTEXTS, size), np.uint64), np.array([1, 2**32], np.uint64)
        for batch in batches:
            for _, parts in pieces([spelled(t) for t in batch["text"]], PIECE):
                _, bit, slots = decisions(*contexts(parts), code)
                for table, slot in zip(totals, slots, strict=True):
                    np.add.at(table, slot, once[bit.view(np.int8)])
        for c, shard in itertools.product(range(CONTEXTS), range(SHARDS)):
            both = totals[c].reshape(SHARDS, -1)[shard]
            zeros, ones = both.astype("<u4"), (both >> np.uint64(32)).astype("<u4")
            yield pd.DataFrame({"context": [c], "shard": [shard], "counts": [packed(zeros, ones)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.stack(unpacked(r, "<u4", "<u4")).astype(np.uint64) for r in rows["counts"])
        while (large := total.max(axis=0) >= 2**16).any():
            total[:, large] >>= np.uint64(1)
        out = packed((total[0] | total[1] << np.uint64(16)).astype("<u4"))
        return pd.DataFrame({"context": rows["context"].iloc[:1], "shard": rows["shard"].iloc[:1], "counts": [out]})

    kind = "context int, shard int, counts binary"
    rows = texts.where("not held_out").select("text").mapInPandas(count, kind).groupBy("context", "shard").applyInPandas(add, kind)
    out = np.zeros((CONTEXTS, SHARDS, size // SHARDS), np.uint32)
    # The tables have a fixed size, however large the corpus is.
    for row in scratch.save(rows, "contexts").toLocalIterator():
        out[row["context"], row["shard"]] = unpacked(row["counts"], "<u4")[0]
    return out.reshape(CONTEXTS, size)


def learned_weights(texts: DataFrame, code: BitCode, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixing weights and correction, learned from every decision of all training texts.

    A text's predictions leave out its own counts (those of the same 50,000
    bytes, if it is longer), as a new text has none.
    """
    sent = texts.sparkSession.sparkContext.broadcast(counts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, once = np.zeros(2**SLOT_BITS, np.uint32), np.array([1, 2**16], np.uint32)
        total = np.zeros(2 * GATES * CELLS**CONTEXTS, np.int64)
        for batch in batches:
            for _, parts in pieces([spelled(t) for t in batch["text"]], PIECE):
                at, bit, slots = decisions(*contexts(parts), code)
                edges = np.searchsorted(at, np.cumsum([0, *map(len, parts)])).tolist()
                added, steps = once[bit.view(np.int8)], []
                for table, slot in zip(sent.value, slots, strict=True):
                    others = table[slot]
                    for low, high in itertools.pairwise(edges):
                        here = slot[low:high]
                        np.add.at(own, here, added[low:high])
                        others[low:high] -= own[here] * (others[low:high] & LARGE == 0)
                        own[here] = 0
                    steps.append(predictions(others))
                cell = gate(steps).astype(np.int64)
                for s in steps:
                    cell = cell * CELLS + ((s.astype(np.int16) + (CELL // 2 + CELL * (CELLS // 2))) // CELL)
                np.add.at(total, 2 * cell + bit, 1)
        zeros, ones = total.reshape(-1, 2).T
        cells = np.flatnonzero(zeros + ones)
        yield pd.DataFrame({"cell": cells, "n": (zeros + ones)[cells], "ones": ones[cells]})

    rows = texts.where("not held_out").select("text").mapInPandas(count, "cell int, n long, ones long")
    # There are at most as many cells as gates and steps allow, however large the corpus is.
    rows = rows.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).orderBy("cell").toArrow()
    sent.destroy()
    return fit_weights(*(rows[name].to_numpy() for name in ("cell", "n", "ones")))


def word_scores(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Per text (``id``, ``print``): tokens, known tokens, and its word-frequency score.

    Words are counted by hash.  Each chunk of texts sends its distinct words
    to buckets and gets back one sum per text.
    """
    buckets = int((texts.agg(F.sum(F.length("text"))).first()[0] or 0) // WORD_CHUNK) + 1
    end = np.uint64(xxhash.xxh3_64_intdigest(END))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest, chunk = xxhash.xxh3_64_intdigest, TaskContext.get().partitionId() << 32
        for batch in batches:
            groups = batch["text"].str.len().cumsum() // WORD_CHUNK
            for _, docs in batch.groupby(groups.to_numpy()):
                chunk += 1
                words = [[*map(digest, t.encode().translate(LOWER).split()), end] for t in docs["text"]]
                sizes = np.array([len(w) for w in words])
                value = np.fromiter(itertools.chain.from_iterable(words), np.uint64, sizes.sum())
                doc = np.repeat(np.arange(len(docs), dtype="<u4"), sizes)
                order = np.lexsort([doc, value, value % np.uint64(buckets)])
                value, doc = value[order], doc[order]
                new = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])]))
                times = np.diff(np.append(new, len(value))).astype("<u4")
                value, doc = value[new], doc[new]
                edges = np.searchsorted(value % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))
                learn = (~docs["held_out"].to_numpy()).astype(np.uint8)
                rows = [
                    (b, chunk, packed(np.diff(value[i:j], prepend=np.uint64(0)), doc[i:j], times[i:j], learn[doc[i:j]]), None)
                    for b, (i, j) in enumerate(itertools.pairwise(edges.tolist()))
                    if j > i
                ]
                ids = docs[["id", "print", "held_out"]].assign(n_tokens=sizes).to_dict("records")
                yield pd.DataFrame([*rows, (-1, chunk, None, ids)], columns=["bucket", "chunk", "words", "docs"])

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [unpacked(r, "<u8", "<u4", "<u4", "u1") for r in rows["words"]]
        values = [np.cumsum(p[0], dtype=np.uint64) for p in parts]
        known, which = np.unique(np.concatenate(values), return_inverse=True)
        learned = np.concatenate([p[2] * p[3] for p in parts])
        count = np.bincount(which, learned, len(known))
        out = []
        for n, p, w in zip(rows["chunk"], parts, np.split(which, np.cumsum([len(v) for v in values])[:-1]), strict=True):
            c = count[w]
            out.append((n, np.bincount(p[1], p[2] * np.log10(c + 0.1)), np.bincount(p[1], p[2] * (c > 0)), 0, 0))
        out.append((-1, [], [], int(count.sum()), int((count > 0).sum())))
        return pd.DataFrame(out, columns=["chunk", "logs", "known", "tokens", "words"])

    ids = "struct<id: long, print: long, held_out: boolean, n_tokens: long>"
    sent = texts.mapInPandas(send, f"bucket int, chunk long, words binary, docs array<{ids}>")
    sent = scratch.save(sent, "words")
    got = sent.where("bucket >= 0").groupBy("bucket").applyInPandas(
        score, "chunk long, logs array<double>, known array<double>, tokens long, words long"
    )
    got = scratch.save(got, "sums")
    tokens, words = got.agg(F.sum("tokens"), F.sum("words")).first()
    tokens, words = tokens or 0, words or 0

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        """Add up what the buckets return for one chunk."""
        size = max(map(len, rows["logs"]))
        out = {name: sum(np.pad(x, (0, size - len(x))) for x in rows[name]) for name in ("logs", "known")}
        return pd.DataFrame({"chunk": rows["chunk"].iloc[0], "place": np.arange(size), **out})

    kind = "chunk long, place int, logs double, known double"
    sums = got.where("chunk >= 0").select("chunk", "logs", "known").groupBy("chunk").applyInPandas(total, kind)
    sums = sums.select("chunk", "place", "logs", F.col("known").cast("long").alias("n_known"))
    docs = sent.where("bucket < 0").select("chunk", F.posexplode("docs").alias("place", "doc"))
    all_log = F.col("doc.n_tokens") * float(np.log10(tokens + 0.1 * (words + 1)))
    return docs.join(sums, ["chunk", "place"]).select(
        "doc.*", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), (F.col("logs") - all_log).alias("base_score")
    )


def score_texts(
    docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Log10 probabilities of all texts under models of those that are not ``held_out``.

    Returns the key (an integer), ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies), ``score`` (context mixing) and
    ``bits_per_byte`` of that score.

    Counts, byte code, mixing weights and correction are all learned from all
    training texts.  Null texts are empty; an empty text is one end token.  Rows with
    equal key and text get equal scores.
    """
    scratch = Scratch(docs.sparkSession, "text_model")
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(body).alias("print"), held_out.alias("held_out"), body.alias("text"))
    code = BitCode.fit(byte_counts(texts))
    counts = context_counts(texts, code, scratch)
    weights, correction = learned_weights(texts, code, counts)
    mixer = ContextMixer(code, np.stack([predictions(c) for c in counts]), weights, correction)
    sent = docs.sparkSession.sparkContext.broadcast(mixer)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spelt = [spelled(t) for t in batch["text"]]
            out = batch[["id", "print"]].assign(score=sent.value.log10(spelt))
            yield out.assign(bits_per_byte=-out["score"] * np.log2(10) / [len(t) for t in spelt])

    scores = texts.select("id", "print", "text").mapInPandas(score, "id long, print long, score double, bits_per_byte double")
    base = word_scores(texts, scratch).dropDuplicates(["id", "print"]).withColumnsRenamed({"id": "of", "print": "of_print"})
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print"))
    return scores.join(base, same).select(
        F.col("id").alias(key), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
