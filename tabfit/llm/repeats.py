"""Remove long byte strings that occurred earlier in the corpus.

Every window of ``length`` bytes is sent to a bucket chosen by its anchor, the
smallest hash among the short strings inside it.  Equal windows have equal
anchors, so each bucket finds its repeats alone.  Neighbouring windows mostly
share their anchor and travel as one stretch of text.  Strings that are very
frequent in the corpus are anchors only where a window has no other, so that no
phrase gathers a share of all windows in one bucket.  A bucket sorts its
windows as a suffix array limited to ``length`` bytes, where repeats are
neighbours and the earliest comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.scratch import Scratch

ANCHOR = 16
CHUNK = 4_000_000
PLACE_BITS = 24
BUCKET = 12_000_000
# Strings are counted in slots by their hash; a slot with so many is frequent.
SLOT_BITS = 22
FREQUENT = 20_000
WINDOWS_AT_ONCE = 500_000
NO_KEY = np.iinfo(np.int64).max
# Places are sent as steps, which compress well.  Half an anchor's bits tell
# groups apart in a bucket; groups that share them are only sorted together.
FIELDS = (("anchor", "<u4"), ("key", "<i8"), ("start", "<i8"), ("size", "<i4"))
STEPS = ("key", "start")


def string_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``ANCHOR`` bytes."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    words = np.empty(len(data), np.uint64)
    for o in range(8):
        part = words[o::8]
        part[:] = np.frombuffer(padded, "<u8", len(part), o)
    n = len(data) - ANCHOR + 1
    h = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= words[8 : 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def frequent_slots(texts: DataFrame, total: int) -> np.ndarray:
    """For each slot whether its strings are frequent in the column ``data``, which has ``total`` bytes."""
    limit = max(FREQUENT, 4 * total >> SLOT_BITS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times, seen = np.zeros(2**SLOT_BITS, np.int32), 0
        for batch in batches:
            data = np.frombuffer(b"".join(batch["data"]), np.uint8)
            seen += len(data)
            for low, high in pairwise([*range(0, len(data) - ANCHOR, CHUNK), len(data)]):
                times += np.bincount(slots(string_hashes(data[low:high])), minlength=len(times)).astype(np.int32)
        # What is frequent has half its due share or more in tasks that hold most of it.
        slot = np.flatnonzero(times > limit * seen / total / 2)
        yield pd.DataFrame({"slot": slot, "times": times[slot]})

    found = texts.select("data").mapInPandas(count, "slot int, times int").groupBy("slot").agg(F.sum("times").alias("times"))
    out = np.zeros(2**SLOT_BITS, bool)
    # At most one slot for each ``limit / 2`` bytes, and never more than there are.
    out[[row["slot"] for row in found.where(F.col("times") >= limit / 2).toLocalIterator()]] = True
    return out


def anchors(data: np.ndarray, length: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``ANCHOR`` bytes, and for each window of ``length``
    bytes the place of the first of the smallest hashes in it, those of ``frequent`` slots last."""
    hashes, places = string_hashes(data), np.uint64(2**PLACE_BITS - 1)
    n = len(hashes)
    h = hashes if frequent is None else hashes >> np.uint64(1) | frequent[slots(hashes)].astype(np.uint64) << np.uint64(63)
    h = (h & ~places) | np.arange(n, dtype=np.uint64)
    width, span = 1, length - ANCHOR + 1
    while 2 * width <= span:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    h = np.minimum(h[: len(h) - (span - width)], h[span - width :])
    return hashes, (h & places).astype(np.int64)


def stretches(
    data: np.ndarray, ends: np.ndarray, length: int, frequent: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor, within texts that end at ``ends``: anchor, first window, number."""
    hashes, place = anchors(data, length, frequent)
    inside = np.ones(len(place), bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - length + 1) : end] = False
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])]))
    size = np.diff(np.append(first, len(place)))
    real = inside[first]
    return hashes[place[first[real]]], first[real], size[real]


def equal_before(texts: list[bytes], key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts in order of ``key`` and ``start``: which are the first of their kind, and which come later."""
    seen: dict[bytes, int] = {}
    first = np.array([seen.setdefault(t, i) for i, t in enumerate(texts)], np.int64)
    here = np.arange(len(texts))
    return first == here, (key[first] != key) | (start[first] != start)


def repeated_windows(texts: list[bytes], key: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Rows ``text, window`` of the windows in ``texts`` that equal an earlier one.

    Texts are in order of ``key`` and ``start``, and so are equal windows after a stable sort.
    """
    sizes = np.array([len(t) for t in texts]) - length + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum(sizes + length - 1) - (sizes + length - 1)
    text = np.repeat(np.arange(len(texts)), sizes)
    window = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.lib.stride_tricks.sliding_window_view(data, length)[begin[text] + window]
    rows = rows.view(f"V{length}").ravel()
    at = start[text] + window
    order = np.lexsort([at, key[text]])
    order = order[np.argsort(rows[order], kind="stable")]
    new = np.concatenate([[True], rows[order[1:]] != rows[order[:-1]]])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = order[(key[text[first]] != key[text[order]]) | (at[first] != at[order])]
    return np.stack([text[later], window[later]])


def spans(key: np.ndarray, start: np.ndarray, length: int) -> pd.DataFrame:
    """Byte ranges covered by windows, one for each run of neighbouring windows."""
    order = np.lexsort([start, key])
    key, start = key[order], start[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (start[1:] > start[:-1] + 1)])[: len(key)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(key)) - 1
    return pd.DataFrame({"key": key[first], "low": start[first], "high": start[last] + length})


def repeat_spans(docs: DataFrame, length: int = 100, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Ranges ``low`` to ``high`` of bytes in documents ``key`` that repeat earlier ones; they may overlap."""
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.encode(text, "UTF-8").alias("data"))
    texts = texts.where(F.length("data") >= length)
    total = int(texts.agg(F.sum(F.length("data"))).first()[0] or 0)
    buckets = total // BUCKET + 1
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_slots(texts, total) if buckets > 1 else None)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=9).compress
        for batch in batches:
            batch = batch.sort_values("key", kind="stable")
            held, total = [], 0
            for k, data in zip(batch["key"].tolist(), batch["data"], strict=True):
                for at in range(0, len(data) - length + 1, CHUNK):
                    held.append((k, at, data[at : at + CHUNK + length - 1]))
                    total += len(held[-1][2])
                    if total >= CHUNK:
                        yield dealt(held, pack)
                        held, total = [], 0
            if held:
                yield dealt(held, pack)

    def dealt(pieces: list[tuple[int, int, bytes]], pack) -> pd.DataFrame:
        """One row per bucket with its stretches.

        Stretches seen before in these pieces are repeats already; their
        ranges go to any bucket, as a row with count -1.
        """
        whole, ends = b"".join(p[2] for p in pieces), np.cumsum([len(p[2]) for p in pieces])
        anchor, first, size = stretches(np.frombuffer(whole, np.uint8), ends, length, frequent.value)
        piece = np.searchsorted(ends, first, "right")
        key = np.array([p[0] for p in pieces])[piece]
        start = first - (np.concatenate([[0], ends])[piece] - np.array([p[1] for p in pieces])[piece])
        parts = [whole[a:b] for a, b in zip(first.tolist(), (first + size + length - 1).tolist(), strict=True)]
        new, later = equal_before(parts, key, start)
        done = pd.DataFrame({"key": key[later], "low": start[later], "high": (start + size + length - 1)[later]})
        bucket = np.where(new, (anchor % np.uint64(buckets)).astype(np.int64), buckets)
        order = np.argsort(bucket, kind="stable")
        edge = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
        columns, rows = {"anchor": anchor >> np.uint64(32), "key": key, "start": start, "size": size}, []
        packed = lambda name, values: np.diff(values, prepend=0) if name in STEPS else values
        for b in range(buckets):
            chosen = order[edge[b] : edge[b + 1]]
            if len(chosen):
                head = b"".join(packed(name, columns[name][chosen]).astype(kind).tobytes() for name, kind in FIELDS)
                rows.append((b, len(chosen), pack(head + b"".join([parts[i] for i in chosen.tolist()]))))
        if len(done):
            rows.append((int(done["key"].iloc[0] % buckets), -1, pack(done.to_numpy("<i8").tobytes())))
        return pd.DataFrame(rows, columns=["bucket", "count", "packed"])

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        columns, parts = {name: [np.empty(0, kind)] for name, kind in FIELDS}, []
        found = [pd.DataFrame({"key": [], "low": [], "high": []}, dtype=np.int64)]
        for count, packed in zip(rows["count"], rows["packed"], strict=True):
            data, at = unpack(packed), 0
            if count < 0:
                found.append(pd.DataFrame(np.frombuffer(data, "<i8").reshape(-1, 3), columns=found[0].columns))
                continue
            for name, kind in FIELDS:
                values = np.frombuffer(data, kind, count, at)
                columns[name].append(np.cumsum(values) if name in STEPS else values)
                at += count * np.dtype(kind).itemsize
            ends = at + np.cumsum(columns["size"][-1].astype(np.int64) + length - 1)
            parts += [data[a:b] for a, b in zip([at, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        anchor, key, start, size = (np.concatenate(columns[name]) for name, _ in FIELDS)
        _, which, times = np.unique(anchor, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(times[which] > 1)
        shared = shared[np.lexsort([start[shared], key[shared]])]
        new, later = equal_before([parts[i] for i in shared.tolist()], key[shared], start[shared])
        later = shared[later]
        found.append(pd.DataFrame({"key": key[later], "low": start[later], "high": start[later] + size[later] + length - 1}))
        rest = shared[new]
        times = np.bincount(which[rest], minlength=len(times))
        rest = rest[times[which[rest]] > 1]
        rest = rest[np.lexsort([start[rest], key[rest], which[rest]])]
        # Groups of whole anchors, each of a bounded number of windows unless one anchor has more.
        slab = (np.cumsum(size[rest], dtype=np.int64) - size[rest]) // WINDOWS_AT_ONCE
        if len(rest):
            _, group = np.unique(which[rest], return_index=True)
            slab = np.repeat(slab[group], np.diff(np.append(group, len(rest))))
        for chosen in np.split(rest, np.flatnonzero(np.diff(slab)) + 1) if len(rest) else []:
            text, window = repeated_windows([parts[i] for i in chosen.tolist()], key[chosen], start[chosen], length)
            found.append(spans(key[chosen][text], start[chosen][text] + window, length))
        return pd.concat(found)

    dealt_rows = texts.mapInPandas(deal, "bucket int, count int, packed binary")
    found = dealt_rows.groupBy("bucket").applyInPandas(find, "key long, low long, high long")
    return Scratch(docs.sparkSession, "repeats").save(found, "spans")


def without_repeats(docs: DataFrame, length: int = 100, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document without the bytes covered by a ``length``-byte string that starts earlier.

    Earlier means in a document with a smaller key, or before in the same one.
    Strings are judged on the texts as given.  Returns the key, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept`` (the remaining bytes)
    and ``kept_sha256``.

    Null texts are empty.  Null keys come last.  Rows that share a key count
    as one document: of equal windows at the same place, none is earlier.
    """
    found = repeat_spans(docs, length, text, key).groupBy(F.col("key").alias("of"))
    found = found.agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")).alias("data"))
    texts = texts.join(found, F.coalesce(F.col("key").cast("long"), F.lit(NO_KEY)) == F.col("of"), "left")
    texts = texts.select("key", "data", F.col("spans.low").alias("low"), F.col("spans.high").alias("high"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data, low, high in zip(batch["data"], batch["low"], batch["high"], strict=True):
                edges = np.zeros(len(data) + 1, np.int32)
                if low is not None:
                    inside = np.asarray(high) <= len(data)
                    np.add.at(edges, np.asarray(low)[inside], 1)
                    np.add.at(edges, np.asarray(high)[inside], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), len(data) - len(kept), runs, kept, hashlib.sha256(kept).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
            out.insert(0, "key", batch["key"].array)
            yield out

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return texts.mapInPandas(cut, schema).withColumnRenamed("key", key)
