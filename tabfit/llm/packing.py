"""Pack tokenised documents into fixed-length sequences by concatenate and cut.

The first pass tokenises each partition and notes where each document begins
in its partition.  Prefix sums over the partitions' totals turn that into
positions in one long token stream.  The second pass cuts the stream at
multiples of the sequence length and returns one record per piece.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabfit.llm.scratch import Scratch

WORD_END = "</w>"
CACHED_WORDS = 400_000
BYTES_AT_ONCE = 2**22


class WordEncoder:
    """Token ids of texts, word by word, for a tokenizer that drops white space.

    A tokenizer whose tokens mark word ends never joins text across white
    space, so each distinct word is encoded once and remembered.  Any other
    tokenizer encodes whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if max(vocab.values()) < 2**16 else "<u4")
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for t, i in vocab.items() if t.endswith(WORD_END)]] = True
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        done = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.kind).tobytes() for x in done]

    def _learn(self, words: list[str]) -> None:
        """Words of letters go through the tokenizer as one text, cut at word ends."""
        plain = [w for w in words if w.lower().isalpha()]
        [row] = self._ids([" ".join(plain)])
        ends = np.flatnonzero(self.ends[np.frombuffer(row, self.kind)]) + 1
        if len(ends) == len(plain):
            cuts = [0, *(ends * self.kind.itemsize).tolist()]
            self.known.update(zip(plain, (row[a:b] for a, b in itertools.pairwise(cuts)), strict=True))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, self._ids(rest), strict=True))

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each word as letters and the punctuation after them, which is a word of its own to the tokenizer."""
        found = pc.extract_regex(words, r"^(?P<letters>\pL+)(?P<marks>[[:punct:]]*)$")
        # In lower case, U+0130 has a mark of its own.
        whole = pc.or_(pc.invert(found.is_valid()), pc.match_substring(words, "\u0130"))
        letters, marks = found.flatten()
        if self.lowers:
            letters = pc.ascii_lower(letters)
        return pc.if_else(whole, words, letters), pc.if_else(whole, "", marks)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (none null), each followed by ``end_id``, and how many each text has."""
        wide, end = self.kind.itemsize, np.array([end_id], self.kind).tobytes()
        if not self.ends.any():
            rows = [row + end for row in self._ids(texts.to_pylist())]
            return np.frombuffer(b"".join(rows), self.kind), np.array([len(r) for r in rows], np.int64) // wide
        # Line ends become spaces, so a line end can stand for the end of a text.
        words = pc.split_pattern(pc.binary_join_element_wise(pc.replace_substring(texts, "\n", " "), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        parts = pa.concat_arrays(self._parts(coded.dictionary)).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn([w for w in distinct if w not in self.known])
        self.known["\n"] = end
        rows = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, rows), np.int32, len(rows)) // wide
        codes = parts.indices.to_numpy().reshape(2, -1).T[coded.indices.to_numpy()].ravel()
        counts = sizes[codes]
        ends = np.cumsum(counts, dtype=np.int32)
        # Where each id of each part lies among the ids of the distinct parts.
        at = np.repeat((np.cumsum(sizes, dtype=np.int32) - sizes)[codes] - ends + counts, counts)
        at += np.arange(len(at), dtype=np.int32)
        text_ends = ends[2 * np.cumsum(words.value_lengths().to_numpy()) - 1]
        return np.frombuffer(b"".join(rows), self.kind)[at], np.diff(text_ends, prepend=0).astype(np.int64)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder_of(path: str) -> WordEncoder:
    """One encoder per Python worker, so words stay known from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def small(batches: Iterator[pa.RecordBatch], column: str, most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``most`` bytes of ``column``, or one row more."""
    for batch in batches:
        block = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False).astype(np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in itertools.pairwise(cuts) if b > a)


def packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary values holding the next ``counts`` items of ``values`` each."""
    offsets = np.concatenate([[0], np.cumsum(counts) * values.itemsize]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def unpacked(column: pa.Array, kind: np.dtype | str) -> np.ndarray:
    """All items of a column of packed values, end to end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", kind)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, text: str, key: str) -> DataFrame:
    """Each document's ids and its place in its partition's token stream.

    Columns: the key, ``part`` (partition), ``begin`` (tokens before it in the
    partition), ``tokens`` and ``ids`` (packed little-endian, with ``end_id``).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, begin = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        for batch in small(batches, "text"):
            ids, counts = encoder.encode(batch["text"], end_id)
            ends = begin + np.cumsum(counts)
            columns = [batch["key"], pa.array(np.full(len(batch), part, np.int32)), pa.array(ends - counts), pa.array(counts)]
            yield pa.RecordBatch.from_arrays([*columns, packed(ids, counts)], ["key", "part", "begin", "tokens", "ids"])
            begin = int(ends[-1])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(
        encode, f"key {kind}, part int, begin long, tokens long, ids binary"
    )


def tokens_before(stream: DataFrame, part: str) -> DataFrame:
    """``base``, the tokens of all earlier parts, for each part (``in_part``): one row per task or file."""
    earlier = Window.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    return stream.groupBy(F.col(part).alias("in_part")).agg(F.sum("tokens").alias("total")).select(
        "in_part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    length: int = 4096,
    end_id: int = 2,
    text: str = "text",
    key: str = "doc_id",
    with_ids: bool = True,
) -> DataFrame:
    """Cut the documents' token stream into sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor has.
    Returns one row per piece: the key, ``start`` (the document's tokens
    before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` in
    that sequence and, ``with_ids``, ``ids`` (list of token ids).  All
    sequences but the last are full.

    Null and empty texts are one end token.  Null and repeated keys are
    ordinary keys.  An empty table gives no pieces.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    stream = scratch.save(tokenize(docs, tokenizer, end_id, text, key), "ids")
    packed_kind = encoder_of(tokenizer).kind
    placed = stream.join(F.broadcast(tokens_before(stream, "part")), F.col("part") == F.col("in_part")).select(
        "key", (F.col("base") + F.col("begin")).alias("at"), "tokens", "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, "ids"):
            ids = unpacked(batch["ids"], packed_kind).astype("<u4")
            at, tokens = batch["at"].to_numpy(), batch["tokens"].to_numpy()
            first, pieces = at // length, (at + tokens - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(at)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            low, high = np.maximum(at[row], sequence * length), np.minimum((at + tokens)[row], (sequence + 1) * length)
            ends = np.cumsum(high - low)
            checks = [zlib.crc32(ids[a:b]) for a, b in itertools.pairwise([0, *ends.tolist()])]
            numbers = [low - at[row], high - low, np.array(checks, np.int64), tokens[row], sequence, low - sequence * length]
            columns = [batch["key"].take(pa.array(row)), *map(pa.array, numbers)]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, ["key", *PIECE[: len(columns) - 1]])

    kind = docs.schema[key].dataType.simpleString()
    schema = [f"{name} long" for name in PIECE[:-1]] + ["ids array<int>"] * with_ids
    return placed.mapInArrow(cut, f"key {kind}, {', '.join(schema)}").withColumnRenamed("key", key)


PIECE = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
