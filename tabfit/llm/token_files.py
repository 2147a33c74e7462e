"""Token ids of a corpus in compressed files, readable from any place.

A folder of token files has two tables.  ``code`` gives the number of bits of
every token id in a canonical Huffman code, made from the ids' counts in the
whole corpus.  ``blocks`` holds the documents' ids in order of their keys.
Each row is a block that can be read alone: the keys and lengths of its
documents, the coded ids, and checkpoints, the number of bits that every run
of ``RUN`` ids takes.  Checkpoints let a reader start within a block and let
it decode all runs side by side.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm import packing
from tabfit.llm.scratch import Scratch

RUN = 64
BLOCK_BYTES = 2**17  # of ids before they are coded
ROW_GROUP_BYTES = 2**23
FILE_TOKENS = 2**26
TASK_TOKENS = 2**20  # the least that is worth a file of its own


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Bits per symbol in the shortest prefix code without codes over ``longest`` bits.

    ``counts`` are positive; 2**longest must not be less than their number.
    In each turn the cheapest items of the turn before are packed in pairs and
    sorted among the symbols.  Unpacking the cheapest items of the last turn
    gives each symbol one bit for every time that it turns up.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    symbols, pairs, turns = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(longest):
        items = np.concatenate([symbols, pairs])
        by_cost = np.argsort(items, kind="stable")
        turns.append(by_cost < n)
        items = items[by_cost][: len(items) // 2 * 2]
        pairs = items[::2] + items[1::2]
    bits, wanted = np.zeros(n, np.uint8), 2 * n - 2
    for is_symbol in reversed(turns):
        found = int(is_symbol[:wanted].sum())
        bits[order[:found]] += 1
        wanted = 2 * (wanted - found)
    return bits


class Code:
    """Canonical code: shorter codes come first, and smaller ids first among equals.

    ``bits`` is the length of every id's code, 0 for ids that never occur.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits.astype(np.uint8)
        self.longest = max(int(self.bits.max(initial=1)), 1)
        used = np.flatnonzero(self.bits)
        ids = used[np.argsort(self.bits[used], kind="stable")]
        shares = 1 << (self.longest - self.bits[ids].astype(np.int64))
        self.codes = np.zeros(len(bits), np.uint64)
        self.codes[ids] = (np.cumsum(shares) - shares) >> (self.longest - self.bits[ids].astype(np.int64))
        # The id whose code begins each possible window of ``longest`` bits.
        self.table = np.zeros(1 << self.longest, np.uint32)
        self.table[: shares.sum()] = np.repeat(ids, shares)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The coded ids as big-endian 32-bit words, and the bits of each run."""
        size = self.bits[ids].astype(np.int64)
        end = np.cumsum(size)
        start = end - size
        # Every code is shorter than a word, so at least one begins in each word.
        word = start >> 5
        first = np.concatenate([[0], np.flatnonzero(np.diff(word)) + 1])
        placed = self.codes[ids] << (64 - (start & 31) - size).astype(np.uint64)
        both = np.bitwise_or.reduceat(placed, first)
        words = np.zeros(len(first) + 1, np.uint32)
        words[:-1] = both >> np.uint64(32)
        words[1:] |= both.astype(np.uint32)
        marks = np.append(start[::RUN], end[-1])
        return words.astype(">u4").tobytes(), np.diff(marks).astype("<u2").tobytes()

    def decode(self, coded: bytes, runs: bytes, low: int, high: int) -> np.ndarray:
        """Ids ``low`` to ``high`` (exclusive) of a block, from the checkpoint before ``low`` on."""
        words = np.frombuffer(coded, ">u4").astype(np.uint64)
        words = np.append(words, np.zeros(RUN + 1, np.uint64))  # the last run may be short
        windows = words[:-1] << np.uint64(32) | words[1:]
        sizes = np.frombuffer(runs, "<u2").astype(np.int64)
        runs_read = slice(low // RUN, -(-high // RUN))
        at = (np.cumsum(sizes) - sizes)[runs_read]
        mask = np.uint64(len(self.table) - 1)
        out = np.empty((RUN, len(at)), np.uint32)
        for step in range(RUN):
            shift = (64 - self.longest - (at & 31)).astype(np.uint64)
            out[step] = self.table[windows[at >> 5] >> shift & mask]
            at += self.bits[out[step]]
        skipped = runs_read.start * RUN
        return out.T.ravel()[low - skipped : high - skipped]


def token_counts(stream: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each token id occurs: ``id`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in packing.small(batches, "ids"):
            found = np.bincount(packing.unpacked(batch["ids"], kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return stream.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_tokens(
    docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, text: str = "text", key: str = "doc_id"
) -> None:
    """Tokenise all documents into a new folder of token files, in ascending order of ``key``.

    ``tokenizer`` is the path of a tokenizer file that every executor has.
    Each document ends with ``end_id``.  Null and empty texts are that one
    token.  Null keys come first, and documents with the same key keep the
    order of the table.  An empty table gives files without documents.
    """
    scratch = Scratch(docs.sparkSession, "token_files")
    stream = scratch.save(packing.tokenize(docs, tokenizer, end_id, text, key), "ids")
    kind = packing.encoder_of(tokenizer).kind
    # At most one row per entry of the vocabulary.
    counts = sorted(tuple(row) for row in token_counts(stream, kind).collect())
    ids, numbers = np.array(counts, np.int64).reshape(-1, 2).T
    bits = np.zeros(int(ids.max(initial=0)) + 1, np.uint8)
    bits[ids] = code_lengths(numbers, max(16, len(ids).bit_length()))
    table = [(int(i), int(bits[i])) for i in ids]
    docs.sparkSession.createDataFrame(table, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, file, begin = Code(bits), TaskContext.get().partitionId(), 0
        for batch in packing.small(batches, "ids", BLOCK_BYTES):
            coded, runs = code.encode(packing.unpacked(batch["ids"], kind))
            tokens = batch["tokens"].to_numpy()
            one = lambda column: pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), column)
            row = [pa.array([file], pa.int32()), pa.array([begin]), pa.array([int(tokens.sum())])]
            row += [one(batch["key"]), one(batch["tokens"]), pa.array([runs]), pa.array([coded])]
            yield pa.RecordBatch.from_arrays(row, ["file", "begin", "tokens", "keys", "lengths", "runs", "coded"])
            begin += int(tokens.sum())

    total, cores = int(numbers.sum()), docs.sparkSession.sparkContext.defaultParallelism
    files = max(-(-total // FILE_TOKENS), min(cores, -(-total // TASK_TOKENS)), 1)
    order = ["key", "part", "begin"]
    schema = f"file int, begin long, tokens long, keys array<{docs.schema[key].dataType.simpleString()}>, lengths array<long>"
    (stream.repartitionByRange(files, *order).sortWithinPartitions(*order).select("key", "tokens", "ids")
        .mapInArrow(blocks, f"{schema}, runs binary, coded binary")
        .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/blocks"))
    scratch.drop("ids")


def _open(spark: SparkSession, path: str) -> tuple[np.ndarray, DataFrame]:
    """The code's lengths, and the blocks with ``start``, the number of ids before each."""
    table = np.array(spark.read.parquet(f"{path}/code").collect(), np.int64).reshape(-1, 2)
    bits = np.zeros(int(table[:, 0].max(initial=0)) + 1, np.uint8)
    bits[table[:, 0]] = table[:, 1]
    blocks = spark.read.parquet(f"{path}/blocks")
    bases = packing.tokens_before(blocks, "file")
    joined = blocks.join(F.broadcast(bases), F.col("file") == F.col("in_part"))
    return bits, joined.withColumn("start", F.col("base") + F.col("begin"))


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a folder that ``write_tokens`` wrote.

    Columns: ``key``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and,
    ``with_ids``, ``ids``.
    """
    bits, blocks = _open(spark, path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(bits)
        for i, batch in ((i, batch) for batch in batches for i in range(len(batch))):
            n = batch["lengths"][i].values.to_numpy()
            ends = np.cumsum(n)
            ids = code.decode(batch["coded"][i].as_py(), batch["runs"][i].as_py(), 0, int(ends[-1])).astype("<u4")
            checks = [zlib.crc32(ids[a:b]) for a, b in itertools.pairwise([0, *ends.tolist()])]
            columns = [batch["keys"][i].values, pa.array(batch["start"][i].as_py() + ends - n), pa.array(n), pa.array(checks)]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    key = blocks.schema["keys"].dataType.elementType.simpleString()
    schema = f"key {key}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return blocks.select("keys", "lengths", "start", "runs", "coded").mapInArrow(documents, schema)


def read_stretch(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Ids ``start`` to ``stop`` (exclusive) of the whole corpus, read from the nearest checkpoints.

    One row for each block that holds some of them: ``start`` and ``ids``.
    """
    bits, blocks = _open(spark, path)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(bits)
        for row in (row for batch in batches for row in batch.to_pylist()):
            low, high = max(start - row["start"], 0), min(stop - row["start"], row["tokens"])
            ids = code.decode(row["coded"], row["runs"], low, high).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([row["start"] + low]), pa.array([ids])], ["start", "ids"])

    held = blocks.where((F.col("start") < stop) & (F.col("start") + F.col("tokens") > start))
    return held.select("start", "tokens", "runs", "coded").mapInArrow(stretches, "start long, ids array<int>")
