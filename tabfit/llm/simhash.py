"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Fingerprints are paths in a binary trie.  The join walks pairs of trie nodes
downwards together, adds a difference wherever they take different branches,
and drops a pair of nodes once its differences exceed the allowed number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.groups import components, roots, whole_groups
from tabfit.llm.scratch import Scratch

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
CELL = 50_000
PAIRS_AT_ONCE = 2_000_000
MOST_SPLITS = 10


def fingerprint(text: str, words: int, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer; 0 without words."""
    parts = text.encode().translate(LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    size = min(words, len(parts))
    starts = np.concatenate([[0], ends[: len(parts) - size]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], seed) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(">i8")[0])


def trie_links(values: np.ndarray, cells: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values in the same cell that differ in at most ``most`` bits.

    ``values`` (unsigned) are sorted within each cell.  A trie node is a range
    of them, and every cell is a root.  Returns a spanning forest of the links.
    """
    edge = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
    low, high = edge[:-1], edge[1:]
    work = [(63, np.stack([low, high, low, high, np.zeros_like(low)]))]
    found_a, found_b, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    while work:
        bit, nodes = work.pop()
        a, a_end, b, b_end, apart = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= most)
        found_a.append(x[near])
        found_b.append(y[near])
        held += int(near.sum())
        if held > 2 * PAIRS_AT_ONCE:
            root = roots(len(values), np.concatenate(found_a), np.concatenate(found_b))
            joined = np.flatnonzero(root != np.arange(len(root)))
            found_a, found_b, held = [joined], [root[joined]], 0
        nodes = nodes[:, ~single]
        if bit < 0 or not nodes.shape[1]:
            continue
        if nodes.shape[1] > PAIRS_AT_ONCE:
            work += [(bit, part) for part in np.array_split(nodes, 2, axis=1)]
            continue
        a, a_end, b, b_end, apart = nodes
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, apart]),
                np.stack([a_mid, a_end, b_mid, b_end, apart]),
                np.stack([a, a_mid, b_mid, b_end, apart + 1]),
                np.stack([a_mid, a_end, b, b_mid, apart + 1])[:, ~same],
            ],
            axis=1,
        )
        work.append((bit - 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= most)]))
    return np.concatenate(found_a), np.concatenate(found_b)


def fingerprint_links(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a``-``b`` that connect all values of ``print`` within ``most`` bits.

    Of ``most`` + 1 blocks of bits, two such fingerprints share at least one.
    So each block in turn is rotated to the top, where the trie's first levels
    allow no difference, and each value of the block is a cell that is joined
    on its own.  A cell with very many fingerprints is cut further down the
    trie: its node pairs, which may differ there, become cells.
    """
    cuts = [64 * i // (most + 1) for i in range(most + 2)]
    p = F.col("print")
    turned = [
        F.struct(
            F.lit(i).alias("turn"),
            (F.shiftleft(p, a).bitwiseOR(F.shiftrightunsigned(p, 64 - a)) if a else p).alias("value"),
            F.lit(b - a).alias("bits"),
        )
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]
    rows = prints.select(F.inline(F.array(*turned))).withColumn("block", F.expr("shiftrightunsigned(value, 64 - bits)"))
    counts = rows.groupBy("turn", "block").agg(F.count("*").alias("n")).where("n > 1")
    masks = f"filter(sequence(0, cast(shiftleft(1, deep) - 1 as int)), m -> bit_count(m) <= {most})"
    cells = (
        rows.join(counts, ["turn", "block"])
        .withColumn("deep", F.expr(f"cast(least({MOST_SPLITS}, ceil(log2(greatest(1, n / {CELL})))) as int)"))
        .withColumn("node", F.expr("if(deep = 0, 0L, shiftrightunsigned(shiftleft(value, bits), 64 - deep))"))
        .withColumn("mask", F.explode(F.expr(masks)))
        .withColumn("other", F.expr("node ^ mask"))
        .select("turn", "value", F.xxhash64("turn", "block", F.least("node", "other"), F.greatest("node", "other")).alias("cell"))
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "cell"):
            values = rows["value"].to_numpy().view(np.uint64)
            cell, turn = rows["cell"].to_numpy(), rows["turn"].to_numpy()
            order = np.lexsort([values, cell])
            values, cell, turn = values[order], cell[order], turn[order]
            a, b = trie_links(values, cell, most)
            back = np.array(cuts, np.uint64)[turn]
            prints = np.where(back == 0, values, (values >> back) | (values << (np.uint64(64) - back) % np.uint64(64)))
            yield pd.DataFrame({"a": prints[a].view(np.int64), "b": prints[b].view(np.int64)})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 3, most_bits: int = 2, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates it belongs to.

    ``docs`` needs the columns ``key`` and ``text``; the result has the key,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    key that can be reached over links of at most ``most_bits`` bits.

    Texts are lower-cased (A to Z) and cut at ASCII white space.  A text with
    fewer words than a shingle is one shingle.  Null and empty texts have
    fingerprint zero and link like any other.  Null keys are kept and are
    never a group's id, unless it has no other key.  Equal texts count once
    in the join, however many rows hold them.
    """
    scratch = Scratch(docs.sparkSession, "simhash")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "print": [fingerprint(t, words) for t in batch["text"]]})

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = scratch.save(texts.mapInPandas(hashed, f"key {kind}, print long"), "prints")
    firsts = scratch.save(rows.groupBy("print").agg(F.min("key").alias("first")), "firsts")
    groups = components(fingerprint_links(firsts.select("print"), most_bits), "simhash_links")
    linked = firsts.join(groups, F.col("print") == F.col("node"))
    ids = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = groups.join(ids, "root").select("node", "component_id")
    ids = firsts.join(ids, F.col("print") == F.col("node"), "left").select(
        F.col("print").alias("of"), F.coalesce("component_id", "first").alias("component_id")
    )
    return rows.join(ids, F.col("print") == F.col("of")).select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def distinct_documents(docs: DataFrame, words: int = 3, most_bits: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, one row with the smallest key.

    Rows without a key are in no group and all stay.
    """
    groups = near_duplicates(docs, words, most_bits, text, key)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return docs.join(kept, key, "left_semi").dropDuplicates([key]).unionByName(docs.where(F.col(key).isNull()))
