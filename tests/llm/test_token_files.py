"""Token files: exact round trips, and codes as short as their length limit allows."""

from __future__ import annotations

import heapq
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabfit.llm import token_files


def huffman_cost(counts: list[int]) -> int:
    """Total bits of the best code without a length limit."""
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    return cost


def test_code_lengths():
    rng = random.Random(3)
    for n in (2, 3, 17, 300):
        counts = np.array([int(rng.paretovariate(0.5)) for _ in range(n)])
        bits = token_files.code_lengths(counts, 40)
        assert (counts * bits).sum() == huffman_cost(counts.tolist())
        limited = token_files.code_lengths(counts, 9)
        assert limited.max() <= 9 and (0.5 ** limited.astype(float)).sum() == 1
    # 1, 1, 2, 4, 8 want five lengths; with three bits at most, 8 takes one and all others three.
    assert (np.array([1, 1, 2, 4, 8]) * token_files.code_lengths(np.array([1, 1, 2, 4, 8]), 3)).sum() == 3 * 8 + 8
    assert token_files.code_lengths(np.array([5]), 16).tolist() == [1]


@pytest.mark.parametrize("n", [1, 127, 128, 129, 5000])
def test_blocks_decode_from_any_place(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.02, n), 400).astype(np.uint16)
    bits = np.zeros(401, np.uint8)
    used, counts = np.unique(ids, return_counts=True)
    bits[used] = token_files.code_lengths(counts, 16)
    code = token_files.Code(bits)
    coded = code.encode(ids)
    assert code.decode(*coded, 0, n).tolist() == ids.tolist()
    for low, high in ((n // 2, n), (n // 3, n // 2 + 1), (n - 1, n)):
        assert code.decode(*coded, low, high).tolist() == ids[low:high].tolist()


def test_token_files_are_an_exact_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_TOKENS", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(6)
    # Made-up texts: null, empty, very long, repeated and null keys, a clashing column.
    texts = ["".join(rng.choices("abcé ,.1\n", k=rng.randint(0, 300))) for _ in range(60)] + [None, "", "word " * 20000]
    rows = [(rng.randrange(-40, 40) if i % 9 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5)
    token_files.write_tokens(docs, path, f"{tmp_path}/tokens")
    got = sorted(token_files.read_documents(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(path)
    plain = [(k, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for k, t, _ in rows]
    order = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert sorted(((r["key"], r["ids"]) for r in got), key=order) == sorted(plain, key=order)
    keys = [r["key"] for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    at = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (at, len(r["ids"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        at += r["n_tokens"]
    stream = [i for r in got for i in r["ids"]]
    parts = sorted(token_files.read_stretch(spark, f"{tmp_path}/tokens", 777, 21000).collect())
    assert [i for r in parts for i in r["ids"]] == stream[777:21000] and parts[0]["start"] == 777


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, f"{tmp_path}/none")
    assert token_files.read_documents(spark, f"{tmp_path}/none").count() == 0
    assert token_files.read_stretch(spark, f"{tmp_path}/none", 0, 10).count() == 0
