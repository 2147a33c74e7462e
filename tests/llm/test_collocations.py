"""Collocations against plain counts of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.llm import collocations
from tabfit.workspace import folder_entries, path_exists, work_root


def plain_collocations(rows, longest, least, top, contained):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = []
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    for (lang, words), a in frequent.items():
        inside = lambda long: any(long[i : i + len(words)] == words for i in range(len(long) - len(words) + 1))
        if any(k == lang and len(w) > len(words) and 100 * n >= contained * a and inside(w) for (k, w), n in frequent.items()):
            continue
        n, cuts = sizes[lang], []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * n // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), l, r, n))
    rank, out = Counter(), []
    for lang, score, a, phrase, l, r, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return out


@pytest.mark.parametrize(("shard", "contained"), [(2**24, 100), (4000, 80)])
def test_collocations_match_plain_counts(spark, monkeypatch, shard, contained):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard)
    rng = random.Random(shard)
    vocabulary = ["The", "of", "é", "日本", "a b", "New", "York", "city", "x-y", "und"]
    fixed = ["New York city hall", "of The of The of", "as well as that goes on"]
    rows = []
    for i in range(150):
        words = [rng.choice(vocabulary + fixed) for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "?"]) for w in words)
        rows.append((rng.choice(["en", "de", None]), text))
    rows += [("en", None), ("fr", ""), ("en", "New York " * 3000), rows[0], rows[0], (None, "!.")]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    got = collocations.collocations(docs, longest=5, least=12, top=30, contained=contained)
    got = sorted(tuple(r) for r in got.collect())
    expected = plain_collocations(rows, 5, 12, 30, contained)
    assert len(expected) > 40 and got == sorted(expected)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_order_of_many_words():
    rng = np.random.default_rng(1)
    ids = np.append(rng.integers(1, 100_000, 3000), 0).astype("<u4")
    order = collocations.transform_order(ids, 3)
    following = [tuple(np.append(ids, ids)[i : i + 3]) for i in order]
    assert following == sorted(following) and sorted(order) == list(range(3001))


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 9 * 10**15, 9 * 10**15 + 1, 3 * 10**15 + 1, 7 * 10**15 + 3
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert row.select(F.expr(collocations.SCORE)).first()[0] == 1000 * a * n // (l * r)


def test_tables_that_nothing_reads_any_more_are_dropped(spark):
    """Only the phrases and the languages' sizes stay on disk for the result."""
    base = f"{work_root(spark)}/tabfit/scratch/collocations"
    before = set(folder_entries(spark, base)) if path_exists(spark, base) else set()
    docs = spark.createDataFrame([("en", "as well as that goes on. " * 20)], "lang string, text string")
    found = collocations.collocations(docs, longest=3, least=12)
    (folder,) = set(folder_entries(spark, base)) - before
    left = {path.rpartition("/")[2] for path in folder_entries(spark, folder)}
    assert left == {"sizes", "frequent-1", "frequent-2", "frequent-3"}
    assert [r["phrase"] for r in found.collect()]
