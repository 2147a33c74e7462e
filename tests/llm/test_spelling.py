"""Spelling variants against a comparison of all pairs of words, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabfit.llm import spelling
from tabfit.llm.scratch import Scratch


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns a into b."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("limit", [3, 20_000])
def test_near_words_are_all_pairs_one_edit_apart(spark, limit):
    rng = random.Random(limit)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 7))) for _ in range(250)} | {"aaaa", "aaaaa", "zebra"}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = [(r["word"], r["near"]) for r in spelling.near_words(table, Scratch(spark, "test"), limit).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_forms_and_roots(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choices("aeinorstéÿ", k=rng.randint(5, 9))) for _ in range(60)]
    texts = []
    for stem in stems:
        letters = list(stem)
        letters[rng.randrange(len(stem))] = "x"
        # A chain of ever rarer variants, and ties.
        for word, n in ((stem, 30), ("".join(letters), 6), ("".join(letters) + "u", 2), (stem + "s", 6), (stem + "t", 6)):
            texts += [f"{word.replace('s', 'S')}-{rng.choice(stems)}, 漢{word}1 x"] * n
    texts += [None, "", "word " * 5000, "ÀÉÎÕÜß×÷ àéîõüß"]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, n int, word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs, least=3, ratio=2).collect()}

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 3}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and root(w) != form[w] for w in counts)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
