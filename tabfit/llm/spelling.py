"""Group the spelling variants of a corpus's words.

Words one edit apart are found by composing three automata: the minimal
acceptor of the vocabulary, a transducer that makes exactly one edit, and the
acceptor again.  A state of the composition is a pair of acceptor states, with
the edit still to come or already made.

The vocabulary is split over tasks by the state in which the composition
starts.  Two words one edit apart agree outside one half of their letters, so
each cell holds the words that share everything but one half, and the
composition only reads that half.  Cells with many words are halved again.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.groups import whole_groups
from tabfit.llm.packing import small
from tabfit.llm.scratch import Scratch

CELL = 20_000  # words
KNOWN_STATES = 500_000
# Latin-1 bytes: capitals A-Z in lower case, other letters kept, all else blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


class Acceptor:
    """Minimal acyclic acceptors that share their states.

    Two states are one if they accept the same remainders, so what is worked
    out for a pair of states serves every word that leads there.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.edited: dict[int, list[tuple[str, str]]] = {}

    def add(self, words: list[str]) -> int:
        """The state that accepts exactly these different words, given in order."""
        final = words[0] == ""
        groups = itertools.groupby(words[final:], key=lambda w: w[0])
        arcs = {letter: self.add([w[1:] for w in group]) for letter, group in groups}
        state = final, *arcs.items()
        if state not in self.numbers:
            self.numbers[state] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.numbers[state]

    def common(self, a: int, b: int) -> list[str]:
        """Remainders that both states accept: compositions whose edit is made."""
        if (a, b) not in self.shared:
            found = [""] if self.final[a] and self.final[b] else []
            for letter in self.arcs[a].keys() & self.arcs[b].keys():
                found += [letter + rest for rest in self.common(self.arcs[a][letter], self.arcs[b][letter])]
            self.shared[a, b] = found
        return self.shared[a, b]

    def near(self, state: int) -> list[tuple[str, str]]:
        """Pairs of accepted words one edit apart, each once, the longer one first."""
        if state not in self.edited:
            arcs = self.arcs[state].items()
            found = [(letter + a, letter + b) for letter, to in arcs for a, b in self.near(to)]
            for (a, to_a), (b, to_b) in itertools.combinations(arcs, 2):
                found += [(a + rest, b + rest) for rest in self.common(to_a, to_b)]
            # Of equal letters in a row, the last one is dropped.
            found += [(a + rest, rest) for a, to in arcs for rest in self.common(to, state) if rest[:1] != a]
            self.edited[state] = found
        return self.edited[state]


def word_counts(docs: DataFrame, shortest: int, text: str) -> DataFrame:
    """``word`` and ``n`` for every run of letters with at least ``shortest`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, "text"):
            letters = " ".join(batch["text"].to_pylist()).encode("latin-1", "replace").translate(LETTERS)
            words = pc.ascii_split_whitespace(pa.array([letters.decode("latin-1")])).flatten()
            found = words.filter(pc.greater_equal(pc.utf8_length(words), shortest)).value_counts()
            yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cells(words: DataFrame, scratch: Scratch, limit: int) -> DataFrame:
    """Every word in each cell where it may meet a near word: ``cell``, ``part``, ``size``, ``word``, ``n``.

    A cell is for pairs whose shorter word has ``length`` letters, and that
    differ within its letters ``low`` to ``high`` only.
    """
    size = F.char_length("word")
    open_ = words.withColumn("length", F.explode(F.array(size, size - 1))).withColumns({"low": F.lit(0), "high": F.col("length")})
    done, turn = None, 0
    while open_ is not None:
        half = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct("low", half.alias("high")), F.struct(half.alias("low"), "high"))
        parts = open_.select("word", "n", "length", F.explode(halves).alias("at")).select("word", "n", "length", "at.*")
        # A longer word has one letter more in the part that differs.
        end = F.col("high") + size - F.col("length")
        before, after = F.substring("word", F.lit(1), F.col("low")), F.substring("word", end + 1, size)
        parts = parts.withColumns({
            "cell": F.concat_ws(" ", "length", "low", "high", before, after),
            "part": F.substring("word", F.col("low") + 1, end - F.col("low")),
        })
        parts = scratch.save(parts, f"cells-{turn}")
        large = parts.where("high - low > 1").groupBy("cell").count().where(F.col("count") > limit).select("cell")
        large = scratch.save(large, f"large-{turn}")
        columns = ["cell", "part", (F.col("high") - F.col("low")).alias("size"), "word", "n"]
        if large.isEmpty():
            open_ = None
        else:
            open_ = parts.join(large, "cell", "left_semi").select("word", "n", "length", "low", "high")
            parts = parts.join(large, "cell", "left_anti")
        parts = parts.select(columns)
        done, turn = parts if done is None else done.union(parts), turn + 1
    return done


def near_words(words: DataFrame, scratch: Scratch, limit: int = CELL) -> DataFrame:
    """All pairs of different words one edit apart, both ways round: ``word``, ``near``, ``near_n``."""

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acceptor = Acceptor()
        for batch in whole_groups(batches, "cell"):
            found = []
            batch = batch[batch["cell"].duplicated(keep=False)]
            rows = zip(*(batch[c].tolist() for c in ("cell", "size", "part", "word", "n")), strict=True)
            for (_, size), group in itertools.groupby(rows, key=lambda row: row[:2]):
                full = {part: (word, n) for *_, part, word, n in group}
                if len(acceptor.arcs) > KNOWN_STATES:
                    acceptor = Acceptor()
                for a, b in acceptor.near(acceptor.add(sorted(full))):
                    if len(b) == size:  # two longer words meet in a cell of their own
                        found += [(full[a][0], *full[b]), (full[b][0], *full[a])]
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])

    dealt = cells(words, scratch, limit).repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInPandas(compose, "word string, near string, near_n long").distinct()


def last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one, ``root``; each turn doubles the steps taken."""
    roots, turn = scratch.save(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        turn += 1
        moved = scratch.save(moved.select("word", F.coalesce("next", "root").alias("root"), "next"), f"roots-{turn}")
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, text: str = "text"
) -> DataFrame:
    """The usual form of every word of the corpus that looks like a misspelling.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with
    A-Z in lower case.  Those with at least ``shortest`` letters that occur at
    least ``least`` times take part.  Two words are near if one inserted,
    deleted or replaced letter turns one into the other.  A word's ``form`` is
    its most frequent near word, the first in code-point order among equals,
    if that occurs at least ``ratio`` times as often as the word.

    Returns one row per word: ``word``, ``form`` (or null), ``root`` (the last
    of the word's form, the form's form and so on; the word itself if it has
    none), ``n``, ``n_near`` (number of near words) and ``form_n``.  Null and
    empty texts hold no words, repeated rows count each time, and an empty
    table gives no rows.
    """
    if ratio < 2 or shortest < 2:
        raise ValueError("ratio and shortest must be at least 2")
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.save(word_counts(docs, shortest, text).where(F.col("n") >= least), "words")
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    near = near_words(words, scratch).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.col1") >= ratio * F.col("n")
    chosen = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n"),
    )
    chosen = scratch.save(chosen, "forms")
    roots = last_forms(chosen.where("form is not null"), scratch)
    return chosen.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
