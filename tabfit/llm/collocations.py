"""Find the phrases whose words occur together far more often than by chance.

The corpus is split into shards of one language each.  A shard's words are
numbered and its places put in the order of a Burrows-Wheeler transform, in
which all places of a phrase form one interval of rows.  A longer phrase is an
interval of the phrase without its last word whose rows lead, one place to the
right, into the interval of the phrase without its first word.  So all phrases
of one more word, with their counts, come from extending the intervals of the
shorter ones at both ends.

Counts are added up over the shards after every word of length.  Only phrases
that are frequent in the whole corpus are extended further, which loses
nothing, as no phrase occurs more often than its parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.packing import small
from tabfit.llm.scratch import Scratch

SHARD_BYTES = 2**23  # of text
RANKED_APART = 256
BROADCAST_ROWS = 1_000_000
BREAK = "\n"
# UTF-8 bytes: capitals A-Z in lower case, tabs as spaces, and one byte for all that ends a piece.
PIECES = bytes(
    b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if 10 <= b <= 13 or chr(b) in ".,;:!?" else b for b in range(256)
)
SHARD_SCHEMA = "shard long, lang string, total long, words array<string>, counts array<long>, ids binary"


def shards(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The corpus in shards of one language: ``total`` words, the different ``words``, their ``counts`` and the text as ``ids``.

    The word ``BREAK`` stands between pieces, so no phrase crosses them.
    """

    def shard(number: int, lang: str, texts: list[str]) -> pa.RecordBatch:
        data = BREAK.join([*texts, ""]).encode().translate(PIECES).replace(b"\n", b" \n ").decode()
        words = pc.split_pattern(pa.array([data]), " ").flatten()
        coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
        ids = coded.indices.to_numpy()
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        counts = pa.array(np.bincount(ids, minlength=len(coded.dictionary)))
        total = len(ids) - pc.sum(pc.equal(words, BREAK)).as_py()
        columns = [pa.array([number]), pa.array([lang]), pa.array([total]), one(coded.dictionary), one(counts)]
        columns.append(pa.array([ids.astype("<u4").tobytes()]))
        return pa.RecordBatch.from_arrays(columns, ["shard", "lang", "total", "words", "counts", "ids"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = defaultdict(list), defaultdict(int), TaskContext.get().partitionId() << 32
        for batch in small(batches, "text", SHARD_BYTES // 4):
            for name, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                held[name].append(value)
                size[name] += len(value) + 1
            while sum(size.values()) > SHARD_BYTES:
                largest = max(size, key=size.get)
                yield shard(number, largest, held.pop(largest))
                number += 1
                del size[largest]
        for name, texts in held.items():
            yield shard(number, name, texts)
            number += 1

    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.mapInArrow(split, SHARD_SCHEMA)


def sorted_by(values: np.ndarray) -> np.ndarray:
    """Stable order of unsigned numbers, 16 bits at a time (a radix sort)."""
    if values.itemsize == 2:
        return np.argsort(values, kind="stable")
    order = np.argsort(values.astype(np.uint16), kind="stable")
    return order[np.argsort((values >> 16).astype(np.uint16)[order], kind="stable")]


def transform_order(ids: np.ndarray, depth: int) -> np.ndarray:
    """Places of a text ordered by their next ``depth`` words.

    Each turn steps to the word before every place and sorts by it, which is
    the step from the transform's last column to its first.
    """
    order = np.arange(len(ids))
    for _ in range(depth):
        before = order - 1
        order = before[sorted_by(ids[before])]
    return order % len(ids)


def longer_phrases(ids: np.ndarray, depth: int, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Extend the intervals of phrases of ``depth`` - 1 words at both ends.

    The intervals begin at rows ``at`` and hold ``size`` rows.  Returns those
    of the phrases of ``depth`` words, and for each the index of the phrase
    without its last word and of that without its first word.
    """
    order = transform_order(ids, depth)
    held = np.full(len(ids), -1, np.int32)
    held[np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())] = np.repeat(np.arange(len(at)), size)
    by_place = np.empty(len(ids) + 1, np.int32)
    by_place[order] = held
    by_place[-1] = -1
    left, right = held, by_place[order + 1]
    rows = np.flatnonzero((left >= 0) & (right >= 0))
    left, right = left[rows], right[rows]
    # A phrase's rows lie side by side: its two parts say which phrase it is.
    first = np.flatnonzero(np.diff(left, prepend=-1).astype(bool) | np.diff(right, prepend=-1).astype(bool))
    return rows[first], np.diff(first, append=len(rows)), left[first], right[first]


def only_frequent(shard_words: DataFrame) -> DataFrame:
    """Shards with other words left out: ``ids`` from 1 on, 0 for gaps, and the interval of every word."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, batch in ((i, b) for b in batches for i in range(len(b))):
            known = batch["known"][row].values
            place, word = known.field("place").to_numpy(), known.field("id")
            ids = np.frombuffer(batch["ids"][row].as_py(), "<u4")
            number = np.zeros(int(ids.max()) + 1, "<u2" if len(place) < 2**16 else "<u4")
            number[place] = np.arange(1, len(place) + 1)
            ids = np.append(number[ids], number[:1] * 0)
            ids = ids[(ids > 0) | (np.append(1, ids[:-1]) > 0)]
            size = np.bincount(ids, minlength=len(place) + 1)
            found = pa.StructArray.from_arrays([pa.array(np.cumsum(size)[:-1]), pa.array(size[1:]), word], ["at", "size", "id"])
            columns = [batch["shard"].slice(row, 1), pa.array([ids.tobytes()]), pa.array([ids.itemsize], pa.int32())]
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found))
            yield pa.RecordBatch.from_arrays(columns, ["shard", "ids", "width", "known"])

    return shard_words.mapInArrow(rewrite, "shard long, ids binary, width int, known array<struct<at long, size long, id long>>")


def extend(texts: DataFrame, depth: int) -> DataFrame:
    """Phrases of ``depth`` words in each shard: their interval, and the ids of their two parts."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, batch in ((i, b) for b in batches for i in range(len(b))):
            known = batch["known"][row].values
            names = known.field("id").to_numpy()
            ids = np.frombuffer(batch["ids"][row].as_py(), f"<u{batch['width'][row].as_py()}")
            at, size, left, right = longer_phrases(ids, depth, known.field("at").to_numpy(), known.field("size").to_numpy())
            shard = np.full(len(at), batch["shard"][row].as_py())
            columns = map(pa.array, (shard, at, size, names[left], names[right]))
            yield pa.RecordBatch.from_arrays(list(columns), ["shard", "at", "size", "left", "right"])

    return texts.select("shard", "ids", "width", "known").mapInArrow(
        phrases, "shard long, at long, size long, left long, right long"
    )


def frequent_phrases(texts: DataFrame, scratch: Scratch, longest: int, least: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    ``texts`` is the table ``shards`` of ``scratch``.  It and the other
    intermediate tables are dropped as soon as nothing reads them.

    Columns: ``lang``, ``phrase``, ``words``, ``f`` (its count), ``last``
    (word), ``id``, and the ids of its parts, ``left`` and ``right``.
    """
    listed = texts.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "shard", "lang", F.col("pos").alias("place"), F.col("col.words").alias("phrase"), F.col("col.counts").alias("f")
    ).where(F.col("phrase") != BREAK)

    def numbered(found: DataFrame, depth: int) -> DataFrame:
        number = F.monotonically_increasing_id() * longest + depth - 1
        return scratch.save(found.withColumns({"words": F.lit(depth), "id": number}), f"frequent-{depth}")

    words = listed.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    none = F.lit(None).cast("long")
    found = numbered(words.select("lang", "phrase", F.col("phrase").alias("last"), "f", none.alias("left"), none.alias("right")), 1)
    known = listed.join(found.select("lang", "phrase", "id"), ["lang", "phrase"]).groupBy("shard").agg(
        F.collect_list(F.struct("place", "id")).alias("known")
    )
    kept = scratch.save(only_frequent(texts.select("shard", "ids").join(known, "shard")), "kept")
    scratch.drop("shards")
    result, known = found, kept
    for depth in range(2, longest + 1):
        parts = scratch.save(extend(known, depth), f"parts-{depth}")
        if depth > 2:
            scratch.drop(f"parts-{depth - 1}")
        sums = parts.groupBy("left", "right").agg(F.sum("size").alias("f")).where(F.col("f") >= least)
        first = found.select(F.col("id").alias("left"), "lang", "phrase")
        then = found.select(F.col("id").alias("right"), "last")
        named = sums.join(first, "left").join(then, "right").withColumn("phrase", F.concat_ws(" ", "phrase", "last"))
        found = numbered(named.select("lang", "phrase", "last", "f", "left", "right"), depth)
        result = result.union(found)
        if depth < longest:
            ids = found.select("left", "right", "id")  # three numbers a row
            ids = F.broadcast(ids) if found.count() <= BROADCAST_ROWS else ids
            here = parts.join(ids, ["left", "right"]).groupBy("shard").agg(
                F.collect_list(F.struct("at", "size", "id")).alias("known")
            )
            known = kept.drop("known").join(here, "shard")
    for name in ["kept"] + [f"parts-{longest}"] * (longest > 1):
        scratch.drop(name)
    return result


# floor(1000 a n / (l r)), exact for counts below 10^17.
SCORE = """
    1000 * cast(a AS decimal(17, 0)) * cast(n AS decimal(17, 0))
    div (cast(l AS decimal(17, 0)) * cast(r AS decimal(17, 0)))
"""


def collocations(
    docs: DataFrame,
    longest: int = 5,
    least: int = 100,
    top: int = 2000,
    contained: int = 100,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` most strongly associated phrases of each language.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line
    ends, and pieces into words at spaces and tabs.  Phrases have 2 to
    ``longest`` words and occur at least ``least`` times within pieces of
    their language.  A phrase's score is 1000 times its count over the count
    to expect if its two parts met by chance, rounded down, for the way of
    cutting it in two that gives the lowest score.  A phrase is left out if a
    longer one around it has at least ``contained`` per cent of its count.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l``
    and ``r`` (those of its parts), ``n`` (words of the language) and
    ``score``.  Null texts are empty, a null language is ``und``, repeated
    rows count each time, and an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    texts = scratch.save(shards(docs, text, lang), "shards")
    sizes = scratch.save(texts.groupBy("lang").agg(F.sum("total").alias("n")), "sizes")
    phrases = frequent_phrases(texts, scratch, longest, least)

    around = phrases.select("f", F.explode(F.array("left", "right")).alias("id")).groupBy("id").agg(F.max("f").alias("longer"))
    own = phrases.where("words > 1").join(around, "id", "left").where(
        F.coalesce(100 * F.col("longer") < contained * F.col("f"), F.lit(True))
    )
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = own.select("lang", "phrase", F.col("f").alias("a"), cut.alias("k"))
    head = F.expr("substring_index(phrase, ' ', k)")
    cuts = cuts.withColumns({"head": head, "tail": F.substring("phrase", F.char_length(head) + 2, F.char_length("phrase"))})
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    scored = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(sizes, "lang")
    scored = scored.withColumn("score", F.expr(SCORE))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # The best of each of many groups of phrases first, so that no task ranks a whole language.
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))
    best = lowest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return best.where(F.col("rank") <= top).withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
