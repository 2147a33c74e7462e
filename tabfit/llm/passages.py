"""Find passages that nearly repeat between documents, by compact windows.

Under one hash function, the subsequences of a text fall into compact windows:
each has the same smallest shingle, and the windows are the nodes of the
text's Cartesian tree.  Where the windows of a pair of functions overlap, all
subsequences share both minima, and documents with such a pair in common are
compared in full around it.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.scratch import Scratch
from tabfit.llm.simhash import LOWER

MIX, MIX_KEY = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
# An odd factor that scatters 32-bit places, and the one that undoes it.
SCATTER = np.uint64(0x9E3779B1)
GATHER, LOW_HALF = np.uint64(pow(0x9E3779B1, -1, 2**32)), np.uint64(2**32 - 1)
# Shingles of a text that are signed at a time, and most of those compared at a time.
SIGNED, STEP = 2**14, 2048
# Stretches of text whose windows are found together.
TOGETHER = 100
ROUND = 64
# A signature on more than one in so many rows is frequent; so there are fewer than this.
FREQUENT = 2000


def shingles(text: str, words: int) -> np.ndarray:
    """64-bit hashes of the text's word shingles; empty for texts with fewer words."""
    digest = xxhash.xxh3_64_intdigest
    each = np.array([digest(w) for w in text.encode().translate(LOWER).split()], np.uint64)
    out = np.zeros(max(0, len(each) - words + 1), np.uint64)
    for i in range(words):
        out = (out ^ each[i : i + len(out)]) * MIX
        out ^= out >> np.uint64(31)
    return out


def compact_windows(values: np.ndarray, texts: np.ndarray, least: int) -> np.ndarray:
    """Rows ``low, high, text, centre``: ranges of ``least`` or more values and where their smallest one is.

    ``texts`` holds where each text begins in ``values``, and where the last one
    ends.  The Cartesian trees of all texts grow together, one level at a time.
    Of equal values a scattered one is taken, so that the tree of a repetitive
    text stays flat.
    """
    place = np.arange(len(values)) - np.repeat(texts[:-1], np.diff(texts))
    ranked = np.append(values & ~LOW_HALF | place.astype(np.uint64) * SCATTER & LOW_HALF, np.uint64(0))
    low, high, text = texts[:-1], texts[1:], texts[:-1]
    found = [np.empty((4, 0), np.int64)]
    while (wide := high - low >= least).any():
        low, high, text = low[wide], high[wide], text[wide]
        smallest = np.minimum.reduceat(ranked, np.stack([low, high], axis=1).ravel())[::2]
        centre = text + ((smallest & LOW_HALF) * GATHER & LOW_HALF).astype(np.int64)
        found.append(np.stack([low, high, text, centre]))
        low, high = np.stack([low, centre + 1], axis=1).ravel(), np.stack([centre, high], axis=1).ravel()
        text = np.repeat(text, 2)
    return np.concatenate(found, axis=1).T


def function_pairs(similar: float, recall: float) -> int:
    """How many pairs of hash functions find this share of the passages that are just similar enough.

    Two passages have the same minimum under a function with a probability of
    their similarity, and share a signature if a pair agrees in both minima.
    """
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similar**2))) if similar < 1 else 1


def signatures(texts: list[np.ndarray], least: int, pairs: int) -> np.ndarray:
    """Rows ``text, signature, centre, low, high`` for overlaps of compact windows of a pair's two functions.

    An overlap counts if some ``least`` shingles in it hold both centres.  Every
    stretch of that length has one window of each function, so the places where
    either window changes give all such overlaps.  ``text`` is a place in ``texts``.
    """
    stretches = [(i, at) for i, t in enumerate(texts) for at in range(0, len(t) - least + 1, SIGNED)]
    out = [np.empty((0, 5), np.int64)]
    for group in itertools.batched(stretches, TOGETHER):
        parts = [texts[i][at : at + SIGNED + least - 1] for i, at in group]
        values, begins = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        origin = np.array(group)
        for pair in range(pairs):
            sides = []
            for function in (2 * pair, 2 * pair + 1):
                mixed = values * np.uint64(xxhash.xxh3_64_intdigest(str(function)) | 1)
                mixed ^= mixed >> np.uint64(32)
                low, high, _, centre = compact_windows(mixed, begins, least).T
                first = np.maximum(low, centre - least + 1)
                order = np.argsort(first)
                sides.append((first[order], low[order], high[order], centre[order], mixed[centre[order]]))
            change = np.unique(np.concatenate([sides[0][0], sides[1][0]]))
            one, other = ([c[np.searchsorted(side[0], change, "right") - 1] for c in side[1:]] for side in sides)
            key = (one[3] * MIX_KEY) ^ (other[3] + np.uint64(pair))
            text = np.searchsorted(begins, change, "right") - 1
            moved = origin[text, 1] - begins[text]
            low, high = np.maximum(one[0], other[0]), np.minimum(one[1], other[1])
            out.append(np.column_stack([origin[text, 0], key.view(np.int64), one[2] + moved, low + moved, high + moved]))
    return np.concatenate(out)


def matches(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
    """For each value of ``a`` its place in ``b``, or -1; of several, one near ``place - shift``."""
    known, rank = np.unique(b, return_inverse=True)
    at = np.minimum(np.searchsorted(known, a), len(known) - 1)
    width = len(a) + len(b) + abs(shift) + 1
    places = np.sort(rank * width + np.arange(len(b)))
    wanted = np.clip(np.arange(len(a)) - shift, 0, len(b) - 1)
    after = np.minimum(np.searchsorted(places, at * width + wanted), len(places) - 1)
    before = np.maximum(after - 1, 0)
    far = [np.where(places[x] // width == at, abs(places[x] % width - wanted), width) for x in (before, after)]
    return np.where(known[at] == a, places[np.where(far[0] < far[1], before, after)] % width, -1)


def widened(low: int, high: int, least: int, size: int) -> tuple[int, int]:
    """The range with ``least`` or more places, if there are as many."""
    high = min(size, max(high, low + least))
    return max(0, min(low, high - least)), high


def common_parts(
    a: np.ndarray, b: np.ndarray, least: int, similar: float, shift: int = 0
) -> list[tuple[int, int, int, int, float]]:
    """Parts of ``a`` that are similar to a part of ``b``, both of ``least`` or more shingles.

    Rows of low, high, low and high in ``b``, and Jaccard similarity.  Parts
    begin and end with runs of shared shingles, as a part cut inside a run is
    less similar.  Every two runs are tried as the ends of a part, and of those
    that are similar enough the one that gains most shared shingles for its
    others is taken.  What lies on either side of it is searched again.
    ``shift`` is about how much later a shingle stands in ``a`` than in ``b``.
    """
    if min(len(a), len(b)) < least:
        return []
    place = matches(a, b, shift)
    shared = place >= 0
    joined = shared[1:] & shared[:-1] & (np.diff(place) == 1)
    begins = np.flatnonzero(shared & ~np.concatenate([[False], joined]))
    ends = np.flatnonzero(shared & ~np.concatenate([joined, [False]])) + 1
    before = np.concatenate([[0], np.cumsum(shared)])
    found, work = [], [(0, len(begins))]
    while work:
        first, last = work.pop()
        low, high = begins[first:last], ends[first:last]
        if last == first or before[high[-1]] - before[low[0]] < least * similar:
            continue
        # Row i, column j: from run i to run j.
        both = before[high] - before[low][:, None]
        upper = np.tri(len(low), dtype=bool).T
        of_low = np.minimum.accumulate(np.where(upper, place[low], len(b)), axis=1)
        of_high = np.maximum.accumulate(np.where(upper, place[high - 1] + 1, 0), axis=1)
        sizes = np.maximum(high - low[:, None], least) + np.maximum(of_high - of_low, least)
        gain = np.where(upper & (both >= similar * (sizes - both)), 2 * both - sizes / 2, -np.inf)
        for at in np.argsort(-gain, axis=None, kind="stable"):
            i, j = divmod(int(at), len(low))
            if gain[i, j] == -np.inf:
                break
            begin, end = widened(int(low[i]), int(high[j]), least, len(a))
            of_begin, of_end = widened(int(of_low[i, j]), int(of_high[i, j]), least, len(b))
            one, other = np.unique(a[begin:end]), np.unique(b[of_begin:of_end])
            shares = len(np.intersect1d(one, other, assume_unique=True))
            score = shares / (len(one) + len(other) - shares)
            if score >= similar:
                found.append((begin, end, of_begin, of_end, score))
                work += [(first, first + i), (first + j + 1, last)]
                break
    return found


def with_firsts(rows: DataFrame, most: int, scratch: Scratch, turn: int) -> DataFrame:
    """Rows of signatures that several documents share, with the first ``most`` rows of the signature."""
    row = F.struct("id", "centre", "low", "high")
    groups = rows.groupBy("signature").agg(F.min(row).alias("first"), F.max("id").alias("last"), F.count("*").alias("size"))
    groups = groups.where("first.id < last")
    if most == 1:
        groups = groups.select("signature", "size", F.array("first").alias("firsts"))
    else:
        order = Window.partitionBy("signature").orderBy("id", "centre", "low", "high")
        firsts = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        firsts = firsts.groupBy("signature").agg(F.array_sort(F.collect_list(row)).alias("firsts"))
        groups = groups.select("signature", "size").join(firsts, "signature")
    groups = scratch.save(groups, f"groups{turn}")
    # Rows of a frequent signature stay where they are and meet its first rows there.
    often = F.col("size") > rows.count() / FREQUENT
    frequent = F.broadcast(groups.where(often))
    rare = rows.join(frequent.select("signature"), "signature", "left_anti").join(groups.where(~often).hint("merge"), "signature")
    met = rare.unionByName(rows.join(frequent, "signature"))
    return met.drop("size").withColumn("is_first", row <= F.element_at("firsts", -1))


def ranges_to_compare(met: DataFrame, least: int, similar: float) -> DataFrame:
    """Ranges of documents and of earlier ones in which a similar passage can lie.

    Ends in the earlier document are rounded outwards, so that all copies of a
    passage ask for a few ranges of it, however many they are.
    """
    links = met.select("id", "centre", "low", "high", F.explode("firsts").alias("first")).where("first.id < id")
    shift = F.col("centre") - F.col("first.centre")
    links = links.select(
        "id",
        F.col("first.id").alias("of"),
        shift.alias("shift"),
        F.greatest("low", F.col("first.low") + shift).alias("low"),
        F.least("high", F.col("first.high") + shift).alias("high"),
    ).where(F.col("high") - F.col("low") >= least * similar)
    # One range for neighbouring links between two documents.
    about, part = F.floor(F.col("shift") / 64).alias("about"), F.floor(F.col("low") / STEP).alias("part")
    ranges = links.groupBy("id", "of", about, part).agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min(F.col("low") - F.col("shift")).alias("of_low"),
        F.max(F.col("high") - F.col("shift")).alias("of_high"),
    )
    # Added or missing words move the ends of a similar passage by no more than this.
    slack = F.ceil((F.col("high") - F.col("low")) * (1 / similar - 1)).cast("int")
    return ranges.select(
        "id",
        "of",
        (F.col("low") - F.col("of_low")).alias("shift"),
        F.greatest(F.lit(0), F.col("low") - slack).alias("low"),
        (F.col("high") + slack).alias("high"),
        (F.floor(F.greatest(F.lit(0), F.col("of_low") - slack) / ROUND) * ROUND).cast("int").alias("of_low"),
        (F.ceil((F.col("of_high") + slack) / ROUND) * ROUND).cast("int").alias("of_high"),
    )


def repeated_passages(
    docs: DataFrame,
    words: int = 50,
    shingle: int = 5,
    similar: float = 0.8,
    recall: float = 0.99,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Passages of ``words`` or more words that nearly repeat one in an earlier document.

    Returns the key, ``start`` and ``end`` (in words), ``of`` (the key of the
    document that holds the first such passage), ``of_start``, ``of_end`` and
    ``similarity`` (Jaccard, of the passages' word shingles).  Documents
    that share a signature are compared with the first of them, and those that
    are not similar to it with the first of the rest, until each is similar to
    one or has met all that remain.  Two passages that are just
    ``similar`` share a signature with a probability of ``recall`` or more.

    Words are lower-cased (A to Z) and cut at ASCII white space.  Null, empty
    and shorter texts have no passages, nor do rows without key.  Rows that
    share a key are read as one document and not compared with each other.
    """
    least, pairs_of = words - shingle + 1, function_pairs(similar, recall)
    scratch = Scratch(docs.sparkSession, "passages")
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(text).alias("text")
    )

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = signatures([shingles(t, shingle) for t in part["text"]], least, pairs_of)
                out = pd.DataFrame(rows[:, 1:], columns=["signature", "centre", "low", "high"])
                out.insert(1, "id", part["id"].to_numpy()[rows[:, 0]])
                yield out.astype({"centre": np.int32, "low": np.int32, "high": np.int32})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["id", "of", "shift", "low", "high", "of_low", "of_high", "values"]
        for batch in batches:
            rows = []
            for t, wanted in zip(batch["text"], batch["wanted"], strict=True):
                values = shingles(t, shingle)
                for w in wanted:
                    rows.append((*w.values(), values[w["low"] : w["high"]].tobytes()))
                    if len(rows) == 2000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            yield pd.DataFrame(rows, columns=names)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                a, b = np.frombuffer(row.values, np.uint64), np.frombuffer(row.of_values, np.uint64)
                at, of_at = row.low, row.of_low
                for low, high, of_low, of_high, score in common_parts(a, b, least, similar, row.shift - at + of_at):
                    end, of_end = high + shingle - 1, of_high + shingle - 1
                    rows.append((row.id, at + low, at + end, row.of, of_at + of_low, of_at + of_end, score))
            yield pd.DataFrame(rows, columns=["id", "start", "end", "of", "of_start", "of_end", "similarity"])

    def parts(wanted: DataFrame) -> DataFrame:
        """The shingles of each range, in one reading of a text."""
        fields = ["id", "of", "shift", "low", "high", "of_low", "of_high"]
        wanted = wanted.groupBy(F.col("id").alias("in")).agg(F.collect_list(F.struct(fields)).alias("wanted"))
        kind = "id long, of long, shift int, low int, high int, of_low int, of_high int, values binary"
        return texts.join(wanted, F.col("id") == F.col("in")).select("text", "wanted").mapInPandas(read, kind)

    def verified(ranges: DataFrame, turn: int) -> DataFrame:
        place, none = ["of", "of_low", "of_high"], F.lit(0)
        ranges = scratch.save(ranges, f"ranges{turn}")
        asked = scratch.save(ranges.groupBy(place).count(), f"asked{turn}")
        own = [F.col("of").alias("id"), none.alias("of"), none.alias("shift"), F.col("of_low").alias("low")]
        firsts = parts(asked.select(*own, F.col("of_high").alias("high"), none.alias("of_low"), none.alias("of_high")))
        firsts = firsts.groupBy(F.col("id").alias("of"), F.col("low").alias("of_low"), F.col("high").alias("of_high"))
        firsts = scratch.save(firsts.agg(F.max("values").alias("of_values")), f"firsts{turn}")
        # Copies of a frequent passage stay where they are and meet the first one there.
        often = F.broadcast(asked.where(F.col("count") > ranges.count() / FREQUENT).select(place))
        copies = scratch.save(parts(ranges), f"copies{turn}")
        pairs = copies.join(often, place, "left_anti").join(firsts.join(often, place, "left_anti").hint("merge"), place)
        pairs = pairs.unionByName(copies.join(F.broadcast(firsts.join(often, place)), place))
        found = pairs.select("id", "of", "shift", "low", "of_low", "values", "of_values").mapInPandas(
            compare, "id long, start int, end int, of long, of_start int, of_end int, similarity double"
        )
        found = scratch.save(found.distinct(), f"found{turn}")
        for name in ("ranges", "asked", "firsts", "copies"):
            scratch.drop(f"{name}{turn}")
        return found

    rows = texts.mapInPandas(sign, "signature long, id long, centre int, low int, high int")
    rows = scratch.save(rows, "rows0")
    found = []
    # Rows that are not similar to the first ones of their signature meet the first of the rest, twice as many each time.
    while not found or not rows.isEmpty():
        turn = len(found)
        met = scratch.save(with_firsts(rows, 2**turn, scratch, turn), f"met{turn}")
        scratch.drop(f"rows{turn}")
        found.append(verified(ranges_to_compare(met, least, similar), turn))
        hit = found[-1].select(F.col("id").alias("in"), "of", "start", (F.col("end") - shingle + 1).alias("stop"))
        same = (F.col("id") == F.col("in")) & F.array_contains("firsts.id", F.col("of"))
        rest = met.where(~F.col("is_first")).join(hit, same & F.col("centre").between(F.col("start"), F.col("stop") - 1), "left_anti")
        rows = scratch.save(rest.select("signature", "id", "centre", "low", "high"), f"rows{turn + 1}")
        scratch.drop(f"met{turn}")
    return functools.reduce(DataFrame.union, found).distinct().withColumnRenamed("id", key)
