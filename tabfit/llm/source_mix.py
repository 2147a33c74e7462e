"""Mix sources to target shares by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis), so within a source good documents tend to come
first.  A source's target is met by complete passes over the source and then
by the documents with the smallest keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
MARKUP = "!*#$%&|"
# Sources are keyed by "=" and their name, so that this key is free for null.
NO_SOURCE = ""


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.05 to 1 that falls with the share of markup characters."""
    markup = F.length(text) - F.length(F.translate(text, MARKUP, ""))
    share = markup / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * share), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets for ``sizes`` (name, source_size): add a ``target`` column.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` times the total.  A target above ``most`` times its source's
    size is set to that, and the rest is shared again by weight.  Filling the
    sources in the order in which they reach their limit gives the common
    level directly.
    """
    by_name = Window.orderBy(F.col("name") == NO_SOURCE, "name")
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), "name")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("open", F.when(F.expr("cap > level * weight"), F.struct("place", "level")))
        .withColumn("level", F.min("open").over(everything)["level"])
        .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")))
        .select("name", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    ranges: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``doc`` (the input row), ``size`` (its words), ``source_size``,
    ``target`` (both of its source, in words), ``copies`` (how often the whole
    document is taken) and ``part`` (words taken of it besides).  Only the last
    document of a source has a part, so that the source meets its target to
    the word.

    Keys are cut into ``ranges`` ranges of about equal content.  Only sums per
    range are ordered within a source, and single documents only in the range
    where the target falls, so a source holding most rows is never sorted in
    one task.  Draws are hashes of key, text and seed: reruns agree, and equal
    rows are taken together, to equal parts.

    Null and empty texts have size 0.  A null source is a source of its own.
    A source without words has target 0 and no copies.  An empty table gives
    an empty result.
    """
    scratch = Scratch(docs.sparkSession, "source_mix")
    body = F.coalesce(F.col(f"doc.{text}"), F.lit(""))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"doc.{key}"), body), 11)
    rows = (
        docs.select(F.struct("*").alias("doc"))
        .withColumn("name", F.coalesce(F.concat(F.lit("="), f"doc.{source}"), F.lit(NO_SOURCE)))
        .withColumn("size", F.regexp_count(body, F.lit(WORD)).cast("long"))
        .withColumn("draw", -F.log((bits + 0.5) * 2.0**-53) / prose_weight(body))
        .withColumn("range", F.floor(ranges - ranges * F.exp(-F.col("draw"))))
    )

    sizes = scratch.save(rows.drop("doc"), "sizes")
    sums = sizes.groupBy("name", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("name").agg(F.sum("words").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = scratch.save(
        targets.withColumn("passes", passes.cast("int")).withColumn(
            "rest", F.col("target") - F.col("passes") * F.col("source_size")
        ),
        "targets",
    )
    in_order = Window.partitionBy("name").orderBy("range")
    cut = (
        sums.withColumn("begin", F.sum("words").over(in_order) - F.col("words"))
        .join(targets, "name")
        .where("begin < rest and rest <= begin + words")
        .select("name", "range", "begin", "rest")
    )
    running = Window.partitionBy("name").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        sizes.join(cut, ["name", "range"])
        .groupBy("name", "range", "begin", "rest", "draw")
        .agg(F.sum("size").alias("words"), F.count("*").alias("equal"))
        .withColumn("end", F.col("begin") + F.sum("words").over(running))
        .where("end - words < rest and rest <= end")
        .selectExpr("name", "range last_range", "draw last_draw", "cast(round((rest - end + words) / equal) as long) last_part")
    )
    plan = scratch.save(targets.join(last, "name", "left").drop("rest"), "plan")
    again = F.expr("range < last_range or range = last_range and draw < last_draw")
    part = F.when(F.expr("range = last_range and draw = last_draw"), F.col("last_part"))
    return rows.join(plan, "name").select(
        "doc",
        "size",
        "source_size",
        "target",
        (F.col("passes") + F.coalesce(again.cast("int"), F.lit(0))).alias("copies"),
        F.coalesce(part, F.lit(0)).alias("part"),
    )
