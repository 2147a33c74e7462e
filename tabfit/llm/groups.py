"""Helpers for Python code that works on groups of rows: whole groups from sorted
batches, and connected components both within a task and across a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.scratch import Scratch


def whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``column`` so that no group is cut in two."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[column].to_numpy()
        first = int(np.argmax(values == values[-1]))
        if first or (held and held[-1][column].iloc[-1] != values[0]):
            yield pd.concat([*held, batch.iloc[:first]], ignore_index=True)
            held = []
        held.append(batch.iloc[first:])
    if held:
        yield pd.concat(held, ignore_index=True)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node in the component of each of the nodes 0 to n-1, linked by a-b."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root


def components(links: DataFrame, name: str) -> DataFrame:
    """Connected components of ``links`` (columns ``a`` and ``b``, not null).

    Returns ``node`` and ``root``, the smallest node of its component, for
    every linked node.  Alternates two steps until nothing changes: each node
    hands its larger neighbours to its smallest neighbour, and then its
    smaller ones.  Both group and join on the node, so a node with very many
    links needs no task of its own.  The number of rounds grows with the
    logarithm of the component size, not with its diameter.
    """
    scratch = Scratch(links.sparkSession, name)

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        """``pairs`` holds a > b."""
        both = pairs.select("a", "b")
        if large:
            both = both.union(pairs.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        least = least.withColumn("m", F.least("n", "m"))
        near = both.join(least, both["a"] == least["n"])
        moved = near.where(F.col("b") > F.col("a")) if large else near.where(F.col("b") > F.col("m"))
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (moved if large else moved.union(least.select("n", "m"))).where("a > b").distinct()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = scratch.save(pairs.where("a > b").distinct(), "links-0")
    before, now, step = None, state(pairs), 0
    while now != before:
        step += 1
        pairs = scratch.save(star(star(pairs, True), False), f"links-{step}")
        before, now = now, state(pairs)
        scratch.drop(f"links-{step - 1}")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select("b", "b").distinct()
    )
