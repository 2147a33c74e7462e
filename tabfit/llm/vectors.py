"""Exact search and exact near-duplicates over embedding vectors, in blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.groups import components, roots
from tabfit.llm.scratch import Scratch

PAIRS_AT_ONCE = 100_000


def usable(vector: str) -> Column:
    """Whether a vector is present, finite in every component and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products in double precision, in bounded memory."""
    cuts = range(0, len(a), PAIRS_AT_ONCE)
    return np.concatenate([np.empty(0), *((a[i : i + PAIRS_AT_ONCE] * b[i : i + PAIRS_AT_ONCE]).sum(axis=1) for i in cuts)])


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as int8 levels (held as float32, in which their products are exact), scales, level sums."""
    scale = np.abs(x).max(axis=1) / 127
    levels = np.rint(x / scale[:, None]).astype(np.int8).astype(np.float32)
    return levels, scale, np.abs(levels).sum(axis=1, dtype=float)


def tile_nearest(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of one block of vectors for each query of another.

    Rounding moves each component by half a level at most, which bounds the
    error of a product of levels.  A pair survives if its highest possible
    product reaches the k-th best of the lowest possible ones; survivors are
    computed from the original vectors.
    """
    q, q_scale, q_sum = quantised(queries)
    c, c_scale, c_sum = quantised(vectors)
    scale = np.outer(q_scale, c_scale)
    rough = (q @ c.T) * scale
    error = scale * ((q_sum[:, None] + c_sum[None, :]) / 2 + queries.shape[1] / 4 + 1e-6)
    own = query_ids[:, None] == ids[None, :]
    low = np.where(own, -np.inf, rough - error)
    most = min(k, len(ids))
    bar = np.partition(low, len(ids) - most, axis=1)[:, len(ids) - most]
    a, b = np.nonzero(~own & (rough + error >= bar[:, None]))
    score = inner(queries[a], vectors[b])
    order = np.lexsort([ids[b], -score, a])
    a, b, score = a[order], b[order], score[order]
    best = np.arange(len(a)) - np.searchsorted(a, a) < k
    return query_ids[a[best]], ids[b[best]], score[best]


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding", block: int = 4096
) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``is_query`` is a condition on the column ``id``.  Queries and candidates
    are cut into blocks, and each pair of blocks is one product of matrices.
    Returns ``query_id``, ``rank`` (from 1), the id and ``score``; ties go to
    the smaller id.

    Vectors that are null, zero or not finite take no part, nor do rows
    without id.  Rows that share an id count once, with the smallest vector.
    Vectors are only compared with those of their own length.
    """
    rows = vectors.where(F.col(id).isNotNull() & usable(vector)).groupBy(F.col(id).alias("id"), is_query.alias("asks"))
    rows = rows.agg(F.min(F.col(vector).cast("array<double>")).alias("vector")).withColumn("length", F.size("vector"))
    rows = Scratch(vectors.sparkSession, "nearest").save(rows, "vectors")
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = (n // block + 1 for n in sizes)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("*", part(down).alias("row"), every(across).alias("column"))
    given = rows.select("*", every(down).alias("row"), part(across).alias("column"))

    def tile(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({"query_id": [], id: [], "score": []})
        blocks = (x for t in (asked, given) for x in (t["id"].to_numpy(), np.stack(t["vector"])))
        return pd.DataFrame(dict(zip(("query_id", id, "score"), tile_nearest(*blocks, k), strict=True)))

    place = ["length", "row", "column"]
    found = asked.groupBy(place).cogroup(given.groupBy(place)).applyInPandas(tile, f"query_id long, {id} long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id, "score")


def near_vectors(
    vectors: DataFrame,
    least: float = 0.98,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    pivots: int = 8,
    block: int = 4096,
) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``least``.

    On the unit sphere that cosine is a distance r.  Each vector's home is the
    cell of its nearest pivot.  By the triangle inequality a vector within r
    has its own pivot at most 2r farther away than its nearest one, so copies
    go to those cells, and each cell is joined on its own.  A pair counts in
    the lower-numbered of its two homes.  Large cells are cut into blocks, and
    each pair of blocks is a task's work.

    Returns every row's id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its
    own).  Equal vectors are joined once and counted as often as they occur.
    Rows without id or label, and vectors that are null, zero or not finite,
    link with nothing.  Vectors are only compared with those of their length.
    """
    scratch = Scratch(vectors.sparkSession, "near_vectors")
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("usable", usable("vector") & F.col("id").isNotNull() & F.col("label").isNotNull())
    classes = rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = scratch.save(classes.withColumn("length", F.size("vector")), "classes")
    reach = 2 * np.sqrt(2 - 2 * least) + 1e-9
    # At most ``pivots`` vectors, of one length; the others share one cell per label.
    chosen = [np.array(r["vector"], float) for r in classes.orderBy(F.xxhash64("vector"), "first").limit(pivots).collect()]
    chosen = [p / np.linalg.norm(p) for p in chosen if len(p) == len(chosen[0])]

    def place(batches):
        for batch in batches:
            units = [np.array(v, float) for v in batch["vector"]]
            homes, cells = [], []
            for u in units:
                far = np.array([np.linalg.norm(u / np.linalg.norm(u) - p) for p in chosen if len(p) == len(u)] or [0.0])
                home = int(far.argmin())
                homes.append(home)
                cells.append([c for c in np.flatnonzero(far <= far[home] + reach).tolist() if c <= home])
            yield batch.assign(home=homes, cell=cells, vector=units).explode("cell")

    kind = classes.schema["label"].dataType.simpleString()
    placed = classes.mapInPandas(
        place, f"label {kind}, vector array<double>, first long, copies long, length int, home int, cell int"
    )
    placed = scratch.save(placed, "placed")
    cell = ["label", "length", "cell"]
    parts = placed.groupBy(cell).agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    tiles = (
        placed.join(parts, cell)
        .withColumn("part", F.expr("cast(pmod(xxhash64(first), parts) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumns({"row": F.least("part", "other"), "column": F.greatest("part", "other")})
    )

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first", ignore_index=True)
        x, home, part = np.stack(rows["vector"]), rows["home"].to_numpy(), rows["part"].to_numpy()
        size, here = np.sqrt(inner(x, x)), rows["cell"].iloc[0]
        units, a, b = x / size[:, None], [], []
        for at in range(0, len(x), 1024):
            i, j = np.nonzero(units[at : at + 1024] @ units.T >= least - 1e-9)
            i += at
            mine = (i < j) & (np.minimum(home[i], home[j]) == here)
            if rows["row"].iloc[0] != rows["column"].iloc[0]:
                mine &= part[i] != part[j]
            i, j = i[mine], j[mine]
            true = inner(x[i], x[j]) / (size[i] * size[j]) >= least
            a.append(i[true])
            b.append(j[true])
        a, b, copies = np.concatenate(a), np.concatenate(b), rows["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
        first = rows["first"].to_numpy()
        out = pd.DataFrame({"node": first, "near": first[roots(len(x), a, b)], "links": links.astype(np.int64)})
        return out[links > 0]

    found = tiles.groupBy([*cell, "row", "column"]).applyInPandas(join, "node long, near long, links long")
    found = scratch.save(found, "found")
    groups = components(found.select(F.col("node").alias("a"), F.col("near").alias("b")), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node", "left")
    linked = classes.join(links, F.col("first") == F.col("node"), "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "first").alias("component_id"),
    )
    good = rows.where("usable").join(linked, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return good.union(alone).withColumn("kept", F.coalesce(F.expr("id = component_id"), F.lit(True))).withColumnRenamed("id", id)
