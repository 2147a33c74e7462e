"""Repeatable splits, per-group capped samples and seeded global numbering.

Splits and samples are driven by a hash of a row key (see
``tabfit.functions.uniform_hash``), so a row lands in the same part however
the input is partitioned, and recomputing a lost partition gives the same
answer.  Nothing here funnels a whole class or table through one task: caps
are applied to a thresholded candidate set, and global numbering uses range
partitions plus per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.functions import uniform_hash
from tabfit.workspace import fresh_path, work_root, write_table


def split_column(
    key: Column | None,
    weights: Sequence[float],
    names: Sequence[str],
    seed: int,
    salt: str = "",
) -> Column:
    """The name of the part each row falls in, by cumulative ``weights``.

    With a key the assignment is a hash of ``(seed, salt, key)``; without one
    it falls back to ``rand(seed)``, which depends on the input partitioning.
    """
    if len(weights) != len(names) or not weights:
        raise ValueError("give one weight per part name")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    u = uniform_hash(key, seed, salt) if key is not None else F.rand(seed)
    total = float(sum(weights))
    bound = 0.0
    expr = None
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = (F.when(u < bound, name) if expr is None else expr.when(u < bound, name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def assign_split(
    df: DataFrame,
    key: str | None,
    weights: Sequence[float] = (0.7, 0.3),
    names: Sequence[str] = ("train", "test"),
    seed: int = 12345,
    salt: str = "",
    part_col: str = "part",
) -> DataFrame:
    """Add ``part_col`` naming the part of every row (see ``split_column``)."""
    key_col = F.col(key) if key is not None else None
    return df.withColumn(part_col, split_column(key_col, weights, names, seed, salt))


def split(
    df: DataFrame,
    key: str | None,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 12345,
    salt: str = "",
) -> list[DataFrame]:
    """Disjoint parts of ``df`` by weight, one DataFrame per weight."""
    names = [f"p{i}" for i in range(len(weights))]
    tagged = assign_split(df, key, weights, names, seed, salt, part_col="_part")
    return [tagged.where(F.col("_part") == n).drop("_part") for n in names]


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], position_col: str = "position"
) -> DataFrame:
    """Number all rows 1..n in the order given, without a single-task sort.

    Rows are range-partitioned on the order (with a per-row tiebreak so that
    many rows sharing one order value still spread over several partitions),
    sorted inside each partition and checkpointed so the partitioning is
    fixed.  A small table of per-partition counts, one row per partition,
    gives each partition its offset.
    """
    spark = df.sparkSession
    work_root(spark)
    keys = [F.col(k) if isinstance(k, str) else k for k in order_by]
    # At least as many ranges as input splits, so a range stays about the
    # size of an input split however large the table.
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = (
        tagged.repartitionByRange(ranges, *keys, F.col("_tie"))
        .sortWithinPartitions(*keys, F.col("_tie"))
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .drop("_tie")
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    # One row per partition, so an unpartitioned running sum is cheap.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pid", "_first", "_offset")
    # One offset row per range; broadcast while that stays modest.
    small = F.broadcast(offsets) if ranges <= 1_000_000 else offsets
    return (
        ranged.join(small, "_pid")
        .withColumn(
            position_col,
            (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long"),
        )
        .drop("_pid", "_rid", "_first", "_offset")
    )


def concat(*frames: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicate rows."""
    if not frames:
        raise ValueError("give at least one table")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def shuffle(
    df: DataFrame, key: str, seed: int, position_col: str = "position", salt: str = "shuffle:"
) -> DataFrame:
    """Put rows in a seeded random order and number them 1..n.

    The order is a hash of the row key (ties, i.e. copies of one record,
    broken arbitrarily), so the same seed and input give the same order
    however the input is partitioned.
    """
    order = uniform_hash(F.col(key), seed, salt)
    return number_rows(df.withColumn("_order", order), ["_order", key], position_col).drop("_order")


def capped_sample(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    cap: Column | int,
    seed: int,
    salt: str = "cap",
) -> DataFrame:
    """Pick ``min(cap, rows)`` rows at random from each group.

    ``cap`` may be computed from ``group_cols``.  Rows are ranked by a hash of
    their key, so the pick is repeatable; rows sharing a key are copies of one
    record, and the copies of a record are taken together until the cap is met.

    Returns ``group_cols``, ``key`` and ``copy_no`` (1.. for the copies kept),
    one row per kept row.

    The ranking never sees a whole group: a hash threshold per group first
    keeps about ``cap`` plus a safety margin of distinct keys, which is
    checked and widened until it holds at least ``min(cap, rows)`` rows, and
    copies of a key are pre-aggregated before any shuffle.  Thresholds are a
    table with one row per group, so there may be any number of groups.  The
    candidates are written (they are that small) so the check and the ranking
    share one scan: two full passes in all unless a threshold has to widen.
    """
    save = lambda table: write_table(table, fresh_path(df.sparkSession, "scratch", "capped_sample"))
    base = df.select(*group_cols, key).withColumn("_h", uniform_hash(F.col(key), seed, salt))
    names = [f"_group{i}" for i in range(len(group_cols))]
    same = F.lit(True)
    for name, column in zip(names, group_cols, strict=True):
        same = same & F.col(column).eqNullSafe(F.col(name))

    sizes = base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.approx_count_distinct(key).alias("_keys")
    )
    sizes = sizes.withColumn("_cap", F.least(F.lit(cap) if isinstance(cap, int) else cap, "_rows").cast("long"))
    margin = F.col("_cap") + 8.0 * F.sqrt("_cap") + 16.0
    upto = F.when(F.col("_cap") >= F.col("_rows"), 1.0).otherwise(
        F.least(F.lit(1.0), margin / F.greatest("_keys", F.lit(1)) * 1.1)
    )
    groups = save(
        sizes.where("_cap > 0").select(*[F.col(c).alias(n) for c, n in zip(group_cols, names)], "_cap", upto.alias("_upto"))
    )
    while True:
        # Copies of a key are merged before anything is kept, so a hot key
        # costs one row; the written set is about cap + margin keys per group.
        copies = save(
            base.join(groups, same).where(F.col("_h") < F.col("_upto"))
            .groupBy(*group_cols, key, "_h", "_cap")
            .agg(F.count(F.lit(1)).alias("_copies"))
        )
        have = copies.groupBy(*group_cols).agg(F.sum("_copies").alias("_n"))
        short = (F.col("_upto") < 1.0) & (F.coalesce("_n", F.lit(0)) < F.col("_cap"))
        checked = groups.join(have, same, "left").select(*names, "_cap", "_upto", short.alias("_short"))
        if checked.where("_short").isEmpty():
            break
        wider = F.when(F.col("_short"), F.least(F.lit(1.0), F.col("_upto") * 2.0)).otherwise(F.col("_upto"))
        groups = save(checked.select(*names, "_cap", wider.alias("_upto")))

    w = Window.partitionBy(*group_cols).orderBy("_h", key)
    before = F.coalesce(
        F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    kept = copies.withColumn("_before", before).where(F.col("_before") < F.col("_cap")).withColumn(
        "_take", F.least(F.col("_copies"), F.col("_cap") - F.col("_before"))
    )
    return kept.select(
        *group_cols,
        key,
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("_take").cast("long"))).alias("copy_no"),
    )
