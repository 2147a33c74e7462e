"""A table by key that is kept up to date by rewriting only the key ranges that change.

Rows lie in folders by version and by range of their key.  An update writes
the changed ranges under a new version and, last of all, a note that lists
them.  Readers take each range from its newest noted version, so an update
that was interrupted does not count, and nothing is overwritten.  Folders of
older versions may be deleted by a retention policy.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.workspace import path_exists

NOTES = "range long, version long, mark long"


class RangeTable:
    """Rows with a whole-number ``key``, ``width`` key values to a range.

    ``schema`` gives the columns.  One job at a time may write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, width: int):
        self.spark, self.path, self.schema, self.key, self.width = spark, path, schema, key, width

    def range(self) -> Column:
        """The range that a row belongs to; null keys have a range of their own."""
        return F.coalesce(F.floor(F.col(self.key) / self.width), F.lit(-(2**62))).cast("long").alias("range")

    def _notes(self) -> DataFrame:
        path = f"{self.path}/notes"
        reader = self.spark.read.schema(NOTES)
        return reader.parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], NOTES)

    def mark(self) -> int:
        """How far the newest finished update had read its input, -1 before the first one."""
        newest = self._notes().agg(F.max_by("mark", "version")).first()[0]
        return -1 if newest is None else newest

    def rows(self, ranges: DataFrame | None = None) -> DataFrame:
        """The current rows, or those of the given ``range`` values only."""
        live = self._notes().where("version > 0").groupBy("range").agg(F.max("version").alias("version"))
        if ranges is not None:
            live = live.join(ranges, "range", "left_semi")
        path = f"{self.path}/rows"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schema)
        # Both columns are folder names, so other folders are not read.
        stored = self.spark.read.schema(f"{self.schema}, version long, range long").parquet(path)
        return stored.join(live, ["version", "range"]).drop("version", "range")

    def replace(self, ranges: DataFrame, rows: DataFrame, mark: int) -> None:
        """Make ``rows`` the whole content of ``ranges``."""
        version = time.time_ns()
        placed = rows.withColumn("range", self.range()).hint("rebalance", "range")
        placed.write.partitionBy("range").parquet(f"{self.path}/rows/version={version}")
        note = ranges.select("range", F.lit(version).alias("version"), F.lit(mark).cast("long").alias("mark"))
        note.coalesce(1).write.mode("append").parquet(f"{self.path}/notes")
