"""Intermediate tables of one run, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.workspace import fresh_path


class Scratch:
    """A fresh folder under the session's shared work folder.

    ``save`` writes a table there and reads it back.  That cuts lineage, and
    a lost executor costs nothing because the files are on shared storage.
    ``drop`` removes a table this object has written, once nothing reads it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._base = fresh_path(spark, "scratch", name)
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._base}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        self._written.remove(name)
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self._base}/{name}")
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        path.getFileSystem(conf).delete(path, True)
