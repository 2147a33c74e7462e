"""LIBSVM text: a label, then ``index:value`` pairs with 1-based indices.

``parse_libsvm_lines`` parses a column of lines inside the JVM (splitting,
pattern checks and index ordering are built-in array functions), keeping a
row key and setting malformed lines aside.  ``read_libsvm`` reads LIBSVM
text files with Spark's own reader.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.functions import DECIMAL_PATTERN, is_decimal_text, strip_space

# An entry: a positive integer index, a colon, a plain decimal number.
_ENTRY_PATTERN = r"^0*[1-9][0-9]*:" + DECIMAL_PATTERN.lstrip("^")


def parse_libsvm_lines(df: DataFrame, line_col: str = "line", key: str = "sample_id") -> DataFrame:
    """Parse LIBSVM lines into ``key, line, well_formed, label, idx, value``.

    ``idx`` (zero-based) and ``value`` are arrays.  A line is well formed when,
    split on runs of white space, its first token is a number and every other
    token is ``i:v`` with ``i`` a positive integer and ``v`` a number, indices
    strictly ascending.  Malformed lines have null label and arrays.
    """
    tokens = F.split(strip_space(F.col(line_col)), r"\s+")
    n = F.size(F.col("_tok"))
    entries = F.slice(F.col("_tok"), 2, F.greatest(n - 1, F.lit(0)))
    parsed = (
        df.withColumn("_tok", tokens)
        .withColumn("_ent", entries)
        .withColumn(
            "_idx",
            F.transform("_ent", lambda t: F.substring_index(t, ":", 1).try_cast("int")),
        )
    )
    ascending = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size("_idx") - 1, F.lit(1))),
        lambda i: (F.size("_idx") < 2) | (F.element_at("_idx", i + 1) > F.element_at("_idx", i)),
    )
    well_formed = (
        is_decimal_text(F.element_at("_tok", 1))
        & F.forall("_ent", lambda t: t.rlike(_ENTRY_PATTERN))
        & F.forall("_idx", lambda i: i.isNotNull())
        & ascending
    )
    ok = F.coalesce(well_formed, F.lit(False))
    return parsed.select(
        key,
        line_col,
        ok.alias("well_formed"),
        F.when(ok, F.element_at("_tok", 1).cast("double")).alias("label"),
        F.when(ok, F.transform("_idx", lambda i: i - 1)).alias("idx"),
        F.when(ok, F.transform("_ent", lambda t: F.substring_index(t, ":", -1).cast("double"))).alias(
            "value"
        ),
    )


def entries_long(parsed: DataFrame, key: str = "sample_id") -> DataFrame:
    """One row per entry of each well-formed line: ``key, label, idx, value``;
    a line without entries gives one row with null ``idx`` and ``value``."""
    return parsed.where("well_formed").select(
        key,
        "label",
        F.explode_outer(F.arrays_zip(F.col("idx").alias("idx"), F.col("value").alias("value"))).alias("_e"),
    ).select(key, "label", F.col("_e.idx").cast("int").alias("idx"), F.col("_e.value").alias("value"))


def vector_width(parsed: DataFrame) -> int:
    """Largest zero-based index over well-formed lines, plus one (0 if none)."""
    row = parsed.where("well_formed").agg(F.max(F.array_max("idx")).alias("m")).first()
    return 0 if row["m"] is None else int(row["m"]) + 1


def sparse_vectors(parsed: DataFrame, width: int, path: str, key: str = "sample_id") -> DataFrame:
    """Well-formed lines as ``key, label, features``, written to Parquet at ``path``.

    ``features`` is a sparse vector of ``width`` slots.  It is written as the
    plain fields of a vector and read back as one, so a row's size depends on
    its entries alone, however wide the vectors are.
    """
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).alias("size"),
        F.col("idx").alias("indices"),
        F.col("value").alias("values"),
    )
    rows = parsed.where("well_formed").select(key, "label", vector.alias("features"))
    rows.write.parquet(path)
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("features", VectorUDT())])
    return parsed.sparkSession.read.schema(schema).parquet(path)


def write_libsvm(parsed: DataFrame, path: str, line_col: str = "line") -> None:
    """Write the well-formed lines as LIBSVM text files, one sample per line with single spaces."""
    line = F.regexp_replace(strip_space(F.col(line_col)), r"\s+", " ")
    parsed.where("well_formed").select(line.alias("value")).write.text(path)


def read_libsvm_lines(spark: SparkSession, path: str) -> DataFrame:
    """Samples of LIBSVM text files in the columns of ``parse_libsvm_lines``.

    Entries stay in arrays, zeros included, so any width is read at the same
    cost.  ``sample_id`` numbers the rows of this read.
    """
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("sample_id"), F.col("value").alias("line"))
    return parse_libsvm_lines(lines)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM text files with Spark's reader: ``label, features``.

    Giving ``num_features`` skips the pass that finds the width.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)
