"""Sparse samples: penalised linear regression on LIBSVM lines.

Jobs: parse lines (malformed ones go to a side table), fit least squares or
the elastic net on every well-formed sample, and tune the penalty over a
twelve-point grid with a validation split inside a seeded 90% training part,
refitting the winner and scoring the 10% hold-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.operators.models import coefficient_table, fit_persisted, linear, penalty_grid, tune_linear
from tabfit.operators.sampling import assign_split
from tabfit.plans._common import SPLIT_SEED
from tabfit.sources.libsvm import (
    entries_long,
    parse_libsvm_lines,
    read_libsvm_lines,
    sparse_vectors,
    vector_width,
    write_libsvm,
)
from tabfit.sources.tables import read_table
from tabfit.workspace import fresh_path, save_result

TABLE = "sparse_samples"
TUNING_WEIGHTS = (0.9, 0.1)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_libsvm_lines(read_table(spark, data_dir, TABLE))


def sparse_samples_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature entry of each well-formed line (zero-based ``idx``);
    rejected lines are written with their text to a side table."""
    parsed = _parsed(spark, data_dir)
    rejected = parsed.where(~F.col("well_formed")).select("sample_id", "line")
    rejected.write.parquet(fresh_path(spark, "tables", "sparse_samples_rejected"))
    return entries_long(parsed)


def sparse_files_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the well-formed samples to LIBSVM text files and load them again:
    ``label, width, indices, values`` with zero-based indices.

    ``width`` is the largest index of all files.  Rejected lines go to a side
    table and never reach the files.
    """
    parsed = _parsed(spark, data_dir)
    rejected = parsed.where(~F.col("well_formed")).select("sample_id", "line")
    rejected.write.parquet(fresh_path(spark, "tables", "sparse_files_rejected"))
    path = fresh_path(spark, "libsvm", TABLE)
    write_libsvm(parsed, path)
    loaded = read_libsvm_lines(spark, path)
    return loaded.select(
        "label", F.lit(vector_width(loaded)).alias("width"), F.col("idx").alias("indices"), F.col("value").alias("values")
    )


def sparse_design(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Well-formed samples as ``sample_id, label, features`` (sparse vectors)
    and the vector width."""
    parsed = _parsed(spark, data_dir)
    width = vector_width(parsed)
    return sparse_vectors(parsed, width, fresh_path(spark, "scratch", "sparse_design")), width


def _coefficients(spark: SparkSession, model, width: int) -> DataFrame:
    coefs = model.coefficients.toArray()
    rows = [("intercept", float(model.intercept))] + [(str(j), float(coefs[j])) for j in range(width)]
    return coefficient_table(spark, rows)


def sparse_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with an intercept over all well-formed samples:
    ``intercept`` and one coefficient per zero-based index."""
    rows, width = sparse_design(spark, data_dir)
    return _coefficients(spark, fit_persisted(linear(), rows), width)


def sparse_penalised_fit(
    spark: SparkSession, data_dir: str, reg_param: float = 0.1, elastic_net: float = 0.5
) -> DataFrame:
    """Elastic-net regression with an intercept over all well-formed samples
    (penalty in standardised units)."""
    rows, width = sparse_design(spark, data_dir)
    return _coefficients(spark, fit_persisted(linear(reg_param=reg_param, elastic_net=elastic_net), rows), width)


def _tuning(spark: SparkSession, data_dir: str):
    rows, _ = sparse_design(spark, data_dir)
    parts = assign_split(rows, "sample_id", TUNING_WEIGHTS, ("train", "test"), SPLIT_SEED)
    train = parts.where(F.col("part") == "train")
    test = parts.where(F.col("part") == "test")
    scores, best_point, best = tune_linear(train, penalty_grid(), SPLIT_SEED, 0.8, key="sample_id")
    return scores, best_point, best, test


def _grid_table(spark: SparkSession, scores, best_point) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("grid_order", T.IntegerType(), False),
            T.StructField("reg_param", T.DoubleType(), False),
            T.StructField("fit_intercept", T.BooleanType(), False),
            T.StructField("elastic_net", T.DoubleType(), False),
            T.StructField("validation_rmse", T.DoubleType(), True),
            T.StructField("chosen", T.BooleanType(), False),
        ]
    )
    rows = [
        (p.order, p.reg_param, p.fit_intercept, p.elastic_net, rmse, p.order == best_point.order)
        for p, rmse in scores
    ]
    return spark.createDataFrame(rows, schema)


def sparse_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of each of the twelve penalty settings, the chosen one marked."""
    scores, best_point, _, _ = _tuning(spark, data_dir)
    return _grid_table(spark, scores, best_point)


def sparse_tuned_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the 90% training part, refit the best setting on all of it and
    predict the 10% hold-out: ``sample_id, label, prediction``.  The twelve
    validation scores and the predictions are written as tables."""
    scores, best_point, best, test = _tuning(spark, data_dir)
    save_result(spark, _grid_table(spark, scores, best_point), "sparse_grid_scores")
    predictions = best.transform(test).select("sample_id", "label", F.col("prediction").cast("double"))
    return save_result(spark, predictions, "sparse_tuned_regression")
