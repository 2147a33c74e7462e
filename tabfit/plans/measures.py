"""Cell measurements: reduce thirty correlated measures to four components.

Each measure is divided by its sample standard deviation over complete rows
(not centred), principal directions come from the covariance of the scaled
values, and scores are the scaled values projected on those directions
(again not centred, so scores have non-zero means).  Each direction is
signed so that its first loading with absolute value above 1e-9 is
positive.  The row-number field of the export is never a measurement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.functions import complete_condition
from tabfit.operators.features import columns_to_vector, fit_pca, fit_scaler, vector_column_to_array
from tabfit.sources.tables import CELL_MEASURE_COLUMNS, read_table
from tabfit.workspace import save_result

TABLE = "cell_measures"
COMPONENTS = 4


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, TABLE)
    return raw.where(complete_condition(raw, CELL_MEASURE_COLUMNS)).select(
        "sample_id", columns_to_vector(CELL_MEASURE_COLUMNS).alias("x")
    )


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _complete(spark, data_dir)
    return fit_scaler(rows, "x", "z").transform(rows).select("sample_id", "z")


def measures_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sample_id, scaled``: the thirty measures of each complete sample,
    each divided by its sample standard deviation (0 for a constant measure)."""
    return _scaled(spark, data_dir).select("sample_id", vector_column_to_array("z").alias("scaled"))


def _pca(spark: SparkSession, data_dir: str, k: int):
    scaled = _scaled(spark, data_dir).persist()
    try:
        model, signs = fit_pca(scaled, "z", k)
    finally:
        scaled.unpersist()
    return scaled, model, signs


def measures_scaled_pca(spark: SparkSession, data_dir: str, k: int = COMPONENTS) -> DataFrame:
    """``sample_id, pc1..pck``: scores of each complete sample on the top ``k``
    principal directions; written as a table."""
    scaled, model, signs = _pca(spark, data_dir, k)
    scores = vector_column_to_array(model.getOutputCol())
    out = model.transform(scaled).select(
        "sample_id", *[(scores[j] * F.lit(signs[j])).alias(f"pc{j + 1}") for j in range(k)]
    )
    return save_result(spark, out, "measures_scaled_pca")


def measures_pca_components(spark: SparkSession, data_dir: str, k: int = COMPONENTS) -> DataFrame:
    """``component, measure, loading, variance_share`` for the top ``k``
    directions; the share is the component's eigenvalue over the sum of all."""
    _, model, signs = _pca(spark, data_dir, k)
    pc = model.pc.toArray()
    shares = model.explainedVariance.toArray()
    rows = [
        (j + 1, measure, float(pc[i, j] * signs[j]), float(shares[j]))
        for j in range(k)
        for i, measure in enumerate(CELL_MEASURE_COLUMNS)
    ]
    schema = T.StructType(
        [
            T.StructField("component", T.IntegerType(), False),
            T.StructField("measure", T.StringType(), False),
            T.StructField("loading", T.DoubleType(), False),
            T.StructField("variance_share", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
