"""Pieces shared by the job plans."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.features import FeatureSpec, encoding_stages
from tabfit.operators.models import fit_persisted, linear
from tabfit.operators.prepare import complete_rows
from tabfit.sources.tables import read_table, table_path
from tabfit.workspace import model_path

SPLIT_SEED = 12345
HOLDOUT_WEIGHTS = (0.7, 0.3)


def complete_table(spark: SparkSession, data_dir: str, table: str, spec: FeatureSpec) -> DataFrame:
    """Rows of ``table`` whose label and features are all present, projected to
    ``key, label, features...``."""
    return complete_rows(read_table(spark, data_dir, table), spec.label, spec.features, spec.key)


def holdout_model_path(spark: SparkSession, data_dir: str, table: str, name: str) -> str:
    """Where the holdout job for ``name`` keeps its fitted model."""
    return model_path(
        spark, name, table_path(data_dir, table), SPLIT_SEED, HOLDOUT_WEIGHTS
    )


def with_part(df: DataFrame, key: str) -> DataFrame:
    """Tag rows ``train`` / ``test`` by the seeded 70/30 hash split."""
    from tabfit.operators.sampling import assign_split

    return assign_split(df, key, HOLDOUT_WEIGHTS, ("train", "test"), SPLIT_SEED)


def fit_ols(df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Least squares with an intercept on the (numeric) inputs of ``spec``;
    coefficients come out in the features' own units."""
    stages = [*encoding_stages(spec, "features"), linear("features")]
    return fit_persisted(Pipeline(stages=stages), df)


def fit_scaled_ols(df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Assemble, divide by training standard deviations, then least squares."""
    stages = [
        VectorAssembler(inputCols=spec.numeric, outputCol="features_raw"),
        StandardScaler(inputCol="features_raw", outputCol="features", withStd=True, withMean=False),
        linear("features"),
    ]
    return fit_persisted(Pipeline(stages=stages), df)


def probability_of_one(col: str = "probability"):
    """Class-1 probability from a probability vector column."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col), "float64")[1]
