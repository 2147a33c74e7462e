"""Home listings: explain price by five neighbourhood averages.

Least squares over every complete listing, with no split: per-listing
residuals, and a training summary (coefficients, rows, MSE, RMSE, R²).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.features import FeatureSpec
from tabfit.operators.metrics import fit_summary, residuals
from tabfit.operators.models import coefficient_rows, coefficient_table
from tabfit.plans._common import complete_table, fit_ols
from tabfit.workspace import save_result

TABLE = "area_listings"
# The five neighbourhood averages, in model order.
FEATURES = (
    "avg_area_income",
    "avg_area_house_age",
    "avg_area_rooms",
    "avg_area_bedrooms",
    "area_population",
)
SPEC = FeatureSpec(label="price", inputs=tuple((f, "numeric") for f in FEATURES), key="listing_id")


def listing_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``listing_id, label, <5 features>`` for listings with every value present."""
    return complete_table(spark, data_dir, TABLE, SPEC)


def listing_price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete listing's price, fitted price and residual; written as a table."""
    rows = listing_complete_rows(spark, data_dir)
    model = fit_ols(rows, SPEC)
    return save_result(spark, residuals(model.transform(rows), "listing_id"), "listing_price_residuals")


def summary_rows(spark: SparkSession, rows: DataFrame, spec: FeatureSpec, model) -> DataFrame:
    """Coefficients, then ``rows``, ``mse``, ``rmse`` and ``r2`` as ``(term, value)``."""
    coefs = coefficient_table(spark, coefficient_rows(spec, model), "value")
    stats = fit_summary(model.transform(rows)).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).alias("term"), F.col(t).cast("double").alias("value"))
                    for t in ("rows", "mse", "rmse", "r2")
                ]
            )
        )
    )
    return coefs.unionByName(stats)


def listing_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training fit of the listing price model: coefficients, rows, MSE, RMSE, R²."""
    rows = listing_complete_rows(spark, data_dir)
    model = fit_ols(rows, SPEC)
    return summary_rows(spark, rows, SPEC, model)
