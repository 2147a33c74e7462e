"""Online shoppers: explain yearly spend by four usage features.

Least squares over every complete shopper, with no split.  The label may
never be one of the features; such a request is refused, because the fit
would be trivially perfect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabfit.operators.features import FeatureSpec
from tabfit.operators.metrics import residuals
from tabfit.plans._common import complete_table, fit_ols
from tabfit.plans.listings import summary_rows
from tabfit.workspace import save_result

TABLE = "shopper_spend"
LABEL = "yearly_amount_spent"
# The four usage features, in model order.
FEATURES = ("avg_session_length", "time_on_app", "time_on_website", "length_of_membership")


def spend_spec(features: Sequence[str] = FEATURES) -> FeatureSpec:
    """The spend model's spec; raises when the label is listed as a feature."""
    return FeatureSpec(label=LABEL, inputs=tuple((f, "numeric") for f in features), key="shopper_id")


def shopper_spend_fit_report(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Intercept, coefficients, ``rmse``, ``mse`` and ``r2`` of the spend fit,
    written as a table."""
    spec = spend_spec(features)
    rows = complete_table(spark, data_dir, TABLE, spec)
    model = fit_ols(rows, spec)
    report = summary_rows(spark, rows, spec, model).where("term <> 'rows'")
    return save_result(spark, report, "shopper_spend_fit_report")


def shopper_spend_residuals(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Each complete shopper's spend, fitted spend and residual."""
    spec = spend_spec(features)
    rows = complete_table(spark, data_dir, TABLE, spec)
    model = fit_ols(rows, spec)
    return residuals(model.transform(rows), "shopper_id")
