"""Model quality as DataFrames: confusion cells, accuracy, regression errors.

Every metric is one aggregation over the scored rows (partial aggregates per
task, merged once), never a collect of predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_table(
    scored: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Held-out confusion cells with totals.

    One row per ``(actual, predicted)`` that occurs, plus every pair of
    ``classes`` (zero when empty): ``actual, predicted, n, test_rows,
    accuracy``.  ``accuracy`` is the diagonal share, equal on every row.
    """
    spark = scored.sparkSession
    counts = scored.groupBy(
        F.col(label_col).cast("int").alias("actual"),
        F.col(prediction_col).cast("int").alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("n"))
    zeros = spark.createDataFrame(
        [(a, p, 0) for a in classes for p in classes], "actual int, predicted int, n long"
    )
    cells = counts.unionByName(zeros).groupBy("actual", "predicted").agg(F.sum("n").alias("n"))
    # The cell table is tiny (one row per class pair), so a global window is cheap.
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    diagonal = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).over(everything)
    return cells.select(
        "actual",
        "predicted",
        F.col("n").cast("long").alias("n"),
        total.cast("long").alias("test_rows"),
        F.when(total > 0, diagonal / total).cast("double").alias("accuracy"),
    )


def binary_counts(
    scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """One row: ``test_rows, tp, fp, tn, fn, accuracy`` for a 0/1 classifier."""
    a = F.col(label_col)
    p = F.col(prediction_col)
    out = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when((a == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((a == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((a == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((a == 1) & (p == 0), 1)).alias("fn"),
    )
    return out.withColumn(
        "accuracy",
        F.when(F.col("test_rows") > 0, (F.col("tp") + F.col("tn")) / F.col("test_rows")).cast("double"),
    )


def fit_summary(
    scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """One row: ``rows, mse, rmse, r2`` of a fit on its own training rows.

    ``mse`` divides by n; ``r2 = 1 - SSE / SST`` with SST around the label mean
    (computed as n times the population variance, in the same pass).
    """
    e = F.col(label_col) - F.col(prediction_col)
    out = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("mse"),
        F.var_pop(F.col(label_col)).alias("_var"),
    )
    return out.select(
        "rows",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1.0 - F.col("mse") / F.col("_var")).alias("r2"),
    )


def residuals(
    scored: DataFrame,
    key: str,
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Per row: ``key, label, prediction, residual = label - prediction``."""
    return scored.select(
        F.col(key),
        F.col(label_col).alias("label"),
        F.col(prediction_col).alias("prediction"),
        (F.col(label_col) - F.col(prediction_col)).alias("residual"),
    )


def threshold_table(
    scored: DataFrame,
    thresholds,
    label_col: str = "label",
    probability_col: str = "p1",
) -> DataFrame:
    """Quality of a 0/1 classifier at several probability cut-offs, in one pass.

    One row per threshold t (predict 1 when the probability exceeds t):
    ``threshold, test_rows, tp, fp, tn, fn, precision, recall, accuracy``;
    precision is null when nothing is predicted positive, recall when no row
    is positive.
    """
    a = F.col(label_col)
    p = F.col(probability_col)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(thresholds):
        hit = p > F.lit(float(t))
        aggs += [
            F.count(F.when(hit & (a == 1), 1)).alias(f"tp{i}"),
            F.count(F.when(hit & (a == 0), 1)).alias(f"fp{i}"),
            F.count(F.when(~hit & (a == 0), 1)).alias(f"tn{i}"),
            F.count(F.when(~hit & (a == 1), 1)).alias(f"fn{i}"),
        ]
    counts = scored.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col("n").cast("long").alias("test_rows"),
            *[F.col(f"{k}{i}").cast("long").alias(k) for k in ("tp", "fp", "tn", "fn")],
        )
        for i, t in enumerate(thresholds)
    ]
    out = counts.select(F.inline(F.array(*rows)))
    return out.select(
        "*",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
        F.when(F.col("test_rows") > 0, (F.col("tp") + F.col("tn")) / F.col("test_rows")).alias("accuracy"),
    )
