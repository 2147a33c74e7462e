"""Model fitting, selection, storage and coefficient reports.

Fitting uses stock ``pyspark.ml`` estimators, except that networks are trained
in ``tabfit.operators.networks``.  The training rows are
persisted for the duration of a fit (every solver pass re-reads them) and
released afterwards.
"""

from __future__ import annotations

import logging
import math
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.operators.features import FeatureSpec, encoding_stages, term_names, vocabularies
from tabfit.operators.networks import log_loss, training_blocks, training_rounds
from tabfit.workspace import folder_entries, path_exists

log = logging.getLogger(__name__)


# Newton steps of an exact fit.  Terms with a finite optimum settle within about ten.
EXACT_STEPS = 25
# Most rows in a partition that a solver goes over again and again.
PASS_ROWS = 500_000
# Most features whose products the solver of such a step can hold.
EXACT_WIDTH = 4096


def logistic(features_col: str = "features", max_iter: int = 100, tol: float = 1e-6) -> LogisticRegression:
    """Binary logistic regression with an intercept and no penalty, for
    models that are used for their predictions."""
    return LogisticRegression(
        featuresCol=features_col,
        labelCol="label",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        family="binomial",
        maxIter=max_iter,
        tol=tol,
        threshold=0.5,
    )


def exact_logistic(features_col: str = "features") -> GeneralizedLinearRegression:
    """The same model, fitted by Newton steps so that its coefficients are the
    maximum-likelihood ones.

    Each step is one pass over the rows.  A category value that only ever
    occurs with one class has no finite optimum: its term grows with every
    step, and the others are not disturbed by it.
    """
    return GeneralizedLinearRegression(
        featuresCol=features_col, labelCol="label", family="binomial", link="logit", maxIter=EXACT_STEPS
    )


def linear(
    features_col: str = "features",
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    fit_intercept: bool = True,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> LinearRegression:
    """Least squares, optionally with an elastic-net penalty.

    Up to 4,096 features take one distributed pass to gather the Gram matrix
    and a small solve on the driver; with an L1 term that iterates on the
    matrix, not on the rows.  Wider inputs take one pass per iteration.  The penalty
    is applied in standardised units, as Spark defines it.
    """
    return LinearRegression(
        featuresCol=features_col,
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=elastic_net,
        fitIntercept=fit_intercept,
        standardization=True,
        solver="auto",
        maxIter=max_iter,
        tol=tol,
    )


def mlp(
    layers: Sequence[int],
    features_col: str = "features",
    seed: int = 1234,
    block_size: int = 128,
    max_iter: int = 1000,
) -> MultilayerPerceptronClassifier:
    """Feed-forward classifier: sigmoid hidden layers, softmax output."""
    return MultilayerPerceptronClassifier(
        featuresCol=features_col,
        labelCol="label",
        layers=list(layers),
        blockSize=block_size,
        seed=seed,
        maxIter=max_iter,
        solver="l-bfgs",
    )


def spread_for_passes(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many partitions as the cluster has cores,
    and as many as keep each at about ``PASS_ROWS`` rows or fewer.

    Iterative solvers make one pass over their cached rows per iteration; a
    table read as a few partitions would leave cores idle on every pass, or
    give each task more rows the larger the table is.  Empty partitions do not
    count, since a file can be read as many of which few hold rows.  Inputs that
    are already spread enough are left as they are.
    """
    sizes = df.groupBy(F.spark_partition_id()).count()
    rows, filled, most = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.max("count")).first()
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / PASS_ROWS))
    if filled < parts or most > PASS_ROWS:
        return df.repartition(parts)
    return df


def persist_for_passes(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cores and keep it for repeated passes."""
    return spread_for_passes(df).persist(StorageLevel.MEMORY_AND_DISK)


def fit_persisted(estimator, train: DataFrame):
    """Fit ``estimator`` with ``train`` persisted for the fit's duration."""
    train = persist_for_passes(train)
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def classifier_pipeline(spec: FeatureSpec, estimator, scale: bool = False) -> Pipeline:
    """Encoding stages for ``spec``, an optional scaler, then ``estimator``."""
    stages = encoding_stages(spec, "features_raw" if scale else "features")
    if scale:
        stages.append(
            StandardScaler(inputCol="features_raw", outputCol="features", withStd=True, withMean=False)
        )
    return Pipeline(stages=[*stages, estimator])


def exact_logistic_fit(spec: FeatureSpec, train: DataFrame) -> PipelineModel:
    """Encoding and a logistic model with maximum-likelihood coefficients.

    More than ``EXACT_WIDTH`` encoded features are too many for Newton steps.
    Those are fitted by L-BFGS until it makes no more progress, which takes
    more passes.  Rows are encoded once and kept as vectors for all passes.
    """
    train = persist_for_passes(train)
    try:
        encoder = Pipeline(stages=encoding_stages(spec, "features")).fit(train)
        encoded = encoder.transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        encoded.count()
    finally:
        train.unpersist()
    try:
        wide = encoded_width(encoder, spec) > EXACT_WIDTH
        estimator = logistic(max_iter=1000, tol=1e-12) if wide else exact_logistic()
        return PipelineModel(stages=[*encoder.stages, estimator.fit(encoded)])
    finally:
        encoded.unpersist()


def encoded_width(model: PipelineModel, spec: FeatureSpec) -> int:
    """Width of the assembled vector of a fitted encoder."""
    return len(term_names(spec, vocabularies(model)))


def mlp_encoding_stages(spec: FeatureSpec, output_col: str = "features") -> list:
    """Encoding for a network: one-hot blocks (0/1, not rescaled) followed by
    the numeric inputs divided by their training standard deviations.

    Rescaling one-hot slots by their spread would blow rare categories up to
    large inputs, so only the numeric inputs are scaled.
    """
    from tabfit.operators.features import safe_name

    cats = spec.categorical
    stages = [s for s in encoding_stages(spec, "_unused") if not isinstance(s, VectorAssembler)]
    inputs = [f"{safe_name(c)}__vec" for c in cats]
    if spec.numeric:
        stages += [
            VectorAssembler(inputCols=[safe_name(n) for n in spec.numeric], outputCol="numeric_raw"),
            StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withStd=True, withMean=False),
        ]
        inputs.append("numeric_scaled")
    stages.append(VectorAssembler(inputCols=inputs, outputCol=output_col))
    return stages


# A round of training that lowers the validation loss by a smaller share than this brings nothing more.
LEAST_GAIN = 1e-4


def _network(sample: DataFrame, layers: Sequence[int], weights: np.ndarray) -> MultilayerPerceptronClassificationModel:
    """Spark's network with these weights: its trainer starts from them and takes no step."""
    return mlp(layers, max_iter=0).setInitialWeights(Vectors.dense(weights.astype(float))).fit(sample)


def fit_mlp_early_stopping(
    encoded: DataFrame,
    layers: Sequence[int],
    key: str | None,
    seed: int = 1234,
    block_size: int = 128,
    max_iter: int = 1000,
    patience: int = 1,
    validation_share: float = 0.1,
) -> MultilayerPerceptronClassificationModel:
    """Train an MLP on all rows for as many passes as suit a held-back validation part.

    Training without that part goes on in rounds of one or more passes over
    the rows, in batches of ``block_size``, until ``patience`` rounds bring no
    lower log-loss on it or ``max_iter`` passes are made.  The returned network
    then takes the best number of passes over every row.  Long runs overfit;
    stopping early keeps the network at least as accurate as its first rounds.
    """
    from tabfit.operators.sampling import assign_split

    shares = (1.0 - validation_share, validation_share)
    rows = assign_split(encoded, key, shares, ("fit", "validation"), seed, "early-stop:", "_use")
    rows = rows.select("features", "label", (F.col("_use") == "validation").alias("held_back"))
    blocks = training_blocks(rows, "held_back").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid_part = blocks.where("held_back")
        best, best_loss, stale = None, math.inf, 0
        for done, weights in training_rounds(blocks.where("not held_back"), layers, seed, block_size, max_iter):
            loss = log_loss(valid_part, weights, layers)
            log.info("mlp: %d passes, validation log-loss %.6f", done, loss)
            if best is None or loss < best_loss * (1 - LEAST_GAIN):
                best, best_loss, stale = done, loss, 0
            else:
                stale += 1
            if stale >= patience:
                break
        for _, weights in training_rounds(blocks, layers, seed, block_size, best):
            final = weights
        return _network(encoded.select("features", "label").limit(1), layers, final)
    finally:
        blocks.unpersist()


def mlp_pipeline_fit(
    train: DataFrame,
    spec: FeatureSpec,
    hidden: Sequence[int] = (15,),
    layers: Sequence[int] | None = None,
    n_classes: int = 2,
    seed: int = 1234,
    block_size: int = 128,
    max_iter: int = 1000,
    tail_layers: Sequence[int] | None = None,
) -> PipelineModel:
    """Fit the network encoding and an early-stopped MLP whose end widths
    come from the data.

    ``layers`` gives every width explicitly (input first, output last) and
    must start with the encoded width; ``tail_layers`` gives every width after
    the input, which is measured from the fitted encoder.  Otherwise the
    layout is the measured input width, ``hidden``, then ``n_classes``.
    """
    encoder = Pipeline(stages=mlp_encoding_stages(spec)).fit(train)
    width = encoded_width(encoder, spec)
    if tail_layers is not None:
        layers = [width, *tail_layers]
    elif layers is None:
        layers = [width, *hidden, n_classes]
    elif layers[0] != width:
        raise ValueError(f"first layer is {layers[0]} wide but the features are {width} wide")
    net = fit_mlp_early_stopping(encoder.transform(train), layers, spec.key, seed, block_size, max_iter)
    return PipelineModel(stages=[*encoder.stages, net])


def saved_versions(spark: SparkSession, base: str) -> list[str]:
    """Folders of the finished models saved under ``base``, oldest first.

    Each save writes a new version folder named by its time, and last of all a
    file with that name in it.  A version without that file was interrupted.
    """
    if not path_exists(spark, base):
        return []
    names = (folder.rpartition("/")[2] for folder in folder_entries(spark, base))
    finished = (n for n in names if path_exists(spark, f"{base}/{n}/finished"))
    whole = lambda n: any("/part-" in file for file in folder_entries(spark, f"{base}/{n}/finished"))
    return [f"{base}/{name}" for name in sorted(finished) if whole(name)]


def stored_model(
    spark: SparkSession, base: str, fit: Callable[[], PipelineModel], refit: bool = False
) -> PipelineModel:
    """The newest pipeline saved under ``base``, or a new fit saved there.

    With ``refit`` (or when none is saved) the model is fitted and saved as a
    new version; earlier versions are kept, never overwritten.  A finished
    version that cannot be loaded is an error.
    """
    versions = [] if refit else saved_versions(spark, base)
    if versions:
        return PipelineModel.load(f"{versions[-1]}/model")
    model = fit()
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.write().save(f"{base}/{name}/model")
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.text(f"{base}/{name}/finished")
    return model


def coefficient_rows(spec: FeatureSpec, model: PipelineModel) -> list[tuple[str, float]]:
    """``(term, coefficient)`` pairs of a fitted linear or logistic pipeline,
    intercept first, slots named as in ``term_names``."""
    last = model.stages[-1]
    names = term_names(spec, vocabularies(model))
    coefs = last.coefficients.toArray()
    if len(coefs) != len(names):
        raise ValueError(f"{len(coefs)} coefficients for {len(names)} terms")
    return [("intercept", float(last.intercept))] + [
        (n, float(c)) for n, c in zip(names, coefs)
    ]


def coefficient_table(
    spark: SparkSession, rows: Sequence[tuple[str, float]], value_col: str = "coefficient"
) -> DataFrame:
    """A small ``(term, value)`` table from a model's parameters."""
    schema = T.StructType(
        [T.StructField("term", T.StringType(), False), T.StructField(value_col, T.DoubleType(), True)]
    )
    return spark.createDataFrame([(t, float(v)) for t, v in rows], schema)


@dataclass(frozen=True)
class GridPoint:
    order: int
    reg_param: float
    fit_intercept: bool
    elastic_net: float


def penalty_grid(
    reg_params: Sequence[float] = (0.1, 0.01),
    fit_intercepts: Sequence[bool] = (True, False),
    elastic_nets: Sequence[float] = (0.0, 0.5, 1.0),
) -> list[GridPoint]:
    """Cartesian grid, ``reg_param`` varying slowest and ``elastic_net`` fastest."""
    points = []
    for r in reg_params:
        for fi in fit_intercepts:
            for a in elastic_nets:
                points.append(GridPoint(len(points) + 1, float(r), bool(fi), float(a)))
    return points


def tune_linear(
    train: DataFrame,
    grid: Sequence[GridPoint],
    seed: int = 12345,
    train_ratio: float = 0.8,
    key: str | None = None,
    features_col: str = "features",
    parallelism: int = 4,
):
    """Train-validation search over ``grid``; refit the winner on all of ``train``.

    The validation part is a hash split of ``key`` with its own salt, so it is
    independent of any outer split.  Every grid point is fitted on the same
    fitting part; all validation errors are then computed in one pass.  The
    lowest RMSE wins, ties to the earlier grid point.

    Returns ``(scores, best_point, best_model)`` where ``scores`` is a list of
    ``(point, rmse)``.
    """
    from tabfit.operators.sampling import split

    fit_part, valid_part = split(train, key, (train_ratio, 1.0 - train_ratio), seed, salt="validation:")
    fit_part = persist_for_passes(fit_part)
    try:
        estimators = [linear(features_col, p.reg_param, p.elastic_net, p.fit_intercept) for p in grid]
        # Each fit is a short job on the cached rows; running a few at once
        # keeps the cluster busy between one fit's passes.
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            models = list(pool.map(lambda est: est.fit(fit_part), estimators))
    finally:
        fit_part.unpersist()
    scored = valid_part
    for i, m in enumerate(models):
        m = m.copy().setPredictionCol(f"_p{i}")
        scored = m.transform(scored)
    errors = scored.agg(
        *[F.sqrt(F.avg((F.col("label") - F.col(f"_p{i}")) ** 2)).alias(f"r{i}") for i in range(len(models))]
    ).first()
    scores = [(p, float(errors[f"r{i}"])) for i, p in enumerate(grid)]
    best_point, _ = min(scores, key=lambda s: (s[1], s[0].order))
    best = fit_persisted(
        linear(features_col, best_point.reg_param, best_point.elastic_net, best_point.fit_intercept),
        train,
    )
    return scores, best_point, best
