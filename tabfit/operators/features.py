"""Feature encoding: category indices, one-hot blocks, assembly, scaling, PCA.

A ``FeatureSpec`` names the label and the ordered model inputs, each numeric
or categorical; it drives cleaning, encoding, term names and request
parsing, so no job hard-codes a column list twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    PCA,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabfit.functions import column

NUMERIC = "numeric"
CATEGORY = "category"


@dataclass(frozen=True)
class FeatureSpec:
    """The label and the ordered model inputs of one model.

    ``inputs`` is a sequence of ``(column, kind)`` with kind ``"numeric"`` or
    ``"category"``; the assembled vector follows this order, with each
    category expanded to its one-hot block.
    """

    label: str
    inputs: tuple[tuple[str, str], ...]
    key: str | None = None

    def __post_init__(self):
        for name, kind in self.inputs:
            if kind not in (NUMERIC, CATEGORY):
                raise ValueError(f"unknown kind {kind!r} for {name!r}")
        if self.label in self.features:
            raise ValueError(f"the label {self.label!r} is also listed as a feature")

    @property
    def features(self) -> list[str]:
        return [n for n, _ in self.inputs]

    @property
    def categorical(self) -> list[str]:
        return [n for n, k in self.inputs if k == CATEGORY]

    @property
    def numeric(self) -> list[str]:
        return [n for n, k in self.inputs if k == NUMERIC]


_PLAIN_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def safe_name(name: str) -> str:
    """``name`` itself when it is a plain identifier, else a stable alias.

    Pipeline stages resolve column names as expressions, so a dot would be
    read as a field access; such inputs are renamed before encoding.
    """
    if _PLAIN_NAME.match(name):
        return name
    digest = hashlib.sha1(name.encode("utf-8")).hexdigest()[:8]
    return "_in_" + re.sub(r"\W", "_", name) + "_" + digest


def index_column(name: str) -> str:
    """The column in which an encoder puts the index of a category."""
    return f"{safe_name(name)}__idx"


def _onehot_col(name: str) -> str:
    return f"{safe_name(name)}__vec"


def rename_stage(spec: FeatureSpec):
    """A stage adding plain-named copies of inputs whose names are not plain
    identifiers, or ``None`` when every input name is plain."""
    odd = [n for n in spec.features if safe_name(n) != n]
    if not odd:
        return None
    copies = ", ".join("`" + n.replace("`", "``") + "` AS " + safe_name(n) for n in odd)
    return SQLTransformer(statement=f"SELECT *, {copies} FROM __THIS__")


def encoding_stages(
    spec: FeatureSpec, output_col: str = "features", handle_invalid: str = "skip"
) -> list:
    """Indexer, one-hot encoder and assembler stages for ``spec``.

    One multi-column ``StringIndexer`` learns every vocabulary in a single
    pass: most frequent value first, ties by value in code-point order, exact
    strings.  The encoder drops the last category (k - 1 slots).  With
    ``handle_invalid="skip"`` rows holding a category unseen in training are
    dropped at transform time instead of failing the job.
    """
    stages: list = []
    renamed = rename_stage(spec)
    if renamed is not None:
        stages.append(renamed)
    cats = spec.categorical
    if cats:
        stages.append(
            StringIndexer(
                inputCols=[safe_name(c) for c in cats],
                outputCols=[index_column(c) for c in cats],
                stringOrderType="frequencyDesc",
                handleInvalid=handle_invalid,
            )
        )
        stages.append(
            OneHotEncoder(
                inputCols=[index_column(c) for c in cats],
                outputCols=[_onehot_col(c) for c in cats],
                dropLast=True,
            )
        )
    assembled = [_onehot_col(n) if k == CATEGORY else safe_name(n) for n, k in spec.inputs]
    stages.append(VectorAssembler(inputCols=assembled, outputCol=output_col))
    return stages


def vocabularies(model: PipelineModel) -> dict[str, list[str]]:
    """Category values of each categorical input, in index order."""
    out: dict[str, list[str]] = {}
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            for col, labels in zip(stage.getInputCols(), stage.labelsArray):
                out[col] = list(labels)
    return out


def term_names(spec: FeatureSpec, vocab: dict[str, list[str]]) -> list[str]:
    """Names of the assembled vector's slots: numeric inputs by name, one-hot
    slots as ``<feature>=<value>`` (the last category has no slot)."""
    names: list[str] = []
    for name, kind in spec.inputs:
        if kind == CATEGORY:
            labels = vocab[name] if name in vocab else vocab[safe_name(name)]
            names += [f"{name}={v}" for v in labels[:-1]]
        else:
            names.append(name)
    return names


def category_indices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index of every value of each categorical column, most frequent first.

    Returns ``feature, value, frequency, idx``.  Values are exact strings;
    equal frequencies are ordered by value in code-point order.  Counting is a
    partial aggregation, so a hot value never lands whole on one task; the
    ranking window then sees one row per distinct value.
    """
    if not columns:
        raise ValueError("name at least one categorical column")
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), column(c).alias("value")) for c in columns])
    counts = (
        df.select(F.inline(pairs))
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    w = Window.partitionBy("feature").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def fit_scaler(
    df: DataFrame, input_col: str, output_col: str, with_mean: bool = False
):
    """Fit a scaler dividing each slot by its sample standard deviation.

    The divisor uses n - 1; a constant slot becomes 0.  Without centring,
    sparse vectors stay sparse.
    """
    return StandardScaler(
        inputCol=input_col, outputCol=output_col, withStd=True, withMean=with_mean
    ).fit(df)


def columns_to_vector(columns: Sequence[str]):
    """A dense vector column built from numeric columns, in the order given."""
    return array_to_vector(F.array(*[column(c).cast("double") for c in columns]))


def vector_column_to_array(col: str):
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(col), "float64")


def fit_pca(df: DataFrame, input_col: str, k: int):
    """Fit principal components of the vectors in ``input_col``.

    Components are eigenvectors of the covariance matrix; the projection
    ``transform`` applies is ``x . v`` without centring.  Returns the fitted
    model and, per component, the sign that makes its first loading with
    absolute value above 1e-9 positive.
    """
    model = PCA(k=k, inputCol=input_col, outputCol=f"{input_col}__pca").fit(df)
    pc = model.pc.toArray()
    signs = []
    for j in range(pc.shape[1]):
        col = pc[:, j]
        first = next((v for v in col if abs(v) > 1e-9), 1.0)
        signs.append(1.0 if first > 0 else -1.0)
    return model, signs


def fit_encoder(df: DataFrame, spec: FeatureSpec, output_col: str = "features") -> PipelineModel:
    """Fit only the encoding stages of ``spec`` on ``df``."""
    return Pipeline(stages=encoding_stages(spec, output_col)).fit(df)
