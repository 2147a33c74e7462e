"""Validate incoming records and score them with fitted models.

Validation gives every record a reason when it cannot be scored, so one bad
record never stops the job: too few fields, a bad number, or a category the
model has never seen.  Accepted records are scored by their target's model;
rejected ones are kept with their reason.

The categories that a fitted ``StringIndexer`` holds on the driver are tested
by hash-set lookups inside the JVM.  Known values may also come as a table of
any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions import column
from tabfit.operators.features import CATEGORY, FeatureSpec, index_column, safe_name, vocabularies
from tabfit.sources.records import (
    REQUEST_FIELDS,
    TEXT,
    field_number,
    field_text,
    line_fields,
    typed_fields,
)

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
UNSEEN_CATEGORY = "unseen_category"
UNKNOWN_TARGET = "unknown_target"


def _any(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def rejection_reason(target: str, unseen: Column, fields: Column) -> Column:
    """First reason that applies to a ``target`` record, or null when it can be
    scored.  ``fields`` is the record's split line, ``unseen`` whether a text
    field has an unknown value."""
    spec = REQUEST_FIELDS[target]
    bad_numbers = [
        field_number(field_text(fields, i + 1), kind).isNull() for i, (_, kind) in enumerate(spec) if kind != TEXT
    ]
    return (
        F.when(F.size(fields) < len(spec), F.lit(TOO_FEW_FIELDS))
        .when(_any(bad_numbers), F.lit(BAD_NUMBER))
        .when(unseen, F.lit(UNSEEN_CATEGORY))
    )


def _text_fields(target: str) -> list[tuple[int, str]]:
    """Position and name of each text field of a target's lines."""
    return [(i + 1, name) for i, (name, kind) in enumerate(REQUEST_FIELDS[target]) if kind == TEXT]


def _with_reason(requests: DataFrame, unseen: Mapping[str, Column]) -> DataFrame:
    """Add ``reason`` and ``accepted``; targets missing from ``unseen`` are unknown."""
    reason = F.lit(UNKNOWN_TARGET)
    for target, column in unseen.items():
        reason = F.when(F.col("target") == target, rejection_reason(target, column, F.col("_fields"))).otherwise(reason)
    return requests.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def validate_requests(
    requests: DataFrame, vocabularies: Mapping[str, Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Add ``_fields``, ``reason`` and ``accepted`` to every request.

    ``vocabularies`` maps each target to the known values of its text fields;
    targets missing from it are rejected as unknown.
    """
    fields = F.col("_fields")
    unseen = {
        target: _any([
            ~F.coalesce(field_text(fields, i).isin(list(vocab.get(name, []))), F.lit(False))
            for i, name in _text_fields(target)
        ])
        for target, vocab in vocabularies.items()
    }
    return _with_reason(requests.withColumn("_fields", line_fields(F.col("line"))), unseen)


def validate_against(requests: DataFrame, known: DataFrame, targets: Sequence[str] = tuple(REQUEST_FIELDS)) -> DataFrame:
    """The same as ``validate_requests``, with known values from a table of any size.

    ``known`` holds ``target``, ``field`` and ``value``.  The requests' values
    are first reduced to different ones, so a frequent value costs one row per
    task, and those that ``known`` has drop out.  The requests then only meet
    the few values that nobody has seen.
    """
    parsed = requests.withColumn("_fields", line_fields(F.col("line")))
    by_target = lambda values: F.coalesce(*[F.when(F.col("target") == t, value) for t, value in values.items()])
    places = {t: _text_fields(t) for t in targets if _text_fields(t)}
    if not places:
        return _with_reason(parsed, dict.fromkeys(targets, F.lit(False)))
    pair = lambda i, name: F.struct(F.lit(name).alias("field"), field_text(F.col("_fields"), i).alias("value"))
    asked = parsed.select("target", F.inline(by_target({t: F.array(*[pair(*p) for p in ps]) for t, ps in places.items()})))
    unseen = asked.where("value is not null").distinct().join(known, ["target", "field", "value"], "left_anti")
    unseen = unseen.select(F.struct("target", "field", "value").alias("_unseen"))
    hits = []
    for slot in range(max(map(len, places.values()))):
        here = {t: ps[slot] for t, ps in places.items() if slot < len(ps)}
        field = by_target({t: F.lit(name) for t, (_, name) in here.items()}).alias("field")
        value = by_target({t: field_text(F.col("_fields"), i) for t, (i, _) in here.items()}).alias("value")
        hits.append(f"_hit{slot}")
        table = unseen.withColumnRenamed("_unseen", hits[-1])
        parsed = parsed.join(table, F.struct("target", field, value) == F.col(hits[-1]), "left")
    # A field without text has no known value either.
    missing = {t: [field_text(F.col("_fields"), i).isNull() for i, _ in _text_fields(t)] for t in targets}
    found = [F.col(hit).isNotNull() for hit in hits]
    return _with_reason(parsed, {t: _any([*missing[t], *(found if missing[t] else [])]) for t in targets}).drop(*hits)


@dataclass(frozen=True)
class TargetModel:
    """A fitted pipeline for one target; ``classifier`` models report the
    class-1 probability and predict 1 when it exceeds 0.5."""

    model: PipelineModel
    classifier: bool


def _scored(accepted: DataFrame, target: str, tm: TargetModel) -> DataFrame:
    rows = accepted.where(F.col("target") == target).select(
        "request_id", "received_at", "target", "accepted", "reason", *typed_fields(target)
    )
    out = tm.model.transform(rows)
    if tm.classifier:
        from pyspark.ml.functions import vector_to_array

        p = vector_to_array(F.col("probability"), "float64")[1]
        pred, prob = F.when(p > 0.5, 1.0).otherwise(0.0), p
    else:
        pred, prob = F.col("prediction").cast("double"), F.lit(None).cast("double")
    return out.select(
        "request_id", "received_at", "target", "accepted", "reason",
        pred.alias("prediction"), prob.alias("probability"),
    )


def score_validated(validated: DataFrame, models: Mapping[str, TargetModel]) -> tuple[DataFrame, DataFrame]:
    """Split validated requests into ``(scores, rejects)`` with the result
    columns; rejects carry null prediction and probability."""
    accepted = validated.where("accepted")
    scores = None
    for target, tm in models.items():
        part = _scored(accepted, target, tm)
        scores = part if scores is None else scores.unionByName(part)
    rejects = validated.where(~F.col("accepted")).select(
        "request_id", "received_at", "target", "accepted", "reason",
        F.lit(None).cast("double").alias("prediction"),
        F.lit(None).cast("double").alias("probability"),
    )
    return scores, rejects


def model_vocabularies(models: Mapping[str, TargetModel]) -> dict[str, dict[str, list[str]]]:
    """The categories each target's model knows, per text field."""
    return {t: vocabularies(tm.model) for t, tm in models.items()}


def write_scored(
    validated: DataFrame,
    models: Mapping[str, TargetModel],
    scores_path: str,
    rejects_path: str,
    mode: str = "errorifexists",
) -> None:
    """Write scores and rejects of validated requests to their own tables.

    The validated records are persisted while both tables are written, so
    the input is read once.
    """
    validated = validated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores, rejects = score_validated(validated, models)
        scores.write.mode(mode).parquet(scores_path)
        rejects.write.mode(mode).parquet(rejects_path)
    finally:
        validated.unpersist()


def feature_contributions(spec: FeatureSpec, model: PipelineModel) -> dict[str, Column]:
    """What a linear or logistic pipeline adds to its margin for each feature of a row.

    The columns apply to rows that ``model`` has transformed.  A category adds
    its own coefficient, and nothing if it is the one without a slot.
    """
    coefficients, vocab, added = model.stages[-1].coefficients.toArray().tolist(), vocabularies(model), {}
    for name, kind in spec.inputs:
        if kind == CATEGORY:
            slots = len(vocab[safe_name(name)]) - 1
            of_value = F.get(F.lit(coefficients[:slots]), F.col(index_column(name)).cast("int")) if slots else F.lit(0.0)
            added[name] = F.coalesce(of_value, F.lit(0.0))
        else:
            slots = 1
            added[name] = column(name) * F.lit(coefficients[0])
        coefficients = coefficients[slots:]
    return added
