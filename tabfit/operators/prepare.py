"""Projection and cleaning: designate the label, drop incomplete rows, preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions import column, complete_condition


def label_column(label: str, positive: str | None = None):
    """The target as a double: the column itself, or 1.0 where it equals the
    ``positive`` class value (for text labels such as yes/no) and 0.0 otherwise."""
    if positive is None:
        return column(label).cast("double").alias("label")
    return (column(label).cast("string") == F.lit(positive)).cast("double").alias("label")


def complete_rows(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    key: str | None = None,
    check: Sequence[str] | None = None,
    positive: str | None = None,
) -> DataFrame:
    """Project ``key``, the label (as double, named ``label``) and the features,
    keeping only rows where the label and every feature is non-null and not NaN.

    ``check`` widens the completeness test to more columns; columns outside
    the model (free text, identifiers) are not checked by default, so a gap in
    them never removes a row.  ``positive`` names the class value that counts
    as 1 when the label is text.
    """
    if label in features:
        raise ValueError(f"the label {label!r} is also listed as a feature")
    checked = [label, *features, *(check or [])]
    cols = ([column(key)] if key else []) + [label_column(label, positive)]
    cols += [column(c) for c in features]
    return df.where(complete_condition(df, checked)).select(*cols)


def with_label(df: DataFrame, value: float, label: str = "label") -> DataFrame:
    """Keep the rows whose label equals ``value``."""
    return df.where(F.col(label) == F.lit(float(value)))


def first_rows(df: DataFrame, order_by: str | Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows that come first by ``order_by`` (a top-k, not a full sort)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)


# Most rows a join side may have to be broadcast; larger sides are joined by
# shuffling both.
BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only once counting it
    shows it has at most ``max_rows`` rows; otherwise a shuffle join."""
    if small.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
