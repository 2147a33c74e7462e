"""Semicolon-separated scoring requests: field lists and parsing by position.

A request line carries the model inputs of one target in a fixed order.  A
line is split on ``;`` keeping empty fields, each field is trimmed of white
space, and fields beyond the target's count are ignored.  Integer fields
accept an optionally signed run of digits; double fields a plain decimal
number (no thousands separators); text fields any string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions import is_decimal_text, is_integer_text, strip_space

INT = "int"
DOUBLE = "double"
TEXT = "text"

# Field order of a request line, per target, with each field's kind.
REQUEST_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    "campaign": (
        ("age", INT), ("job", TEXT), ("marital", TEXT), ("education", TEXT),
        ("in_default", INT), ("balance", DOUBLE), ("housing", INT), ("loan", INT),
        ("contact", TEXT), ("day", INT), ("month", TEXT), ("duration", INT),
        ("campaign", INT), ("pdays", INT), ("previous", INT), ("poutcome", TEXT),
    ),
    "survival": (
        ("pclass", INT), ("sex", TEXT), ("age", DOUBLE), ("sibsp", INT),
        ("parch", INT), ("fare", DOUBLE), ("embarked", TEXT),
    ),
    "tract": (
        ("crim", DOUBLE), ("zn", DOUBLE), ("indus", DOUBLE), ("chas", INT),
        ("nox", DOUBLE), ("rm", DOUBLE), ("age", DOUBLE), ("dis", DOUBLE),
        ("rad", DOUBLE), ("tax", DOUBLE), ("ptratio", DOUBLE), ("b_index", DOUBLE),
        ("lstat", DOUBLE),
    ),
}


def line_fields(line: Column) -> Column:
    """The ``;``-separated fields of a line, empty ones kept."""
    return F.split(line, ";", -1)


def field_text(fields: Column, position: int | Column) -> Column:
    """Trimmed text of the field at 1-based ``position``; null when the line
    has fewer fields."""
    pos = position if isinstance(position, Column) else F.lit(position)
    return F.when(F.size(fields) >= pos, strip_space(F.element_at(fields, pos)))


def field_number(text: Column, kind: str | Column) -> Column:
    """The value of an integer or double field as a double; null when the
    text is not a valid number of that kind, and for text fields."""
    k = kind if isinstance(kind, Column) else F.lit(kind)
    return (
        F.when((k == INT) & is_integer_text(text), text.cast("double"))
        .when((k == DOUBLE) & is_decimal_text(text), text.cast("double"))
    )


def _field_table(target: Column) -> Column:
    expr = None
    for name, fields in REQUEST_FIELDS.items():
        arr = F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"), F.lit(f).alias("field"), F.lit(k).alias("kind")
                )
                for i, (f, k) in enumerate(fields)
            ]
        )
        expr = F.when(target == name, arr) if expr is None else expr.when(target == name, arr)
    return expr


def parse_request_lines(requests: DataFrame) -> DataFrame:
    """One row per expected field of every request (repeats kept):
    ``request_id, received_at, target, position, field, text, number``.

    ``text`` is null where the line lacks that field; ``number`` is null for
    text fields and for numbers that do not parse.  Requests for an unknown
    target give no rows.
    """
    exploded = requests.select(
        "request_id",
        "received_at",
        "target",
        line_fields(F.col("line")).alias("_fields"),
        F.inline(_field_table(F.col("target"))),
    )
    text = field_text(F.col("_fields"), F.col("position"))
    return exploded.select(
        "request_id",
        "received_at",
        "target",
        F.col("position").cast("int"),
        "field",
        text.alias("text"),
        field_number(text, F.col("kind")).alias("number"),
    )


def typed_fields(target: str) -> list[Column]:
    """Columns named after ``target``'s fields, parsed from ``_fields``: trimmed
    text for text fields, doubles (null when invalid) for numbers."""
    out = []
    for i, (name, kind) in enumerate(REQUEST_FIELDS[target]):
        text = field_text(F.col("_fields"), i + 1)
        out.append((text if kind == TEXT else field_number(text, kind)).alias(name))
    return out
