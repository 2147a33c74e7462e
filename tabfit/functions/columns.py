"""Column expressions: completeness tests, number recognisers, repeatable hashing.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number: digits with an optional point and
# fraction (or a point and a fraction), then an optional exponent.  No
# thousands separators, no spaces, no NaN or infinity words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_TWO_POW_32 = float(2**32)


def strip_space(c: Column) -> Column:
    """Remove white space (space, tab, line breaks) around a string."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_integer_text(c: Column) -> Column:
    """True when the string is an optionally signed run of digits."""
    return c.rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column) -> Column:
    """True when the string is a plain decimal number (see ``DECIMAL_PATTERN``)."""
    return c.rlike(DECIMAL_PATTERN)


def column(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def _is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def complete_condition(df: DataFrame, columns: Iterable[str]) -> Column:
    """A predicate that holds when every named column is non-null and not NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for name in columns:
        if name not in types:
            raise ValueError(f"column {name!r} is not in the table ({sorted(types)})")
        c = column(name)
        term = c.isNotNull()
        if _is_fractional(types[name]):
            term = term & ~F.isnan(c)
        cond = cond & term
    return cond


def uniform_hash(key: Column, seed: int | str, salt: str = "") -> Column:
    """A number in [0, 1) that depends only on ``key``, ``seed`` and ``salt``.

    It is the first 32 bits of ``md5('<seed>:<salt><key>')`` divided by 2^32,
    so the same row gets the same value however the table is partitioned,
    and any engine with MD5 can reproduce it.
    """
    text = F.concat(F.lit(f"{seed}:{salt}"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(_TWO_POW_32)
