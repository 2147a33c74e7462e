"""Column expressions shared by the operators; all run inside the JVM."""

from tabfit.functions.columns import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    column,
    complete_condition,
    is_decimal_text,
    is_integer_text,
    strip_space,
    uniform_hash,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "column",
    "complete_condition",
    "is_decimal_text",
    "is_integer_text",
    "strip_space",
    "uniform_hash",
]
