"""Numeric coercion of reading values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dot-decimal number as sensors send it: optional sign, digits, optional
# fraction, optional exponent. Decimal commas, 'NaN', text and arrays do not match.
DOT_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(value) -> Column:
    """NaN becomes null, so comparisons and aggregates skip it."""
    v = _col(value)
    return F.when(~F.isnan(v), v)


def to_double(text, pattern: str = DOT_DECIMAL_PATTERN) -> Column:
    """Value text to double when it is a dot-decimal number, else null."""
    s = _col(text)
    return F.when(s.rlike(pattern), s.try_cast("double"))
