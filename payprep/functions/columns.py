"""Small column expressions used across the jobs.

They are all compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Mask that keeps the low 63 bits of a 64-bit hash, giving a non-negative long.
_LOW_63_BITS = 0x7FFFFFFFFFFFFFFF


def is_missing(col: Column | str, dtype: DataType | None = None) -> Column:
    """True where the value is null, or NaN for a floating-point column."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null; Spark otherwise treats NaN as an ordinary value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def null_if_token(col: Column | str, tokens: Iterable[str]) -> Column:
    """Null where the text is one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def percent(part: Column, whole: Column, decimals: int | None = None) -> Column:
    """100 * part / whole as a double; null when whole is 0 or null.

    With ``decimals`` the result is rounded half up, as ``F.round`` does.
    """
    value = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    value = F.when(whole != 0, value)
    return F.round(value, decimals) if decimals is not None else value


def seeded_hash(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A non-negative 63-bit hash of the seed, a purpose tag and key columns.

    The value depends only on the row's key, never on partitioning or order,
    so every seeded choice made from it is reproducible. Different purposes
    give independent choices for the same key.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(seed), F.lit(purpose), *keys).bitwiseAND(F.lit(_LOW_63_BITS))
