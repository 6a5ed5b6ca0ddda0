"""Column expressions shared by the jobs; all are built-in Spark functions."""

from payprep.functions.columns import (
    is_missing,
    nan_to_null,
    percent,
    seeded_hash,
    null_if_token,
    strip_whitespace,
)

__all__ = [
    "is_missing",
    "nan_to_null",
    "percent",
    "seeded_hash",
    "null_if_token",
    "strip_whitespace",
]
