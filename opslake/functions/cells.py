"""Strict typing of raw CSV cell text against a contract type.

A cell that is not exactly in its type's grammar becomes NULL (the record is
kept).  The grammar is checked with a regular expression before the built-in
``try_cast`` so that, for example, padded numbers or thousands separators do
not slip through a lenient cast.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Grammars of the typed cells (Java regular expressions, whole-cell).
INTEGRAL_CELL = r"\A[+-]?[0-9]+\z"
DOUBLE_CELL = r"\A(NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
TIMESTAMP_CELL = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
BOOLEAN_CELL = r"\A(?i)(true|false)\z"
# Timestamps are written without a zone and read as UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def typed_cell(raw: Column, sql_type: str) -> Column:
    """Convert a string cell to ``sql_type``; NULL when empty or unreadable."""
    if sql_type == "string":
        return raw
    if sql_type in ("int", "bigint"):
        return F.when(raw.rlike(INTEGRAL_CELL), raw.try_cast(sql_type))
    if sql_type == "double":
        return F.when(raw.rlike(DOUBLE_CELL), raw.try_cast("double"))
    if sql_type == "timestamp":
        return F.when(raw.rlike(TIMESTAMP_CELL), F.try_to_timestamp(raw, F.lit(TIMESTAMP_FORMAT)))
    if sql_type == "boolean":
        return F.when(raw.rlike(BOOLEAN_CELL), raw.try_cast("boolean"))
    raise ValueError(f"unsupported cell type {sql_type!r}")
