"""Silver: Bronze rows with trimmed dimensions and five lifecycle columns.

A single narrow projection - no shuffle, no row dropped or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.lifecycle import derived_columns, trim_spaces
from ..functions.lifecycle import STATUS_RESOLVED

TRIMMED = ("service", "region")


def trim_dimensions(df: DataFrame, columns=TRIMMED) -> DataFrame:
    """Strip surrounding spaces from the dimension columns, in place."""
    return df.withColumns({c: trim_spaces(c) for c in columns if c in df.columns})


def silver_enrich(bronze: DataFrame) -> DataFrame:
    """Bronze columns in order (dimensions trimmed), then the five derived columns."""
    cols = [trim_spaces(c).alias(c) if c in TRIMMED else F.col(c) for c in bronze.columns]
    derived = derived_columns()
    return bronze.select(*cols, *[e.alias(n) for n, e in derived.items()])


def filter_resolved(df: DataFrame) -> DataFrame:
    """Rows with status exactly 'RESOLVED' that carry a resolution time."""
    return df.where((F.col("status") == STATUS_RESOLVED) & F.col("resolved_at").isNotNull())
