"""What differs between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def version_changes(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key that was inserted or updated: ``key, change, changed_columns, batch_id``.

    ``changed_columns`` names those of ``columns`` that differ, in their order, and is
    NULL for an insert.  Two NULLs are equal, as are NaN and NaN, and 0.0 and -0.0.
    Text compares exactly.  ``batch_id`` is that of the new row.  Keys that only the
    old version holds give no row: an upsert deletes nothing.
    """
    compared = [c for c in columns if c != key]
    before = old.select(F.col(key).alias("__key"), F.struct(*compared).alias("__old"))
    joined = new.join(before, new[key] == before["__key"], "left")
    names = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("__old")[c]), F.lit(c)) for c in compared]))
    inserted = F.col("__key").isNull()
    return (joined.select(F.col(key), F.when(inserted, "insert").otherwise("update").alias("change"),
                          F.when(~inserted, names).alias("changed_columns"), "batch_id")
            .where(F.col("changed_columns").isNull() | (F.size("changed_columns") > 0)))
