"""Keyed upsert of a batch into a snapshot: retain unmatched rows, then union.

Incoming rows replace whole existing rows with the same key or are inserted;
there are no deletes and no column-level merge.  The anti join ships only the
batch's keys; when that key set is within a checked size it is broadcast and
the (large) snapshot is not shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .tagging import checked_broadcast


class UpsertError(ValueError):
    """The incoming batch cannot be upserted (repeated keys or other columns)."""


def union_aligned(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Bag union with incoming columns reordered by name into the existing order."""
    return existing.unionByName(incoming.select(*existing.columns))


def retain_unmatched(existing: DataFrame, incoming: DataFrame, key: str = "incident_id",
                     broadcast_check: bool = True) -> DataFrame:
    """Existing rows whose key equals no incoming key (NULL keys never match)."""
    keys = incoming.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    if broadcast_check:
        keys = checked_broadcast(keys, F.length(F.col("__k").cast("string")))
    return existing.join(keys, existing[key] == keys["__k"], "left_anti").select(*existing.columns)


def check_upsert(existing: DataFrame, incoming: DataFrame, key: str) -> None:
    """Raise ``UpsertError`` for repeated incoming keys, then for unequal column sets."""
    repeated = incoming.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).count()
    if repeated:
        raise UpsertError(f"incoming batch repeats values of key {key!r}")
    if set(existing.columns) != set(incoming.columns):
        raise UpsertError("incoming columns differ from the existing snapshot: "
                          f"{sorted(set(existing.columns) ^ set(incoming.columns))}")


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str = "incident_id",
                  broadcast_check: bool = True, keys_known_unique: bool = False) -> DataFrame:
    """Existing rows not touched by the batch, plus every incoming row, in existing column order.

    ``keys_known_unique`` skips the repeated-key check (one extra job) for
    batches whose keys are unique by construction, such as validated rows.
    """
    if keys_known_unique:
        if set(existing.columns) != set(incoming.columns):
            raise UpsertError("incoming columns differ from the existing snapshot")
    else:
        check_upsert(existing, incoming, key)
    return union_aligned(retain_unmatched(existing, incoming, key, broadcast_check), incoming)
