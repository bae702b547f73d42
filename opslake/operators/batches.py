"""Landed batch files: safe ids, replay decisions and the landing-history rebuild.

The landing and ledger tables hold one row per file.  Files are numbered inside
the minute they landed in, and the counts of earlier minutes are added, so no task
orders all of them.  The rebuild never loops over files on the driver: the last valid row of every key is one
``max_by`` aggregate with a partial phase, which a hot key cannot overload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.batch_ids import batch_id_of, is_safe_batch_id
from ..functions.rules import QualityRule
from .tagging import ISSUES, checked_broadcast, tag_violations


def _per_file(df: DataFrame) -> DataFrame:
    """A per-file table (one row per landed file), broadcast when its size allows.

    Joined on the batch id it would otherwise be a shuffle on that id, and one
    file holding a large share of all rows would land in one task.
    """
    return checked_broadcast(df, F.length("batch_id"))

APPLY, SKIPPED, REJECTED = "apply", "skipped", "rejected"


def _in_landing_order(files: DataFrame) -> DataFrame:
    """``files`` with ``apply_order``: 1, 2, ... by ``(landed_at, file_name)``."""
    files = files.withColumn("__minute", F.floor(F.unix_seconds(F.col("landed_at").cast("timestamp")) / 60))
    before = Window.orderBy("__minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = files.groupBy("__minute").agg(F.count(F.lit(1)).alias("__files")).select(
        F.col("__minute").alias("__m"), F.coalesce(F.sum("__files").over(before), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__minute").orderBy("landed_at", "file_name"))
    return (files.withColumn("__place", place).join(minutes, F.col("__minute").eqNullSafe(F.col("__m")))
            .withColumn("apply_order", (F.col("__before") + F.col("__place")).cast("bigint"))
            .drop("__minute", "__m", "__before", "__place"))


def batch_id_validation(landing: DataFrame) -> DataFrame:
    """``file_name, batch_id, is_safe`` for every landed file."""
    return landing.select("file_name", batch_id_of("file_name").alias("batch_id"),
                          is_safe_batch_id(batch_id_of("file_name")).alias("is_safe"))


def replay_plan(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed file: ``batch_id, landed_at, action, apply_order``.

    ``rejected`` for an unsafe id, ``skipped`` when the ledger already holds the
    id (decided by id, never by content), else ``apply`` numbered by
    ``(landed_at, file_name)``.
    """
    applied = ledger.select(F.col("batch_id").alias("__applied")).distinct()
    files = landing.select("file_name", "landed_at", batch_id_of("file_name").alias("batch_id"))
    joined = files.join(applied, files["batch_id"] == applied["__applied"], "left")
    action = (F.when(~is_safe_batch_id("batch_id"), F.lit(REJECTED))
              .when(F.col("__applied").isNotNull(), F.lit(SKIPPED))
              .otherwise(F.lit(APPLY)))
    decided = joined.select("file_name", "batch_id", "landed_at", action.alias("action"))
    columns = ["batch_id", "landed_at", "action", "apply_order", "file_name"]
    others = decided.where(F.col("action") != APPLY).withColumn("apply_order", F.lit(None).cast("bigint"))
    return _in_landing_order(decided.where(F.col("action") == APPLY)).select(*columns).unionByName(others.select(*columns))


def next_pending_file(landing: DataFrame, ledger: DataFrame) -> dict | None:
    """Earliest landed file (ties: name) with a safe batch id that is not in the ledger.

    Files with an unsafe id are passed over and never block later ones.

    One global ``min`` over the per-file table; returns its
    ``landed_at, file_name, batch_id`` or None when nothing is pending.
    """
    plan = replay_plan(landing, ledger)
    row = (plan.where(F.col("action") == APPLY)
           .agg(F.min(F.struct("landed_at", "file_name", "batch_id")).alias("f")).first()["f"])
    return None if row is None else row.asDict()


def ordered_safe_files(landing: DataFrame) -> DataFrame:
    """Safe landed files numbered 1, 2, ... by ``(landed_at, file_name)``, ledger ignored."""
    files = landing.select("file_name", "landed_at", batch_id_of("file_name").alias("batch_id"))
    safe = files.where(is_safe_batch_id("batch_id"))
    return _in_landing_order(safe)


def tag_batches(records: DataFrame, rules: list[QualityRule], key: str = "incident_id",
                broadcast_check: bool = True) -> DataFrame:
    """Tag parsed batch records with duplicates counted within each batch only."""
    return tag_violations(records, rules, key, broadcast_check=broadcast_check, scope=("batch_id",))


def rebuild_from_batches(tagged: DataFrame, order: DataFrame, columns, key: str = "incident_id") -> DataFrame:
    """Final snapshot of applying batches in order to an empty snapshot.

    ``tagged`` holds tagged records with ``batch_id``; ``order`` maps
    ``batch_id`` to ``apply_order``.  For each key: its row from the last batch
    in which it is valid.  Keys never valid are absent.
    """
    valid = tagged.where(F.size(ISSUES) == 0).join(_per_file(order.select("batch_id", "apply_order")),
                                                   "batch_id")
    latest = valid.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in columns]),
                                             F.col("apply_order")).alias("__row"))
    return latest.select("__row.*")


def snapshot_growth(tagged: DataFrame, order: DataFrame, existing: DataFrame | None, key: str = "incident_id") -> DataFrame:
    """``batch_id, rows``: by how many rows each batch makes the snapshot ``existing`` grow when all are applied in order.

    A key counts in the first batch where it is valid.  There it takes the place of all
    rows that the snapshot holds of it.  Batches without valid rows are absent.
    """
    valid = tagged.where(F.size(ISSUES) == 0).join(_per_file(order.select("batch_id", "apply_order")), "batch_id")
    first = valid.groupBy(key).agg(F.min_by("batch_id", "apply_order").alias("batch_id"))
    if existing is None:
        return first.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    held = existing.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__held"))
    return (first.join(held, F.col(key) == F.col("__key"), "left").groupBy("batch_id")
            .agg(F.sum(F.lit(1) - F.coalesce("__held", F.lit(0))).alias("rows")))


def batch_sizes(tagged: DataFrame, order: DataFrame, key: str = "incident_id") -> DataFrame:
    """Per applied batch: valid and rejected rows and the snapshot size after it.

    The snapshot after batch k holds every key first valid in a batch <= k,
    so its size is a running sum of first appearances.
    """
    ordered = order.select("batch_id", "apply_order")
    with_order = tagged.join(_per_file(ordered), "batch_id")
    per_batch = with_order.groupBy("apply_order").agg(
        F.count(F.lit(1)).alias("__parsed"), F.count_if(F.size(ISSUES) == 0).alias("__valid"))
    first = (with_order.where(F.size(ISSUES) == 0).groupBy(key)
             .agg(F.min("apply_order").alias("apply_order"))
             .groupBy("apply_order").agg(F.count(F.lit(1)).alias("__new")))
    running = Window.orderBy("apply_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (ordered.join(per_batch, "apply_order", "left").join(first, "apply_order", "left")
           .select("batch_id", "apply_order",
                   F.coalesce("__valid", F.lit(0)).cast("bigint").alias("valid_records"),
                   (F.coalesce("__parsed", F.lit(0)) - F.coalesce("__valid", F.lit(0))).cast("bigint")
                   .alias("quarantined_records"),
                   F.sum(F.coalesce("__new", F.lit(0))).over(running).cast("bigint").alias("snapshot_records")))
    return out


def open_cases(tagged: DataFrame, order: DataFrame, rules: list[QualityRule], key: str = "incident_id") -> DataFrame:
    """Keys whose latest record was rejected and that no later batch repaired.

    Records are first summed up per key and batch, so that a key with very many of them
    is one row per batch when its history is put in order.  ``rejected_records`` and
    ``quality_issues`` cover the batches since the key was last valid, or all if it never was.
    """
    broken, sound = F.size(ISSUES) > 0, F.size(ISSUES) == 0
    ordered = tagged.where(F.col(key).isNotNull()).join(_per_file(order.select("batch_id", "apply_order")), "batch_id")
    per_batch = ordered.groupBy(key, "batch_id", "apply_order").agg(
        F.count_if(broken).alias("rejected"), F.count_if(sound).alias("valid"), F.collect_set(ISSUES).alias("issues"))
    since = Window.partitionBy(key).orderBy(F.desc("apply_order"))
    history = per_batch.withColumn("repaired", F.sum("valid").over(since)).withColumn(
        "was_valid", F.sum("valid").over(Window.partitionBy(key)) > 0)
    found = F.flatten(F.flatten(F.collect_list("issues")))
    ids = [r.rule_id for r in rules if not r.is_unique] + [r.rule_id for r in rules if r.is_unique]
    return (history.where((F.col("repaired") == 0) & (F.col("rejected") > 0)).groupBy(key)
            .agg(F.max_by("batch_id", "apply_order").alias("last_batch_id"), F.sum("rejected").alias("rejected_records"),
                 F.array_intersect(F.array(*[F.lit(i) for i in ids]), found).alias(ISSUES),
                 F.bool_or("was_valid").alias("stale_in_bronze")))
