"""Gold tables brought up to date after new batches, by the groups that changed incidents belong to.

Only the buckets that differ between two Bronze versions are compared.  The groups of the
incidents that changed, before and after, are computed anew from the whole Silver; a
published table's other groups are carried over as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.lifecycle import utc_date
from ..incidents import KEY, RAW_COLUMNS, RESOLUTION_GRAIN, SUMMARY_GRAIN
from ..operators import gates as G
from ..operators import gold
from ..operators.changes import version_changes
from ..operators.silver import filter_resolved, silver_enrich
from ..operators.tagging import checked_broadcast
from ..session import new_work_dir
from ..sources.audit import RunRecord
from ..sources.snapshots import VersionedDataset
from .jobs import Lake, publish_gated


def bronze_changes(lake: Lake, since: int) -> DataFrame:
    """What the batches after commit ``since`` inserted or updated in the bucketed Bronze."""
    return version_changes(*lake.bronze.read_rewritten(since), KEY, list(RAW_COLUMNS))


def _same(left: DataFrame, right: DataFrame, grain) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[f"__{c}"]) for c in grain])


def refresh_groups(published: DataFrame, silver: DataFrame, changed: DataFrame, build: Callable[[DataFrame], DataFrame],
                   grain) -> DataFrame:
    """``published`` with the groups of ``changed`` rows built anew from ``silver``; ``touched`` marks these.

    ``silver`` and ``changed`` carry the columns of ``grain``.  Groups without rows disappear.
    """
    groups = changed.select(*[F.col(c).alias(f"__{c}") for c in grain]).distinct()
    groups = checked_broadcast(groups, F.lit(64))
    fresh = build(silver.join(groups, _same(silver, groups, grain), "left_semi"))
    kept = published.join(groups, _same(published, groups, grain), "left_anti")
    return kept.withColumn("touched", F.lit(False)).unionByName(fresh.withColumn("touched", F.lit(True)))


def refresh_gold(lake: Lake, since: int) -> dict[str, DataFrame]:
    """Refresh both Gold tables after the batches that followed commit ``since`` of the bucketed Bronze.

    Each table is published as a new version if its gates pass.  Returns both refreshed
    tables, published or not, with ``touched``.
    """
    old, new = (silver_enrich(df) for df in lake.bronze.read_rewritten(since))
    ids = bronze_changes(lake, since).select(KEY)
    changed = old.join(ids, KEY, "left_semi").unionByName(new.join(ids, KEY, "left_semi"))
    silver = silver_enrich(lake.bronze.read_current())

    def resolved(df: DataFrame) -> DataFrame:
        return filter_resolved(df).withColumn("resolution_date", utc_date("resolved_at"))

    return {
        "incident_summary": _refresh(lake, "gold_summary_refresh", lake.gold_summary, silver, silver, changed,
                                     gold.incident_summary, SUMMARY_GRAIN, G.summary_gate_report),
        "resolution_performance": _refresh(lake, "gold_resolution_refresh", lake.gold_resolution, silver, resolved(silver), resolved(changed),
                                           gold.resolution_performance, RESOLUTION_GRAIN, G.resolution_gate_report),
    }


def _refresh(lake: Lake, name: str, target: VersionedDataset, silver: DataFrame, grouped: DataFrame, changed: DataFrame, build,
             grain, report) -> DataFrame:
    path = new_work_dir(lake.spark, name)
    refresh_groups(target.read_current(), grouped, changed, build, grain).write.parquet(path)
    refreshed = lake.spark.read.parquet(path)
    try:
        with RunRecord(lake.spark, lake.audit_path, name) as run:
            publish_gated(lake, run, target, refreshed.drop("touched"), lambda written: report(written, silver))
    except G.GateFailed:
        pass  # recorded; the version before stays current
    return refreshed
