"""Named queries that run the publishing jobs and return what they wrote.

Each call works in a fresh lake folder below the session's checkpoint root
(shared storage on a cluster), runs the job for real - versions, commit rows,
quarantine, run records - and returns DataFrames read back from the written
Parquet.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ..operators import batches
from ..operators.gates import blocking_rows
from ..operators.silver import silver_enrich
from ..operators.tagging import checked_broadcast, quarantined_rows, valid_rows
from ..session import new_work_dir
from ..sources.audit import read_batches, read_runs
from ..sources.buckets import ROWS_PER_BUCKET
from ..sources.quarantine import overwrite_quarantine, read_batch_quarantine, write_batch_quarantines
from ..sources.snapshots import PublishError
from ..sources.tables import table_path
from . import gold_refresh, incremental, jobs
from .inputs import Inputs


def _lake(spark: SparkSession, label: str) -> jobs.Lake:
    return jobs.Lake(spark, new_work_dir(spark, label))


def snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """bronze_current written as a new version folder and read back."""
    lake = _lake(spark, "snapshot-write")
    cand = lake.bronze.write_candidate(Inputs(spark, folder).bronze())
    return spark.read.parquet(cand.path)


def snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Intended versus read-back row count of a freshly written version."""
    lake = _lake(spark, "snapshot-audit")
    cand = lake.bronze.write_candidate(Inputs(spark, folder).bronze())
    written = lake.bronze.count_written(cand)
    if written != cand.row_count:
        lake.bronze.discard(cand)
    schema = "expected_records bigint, written_records bigint, passed boolean"
    return spark.createDataFrame([(cand.row_count, written, written == cand.row_count)], schema)


def snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """bronze_current published (write, audit, commit) and read as the current version."""
    lake = _lake(spark, "snapshot-publish")
    lake.bronze.publish(Inputs(spark, folder).bronze())
    return lake.bronze.read_current()


def snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """Current version after publishing bronze_current, then a full load's valid rows."""
    inp = Inputs(spark, folder)
    lake = _lake(spark, "snapshot-read")
    lake.bronze.publish(inp.bronze())
    lake.bronze.publish(valid_rows(inp.tagged_extract()))
    return lake.bronze.read_current()


def quarantine_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Full-load quarantine table after a load, read back (replaced on every load)."""
    inp = Inputs(spark, folder)
    lake = _lake(spark, "quarantine")
    overwrite_quarantine(quarantined_rows(inp.tagged_extract()), lake.quarantine_path)
    return spark.read.parquet(lake.quarantine_path)


def _bronze_lake(spark, folder, label):
    inp = Inputs(spark, folder)
    lake = _lake(spark, label)
    lake.bronze.register(table_path(folder, "bronze_current"))
    return inp, lake


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit row of a Silver build over bronze_current."""
    _, lake = _bronze_lake(spark, folder, "run-audit")
    try:
        jobs.job_silver(lake)
    except (jobs.G.GateFailed, PublishError):
        pass  # the failure is what the audit row records
    return read_runs(spark, lake.audit_path).where(F.col("pipeline_name") == "silver").select(
        "pipeline_name", "status", "input_records", "output_records", "quality_gate_passed", "error_message")


def job_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the extract; returns the published Bronze version."""
    inp = Inputs(spark, folder)
    lake = _lake(spark, "job-bronze")
    jobs.job_bronze(lake, inp.table("incident_extract"), inp.rules, inp.fields)
    return lake.bronze.read_current()


def _empty_like(spark, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def job_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver built from bronze_current, gated and published; no rows if a gate fails."""
    inp, lake = _bronze_lake(spark, folder, "job-silver")
    try:
        jobs.job_silver(lake)
    except jobs.G.GateFailed:
        return _empty_like(spark, silver_enrich(inp.bronze()))
    return lake.silver.read_current()


def _silver_lake(spark, folder, label):
    """A lake whose current Silver is the enrichment of bronze_current (not gated here)."""
    inp, lake = _bronze_lake(spark, folder, label)
    lake.silver.publish(silver_enrich(lake.bronze.read_current()))
    return inp, lake


def job_gold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incident summary of the current Silver, gated and published."""
    inp, lake = _silver_lake(spark, folder, "job-gold-summary")
    try:
        jobs.job_gold_summary(lake)
    except jobs.G.GateFailed:
        return _empty_like(spark, jobs.gold.incident_summary(silver_enrich(inp.bronze())))
    return lake.gold_summary.read_current()


def job_gold_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution statistics of the current Silver, gated and published."""
    inp, lake = _silver_lake(spark, folder, "job-gold-resolution")
    try:
        jobs.job_gold_resolution(lake)
    except jobs.G.GateFailed:
        return _empty_like(spark, jobs.gold.resolution_performance(silver_enrich(inp.bronze())))
    return lake.gold_resolution.read_current()


def job_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stage outcomes of Bronze, Silver and both Gold builds from the extract."""
    inp = Inputs(spark, folder)
    lake = _lake(spark, "full-refresh")
    results = jobs.full_refresh(lake, inp.table("incident_extract"), inp.rules, inp.fields)
    schema = ("stage string, status string, input_records bigint, output_records bigint, "
              "quality_gate_passed boolean")
    return spark.createDataFrame([(r.stage, r.status, r.input_records, r.output_records,
                                   r.quality_gate_passed) for r in results], schema)


def _landing(inp: Inputs) -> incremental.LandedLines:
    return incremental.LandedLines(inp.table("batch_lines"), inp.table("landing_files"), inp.fields)


def _incremental_lake(spark, folder, label, rows_per_bucket=ROWS_PER_BUCKET):
    """A lake whose bucketed Bronze is bronze_current, with its ledger of applied batches."""
    inp = Inputs(spark, folder)
    lake = jobs.Lake(spark, new_work_dir(spark, label), rows_per_bucket)
    lake.bronze.adopt(inp.bronze(), inp.table("applied_batches"))
    return inp, lake


def incremental_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the next pending landed file to Bronze and report the outcome."""
    inp, lake = _incremental_lake(spark, folder, "incremental")
    r = incremental.process_next(lake, _landing(inp), inp.rules)
    schema = ("batch_id string, status string, valid_records bigint, quarantined_records bigint, "
              "published_records bigint")
    rows = [] if r is None else [(r.batch_id, r.status, r.valid_records, r.quarantined_records,
                                  r.published_records)]
    return spark.createDataFrame(rows, schema)


def small_bucket_rows(snapshot_rows: int) -> int:
    """Rows per bucket that let a small batch leave most of the snapshot untouched.

    They grow with the square root of the snapshot, and so does the number of buckets: neither the
    folders to write and list nor the rows that one key rewrites grow as fast as the table.
    """
    return max(20, isqrt(snapshot_rows) // 6)


def bronze_bucket_upsert(spark: SparkSession, folder: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Bronze after the next pending landed file, with each row's bucket and whether that was rewritten.

    Buckets are small here, so that one batch leaves most of them untouched.
    """
    if rows_per_bucket is None:
        rows_per_bucket = small_bucket_rows(Inputs(spark, folder).bronze().count())
    inp, lake = _incremental_lake(spark, folder, "bucket-upsert", rows_per_bucket)
    before = lake.bronze.current()["version_id"]
    incremental.process_next(lake, _landing(inp), inp.rules)
    return lake.bronze.read_rows().select(*inp.bronze().columns, "bucket", (F.col("version_id") != before).alias("rewritten"))


def batch_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit record of every landed file, submitted in landing order: processed, skipped or failed."""
    inp, lake = _incremental_lake(spark, folder, "batch-audit")
    incremental.process_landing(lake, _landing(inp), inp.rules)
    return read_batches(spark, lake.batch_audit_path).drop("recorded_at")


def _with_pending_batches(spark, folder, label):
    """A lake with all pending files applied as one version, and the commit number before them."""
    inp, lake = _incremental_lake(spark, folder, label)
    before = lake.bronze.current()["seq"]
    incremental.process_pending(lake, _landing(inp), inp.rules, group_size=None)
    return lake, before


def bronze_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The incidents that the pending files inserted or updated in Bronze, and in which columns."""
    return gold_refresh.bronze_changes(*_with_pending_batches(spark, folder, "bronze-changes"))


def silver_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze rows that keep Silver from being published once all pending files are in."""
    lake, _ = _with_pending_batches(spark, folder, "silver-blockers")
    return blocking_rows(silver_enrich(lake.bronze.read_rows())).select("incident_id", "batch_id", "failed_gates")


def gold_refresh_by_change(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution statistics after the pending files, with the groups that these touched."""
    inp, lake = _incremental_lake(spark, folder, "gold-by-change")
    silver = silver_enrich(lake.bronze.read_current())
    lake.gold_summary.publish(jobs.gold.incident_summary(silver))
    lake.gold_resolution.publish(jobs.gold.resolution_performance(silver))
    before = lake.bronze.current()["seq"]
    incremental.process_pending(lake, _landing(inp), inp.rules, group_size=None)
    return gold_refresh.refresh_gold(lake, before)["resolution_performance"]


def quarantine_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch quarantine of every landed file to apply, read back from its folders.

    All batches are parsed and tagged together (duplicates counted per batch)
    and stored in one distributed write, a folder for each batch.
    """
    inp = Inputs(spark, folder)
    lake = _lake(spark, "quarantine-batches")
    plan = batches.replay_plan(inp.table("landing_files"), inp.table("applied_batches"))
    to_apply = plan.where(F.col("action") == batches.APPLY).select("file_name")
    lines = inp.table("batch_lines").join(checked_broadcast(to_apply, F.length("file_name")), "file_name",
                                          "left_semi")
    tagged = batches.tag_batches(incremental.LandedLines(lines, to_apply, inp.fields).all_records(), inp.rules)
    rejected = quarantined_rows(tagged)
    write_batch_quarantines(rejected, lake.batch_quarantine_root)
    stored = T.StructType([f for f in rejected.schema.fields if f.name != "batch_id"])
    return read_batch_quarantine(spark, lake.batch_quarantine_root, stored)


def resolution_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved incidents per day, service and severity that took longer than their target; no rows if a gate fails."""
    inp, lake = _silver_lake(spark, folder, "gold-sla")
    targets = inp.table("sla_targets")
    try:
        jobs.job_gold_sla(lake, targets)
        breaches = lake.gold_sla.read_current()
    except jobs.G.GateFailed:
        breaches = _empty_like(spark, jobs.gold.sla_breaches(silver_enrich(inp.bronze()), targets))
    return breaches.select(
        "resolution_date", "service", "severity", "target_minutes", "resolved_incident_count", "breach_count")
