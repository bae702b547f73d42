"""Layer jobs: full-load Bronze, Silver, both Gold tables and the full refresh.

Each job writes its candidate version once, gates the *written* candidate
(reading Parquet instead of recomputing the plan), and only then audits and
commits it.  A failed gate discards the candidate, so nothing is published.
Every job appends one run record, also on failure.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from ..functions.rules import QualityRule
from ..incidents import KEY, RESOLUTION_GRAIN, SUMMARY_GRAIN
from ..operators import gates as G
from ..operators import gold
from ..operators.silver import silver_enrich
from ..operators.tagging import quarantined_rows, repeated_keys, tag_violations, valid_rows
from ..sources.audit import RunRecord
from ..sources.buckets import BucketedDataset
from ..sources.contract import ContractField
from ..sources.quarantine import overwrite_quarantine
from ..sources.snapshots import VersionedDataset
from ..sources.tables import conform

_log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold_summary", "gold_resolution")


@dataclass
class Lake:
    """The datasets of one deployment below a root folder on shared storage.

    With ``rows_per_bucket``, Bronze is stored in key buckets of about that size, and a
    batch rewrites only the buckets it touches; else every version is a whole snapshot.
    """

    spark: SparkSession
    root: str
    rows_per_bucket: int | None = None

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.bronze = (VersionedDataset(self.spark, f"{self.root}/bronze") if self.rows_per_bucket is None
                       else BucketedDataset(self.spark, f"{self.root}/bronze", KEY, self.rows_per_bucket))
        self.silver = VersionedDataset(self.spark, f"{self.root}/silver")
        self.gold_summary = VersionedDataset(self.spark, f"{self.root}/gold/incident_summary")
        self.gold_resolution = VersionedDataset(self.spark, f"{self.root}/gold/resolution_performance")
        self.gold_sla = VersionedDataset(self.spark, f"{self.root}/gold/resolution_sla_breaches")
        self.quarantine_path = f"{self.root}/quarantine/full_load"
        self.batch_quarantine_root = f"{self.root}/quarantine/batches"
        self.audit_path = f"{self.root}/_runs"
        self.batch_audit_path = f"{self.root}/_batches"


@dataclass
class StageResult:
    stage: str
    status: str
    input_records: int | None = None
    output_records: int | None = None
    quality_gate_passed: bool | None = None
    version_path: str | None = None
    error: str | None = None
    invalid_records: int | None = None
    preview: list[Row] = field(default_factory=list)


def job_bronze(lake: Lake, extract: DataFrame, rules: list[QualityRule],
               fields: list[ContractField]) -> StageResult:
    """Full load: type, tag, publish the valid rows, replace the quarantine table.

    Bronze and the quarantine must see one evaluation.  Tagging is
    deterministic over the immutable input once the repeated-key set is fixed,
    so only that (small, size-checked) set is materialised and both writes scan
    the input themselves - nothing the size of the extract is cached.  Counts
    come from observations on the two writes.
    """
    with RunRecord(lake.spark, lake.audit_path, "bronze") as run:
        typed = conform(extract, fields)
        stored = repeated_keys(typed, KEY).persist()
        try:
            tagged = tag_violations(typed, rules, KEY, repeated=stored)
            cand = lake.bronze.write_candidate(valid_rows(tagged))
            lake.bronze.audit(cand)
            lake.bronze.commit(cand)
            invalid = overwrite_quarantine(quarantined_rows(tagged), lake.quarantine_path)
        finally:
            stored.unpersist()
        run.counts(cand.row_count + invalid, cand.row_count)
        run.published(cand.path)
    return StageResult("bronze", "SUCCESS", cand.row_count + invalid, cand.row_count, None, cand.path,
                       invalid_records=invalid)


def publish_gated(lake: Lake, run: RunRecord, target: VersionedDataset, candidate_df: DataFrame,
                   report_of) -> tuple[int, str]:
    cand = target.write_candidate(candidate_df)
    written = lake.spark.read.parquet(cand.path)
    try:
        G.enforce(report_of(written))
    except G.GateFailed:
        run.gate(False)
        target.discard(cand)
        raise
    run.gate(True)
    target.audit(cand)
    target.commit(cand)
    run.published(cand.path)
    return cand.row_count, cand.path


def job_silver(lake: Lake) -> StageResult:
    """Silver from the current Bronze, published only when the five gates pass."""
    with RunRecord(lake.spark, lake.audit_path, "silver") as run:
        bronze = lake.bronze.read_current()
        n_in = bronze.count()
        run.counts(n_in)
        n_out, path = publish_gated(lake, run, lake.silver, silver_enrich(bronze),
                                     lambda written: G.silver_gate_report(written, bronze))
        run.counts(n_in, n_out)
    return StageResult("silver", "SUCCESS", n_in, n_out, True, path)


def _gold_job(lake: Lake, name: str, target: VersionedDataset, build, report, grain) -> StageResult:
    with RunRecord(lake.spark, lake.audit_path, name) as run:
        silver = lake.silver.read_current()
        n_in = silver.count()
        run.counts(n_in)
        n_out, path = publish_gated(lake, run, target, build(silver),
                                     lambda written: report(written, silver))
        run.counts(n_in, n_out)
        preview = gold.top_rows(lake.spark.read.parquet(path), grain, 10).collect()
    return StageResult(name, "SUCCESS", n_in, n_out, True, path, preview=preview)


def job_gold_summary(lake: Lake) -> StageResult:
    """Daily incident summary from the current Silver, gated and published."""
    return _gold_job(lake, "gold_summary", lake.gold_summary, gold.incident_summary,
                     G.summary_gate_report, SUMMARY_GRAIN)


def job_gold_resolution(lake: Lake) -> StageResult:
    """Daily resolution-time statistics from the current Silver, gated and published."""
    return _gold_job(lake, "gold_resolution", lake.gold_resolution, gold.resolution_performance,
                     G.resolution_gate_report, RESOLUTION_GRAIN)


def job_gold_sla(lake: Lake, targets: DataFrame) -> StageResult:
    """Daily breaches of the resolution targets from the current Silver, gated and published."""
    return _gold_job(lake, "gold_sla", lake.gold_sla, lambda silver: gold.sla_breaches(silver, targets),
                     G.sla_gate_report, RESOLUTION_GRAIN)


def full_refresh(lake: Lake, extract: DataFrame, rules: list[QualityRule],
                 fields: list[ContractField]) -> list[StageResult]:
    """Bronze, Silver, then both Gold tables; a failed stage stops all later ones."""
    steps = [
        ("bronze", lambda: job_bronze(lake, extract, rules, fields)),
        ("silver", lambda: job_silver(lake)),
        ("gold_summary", lambda: job_gold_summary(lake)),
        ("gold_resolution", lambda: job_gold_resolution(lake)),
    ]
    results = []
    for stage, step in steps:
        try:
            results.append(step())
        except Exception as exc:
            _log.error("stage %s failed: %s", stage, exc)
            run = getattr(exc, "run_record", {})
            results.append(StageResult(stage, "FAILED", run.get("input_records"), None,
                                       run.get("quality_gate_passed"),
                                       error=f"{type(exc).__name__}: {exc}"))
            break
    return results
