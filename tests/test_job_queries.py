"""The publishing queries over a small folder of made-up incidents, with expected values worked out by hand."""

import datetime as dt
import os

import pytest

from opslake.plans import job_queries, layer_queries

from .helpers import incident, incidents_df, ts


@pytest.fixture()
def small(spark, data_dir, workdir):
    """Extract: two clean resolved incidents, an open one, an unknown severity and a repeated id. Bronze: two clean rows."""
    late = {"resolved_at": ts("2025-09-01 10:30:00")}
    tables = {
        "incident_extract": [incident("A"), incident("B", **late), incident("C", status="OPEN", resolved_at=None),
                             incident("D", severity="SEV99"), incident("E"), incident("E", service="pay")],
        "bronze_current": [incident("A"), incident("C", status="OPEN", resolved_at=None)],
    }
    for name, rows in tables.items():
        incidents_df(spark, rows).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    for name in ("quality_rules", "contract_fields"):
        fixed = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        fixed.write.parquet(os.path.join(workdir, f"{name}.parquet"))
    return workdir


@pytest.mark.parametrize("query", [job_queries.snapshot_write, job_queries.snapshot_publish])
def test_written_snapshot_holds_bronze(spark, small, query):
    assert sorted((r.incident_id, r.status) for r in query(spark, small).collect()) == [("A", "RESOLVED"), ("C", "OPEN")]


def test_snapshot_audit_counts(spark, small):
    assert [tuple(r) for r in job_queries.snapshot_audit(spark, small).collect()] == [(2, 2, True)]


def test_run_audit_row(spark, small):
    assert [tuple(r) for r in job_queries.run_audit(spark, small).collect()] == [("silver", "SUCCESS", 2, 2, True, None)]


def test_full_refresh_outcomes(spark, small):
    assert [tuple(r) for r in job_queries.job_full_refresh(spark, small).collect()] == [
        ("bronze", "SUCCESS", 6, 3, None), ("silver", "SUCCESS", 3, 3, True),
        ("gold_summary", "SUCCESS", 3, 1, True), ("gold_resolution", "SUCCESS", 3, 1, True)]


def test_approximate_median_is_an_observed_duration(spark, small):
    row = layer_queries.resolution_median_approx(spark, small).first()
    assert (row.resolution_date, row.resolved_incident_count, row.avg_resolution_minutes) == (dt.date(2025, 9, 1), 2, 60.0)
    assert row.median_resolution_minutes in (30.0, 90.0)
