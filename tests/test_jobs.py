import pytest
from pyspark.sql import functions as F

from opslake.incidents import SHIPPED_RULES
from opslake.operators.gates import GateFailed
from opslake.operators.silver import silver_enrich
from opslake.operators import gold
from opslake.plans import jobs
from opslake.sources.audit import read_runs

from .helpers import FIELDS, incident, incidents_df

RULES = list(SHIPPED_RULES)


def extract(spark):
    return incidents_df(spark, [incident("A"), incident("A"), incident("B", status="OPEN", resolved_at=None),
                                incident("C", severity="SEV99"), incident("D", service=" pay ")])


def test_full_refresh_from_extract(spark, workdir):
    lake = jobs.Lake(spark, workdir)
    results = jobs.full_refresh(lake, extract(spark), RULES, FIELDS)
    assert [(r.stage, r.status, r.input_records, r.output_records, r.quality_gate_passed) for r in results] == [
        ("bronze", "SUCCESS", 5, 2, None), ("silver", "SUCCESS", 2, 2, True),
        ("gold_summary", "SUCCESS", 2, 2, True), ("gold_resolution", "SUCCESS", 2, 1, True)]
    assert sorted(r["incident_id"] for r in lake.bronze.read_current().collect()) == ["B", "D"]
    assert spark.read.parquet(lake.quarantine_path).count() == 3
    silver = lake.silver.read_current()
    assert {r["service"] for r in silver.collect()} == {"checkout", "pay"}
    expected = gold.incident_summary(silver_enrich(lake.bronze.read_current()))
    assert sorted(map(tuple, lake.gold_summary.read_current().collect())) == sorted(map(tuple, expected.collect()))
    runs = read_runs(spark, lake.audit_path)
    assert sorted(r["pipeline_name"] for r in runs.collect()) == sorted(jobs.STAGES)


def test_failed_silver_gate_publishes_nothing(spark, workdir):
    lake = jobs.Lake(spark, workdir)
    # a Bronze row whose status contradicts its resolution time fails the lifecycle gate
    lake.bronze.publish(incidents_df(spark, [incident("A"), incident("B", status="OPEN")]))
    with pytest.raises(GateFailed):
        jobs.job_silver(lake)
    assert not lake.silver.has_version()
    run = read_runs(spark, lake.audit_path).first()
    assert (run["status"], run["quality_gate_passed"]) == ("FAILED", False)
    assert run["error_message"].startswith("GateFailed: ")


def test_failure_stops_downstream_stages(spark, workdir):
    lake = jobs.Lake(spark, workdir)
    bad = incidents_df(spark, [incident("A", status=None)])
    results = jobs.full_refresh(lake, bad, RULES, FIELDS)
    assert [(r.stage, r.status) for r in results] == [("bronze", "SUCCESS"), ("silver", "FAILED")]
    assert results[1].quality_gate_passed is False and results[1].output_records is None
    assert not lake.gold_summary.has_version()
