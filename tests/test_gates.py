import datetime as dt

import pytest
from pyspark.sql import functions as F

from opslake.operators import gates as G
from opslake.operators import gold
from opslake.operators.silver import silver_enrich

from .helpers import incident, incidents_df

D = dt.date(2025, 9, 1)


def report(df):
    return {r["gate"]: (r["violations"], r["passed"]) for r in df.collect()}


def test_silver_gates_pass_on_clean_silver(spark):
    bronze = incidents_df(spark, [incident("A"), incident("B", status="OPEN", resolved_at=None)])
    out = report(G.silver_gate_report(silver_enrich(bronze), bronze))
    assert out == {g: (0, True) for g in G.SILVER_GATES}


def test_silver_gates_count_offending_rows(spark):
    bronze = incidents_df(spark, [incident("A"), incident("B", status="OPEN", resolved_at=None),
                                  incident("C", severity="SEV9"), incident("D", status="RESOLVED", resolved_at=None)])
    silver = silver_enrich(bronze)
    # corrupt derived columns of row A and B deterministically
    bad = silver.withColumn("severity_priority", F.when(F.col("incident_id") == "A", 3)
                            .otherwise(F.col("severity_priority")))
    bad = bad.withColumn("incident_duration_minutes", F.when(F.col("incident_id") == "B", 45.0)
                         .otherwise(F.col("incident_duration_minutes")))
    out = report(G.silver_gate_report(bad, bronze.limit(3)))
    assert out["gate_row_count"] == (1, False)
    assert out["gate_durations"] == (2, False)       # B open with a duration, D resolved without one
    assert out["gate_derived_fields"] == (2, False)  # A wrong priority, C unknown severity
    assert out["gate_lifecycle"] == (1, False)       # D resolved without a resolution time


def test_duration_gate_cases(spark):
    df = spark.createDataFrame([(True, None), (True, -10.0), (False, 45.0), (None, None), (True, 5.0)],
                               "is_resolved boolean, incident_duration_minutes double")
    assert df.where(G.duration_violation()).count() == 4


def test_lifecycle_gate_cases(spark):
    t = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("RESOLVED", None, False), ("OPEN", t, False), ("OPEN", None, None),
                                ("OPEN", None, True)],
                               "status string, resolved_at timestamp, resolution_status_consistent boolean")
    assert df.where(G.lifecycle_violation()).count() == 3


def test_missing_silver_columns(spark):
    bronze = incidents_df(spark, [incident("A")])
    out = report(G.silver_gate_report(silver_enrich(bronze).drop("is_resolved", "created_date"), bronze,
                                      gates=("gate_silver_columns",)))
    assert out == {"gate_silver_columns": (2, False)}
    with pytest.raises(G.GateFailed):
        G.silver_gate_report(bronze, bronze)


def summary_rows(spark, rows):
    return spark.createDataFrame(rows, "created_date date, service string, region string, severity string, "
                                       "incident_count bigint, resolved_count bigint, open_count bigint, "
                                       "avg_duration_minutes double")


def test_summary_gates(spark):
    silver = spark.range(4).select(F.lit("RESOLVED").alias("status"))
    ok = summary_rows(spark, [(D, "s", "r", "SEV1", 3, 2, 1, 1.0), (D, "s", "r", "SEV2", 1, 1, 0, 1.0)])
    assert report(G.summary_gate_report(ok, silver)) == {g: (0, True) for g in G.SUMMARY_GATES}
    assert report(G.summary_gate_report(ok, spark.range(5)))["gate_summary_total"] == (1, False)
    bad = summary_rows(spark, [(D, "s", "r", "SEV1", 3, 1, 1, 1.0), (D, "s", "r", "SEV2", 0, 0, 0, None),
                               (D, "s", "r", "SEV2", 1, None, 1, None)])
    out = report(G.summary_gate_report(bad, silver))
    assert out["gate_summary_counts"] == (3, False) and out["gate_summary_grain"] == (1, False)


def test_empty_summary_reconciles_with_empty_silver(spark):
    empty = summary_rows(spark, [])
    out = report(G.summary_gate_report(empty, spark.range(0)))
    assert out["gate_summary_total"] == (0, True)


def resolution_rows(spark, rows):
    return spark.createDataFrame(rows, "resolution_date date, service string, severity string, "
                                       "resolved_incident_count bigint, duration_observation_count bigint, "
                                       "avg_resolution_minutes double, median_resolution_minutes double, "
                                       "max_resolution_minutes double")


def test_resolution_gates(spark):
    t = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    silver = spark.createDataFrame([("RESOLVED", t), ("RESOLVED", t), ("OPEN", None), ("RESOLVED", None)],
                                   "status string, resolved_at timestamp")
    ok = resolution_rows(spark, [(D, "s", "SEV1", 1, 0, None, None, None), (D, "s", "SEV2", 1, 1, 0.0, 0.0, 0.0)])
    assert report(G.resolution_gate_report(ok, silver)) == {g: (0, True) for g in G.RESOLUTION_GATES}
    bad = resolution_rows(spark, [(D, "s", "SEV1", 1, 2, 1.0, 1.0, 1.0), (D, "s", "SEV1", 1, 0, 1.0, None, None),
                                  (D, "s", "SEV3", 2, 1, -1.0, 1.0, 1.0)])
    out = report(G.resolution_gate_report(bad, silver))
    assert out["gate_resolution_metrics"] == (3, False)
    assert out["gate_resolution_grain"] == (1, False)
    assert out["gate_resolution_total"] == (2, False)


def test_enforce_raises_on_failure(spark):
    silver = spark.range(2).select(F.lit("OPEN").alias("status"))
    s = summary_rows(spark, [(D, "s", "r", "SEV1", 1, 0, 1, None)])
    with pytest.raises(G.GateFailed) as err:
        G.enforce(G.summary_gate_report(s, silver))
    assert "gate_summary_total" in str(err.value)


def test_gold_of_real_silver_passes(spark):
    bronze = incidents_df(spark, [incident("A"), incident("B", status="OPEN", resolved_at=None)])
    silver = silver_enrich(bronze)
    assert all(p for _, p in report(G.summary_gate_report(gold.incident_summary(silver), silver)).values())
    assert all(p for _, p in report(G.resolution_gate_report(gold.resolution_performance(silver), silver)).values())
