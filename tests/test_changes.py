"""Changes between Bronze versions and what follows from them: blockers of Silver, refreshed Gold groups."""

import math
import os

import pytest
from pyspark.sql import functions as F

from opslake.incidents import RAW_COLUMNS, SHIPPED_RULES, SUMMARY_GRAIN
from opslake.operators import gold
from opslake.operators.changes import version_changes
from opslake.operators.silver import silver_enrich
from opslake.plans import gold_refresh
from opslake.plans.jobs import Lake

from .helpers import incident, incidents_df, ts
from .test_queries import canon

RULES = list(SHIPPED_RULES)
NAN = math.nan


def changes(spark, old, new):
    after = incidents_df(spark, new).withColumn("batch_id", F.lit("b1"))
    return {r.incident_id: (r.change, r.changed_columns) for r in version_changes(incidents_df(spark, old), after, "incident_id", list(RAW_COLUMNS)).collect()}


def test_columns_compare_null_safe(spark):
    old = [incident("same"), incident("nan", latency_ms=NAN), incident("zero", latency_ms=0.0), incident("null", region=None),
           incident("filled", region=None), incident("emptied"), incident("text"), incident("gone"), incident("two", latency_ms=NAN)]
    new = [incident("same"), incident("nan", latency_ms=NAN), incident("zero", latency_ms=-0.0), incident("null", region=None),
           incident("filled"), incident("emptied", resolved_at=None), incident("text", service="Checkout "), incident("new"),
           incident("two", latency_ms=1.0, created_at=ts("2025-09-01 10:00:00.000001"))]
    assert changes(spark, old, new) == {
        "filled": ("update", ["region"]), "emptied": ("update", ["resolved_at"]), "text": ("update", ["service"]),
        "two": ("update", ["created_at", "latency_ms"]), "new": ("insert", None)}


# Made-up batches: B changes and changes back, A moves to another severity, C is reopened without losing its
# resolution time and D is repaired.
FILES = [
    ("b1.csv", [incident("B", severity="SEV1"), incident("D", status="OPEN"), incident("N1")]),
    ("b2.csv", [incident("B"), incident("A", severity="SEV3"), incident("C", status="OPEN")]),
    ("b3.csv", [incident("D", status="OPEN", resolved_at=None), incident("N2", service="pay"), incident("A", severity="SEV99")]),
]


@pytest.fixture()
def lake(spark, workdir):
    made = Lake(spark, workdir, rows_per_bucket=2)
    made.bronze.publish(incidents_df(spark, [incident(i) for i in "ABCDEFGH"]))
    return made


def test_groups_with_null_dimensions(spark):
    old = silver_enrich(incidents_df(spark, [incident("A", service=None), incident("B", region=None)]))
    new = silver_enrich(incidents_df(spark, [incident("A", service=None, severity="SEV1"), incident("B", region=None)]))
    changed = old.where("incident_id = 'A'").unionByName(new.where("incident_id = 'A'"))
    found = gold_refresh.refresh_groups(gold.incident_summary(old), new, changed, gold.incident_summary, SUMMARY_GRAIN)
    assert canon(found.drop("touched").collect()) == canon(gold.incident_summary(new).collect())
