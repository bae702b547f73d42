"""Physical-plan properties of the named queries: JVM-only expressions, pruning, pushdown."""

import os

import pytest

from opslake.plans import batch_queries, layer_queries, quality_queries, run_queries

LAZY_QUERIES = [
    quality_queries.tag_violations, quality_queries.split_valid, quality_queries.rule_hit_counts,
    quality_queries.contract_declared_violations, layer_queries.silver_enrich,
    layer_queries.incident_summary, layer_queries.resolution_performance, layer_queries.gold_gate_report,
    layer_queries.silver_gate_report, batch_queries.contract_csv_scan, batch_queries.csv_parse_failures,
    batch_queries.upsert_all_batches, batch_queries.batch_snapshot_sizes, run_queries.run_history_summary,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_in_plans(spark, folder, query):
    plan = plan_text(query(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_summary_reads_only_needed_columns(spark, folder):
    plan = plan_text(layer_queries.incident_summary(spark, folder))
    scans = [line for line in plan.split("\n") if "FileScan parquet [" in line]
    assert scans
    unused = ("description", "root_cause", "resolution#", "resolver_team", "source_system", "environment",
              "created_by", "ingested_at")
    for line in scans:
        read = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert not any(col in read for col in unused), read
    # the duplicate-key side reads the key column alone
    assert any(line.split("FileScan parquet [", 1)[1].startswith("incident_id#") and
               line.split("FileScan parquet [", 1)[1].split("]", 1)[0].count(",") == 0 for line in scans)


def test_resolution_filter_reaches_the_scan(spark, folder):
    plan = plan_text(layer_queries.filter_resolved(spark, folder))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(resolved_at), EqualTo(status,RESOLVED)]" in plan \
        or ("EqualTo(status,RESOLVED)" in plan and "IsNotNull(resolved_at)" in plan)
