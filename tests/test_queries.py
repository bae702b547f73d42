"""Named queries against their equivalent SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from opslake.plans import batch_queries, job_queries, layer_queries, quality_queries, run_queries

MODULES = [quality_queries, layer_queries, batch_queries, run_queries]
PAIRS = [(m, name) for m in MODULES for name in dir(m)
         if callable(getattr(m, name, None)) and hasattr(m, name.upper() + "_SQL")
         and not name.startswith("_")]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_query_matches_equivalent_sql(spark, folder, duck, module, name):
    got = canon(getattr(module, name)(spark, folder).collect())
    expected = canon(duck.sql(getattr(module, name.upper() + "_SQL")).fetchall())
    assert got == expected


def test_published_jobs_match_equivalent_sql(spark, data_dir, duck, folder):
    pairs = [(job_queries.job_bronze, quality_queries.SPLIT_VALID_SQL),
             (job_queries.job_silver, layer_queries.GATED_SILVER_SQL),
             (job_queries.job_gold_summary, layer_queries.GATED_SUMMARY_SQL),
             (job_queries.job_gold_resolution, layer_queries.GATED_RESOLUTION_SQL),
             (job_queries.snapshot_read, quality_queries.SPLIT_VALID_SQL),
             (job_queries.quarantine_overwrite, quality_queries.SPLIT_QUARANTINE_SQL)]
    for fn, sql in pairs:
        assert canon(fn(spark, folder).collect()) == canon(duck.sql(sql).fetchall()), fn.__name__


def test_incremental_batch_agrees_with_upsert(spark, folder):
    r = job_queries.incremental_batch(spark, folder).first()
    assert r["status"] == "processed"
    assert r["published_records"] == batch_queries.upsert_by_key(spark, folder).count()
    assert r["valid_records"] + r["quarantined_records"] > 0


def test_batch_sizes_never_decrease(spark, folder):
    sizes = [r["snapshot_records"] for r in batch_queries.batch_snapshot_sizes(spark, folder)
             .orderBy("apply_order").collect()]
    assert sizes == sorted(sizes)
    assert sizes[-1] == batch_queries.upsert_all_batches(spark, folder).count()


def test_quarantine_by_batch_matches_rule_counts(spark, folder):
    from pyspark.sql import functions as F
    stored = job_queries.quarantine_by_batch(spark, folder)
    per_rule = stored.select("batch_id", F.explode("quality_issues").alias("rule_id")).groupBy(
        "batch_id", "rule_id").count()
    plan = batch_queries.idempotent_replay(spark, folder).where("action = 'apply'").select("batch_id")
    expected = batch_queries.quarantine_by_rule_and_batch(spark, folder).join(plan, "batch_id", "left_semi")
    assert canon(per_rule.collect()) == canon(expected.collect())
