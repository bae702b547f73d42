"""What a landing history leaves behind: open quarantine cases, one audit record per batch, the order of files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from opslake.incidents import SHIPPED_RULES
from opslake.operators import batches
from opslake.plans import batch_queries
from opslake.plans.jobs import Lake
from opslake.sources import audit

from .helpers import incident

RULES = list(SHIPPED_RULES)


def test_open_cases_are_stale_where_bronze_holds_them(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    snapshot = {r.incident_id for r in batch_queries.upsert_all_batches(spark, folder).collect()}
    found = batch_queries.quarantine_open_cases(spark, folder).collect()
    assert found and all(r.stale_in_bronze == (r.incident_id in snapshot) for r in found)


def test_landing_order_across_minutes(spark):
    start = dt.datetime(2025, 9, 1, 23, 58, tzinfo=dt.timezone.utc)
    files = [(f"f{i * 7 % 50:02}.csv", start + dt.timedelta(seconds=i * 17 % 200)) for i in range(50)]
    table = spark.createDataFrame(files, "file_name string, landed_at timestamp").repartition(5)
    found = [r.file_name for r in batches.ordered_safe_files(table).orderBy("apply_order").collect()]
    assert found == [name for name, _ in sorted(files, key=lambda f: (f[1], f[0]))]
    assert [r.n for r in batches.ordered_safe_files(table).select(F.max("apply_order").alias("n")).collect()] == [50]


def made_up_history():
    """Ten made-up files: new keys, updates, a rejected row, an empty file and an id that several files hold."""
    files = [(f"f{i}.csv", [incident(f"INC-{i}"), incident("often", affected_users=i)]) for i in range(8)]
    return files + [("f8.csv", [incident("INC-3", severity="SEV99"), incident("INC-0")]), ("f9.csv", [])]
