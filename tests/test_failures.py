"""What happens with unsafe names, NULL scopes, an unwritable audit table and late incidents; all rows are made up."""

import datetime as dt

import pytest

from opslake.incidents import SHIPPED_RULES
from opslake.operators import batches, gold, tagging
from opslake.operators.silver import silver_enrich
from opslake.plans import jobs
from opslake.sources import audit

from .helpers import incident, incidents_df, ts

RULES = list(SHIPPED_RULES)


def test_unsafe_file_never_blocks_later_ones(spark):
    landing = spark.createDataFrame([("a b.csv", ts("2025-09-01 00:00:00")), ("old.csv", ts("2025-09-02 00:00:00")),
                                     ("new.csv", ts("2025-09-03 00:00:00"))], "file_name string, landed_at timestamp")
    ledger = spark.createDataFrame([("old",)], "batch_id string")
    assert batches.next_pending_file(landing, ledger)["file_name"] == "new.csv"
    assert batches.next_pending_file(landing.where("file_name = 'a b.csv'"), ledger) is None


@pytest.mark.parametrize("most_rows, hot", [(10 ** 6, 10 ** 6), (0, 10 ** 6), (0, 3)])
def test_repeated_keys_do_not_depend_on_size(spark, monkeypatch, most_rows, hot):
    monkeypatch.setattr(tagging, "BROADCAST_KEYS_MAX_ROWS", most_rows)
    monkeypatch.setattr(tagging, "HOT_KEY_MIN_ROWS", hot)
    rows = [("a", None), ("a", None), ("a", "x"), ("b", "x"), ("b", "y"), (None, None), (None, None)] + [("h", None)] * 5
    df = spark.createDataFrame(rows, "k string, s string")
    found = tagging.mark_repeated_keys(df, "k", scope=("s",)).collect()
    assert sorted((str(r[0]), str(r[1]), r[2]) for r in found) == sorted(
        (str(k), str(s), k is not None and rows.count((k, s)) > 1) for k, s in rows)


def test_sla_breaches(spark, workdir):
    silver = silver_enrich(incidents_df(spark, [
        incident("A"), incident("B", resolved_at=ts("2025-09-01 10:30:00")), incident("C", service=" pay "),
        incident("D", severity="SEV4"), incident("E", status="OPEN", resolved_at=None)]))
    targets = spark.createDataFrame([("SEV2", "*", 60), ("SEV2", "pay", 90)], "severity string, service string, target_minutes int")
    day = dt.date(2025, 9, 1)
    want = [(day, "checkout", "SEV2", 60, 2, 1), (day, "checkout", "SEV4", None, 1, None), (day, "pay", "SEV2", 90, 1, 0)]
    assert sorted(map(tuple, gold.sla_breaches(silver, targets).collect()), key=str) == sorted(want, key=str)
    lake = jobs.Lake(spark, workdir)
    lake.silver.publish(silver)
    assert jobs.job_gold_sla(lake, targets).output_records == 3
