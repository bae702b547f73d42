"""Bronze in key buckets: the same rows as a whole-snapshot upsert, with untouched buckets left alone."""

import os

import pytest
from pyspark.sql import functions as F

from opslake.incidents import SHIPPED_RULES
from opslake.operators.merge import upsert_by_key
from opslake.plans import batch_queries, job_queries
from opslake.plans.jobs import Lake
from opslake.sources.buckets import BucketedDataset
from opslake.sources.snapshots import PublishError

from .helpers import incident, incidents_df
from .test_queries import canon

RULES = list(SHIPPED_RULES)


def data_files(root):
    return {os.path.join(folder, f) for folder, _, names in os.walk(os.path.join(root, "versions")) for f in names
            if f.startswith("part-")}


def dataset(spark, root, rows=40, rows_per_bucket=4):
    made = BucketedDataset(spark, root, "incident_id", rows_per_bucket)
    made.publish(incidents_df(spark, [incident(f"INC-{i}") for i in range(rows)]))
    return made


def apply(made, rows, batch_id):
    candidate = made.upsert_candidate(rows.withColumn("batch_id", F.lit(batch_id)), "incident_id")
    made.audit(candidate)
    return made.commit(candidate, batch_id)


def test_upsert_writes_only_the_buckets_of_its_keys(spark, workdir):
    made = dataset(spark, workdir)
    before, files = made.read_current(), data_files(workdir)
    batch = incidents_df(spark, [incident("INC-3", severity="SEV4"), incident("NEW-1")])
    expected = canon(upsert_by_key(before, batch).collect())
    apply(made, batch, "b1")
    assert canon(made.read_current().collect()) == expected
    rows = made.read_rows().collect()
    new = made.current()["version_id"]
    touched = {r.bucket for r in rows if r.incident_id in ("INC-3", "NEW-1")}
    assert {r.bucket for r in rows if r.version_id == new} == touched and len(touched) < made.bucket_count() == 10
    assert {os.path.basename(os.path.dirname(f)) for f in data_files(workdir) - files} == {f"bucket={b}" for b in touched}
    assert files <= data_files(workdir)
    assert {r.incident_id: r.batch_id for r in rows if r.batch_id} == {"INC-3": "b1", "NEW-1": "b1"}
    # A second writer sees the same rows, and the version before can still be read.
    other = BucketedDataset(spark, workdir, "incident_id", 4)
    assert canon(other.read_current().collect()) == expected and other.current()["row_count"] == 41
    assert canon(other.read_rows(as_of=0).select(*before.columns).collect()) == canon(before.collect())


def test_rewritten_rows_hold_every_change(spark, workdir):
    made = dataset(spark, workdir)
    apply(made, incidents_df(spark, [incident("INC-3", severity="SEV4")]), "b1")
    apply(made, incidents_df(spark, [incident("INC-9", severity="SEV4")]), "b2")
    old, new = made.read_rewritten(0)
    assert {"INC-3", "INC-9"} <= {r.incident_id for r in new.collect()} == {r.incident_id for r in old.collect()}
    assert new.count() < 40
    assert [df.count() for df in made.read_rewritten(2)] == [0, 0]


def test_empty_batch_rewrites_nothing_and_is_recorded(spark, workdir):
    made = dataset(spark, workdir)
    files = data_files(workdir)
    apply(made, incidents_df(spark, []), "empty")
    assert data_files(workdir) == files and made.read_current().count() == 40
    assert [r.batch_id for r in made.applied_batches().collect()] == ["empty"]


def test_buckets_double_when_they_have_outgrown_their_size(spark, workdir):
    made = dataset(spark, workdir, rows=4)
    assert made.bucket_count() == 1
    for start in (100, 200, 300):
        apply(made, incidents_df(spark, [incident(f"INC-{start + i}") for i in range(6)]), f"b{start}")
    assert made.bucket_count() == 2
    assert sorted(r.incident_id for r in BucketedDataset(spark, workdir, "incident_id", 4).read_current().collect()) == sorted(
        [f"INC-{i}" for i in range(4)] + [f"INC-{start + i}" for start in (100, 200, 300) for i in range(6)])
    assert made.read_rows(as_of=0).count() == 4
    assert [df.count() for df in made.read_rewritten(0)] == [4, 22]


def test_start_from_an_empty_snapshot(spark, workdir):
    made = dataset(spark, workdir, rows=0)
    assert made.read_current().collect() == [] and len(made.read_current().columns) == 22
    apply(made, incidents_df(spark, [incident("INC-1")]), "b1")
    assert made.read_current().count() == 1


def test_failed_commit_leaves_the_version_before(spark, workdir):
    class FailingCommit(BucketedDataset):
        def _append_commit(self, rows):
            raise OSError("commit store unavailable")

    made = dataset(spark, workdir)
    failing = FailingCommit(spark, workdir, "incident_id", 4)
    with pytest.raises(PublishError):
        apply(failing, incidents_df(spark, [incident("INC-1", severity="SEV4")]), "b1")
    for reader in (made, failing):
        assert {r.severity for r in reader.read_current().collect()} == {"SEV2"}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_query_equals_upsert_of_the_whole_snapshot(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    found = job_queries.bronze_bucket_upsert(spark, folder).persist()
    plain = batch_queries.upsert_by_key(spark, folder)
    assert canon(found.drop("bucket", "rewritten").collect()) == canon(plain.collect())
    assert found.groupBy("bucket").agg(F.count_distinct("rewritten").alias("n")).where("n > 1").isEmpty()
    # The smaller table has fewer buckets than the batch has keys.
    assert found.where("rewritten").count() < found.count() or name == "sf0.001"


def test_small_buckets_grow_slower_than_the_snapshot():
    rows = [1_000, 15_000, 1_500_000, 150_000_000]
    sizes = [job_queries.small_bucket_rows(n) for n in rows]
    counts = [n // size for n, size in zip(rows, sizes)]
    assert sizes[:2] == [20, 20] and counts == sorted(counts)
    assert counts[3] <= 11 * counts[2] and sizes[3] <= 11 * sizes[2]
