import os

import pytest

from opslake.sources import storage
from opslake.sources.audit import RunRecord, read_runs
from opslake.sources.snapshots import NothingPublished, PublishError, VersionedDataset


def snap(spark, rows):
    return spark.createDataFrame(rows, "incident_id bigint, service string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_and_read_current(spark, workdir):
    ds = VersionedDataset(spark, os.path.join(workdir, "bronze"))
    with pytest.raises(NothingPublished):
        ds.read_current()
    first = ds.publish(snap(spark, [(1, "a")]))
    second = ds.publish(snap(spark, [(1, "a"), (2, "b")]))
    assert rows(ds.read_current()) == [(1, "a"), (2, "b")]
    assert first.version_id != second.version_id
    assert rows(spark.read.parquet(first.path)) == [(1, "a")]
    assert ds.commits().count() == 2


def test_publishing_twice_gives_two_equal_versions(spark, workdir):
    ds = VersionedDataset(spark, os.path.join(workdir, "bronze"))
    a, b = ds.publish(snap(spark, [(1, "a")])), ds.publish(snap(spark, [(1, "a")]))
    assert a.path != b.path and rows(spark.read.parquet(a.path)) == rows(spark.read.parquet(b.path))


def test_existing_version_folder_is_never_overwritten(spark, workdir):
    ds = VersionedDataset(spark, os.path.join(workdir, "bronze"))
    cand = ds.write_candidate(snap(spark, [(1, "a")]), version_id="v1")
    with pytest.raises(PublishError):
        ds.write_candidate(snap(spark, [(2, "b")]), version_id="v1")
    assert rows(spark.read.parquet(cand.path)) == [(1, "a")]


class FailAt(VersionedDataset):
    fail = None

    def _write(self, df, path):
        if self.fail == "write":
            df.limit(1).write.parquet(path)
            raise OSError("disk full")
        super()._write(df, path)

    def count_written(self, candidate):
        if self.fail == "audit":
            return candidate.row_count + 1
        return super().count_written(candidate)

    def _append_commit(self, row):
        if self.fail == "commit":
            raise OSError("commit store unavailable")
        super()._append_commit(row)


@pytest.mark.parametrize("stage", ["write", "audit", "commit"])
def test_failure_keeps_previous_version(spark, workdir, stage):
    ds = FailAt(spark, os.path.join(workdir, "bronze"))
    ds.publish(snap(spark, [(1, "a")]))
    ds.fail = stage
    with pytest.raises(PublishError):
        ds.publish(snap(spark, [(9, "z")]))
    assert rows(ds.read_current()) == [(1, "a")]
    versions = storage.list_dirs(spark, ds.versions_path)
    assert len(versions) == (2 if stage == "commit" else 1)
    ds.fail = None
    ds.publish(snap(spark, [(9, "z")]))
    assert rows(ds.read_current()) == [(9, "z")]


def test_missing_version_folder_is_an_error(spark, workdir):
    ds = VersionedDataset(spark, os.path.join(workdir, "bronze"))
    cand = ds.publish(snap(spark, [(1, "a")]))
    storage.delete_own(spark, cand.path)
    with pytest.raises(NothingPublished):
        ds.read_current()


def test_adopt_keeps_ledger_and_makes_snapshot_current(spark, workdir):
    import datetime as dt
    ds = VersionedDataset(spark, os.path.join(workdir, "bronze"))
    ledger = spark.createDataFrame([(5, "b1", "old1", dt.datetime(2025, 1, 1)), (900, "b2", "old2", dt.datetime(2025, 1, 2))],
                                   "seq bigint, batch_id string, version_id string, committed_at timestamp")
    ds.adopt(snap(spark, [(1, "a")]), ledger)
    assert rows(ds.read_current()) == [(1, "a")]
    assert sorted(r["batch_id"] for r in ds.applied_batches().collect()) == ["b1", "b2"]


def test_registered_folder_is_current_where_it_lies(spark, workdir):
    folder = os.path.join(workdir, "elsewhere")
    snap(spark, [(1, "a"), (2, "b")]).write.parquet(folder)
    VersionedDataset(spark, os.path.join(workdir, "bronze")).register(folder)
    ds = VersionedDataset(spark, os.path.join(workdir, "bronze"))
    assert rows(ds.read_current()) == [(1, "a"), (2, "b")] and ds.current()["row_count"] == 2
    assert not os.path.exists(ds.versions_path)
    ds.publish(snap(spark, [(3, "c")]))
    assert rows(ds.read_current()) == [(3, "c")]
    assert spark.read.parquet(folder).count() == 2


def test_run_record_success_and_failure(spark, workdir):
    path = os.path.join(workdir, "runs")
    with RunRecord(spark, path, "job") as run:
        run.counts(3, 2)
        run.gate(True)
    with pytest.raises(ValueError):
        with RunRecord(spark, path, "job") as run:
            run.gate(False)
            raise ValueError("gate failed")
    got = {r["status"]: r for r in read_runs(spark, path).collect()}
    assert got["SUCCESS"]["input_records"] == 3 and got["SUCCESS"]["quality_gate_passed"] is True
    assert got["FAILED"]["error_message"] == "ValueError: gate failed"
    assert got["FAILED"]["quality_gate_passed"] is False


def test_audit_write_failure_never_hides_job_error(spark, workdir):
    class Broken(RunRecord):
        def _append(self):
            raise OSError("audit store down")

    with pytest.raises(KeyError):
        with Broken(spark, os.path.join(workdir, "runs"), "job"):
            raise KeyError("job error")


def test_version_outside_the_dataset_is_refused(spark, workdir):
    ds = VersionedDataset(spark, os.path.join(workdir, "bronze"))
    with pytest.raises(NothingPublished):
        ds.version_path("../other")
    with pytest.raises(NothingPublished):
        ds.write_candidate(snap(spark, [(1, "a")]), version_id="a/b")
