"""Versioned datasets: immutable Parquet versions plus an append-only commit table.

Layout below a dataset root::

    versions/<version_id>/   one immutable Parquet snapshot per version
    _commits/                Parquet rows (seq, version_id, batch_id, row_count, committed_at, folder)

``folder`` is NULL but for a version that was registered where it already lay.

A version becomes current only when its commit row is appended; the current
version is the one named by the highest ``seq``.  One commit row both
publishes a version and records the batch it applied, so the Bronze ledger is
the ``batch_id`` column of the commit table and a crash between publishing and
recording cannot happen.  A single writer per dataset is assumed.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from ..operators.merge import upsert_by_key
from . import storage
from .tables import local_rows

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("version_id", T.StringType(), False),
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("folder", T.StringType(), True),
])


# Version ids are plain folder names: letters, digits, '_', '-' and '.', not starting with '.'.
_VERSION_ID = re.compile(r"[A-Za-z0-9_-][A-Za-z0-9_.-]*")


class PublishError(RuntimeError):
    """Writing, auditing or committing a version failed; the previous version stays current."""


class NothingPublished(LookupError):
    """The dataset has no committed version, or its folder is missing."""


@dataclass(frozen=True)
class Candidate:
    version_id: str
    path: str
    row_count: int


def new_version_id() -> str:
    return f"v{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


class VersionedDataset:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions_path = f"{self.root}/versions"
        self.commits_path = f"{self.root}/_commits"
        # The commit this writer appended last; with a single writer it stays
        # the current one, which saves re-reading the commit table.
        self._last_commit: dict | None = None

    # Commits -------------------------------------------------------------

    def commits(self) -> DataFrame:
        if not storage.exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def current(self):
        """The latest commit (a Row or dict with ``seq, version_id, ...``), or None."""
        if self._last_commit is not None:
            return self._last_commit
        if not storage.exists(self.spark, self.commits_path):
            return None
        return self.commits().agg(F.max_by(F.struct("*"), "seq").alias("c")).first()["c"]

    def applied_batches(self) -> DataFrame:
        """Ledger view: ``batch_id, seq`` of every commit that applied a batch."""
        return self.commits().where(F.col("batch_id").isNotNull()).select("batch_id", "seq")

    # Write, audit, commit --------------------------------------------------

    def write_candidate(self, df: DataFrame, version_id: str | None = None) -> Candidate:
        """Write ``df`` into a fresh version folder; an existing folder is an error.

        The row count comes from an observation on the write itself, not from a
        second pass.  A failed write removes the partial candidate.
        """
        version_id = version_id or new_version_id()
        path = self.version_path(version_id)
        if storage.exists(self.spark, path):
            raise PublishError(f"version folder already exists: {path}")
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        try:
            self._write(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
        except Exception as exc:
            storage.delete_own(self.spark, path)
            raise PublishError(f"write of version {version_id} failed: {exc}") from exc
        return Candidate(version_id, path, int(obs.get["rows"]))

    def upsert_candidate(self, incoming: DataFrame, key: str, keys_known_unique: bool = False) -> Candidate:
        """Write the current snapshot with the rows of ``incoming`` in place of those of the same key.

        ``incoming`` may name each row's ``batch_id``, which this layout does not keep.
        """
        incoming = incoming.drop("batch_id")
        if self.has_version():
            incoming = upsert_by_key(self.read_current(), incoming, key, keys_known_unique=keys_known_unique)
        return self.write_candidate(incoming)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").parquet(path)

    def audit(self, candidate: Candidate) -> int:
        """Read the candidate back; on a count mismatch remove it and raise."""
        try:
            written = self.count_written(candidate)
        except Exception as exc:
            self.discard(candidate)
            raise PublishError(f"audit of version {candidate.version_id} failed: {exc}") from exc
        if written != candidate.row_count:
            self.discard(candidate)
            raise PublishError(f"audit of version {candidate.version_id}: wrote {written} rows, "
                               f"expected {candidate.row_count}")
        return written

    def count_written(self, candidate: Candidate) -> int:
        """Rows read back from the candidate's folder."""
        return self.spark.read.parquet(candidate.path).count()

    def discard(self, candidate: Candidate) -> None:
        """Remove an uncommitted candidate written by this process."""
        storage.delete_own(self.spark, candidate.path)

    def commit(self, candidate: Candidate, batch_id: str | list[str] | None = None) -> int:
        """Append the commit row(s) that make ``candidate`` current; returns the last seq.

        A list of batch ids records every batch of a group applied in one
        version: one row each, in order, appended by a single write so that all
        or none become visible.  A failed commit leaves the candidate folder
        unpublished and the previous version current.
        """
        if self._last_commit is not None:
            last = self._last_commit["seq"]
        elif not storage.exists(self.spark, self.commits_path):
            last = None
        else:
            last = self.commits().agg(F.max("seq")).first()[0]
        first = 0 if last is None else int(last) + 1
        ids = batch_id if isinstance(batch_id, list) else [batch_id]
        now = _dt.datetime.now(_dt.timezone.utc)
        folder = None if candidate.path == self.version_path(candidate.version_id) else candidate.path
        rows = [(first + i, candidate.version_id, b, candidate.row_count, now, folder) for i, b in enumerate(ids)]
        try:
            self._append_commit(self._commit_table(rows))
        except Exception as exc:
            self._last_commit = None
            raise PublishError(f"commit of version {candidate.version_id} failed: {exc}") from exc
        self._last_commit = dict(zip(COMMIT_SCHEMA.fieldNames(), rows[-1]))
        return rows[-1][0]

    def _commit_table(self, rows: list[tuple]) -> DataFrame:
        return local_rows(self.spark, rows, COMMIT_SCHEMA)

    def _append_commit(self, commit_row: DataFrame) -> None:
        commit_row.coalesce(1).write.mode("append").parquet(self.commits_path)

    def publish(self, df: DataFrame, batch_id: str | None = None) -> Candidate:
        """Write, audit, then commit ``df`` as the new current version."""
        candidate = self.write_candidate(df)
        self.audit(candidate)
        self.commit(candidate, batch_id)
        return candidate

    def register(self, folder: str) -> int:
        """Make an existing Parquet folder the current version without copying it; returns the commit's seq.

        The folder stays its owner's: it must not change while the version is in use,
        and this dataset never removes it.
        """
        rows = self.spark.read.parquet(folder).count()
        return self.commit(Candidate(new_version_id(), folder, rows))

    def adopt(self, snapshot: DataFrame, ledger: DataFrame | None = None) -> Candidate:
        """Start a dataset from existing state: past ledger rows, then ``snapshot`` as current.

        ``ledger`` rows (``seq, batch_id, version_id, committed_at``) are kept as
        historical commits so their batches count as applied; the snapshot is
        published with a higher sequence number and becomes current.
        """
        if ledger is not None:
            self._last_commit = None
            past = ledger.select(F.col("seq").cast("bigint"), F.col("version_id").cast("string"),
                                 F.col("batch_id").cast("string"), F.lit(None).cast("bigint").alias("row_count"),
                                 F.col("committed_at").cast("timestamp"))
            self._append_commit(past)
        return self.publish(snapshot)

    # Reading ----------------------------------------------------------------

    def version_path(self, version_id: str) -> str:
        """Folder of a version; ids that could leave the dataset folder are refused."""
        if not isinstance(version_id, str) or not _VERSION_ID.fullmatch(version_id):
            raise NothingPublished(f"version id outside the dataset: {version_id!r}")
        return f"{self.versions_path}/{version_id}"

    def read_current(self) -> DataFrame:
        """Rows of the version named by the latest commit only."""
        c = self.current()
        if c is None:
            raise NothingPublished(f"nothing published under {self.root}")
        path = c["folder"] or self.version_path(c["version_id"])
        if not storage.exists(self.spark, path):
            raise NothingPublished(f"committed version folder is missing: {path}")
        return self.spark.read.parquet(path)

    def has_version(self) -> bool:
        return self.current() is not None
