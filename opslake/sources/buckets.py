"""Datasets stored in key buckets, so that an upsert costs the size of its batch.

A row's bucket depends on its key alone.  A new version writes only the buckets that
hold a key of the batch; all others stay where earlier versions put them::

    versions/version_id=<id>/bucket=<n>/   the buckets that this version rewrote
    _commits/                              one row per commit, and one per bucket it rewrote

The rows of a commit are appended together.  They name the current folder of each
rewritten bucket and record the applied batches, so a version becomes visible at once
or not at all, and every earlier version can still be read.

Each row carries the ``batch_id`` that brought it, NULL for rows that were there before
the first batch.  The number of buckets doubles, in one full rewrite, when they have
grown to twice their intended size.  The driver holds one entry per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ..operators.merge import upsert_by_key
from . import storage
from .snapshots import COMMIT_SCHEMA, Candidate, NothingPublished, VersionedDataset
from .tables import local_rows

ROWS_PER_BUCKET = 250_000
VERSION, BUCKET, ORIGIN = "version_id", "bucket", "batch_id"

BUCKET_COMMIT_SCHEMA = T.StructType(COMMIT_SCHEMA.fields + [
    T.StructField("bucket", T.IntegerType(), True),
    T.StructField("bucket_rows", T.LongType(), True),
    T.StructField("bucket_count", T.IntegerType(), True),
])


@dataclass(frozen=True)
class BucketCandidate(Candidate):
    bucket_count: int = 1


def bucket_of(key: str, bucket_count: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(bucket_count)).cast("int")


class BucketedDataset(VersionedDataset):
    """A versioned dataset whose upserts rewrite single buckets."""

    def __init__(self, spark: SparkSession, root: str, key: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        super().__init__(spark, root)
        self.key, self.rows_per_bucket = key, rows_per_bucket
        # The folders after this writer's last commit, and the number of buckets that they belong to.
        self._folders: dict[int, tuple[str, int]] | None = None
        self._bucket_count = 1
        # The schema of the stored rows, which never changes.
        self._stored: T.StructType | None = None
        # The rows of each bucket that the last audit read back, and the folder it read.
        self._audited: tuple[str, dict[int, int]] | None = None

    def version_path(self, version_id: str) -> str:
        super().version_path(version_id)  # refuses unsafe ids
        return f"{self.versions_path}/{VERSION}={version_id}"

    # Commits -------------------------------------------------------------

    def _commit_rows(self) -> DataFrame:
        if not storage.exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], BUCKET_COMMIT_SCHEMA)
        return self.spark.read.schema(BUCKET_COMMIT_SCHEMA).parquet(self.commits_path)

    def commits(self) -> DataFrame:
        return self._commit_rows().where(F.col("bucket").isNull()).select(*COMMIT_SCHEMA.fieldNames())

    def folders(self, as_of: int | None = None) -> dict[int, tuple[str, int]]:
        """``bucket -> (version that holds it, rows)``, now or right after commit number ``as_of``."""
        if as_of is None and self._folders is not None:
            return self._folders
        rows = self._commit_rows().where(F.col("bucket").isNotNull())
        if as_of is not None:
            rows = rows.where(F.col("seq") <= as_of)
        latest = rows.groupBy("bucket_count", "bucket").agg(F.max_by(F.struct("version_id", "bucket_rows"), "seq").alias("f")).collect()
        # The number of buckets only grows, so the largest is the present one.
        count = max((r["bucket_count"] for r in latest), default=0)
        return {r["bucket"]: tuple(r["f"]) for r in latest if r["bucket_count"] == count}

    def bucket_count(self, as_of: int | None = None) -> int:
        if as_of is None and self._folders is not None:
            return self._bucket_count
        rows = self._commit_rows()
        return (rows if as_of is None else rows.where(F.col("seq") <= as_of)).agg(F.max("bucket_count")).first()[0] or 1

    def commit(self, candidate: BucketCandidate, batch_id: str | list[str] | None = None) -> int:
        """As for any dataset; the commit's ``row_count`` is that of the whole snapshot."""
        if self._audited is None or self._audited[0] != candidate.path:
            self.count_written(candidate)
        new = {bucket: (candidate.version_id, rows) for bucket, rows in self._audited[1].items()}
        kept = self.folders() if self.has_version() and candidate.bucket_count == self.bucket_count() else {}
        self._new, self._folders = (new, candidate.bucket_count), None
        seq = super().commit(replace(candidate, row_count=sum(n for _, n in (kept | new).values())), batch_id)
        self._folders, self._bucket_count = kept | new, candidate.bucket_count
        return seq

    def _commit_table(self, rows: list[tuple]) -> DataFrame:
        new, bucket_count = self._new
        last = rows[-1]
        rows = [(*r, None, None, bucket_count) for r in rows]
        rows += [(last[0], version, None, None, last[4], None, bucket, n, bucket_count) for bucket, (version, n) in new.items()]
        return local_rows(self.spark, rows, BUCKET_COMMIT_SCHEMA)

    # Writing -------------------------------------------------------------

    def write_candidate(self, df: DataFrame, version_id: str | None = None, bucket_count: int | None = None) -> BucketCandidate:
        """Write ``df`` into buckets; without a given number of buckets, as the whole snapshot in as many as it needs."""
        if ORIGIN not in df.columns:
            df = df.withColumn(ORIGIN, F.lit(None).cast("string"))
        if bucket_count is None:
            bucket_count = max(-(-df.count() // self.rows_per_bucket), self.bucket_count())
        if not storage.exists(self.spark, f"{self.root}/_schema"):
            df.limit(0).write.parquet(f"{self.root}/_schema")
        # Small buckets share a task and large ones are split, so that each has few files.
        placed = df.withColumn(BUCKET, bucket_of(self.key, bucket_count)).hint("rebalance", BUCKET)
        made = super().write_candidate(placed, version_id)
        return BucketCandidate(made.version_id, made.path, made.row_count, bucket_count)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").partitionBy(BUCKET).parquet(path)

    def count_written(self, candidate: Candidate) -> int:
        found = self._read([candidate.path]).groupBy(BUCKET).count().collect()
        self._audited = candidate.path, {r[BUCKET]: r["count"] for r in found}
        return sum(self._audited[1].values())

    def upsert_candidate(self, incoming: DataFrame, key: str, keys_known_unique: bool = False) -> BucketCandidate:
        """Write the buckets that ``incoming`` touches, with its rows in place of those of the same key."""
        if not self.has_version():
            return self.write_candidate(incoming)
        if key != self.key:
            raise ValueError(f"the dataset is stored by {self.key!r}, not {key!r}")
        bucket_count, folders = self.bucket_count(), self.folders()
        if sum(n for _, n in folders.values()) > 2 * self.rows_per_bucket * bucket_count:
            bucket_count *= 2
        else:
            touched = {r[0] for r in incoming.select(bucket_of(key, bucket_count)).distinct().collect()}
            folders = {b: f for b, f in folders.items() if b in touched}
        existing = self._read_folders(folders).drop(VERSION, BUCKET)
        if ORIGIN not in incoming.columns:
            incoming = incoming.withColumn(ORIGIN, F.lit(None).cast("string"))
        return self.write_candidate(upsert_by_key(existing, incoming, key, keys_known_unique=keys_known_unique),
                                    bucket_count=bucket_count)

    def register(self, folder: str) -> int:
        """Publish the rows of an existing Parquet folder; they are copied, since each belongs in a bucket."""
        self.publish(self.spark.read.parquet(folder))
        return self.current()["seq"]

    # Reading -------------------------------------------------------------

    def _read(self, paths: list[str]) -> DataFrame:
        if self._stored is None:
            self._stored = self.spark.read.parquet(f"{self.root}/_schema").schema
        full = T.StructType(self._stored.fields + [T.StructField(VERSION, T.StringType()), T.StructField(BUCKET, T.IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.versions_path).parquet(*paths)

    def _read_folders(self, folders: dict[int, tuple[str, int]]) -> DataFrame:
        return self._read([f"{self.version_path(version)}/{BUCKET}={bucket}" for bucket, (version, _) in folders.items()])

    def read_rows(self, as_of: int | None = None) -> DataFrame:
        """The current snapshot, or that after commit ``as_of``, with each row's ``batch_id``, ``version_id`` and ``bucket``."""
        if not self.has_version():
            raise NothingPublished(f"nothing published under {self.root}")
        return self._read_folders(self.folders(as_of))

    def read_current(self) -> DataFrame:
        return self.read_rows().drop(ORIGIN, VERSION, BUCKET)

    def read_rewritten(self, old: int, new: int | None = None) -> tuple[DataFrame, DataFrame]:
        """The rows, before and after, of the buckets that differ between two commits: all rows that can have changed."""
        before, after = self.folders(old), self.folders(new)
        if self.bucket_count(old) != self.bucket_count(new):
            return self._read_folders(before), self._read_folders(after)
        return (self._read_folders({b: f for b, f in before.items() if after.get(b) != f}),
                self._read_folders({b: f for b, f in after.items() if before.get(b) != f}))
