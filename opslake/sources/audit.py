"""Run audit table: one appended row per job run.

A run is recorded as SUCCESS or FAILED with its input and output counts, gate
outcome, published version and error (``Type: message``).  Failing to write the
audit row never hides the job's own error.

Batches have a table of their own: one row per submission, also for those that were
skipped or refused.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import storage
from .tables import local_rows

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("pipeline_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("input_records", T.LongType(), True),
    T.StructField("output_records", T.LongType(), True),
    T.StructField("quality_gate_passed", T.BooleanType(), True),
    T.StructField("published_version_path", T.StringType(), True),
    T.StructField("error_message", T.StringType(), True),
])

BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("reason", T.StringType(), True),
    T.StructField("input_records", T.LongType(), True),
    T.StructField("valid_records", T.LongType(), True),
    T.StructField("quarantined_records", T.LongType(), True),
    T.StructField("published_records", T.LongType(), True),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("recorded_at", T.TimestampType(), False),
])

_log = logging.getLogger(__name__)


def _now():
    return _dt.datetime.now(_dt.timezone.utc)


class RunRecord:
    """Context manager that appends the run's audit row on exit, success or failure."""

    def __init__(self, spark: SparkSession, audit_path: str | None, pipeline_name: str):
        self.spark = spark
        self.audit_path = audit_path
        self.values = {"run_id": uuid.uuid4().hex, "pipeline_name": pipeline_name, "status": "RUNNING",
                       "started_at": _now(), "finished_at": None, "input_records": None,
                       "output_records": None, "quality_gate_passed": None,
                       "published_version_path": None, "error_message": None}

    def counts(self, input_records=None, output_records=None) -> None:
        if input_records is not None:
            self.values["input_records"] = int(input_records)
        if output_records is not None:
            self.values["output_records"] = int(output_records)

    def gate(self, passed: bool) -> None:
        self.values["quality_gate_passed"] = bool(passed)

    def published(self, path: str) -> None:
        self.values["published_version_path"] = path

    def __enter__(self) -> "RunRecord":
        return self

    def __exit__(self, exc_type, exc, tb) -> bool:
        self.values["finished_at"] = _now()
        if exc is None:
            self.values["status"] = "SUCCESS"
        else:
            self.values["status"] = "FAILED"
            self.values["error_message"] = f"{type(exc).__name__}: {exc}"
            try:
                exc.run_record = dict(self.values)  # lets callers report the failed run
            except AttributeError:
                pass
        try:
            self._append()
        except Exception:
            # The job's own outcome stands, published data included.
            _log.warning("could not record the run %s", self.values["run_id"], exc_info=True)
        return False

    def _append(self) -> None:
        if self.audit_path is None:
            return
        row = tuple(self.values[f.name] for f in RUN_SCHEMA.fields)
        local_rows(self.spark, [row], RUN_SCHEMA).write.mode("append").parquet(self.audit_path)


def read_runs(spark: SparkSession, audit_path: str) -> DataFrame:
    if not storage.exists(spark, audit_path):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(audit_path)


def record_batches(spark: SparkSession, path: str, records: list[dict]) -> None:
    """Append one record per submitted batch.  A record that can't be written is only warned about: the batch stands."""
    now = _now()
    rows = [tuple(now if f.name == "recorded_at" else r.get(f.name) for f in BATCH_SCHEMA.fields) for r in records]
    try:
        local_rows(spark, rows, BATCH_SCHEMA).write.mode("append").parquet(path)
    except Exception:
        _log.warning("could not record the batches %s", [r["batch_id"] for r in records], exc_info=True)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        return spark.createDataFrame([], BATCH_SCHEMA)
    return spark.read.schema(BATCH_SCHEMA).parquet(path)
