"""Named queries over landed batch files, the ledger and the Bronze snapshot.

Landed files arrive here as the ``batch_lines`` table (one row per physical
line) with ``landing_files`` (one row per file and its landing time) and the
``applied_batches`` ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.batch_ids import check_batch_id
from ..operators import batches, merge
from ..operators.tagging import checked_broadcast, valid_rows
from ..sources import csv
from ..sources.contract import contract_struct as _contract_struct
from .inputs import Inputs

BATCH_ID_VALIDATION_SQL = """
SELECT file_name, regexp_replace(file_name, '\\.csv$', '') AS batch_id,
       regexp_full_match(regexp_replace(file_name, '\\.csv$', ''), '[A-Za-z0-9][A-Za-z0-9_-]*') AS is_safe
FROM landing_files
"""

IDEMPOTENT_REPLAY_SQL = """
WITH f AS (
  SELECT regexp_replace(file_name, '\\.csv$', '') AS batch_id, landed_at, file_name FROM landing_files
), d AS (
  SELECT f.*, CASE WHEN NOT regexp_full_match(batch_id, '[A-Za-z0-9][A-Za-z0-9_-]*') THEN 'rejected'
                   WHEN batch_id IN (SELECT batch_id FROM applied_batches) THEN 'skipped'
                   ELSE 'apply' END AS action
  FROM f
)
SELECT batch_id, landed_at, action,
       CASE WHEN action = 'apply'
            THEN row_number() OVER (PARTITION BY action ORDER BY landed_at, file_name) END AS apply_order
FROM d
"""

CONTRACT_STRUCT_SQL = """
SELECT position, field_name,
       CASE field_type WHEN 'string' THEN 'string' WHEN 'integer' THEN 'int' WHEN 'long' THEN 'bigint'
            WHEN 'double' THEN 'double' WHEN 'boolean' THEN 'boolean' WHEN 'timestamp' THEN 'timestamp'
       END AS column_type, nullable
FROM contract_fields
"""


def batch_id_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file name checked for a safe batch id."""
    return batches.batch_id_validation(Inputs(spark, folder).table("landing_files"))


def idempotent_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Skip, reject or apply (and in which order) for every landed file."""
    inp = Inputs(spark, folder)
    return batches.replay_plan(inp.table("landing_files"), inp.table("applied_batches")).drop("file_name")


def contract_struct(spark: SparkSession, folder: str) -> DataFrame:
    """The declared contract as ordered Spark column types."""
    return _contract_struct(Inputs(spark, folder).table("contract_fields"))


def contract_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines typed by the declared contract."""
    inp = Inputs(spark, folder)
    return csv.parse_batch_lines(inp.table("batch_lines"), inp.fields).drop("line_no")


def csv_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty cells that could not be read as their declared type."""
    inp = Inputs(spark, folder)
    return csv.parse_failures(inp.table("batch_lines"), inp.fields)


def _safe_landed_records(inp: Inputs) -> DataFrame:
    """Parsed records of every landed file with a safe batch id."""
    files = batches.batch_id_validation(inp.table("landing_files")).where("is_safe").select("file_name")
    lines = inp.table("batch_lines").join(checked_broadcast(files, F.length("file_name")), "file_name",
                                          "left_semi")
    return csv.parse_batch_lines(lines, inp.fields).drop("line_no")


def quarantine_by_rule_and_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per landed batch and broken rule, for every safe file."""
    inp = Inputs(spark, folder)
    tagged = batches.tag_batches(_safe_landed_records(inp), inp.rules)
    return (tagged.select("batch_id", F.explode("quality_issues").alias("rule_id"))
            .groupBy("batch_id", "rule_id").agg(F.count(F.lit(1)).alias("violations")))


def pending_file(inp: Inputs) -> dict | None:
    """The earliest landed file (ties: name) whose batch id is not in the ledger."""
    return batches.next_pending_file(inp.table("landing_files"), inp.table("applied_batches"))


def incoming_batch(inp: Inputs, file: dict) -> tuple[DataFrame, DataFrame]:
    """(tagged records, valid rows) of one landed file; duplicates counted within it."""
    check_batch_id(file["batch_id"])
    lines = inp.table("batch_lines").where(F.col("file_name") == file["file_name"])
    records = csv.parse_batch_lines(lines, inp.fields).drop("line_no")
    tagged = batches.tag_batches(records, inp.rules)
    return tagged, valid_rows(tagged).drop("batch_id")


def _pending_valid_rows(inp: Inputs) -> DataFrame:
    f = pending_file(inp)
    if f is None:
        return inp.spark.createDataFrame([], inp.bronze().schema)
    return incoming_batch(inp, f)[1]


def retain_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows whose key the pending batch does not touch."""
    inp = Inputs(spark, folder)
    return merge.retain_unmatched(inp.bronze(), _pending_valid_rows(inp))


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze upserted with the valid rows of the pending batch."""
    inp = Inputs(spark, folder)
    return merge.upsert_by_key(inp.bronze(), _pending_valid_rows(inp))


def union_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of Bronze and the pending batch's valid rows, aligned by name."""
    inp = Inputs(spark, folder)
    return merge.union_aligned(inp.bronze(), _pending_valid_rows(inp))


def _history(inp: Inputs):
    order = batches.ordered_safe_files(inp.table("landing_files"))
    tagged = batches.tag_batches(_safe_landed_records(inp), inp.rules)
    return tagged, order


def upsert_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rebuilt from every safe landed file in landing order, ledger ignored."""
    inp = Inputs(spark, folder)
    tagged, order = _history(inp)
    return batches.rebuild_from_batches(tagged, order, [f.name for f in inp.fields])


def batch_snapshot_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and rejected rows of each rebuilt batch and the snapshot size after it."""
    inp = Inputs(spark, folder)
    tagged, order = _history(inp)
    return batches.batch_sizes(tagged, order)


def quarantine_open_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents whose latest landed record was rejected and that no later file repaired."""
    inp = Inputs(spark, folder)
    tagged, order = _history(inp)
    return batches.open_cases(tagged, order, inp.rules)
