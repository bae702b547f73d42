"""Named queries over the run audit table ``run_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import runs
from .inputs import Inputs

RUN_HISTORY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_log)
SELECT pipeline_name, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS success_runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       count(*) FILTER (WHERE status = 'RUNNING') AS unfinished_runs,
       count(*) FILTER (WHERE quality_gate_passed = false) AS gate_failed_runs,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS avg_duration_seconds,
       max(started_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at
FROM r GROUP BY pipeline_name
"""

RUN_FAILURE_REASONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_log)
SELECT pipeline_name, split_part(error_message, ':', 1) AS error_type, count(*) AS failures
FROM r WHERE status = 'FAILED' GROUP BY ALL
"""


def run_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes, gate failures, mean duration and last success per job."""
    return runs.run_history_summary(Inputs(spark, folder).table("run_log"))


def run_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs per job and error type."""
    return runs.run_failure_reasons(Inputs(spark, folder).table("run_log"))
