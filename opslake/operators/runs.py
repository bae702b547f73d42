"""Summaries of the run audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def run_history_summary(runs: DataFrame) -> DataFrame:
    """Per job: runs by outcome, gate failures, mean duration and last success.

    Identical repeated audit rows count once.
    """
    status = F.col("status")
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return runs.distinct().groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "SUCCESS").alias("success_runs"),
        F.count_if(status == "FAILED").alias("failed_runs"),
        F.count_if(status == "RUNNING").alias("unfinished_runs"),
        F.count_if(F.col("quality_gate_passed") == F.lit(False)).alias("gate_failed_runs"),
        F.avg(F.when(F.col("finished_at").isNotNull(), seconds)).alias("avg_duration_seconds"),
        F.max(F.when(status == "SUCCESS", F.col("started_at"))).alias("last_success_at"),
    )


def error_type(message) -> F.Column:
    """Text before the first ':' of ``Type: message`` (the whole text if there is none)."""
    m = F.col(message) if isinstance(message, str) else message
    return F.substring_index(m, ":", 1)


def run_failure_reasons(runs: DataFrame) -> DataFrame:
    """Failed runs per job and error type; identical repeated rows count once."""
    failed = runs.distinct().where(F.col("status") == "FAILED")
    return (failed.groupBy("pipeline_name", error_type("error_message").alias("error_type"))
            .agg(F.count(F.lit(1)).alias("failures")))
