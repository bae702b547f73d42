"""Gold aggregates: the daily incident summary and resolution-time statistics.

Both are one hash aggregate with a partial (map-side) phase, so a hot group
costs one partial row per input partition.  The exact median keeps, per group,
a map of distinct durations to counts; durations are whole seconds, so that
state is bounded by the span of durations, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.lifecycle import STATUS_OPEN, STATUS_RESOLVED, utc_date
from ..incidents import RESOLUTION_GRAIN, SUMMARY_GRAIN
from .silver import filter_resolved

DURATION = "incident_duration_minutes"
# Relative rank accuracy of the approximate median: 1 / accuracy of n.
APPROX_MEDIAN_ACCURACY = 10000


def incident_summary(silver: DataFrame) -> DataFrame:
    """Counts and mean duration per created date, service, region and severity."""
    status = F.col("status")
    return silver.groupBy(*SUMMARY_GRAIN).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_if(status == STATUS_RESOLVED).alias("resolved_count"),
        F.count_if(status == STATUS_OPEN).alias("open_count"),
        F.avg(DURATION).alias("avg_duration_minutes"),
    )


def sla_breaches(silver: DataFrame, targets: DataFrame) -> DataFrame:
    """Resolved incidents that took longer than their target, per resolution date, service and severity.

    ``targets`` has ``severity, service, target_minutes``; a severity's target for
    the service itself goes before the one for any service (``*``).  Without a
    target, ``breach_count`` is NULL.
    """
    own = targets.where(F.col("service") != "*").withColumnRenamed("target_minutes", "own_minutes")
    common = targets.where(F.col("service") == "*").select("severity", F.col("target_minutes").alias("common_minutes"))
    rows = (filter_resolved(silver).withColumn("resolution_date", utc_date("resolved_at"))
            .select(*RESOLUTION_GRAIN, DURATION)
            .join(own, ["service", "severity"], "left").join(common, "severity", "left")
            .withColumn("target", F.coalesce("own_minutes", "common_minutes")))
    late = F.count_if(F.col(DURATION) > F.col("target"))
    return rows.groupBy(*RESOLUTION_GRAIN).agg(
        F.max("target").alias("target_minutes"),
        F.count(F.lit(1)).alias("resolved_incident_count"),
        F.when(F.max("target").isNotNull(), late).alias("breach_count"),
    )


def resolution_performance(silver: DataFrame, exact_median: bool = True,
                           accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Duration statistics of resolved incidents per resolution date, service and severity.

    ``exact_median=False`` swaps the exact median for ``percentile_approx``,
    whose answer is an observed value within ``n / accuracy`` ranks of the middle.
    """
    d = F.col(DURATION)
    median = F.median(d) if exact_median else F.percentile_approx(d, 0.5, accuracy).cast("double")
    eligible = filter_resolved(silver).withColumn("resolution_date", utc_date("resolved_at"))
    return eligible.groupBy(*RESOLUTION_GRAIN).agg(
        F.count(F.lit(1)).alias("resolved_incident_count"),
        F.count(d).alias("duration_observation_count"),
        F.avg(d).alias("avg_resolution_minutes"),
        median.alias("median_resolution_minutes"),
        F.max(d).alias("max_resolution_minutes"),
    )


def top_rows(df: DataFrame, grain, n: int = 10) -> DataFrame:
    """First ``n`` rows ascending by the grain, NULLs first (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in grain]).limit(n)


def open_backlog(bronze: DataFrame) -> DataFrame:
    """Incidents still OPEN per service and severity: count, oldest creation, affected users."""
    open_rows = bronze.where(F.col("status") == STATUS_OPEN)
    return open_rows.groupBy(F.trim("service").alias("service"), "severity").agg(
        F.count(F.lit(1)).alias("open_incidents"),
        F.min("created_at").alias("oldest_open_created_at"),
        F.sum(F.col("affected_users").cast("bigint")).alias("open_affected_users"),
    )
