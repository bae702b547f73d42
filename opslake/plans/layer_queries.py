"""Named queries of the Silver and Gold layers over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import lifecycle as L
from ..incidents import RESOLUTION_GRAIN, SUMMARY_GRAIN
from ..operators import gates as G
from ..operators import backlog, gold, silver
from .inputs import Inputs
from .quality_queries import TAGGED_EXTRACT_SQL

# Equivalent SQL (DuckDB).  SILVER_COLUMNS_SQL derives Silver from a relation ``src``.
SILVER_COLUMNS_SQL = """
SELECT incident_id, created_at, resolved_at, trim(service, ' ') AS service, trim(region, ' ') AS region,
       severity, category, status, description, affected_users, error_rate, latency_ms, request_volume,
       cpu_utilization, memory_utilization, root_cause, resolution, resolver_team, source_system,
       environment, created_by, ingested_at,
       (epoch_us(resolved_at) // 1000000 - epoch_us(created_at) // 1000000) / 60.0
         AS incident_duration_minutes,
       CASE severity WHEN 'SEV1' THEN 1 WHEN 'SEV2' THEN 2 WHEN 'SEV3' THEN 3 WHEN 'SEV4' THEN 4 END
         AS severity_priority,
       status = 'RESOLVED' AS is_resolved,
       DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER) AS created_date,
       CASE WHEN status IS NULL THEN NULL
            WHEN status = 'RESOLVED' THEN resolved_at IS NOT NULL
            WHEN status = 'OPEN' THEN resolved_at IS NULL ELSE false END AS resolution_status_consistent
FROM src
"""

# Silver of the valid rows of a full load, as relation ``s``.
VALID_SILVER_SQL = (TAGGED_EXTRACT_SQL
                    + ", src AS (SELECT * EXCLUDE (quality_issues) FROM t WHERE len(quality_issues) = 0)"
                    + ", s AS (" + SILVER_COLUMNS_SQL + ")\n")

SUMMARY_OF_S_SQL = """
SELECT created_date, service, region, severity, count(*) AS incident_count,
       count(*) FILTER (WHERE status = 'RESOLVED') AS resolved_count,
       count(*) FILTER (WHERE status = 'OPEN') AS open_count,
       avg(incident_duration_minutes) AS avg_duration_minutes
FROM s GROUP BY ALL
"""

RESOLUTION_OF_S_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(resolved_at) // 86400000000 AS INTEGER) AS resolution_date,
       service, severity, count(*) AS resolved_incident_count,
       count(incident_duration_minutes) AS duration_observation_count,
       avg(incident_duration_minutes) AS avg_resolution_minutes,
       median(incident_duration_minutes) AS median_resolution_minutes,
       max(incident_duration_minutes) AS max_resolution_minutes
FROM s WHERE status = 'RESOLVED' AND resolved_at IS NOT NULL GROUP BY ALL
"""

INCIDENT_SUMMARY_SQL = VALID_SILVER_SQL + SUMMARY_OF_S_SQL
RESOLUTION_PERFORMANCE_SQL = VALID_SILVER_SQL + RESOLUTION_OF_S_SQL
GOLD_TOP_ROWS_SQL = (VALID_SILVER_SQL + ", a AS (" + SUMMARY_OF_S_SQL + ")\n"
                     + "SELECT * FROM a ORDER BY created_date NULLS FIRST, service NULLS FIRST, "
                       "region NULLS FIRST, severity NULLS FIRST LIMIT 10")

_EXTRACT_SILVER = "WITH src AS (SELECT * FROM incident_extract), s AS (" + SILVER_COLUMNS_SQL + ")\n"
TRIM_DIMENSIONS_SQL = "SELECT incident_id, trim(service, ' ') AS service, trim(region, ' ') AS region FROM incident_extract"
DURATION_MINUTES_SQL = _EXTRACT_SILVER + "SELECT incident_id, created_at, resolved_at, incident_duration_minutes FROM s"
SEVERITY_PRIORITY_SQL = _EXTRACT_SILVER + "SELECT incident_id, severity, severity_priority FROM s"
IS_RESOLVED_SQL = _EXTRACT_SILVER + "SELECT incident_id, status, is_resolved FROM s"
CREATED_DATE_SQL = _EXTRACT_SILVER + "SELECT incident_id, created_at, created_date FROM s"
STATUS_CONSISTENT_SQL = _EXTRACT_SILVER + "SELECT incident_id, status, resolved_at, resolution_status_consistent FROM s"
SILVER_ENRICH_SQL = "WITH src AS (SELECT * FROM bronze_current)\n" + SILVER_COLUMNS_SQL
BRONZE_CURRENT_SQL = "SELECT * FROM bronze_current"
_BRONZE_SILVER = "WITH src AS (SELECT * FROM bronze_current), s AS (" + SILVER_COLUMNS_SQL + ")\n"
BRONZE_SUMMARY_SQL = _BRONZE_SILVER + SUMMARY_OF_S_SQL
BRONZE_RESOLUTION_SQL = _BRONZE_SILVER + RESOLUTION_OF_S_SQL
FILTER_RESOLVED_SQL = "SELECT * FROM bronze_current WHERE status = 'RESOLVED' AND resolved_at IS NOT NULL"

# Row predicates of the data gates (TRUE = offending row), over Silver ``s``,
# the summary ``a`` or the resolution table ``r``.
DURATION_VIOLATION_SQL = """(is_resolved IS NULL
    OR (is_resolved AND (incident_duration_minutes IS NULL OR incident_duration_minutes < 0))
    OR (NOT is_resolved AND incident_duration_minutes IS NOT NULL))"""
DERIVED_VIOLATION_SQL = """(coalesce(severity NOT IN ('SEV1','SEV2','SEV3','SEV4'), true)
    OR coalesce(status NOT IN ('OPEN','RESOLVED'), true) OR created_at IS NULL
    OR severity_priority IS NULL OR created_date IS NULL OR is_resolved IS NULL)"""
LIFECYCLE_VIOLATION_SQL = """(coalesce(status NOT IN ('OPEN','RESOLVED'), true)
    OR (status = 'RESOLVED' AND resolved_at IS NULL) OR (status = 'OPEN' AND resolved_at IS NOT NULL)
    OR NOT coalesce(resolution_status_consistent, false))"""
SUMMARY_COUNT_VIOLATION_SQL = """(incident_count IS NULL OR incident_count <= 0
    OR resolved_count IS NULL OR resolved_count < 0 OR open_count IS NULL OR open_count < 0
    OR resolved_count + open_count <> incident_count)"""
RESOLUTION_METRIC_VIOLATION_SQL = """(resolved_incident_count IS NULL OR resolved_incident_count <= 0
    OR duration_observation_count IS NULL OR duration_observation_count < 0
    OR duration_observation_count > resolved_incident_count
    OR avg_resolution_minutes < 0 OR median_resolution_minutes < 0 OR max_resolution_minutes < 0
    OR (duration_observation_count = 0 AND (avg_resolution_minutes IS NOT NULL
        OR median_resolution_minutes IS NOT NULL OR max_resolution_minutes IS NOT NULL))
    OR (duration_observation_count > 0 AND (avg_resolution_minutes IS NULL
        OR median_resolution_minutes IS NULL OR max_resolution_minutes IS NULL)))"""

_GATE_ROW = "SELECT '{g}' AS gate, CAST({v} AS BIGINT) AS violations, CAST({v} AS BIGINT) = 0 AS passed"

GATE_SILVER_COLUMNS_SQL = _GATE_ROW.format(g="gate_silver_columns", v="0")
GATE_ROW_COUNT_SQL = _EXTRACT_SILVER + _GATE_ROW.format(
    g="gate_row_count", v="abs((SELECT count(*) FROM s) - (SELECT count(*) FROM incident_extract))")
GATE_DURATIONS_SQL = _EXTRACT_SILVER + _GATE_ROW.format(
    g="gate_durations", v="(SELECT count(*) FROM s WHERE " + DURATION_VIOLATION_SQL + ")")
GATE_DERIVED_FIELDS_SQL = _EXTRACT_SILVER + _GATE_ROW.format(
    g="gate_derived_fields", v="(SELECT count(*) FROM s WHERE " + DERIVED_VIOLATION_SQL + ")")
GATE_LIFECYCLE_SQL = _EXTRACT_SILVER + _GATE_ROW.format(
    g="gate_lifecycle", v="(SELECT count(*) FROM s WHERE " + LIFECYCLE_VIOLATION_SQL + ")")
SILVER_GATE_REPORT_SQL = "\nUNION ALL\n".join(
    q if i == 0 else q.replace(_EXTRACT_SILVER, "")
    for i, q in enumerate([GATE_ROW_COUNT_SQL, GATE_DURATIONS_SQL, GATE_DERIVED_FIELDS_SQL,
                           GATE_LIFECYCLE_SQL, GATE_SILVER_COLUMNS_SQL]))

_EXTRACT_GOLD = (_EXTRACT_SILVER.rstrip("\n") + ", a AS (" + SUMMARY_OF_S_SQL + "), r AS ("
                 + RESOLUTION_OF_S_SQL + ")\n")
GATE_SUMMARY_COLUMNS_SQL = _GATE_ROW.format(g="gate_summary_columns", v="0")
GATE_RESOLUTION_COLUMNS_SQL = _GATE_ROW.format(g="gate_resolution_columns", v="0")
GATE_SUMMARY_TOTAL_SQL = _EXTRACT_GOLD + _GATE_ROW.format(
    g="gate_summary_total", v="abs(coalesce((SELECT sum(incident_count) FROM a), 0) - (SELECT count(*) FROM s))")
GATE_SUMMARY_COUNTS_SQL = _EXTRACT_GOLD + _GATE_ROW.format(
    g="gate_summary_counts", v="(SELECT count(*) FROM a WHERE " + SUMMARY_COUNT_VIOLATION_SQL + ")")
GATE_SUMMARY_GRAIN_SQL = _EXTRACT_GOLD + _GATE_ROW.format(g="gate_summary_grain", v="""(SELECT count(*) FROM (
    SELECT 1 FROM a GROUP BY created_date, service, region, severity HAVING count(*) > 1))""")
GATE_RESOLUTION_TOTAL_SQL = _EXTRACT_GOLD + _GATE_ROW.format(
    g="gate_resolution_total", v="""abs(coalesce((SELECT sum(resolved_incident_count) FROM r), 0)
    - (SELECT count(*) FROM s WHERE status = 'RESOLVED' AND resolved_at IS NOT NULL))""")
GATE_RESOLUTION_METRICS_SQL = _EXTRACT_GOLD + _GATE_ROW.format(
    g="gate_resolution_metrics", v="(SELECT count(*) FROM r WHERE " + RESOLUTION_METRIC_VIOLATION_SQL + ")")
GATE_RESOLUTION_GRAIN_SQL = _EXTRACT_GOLD + _GATE_ROW.format(g="gate_resolution_grain", v="""(SELECT count(*) FROM (
    SELECT 1 FROM r GROUP BY resolution_date, service, severity HAVING count(*) > 1))""")
GOLD_GATE_REPORT_SQL = "\nUNION ALL\n".join(
    q if i == 0 else q.replace(_EXTRACT_GOLD, "")
    for i, q in enumerate([GATE_SUMMARY_TOTAL_SQL, GATE_SUMMARY_COUNTS_SQL, GATE_SUMMARY_GRAIN_SQL,
                           GATE_RESOLUTION_TOTAL_SQL, GATE_RESOLUTION_METRICS_SQL,
                           GATE_RESOLUTION_GRAIN_SQL, GATE_SUMMARY_COLUMNS_SQL,
                           GATE_RESOLUTION_COLUMNS_SQL]))


# What the publishing jobs return: the layer's rows if every gate passes on them, else nothing.
# (Row count, totals and grain hold by construction when the layer is derived from its input.)
GATED_SILVER_SQL = (_BRONZE_SILVER + "SELECT * FROM s WHERE (SELECT count(*) FROM s WHERE "
                    + DURATION_VIOLATION_SQL + " OR " + DERIVED_VIOLATION_SQL + " OR "
                    + LIFECYCLE_VIOLATION_SQL + ") = 0")
GATED_SUMMARY_SQL = (_BRONZE_SILVER.rstrip("\n") + ", a AS (" + SUMMARY_OF_S_SQL + ")\n"
                     + "SELECT * FROM a WHERE (SELECT count(*) FROM a WHERE "
                     + SUMMARY_COUNT_VIOLATION_SQL + ") = 0")
GATED_RESOLUTION_SQL = (_BRONZE_SILVER.rstrip("\n") + ", r AS (" + RESOLUTION_OF_S_SQL + ")\n"
                        + "SELECT * FROM r WHERE (SELECT count(*) FROM r WHERE "
                        + RESOLUTION_METRIC_VIOLATION_SQL + ") = 0")

OPEN_BACKLOG_SQL = """
SELECT trim(service, ' ') AS service, severity, count(*) AS open_incidents,
       min(created_at) AS oldest_open_created_at, sum(affected_users)::BIGINT AS open_affected_users
FROM bronze_current WHERE status = 'OPEN' GROUP BY ALL
"""


def open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open incidents of the current Bronze per service and severity, with the oldest one."""
    return gold.open_backlog(Inputs(spark, folder).bronze())


# Projections over every extract row -------------------------------------------

def _extract(spark, folder):
    return Inputs(spark, folder).table("incident_extract")


def trim_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Service and region of every extract row without surrounding spaces."""
    return silver.trim_dimensions(_extract(spark, folder).select("incident_id", "service", "region"))


def duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Duration in whole-second minutes of every extract row."""
    e = _extract(spark, folder)
    return e.select("incident_id", "created_at", "resolved_at",
                    L.duration_minutes("created_at", "resolved_at").alias("incident_duration_minutes"))


def severity_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric priority of every extract row's severity code."""
    e = _extract(spark, folder)
    return e.select("incident_id", "severity", L.severity_priority("severity").alias("severity_priority"))


def is_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every extract row has status RESOLVED."""
    e = _extract(spark, folder)
    return e.select("incident_id", "status", L.is_resolved("status").alias("is_resolved"))


def created_date(spark: SparkSession, folder: str) -> DataFrame:
    """UTC creation date of every extract row."""
    e = _extract(spark, folder)
    return e.select("incident_id", "created_at", L.utc_date("created_at").alias("created_date"))


def status_consistent(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each extract row's status agrees with its resolution time."""
    e = _extract(spark, folder)
    return e.select("incident_id", "status", "resolved_at",
                    L.status_consistent("status", "resolved_at").alias("resolution_status_consistent"))


def silver_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Silver built from the current Bronze snapshot."""
    return silver.silver_enrich(Inputs(spark, folder).bronze())


def filter_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze incidents that are resolved and carry a resolution time."""
    return silver.filter_resolved(Inputs(spark, folder).bronze())


# Gold over the valid rows of a full load --------------------------------------

def incident_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts and mean duration per date, service, region and severity."""
    return gold.incident_summary(Inputs(spark, folder).valid_silver())


def resolution_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution-time statistics (exact median) per date, service and severity."""
    return gold.resolution_performance(Inputs(spark, folder).valid_silver())


def resolution_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As resolution_performance, with a bounded-memory approximate median."""
    return gold.resolution_performance(Inputs(spark, folder).valid_silver(), exact_median=False)


def gold_top_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First ten summary rows in grain order."""
    return gold.top_rows(incident_summary(spark, folder), SUMMARY_GRAIN, 10)


# Gates over Silver of every extract row ---------------------------------------

def _silver_gate(spark, folder, name):
    inp = Inputs(spark, folder)
    return G.silver_gate_report(inp.unvalidated_silver(), inp.table("incident_extract"), gates=(name,))


def gate_silver_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Silver carries all 27 column names."""
    return _silver_gate(spark, folder, "gate_silver_columns")


def gate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Silver has as many rows as its Bronze."""
    return _silver_gate(spark, folder, "gate_row_count")


def gate_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows whose duration contradicts the resolved flag."""
    return _silver_gate(spark, folder, "gate_durations")


def gate_derived_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with unknown codes or derived fields that disagree with a recomputation."""
    return _silver_gate(spark, folder, "gate_derived_fields")


def gate_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows whose status and resolution time disagree."""
    return _silver_gate(spark, folder, "gate_lifecycle")


def silver_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """All five Silver gates in one pass."""
    inp = Inputs(spark, folder)
    return G.silver_gate_report(inp.unvalidated_silver(), inp.table("incident_extract"))


def _summary_gate(spark, folder, names):
    s = Inputs(spark, folder).unvalidated_silver()
    return G.summary_gate_report(gold.incident_summary(s), s, gates=names)


def _resolution_gate(spark, folder, names):
    s = Inputs(spark, folder).unvalidated_silver()
    return G.resolution_gate_report(gold.resolution_performance(s), s, gates=names)


def gate_summary_total(spark: SparkSession, folder: str) -> DataFrame:
    """Summary incident counts add up to the Silver row count."""
    return _summary_gate(spark, folder, ("gate_summary_total",))


def gate_summary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows with impossible or unreconciled counts."""
    return _summary_gate(spark, folder, ("gate_summary_counts",))


def gate_summary_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Summary grain values occurring more than once."""
    return _summary_gate(spark, folder, ("gate_summary_grain",))


def gate_resolution_total(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved counts add up to the eligible Silver rows."""
    return _resolution_gate(spark, folder, ("gate_resolution_total",))


def gate_resolution_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution rows with impossible counts or duration metrics."""
    return _resolution_gate(spark, folder, ("gate_resolution_metrics",))


def gate_resolution_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution grain values occurring more than once."""
    return _resolution_gate(spark, folder, ("gate_resolution_grain",))


def gold_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """All eight Gold gates, each table checked in one pass."""
    s = Inputs(spark, folder).unvalidated_silver()
    return G.gold_gate_report(gold.incident_summary(s), gold.resolution_performance(s), s)


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents opened, resolved and left open per day and service, and the most open at once."""
    return backlog.daily_backlog(Inputs(spark, folder).valid_silver())
