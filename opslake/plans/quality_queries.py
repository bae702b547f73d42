"""Named queries of the validation layer over a folder of tables.

Each function takes ``(spark, folder)`` and returns a DataFrame.  They read
whole tables; the small ``quality_rules`` / ``contract_fields`` tables are the
only ones brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import rules as R
from ..operators import tagging
from .inputs import Inputs

# Equivalent SQL (DuckDB, tables as views) for the queries it can state exactly.
DUPLICATE_KEYS_SQL = """
SELECT incident_id, count(*) AS count
FROM incident_extract GROUP BY incident_id HAVING count(*) > 1
"""

RULE_NOT_NULL_SQL = """
SELECT 'incident_id_not_null' AS rule_id, count(*) FILTER (WHERE incident_id IS NULL) AS violations
FROM incident_extract
UNION ALL
SELECT 'created_at_not_null', count(*) FILTER (WHERE created_at IS NULL) FROM incident_extract
"""

RULE_ALLOWED_VALUES_SQL = """
SELECT 'severity_valid' AS rule_id,
       count(*) FILTER (WHERE severity NOT IN ('SEV1','SEV2','SEV3','SEV4')) AS violations
FROM incident_extract
UNION ALL
SELECT 'category_valid', count(*) FILTER (WHERE category NOT IN ('availability','performance',
       'security','deployment','dependency','data','infrastructure')) FROM incident_extract
UNION ALL
SELECT 'status_valid', count(*) FILTER (WHERE status NOT IN ('OPEN','RESOLVED')) FROM incident_extract
"""

RULE_MIN_VALUE_SQL = """
SELECT 'affected_users_non_negative' AS rule_id, count(*) FILTER (WHERE affected_users < 0) AS violations
FROM incident_extract
UNION ALL
SELECT 'latency_non_negative', count(*) FILTER (WHERE latency_ms < 0 AND NOT isnan(latency_ms))
FROM incident_extract
UNION ALL
SELECT 'request_volume_non_negative', count(*) FILTER (WHERE request_volume < 0) FROM incident_extract
"""

RULE_RANGE_SQL = """
SELECT 'error_rate_range' AS rule_id,
       count(*) FILTER (WHERE isnan(error_rate) OR error_rate < 0 OR error_rate > 100) AS violations
FROM incident_extract
UNION ALL
SELECT 'cpu_utilization_range', count(*) FILTER (WHERE isnan(cpu_utilization) OR cpu_utilization < 0
       OR cpu_utilization > 100) FROM incident_extract
UNION ALL
SELECT 'memory_utilization_range', count(*) FILTER (WHERE isnan(memory_utilization)
       OR memory_utilization < 0 OR memory_utilization > 100) FROM incident_extract
"""

RULE_COLUMN_ORDER_SQL = """
SELECT 'resolved_at_after_created_at' AS rule_id,
       count(*) FILTER (WHERE resolved_at <= created_at) AS violations
FROM incident_extract
"""

# Tags of every extract row: the twelve row rules in position order, then the
# uniqueness rule; array_to_string keeps the order comparable across engines.
TAGGED_EXTRACT_SQL = """
WITH dup AS (
  SELECT incident_id FROM incident_extract WHERE incident_id IS NOT NULL
  GROUP BY incident_id HAVING count(*) > 1
), t AS (
  SELECT e.*, list_filter([
      CASE WHEN e.incident_id IS NULL THEN 'incident_id_not_null' END,
      CASE WHEN e.created_at IS NULL THEN 'created_at_not_null' END,
      CASE WHEN e.resolved_at <= e.created_at THEN 'resolved_at_after_created_at' END,
      CASE WHEN e.severity NOT IN ('SEV1','SEV2','SEV3','SEV4') THEN 'severity_valid' END,
      CASE WHEN e.category NOT IN ('availability','performance','security','deployment',
           'dependency','data','infrastructure') THEN 'category_valid' END,
      CASE WHEN e.status NOT IN ('OPEN','RESOLVED') THEN 'status_valid' END,
      CASE WHEN e.affected_users < 0 THEN 'affected_users_non_negative' END,
      CASE WHEN isnan(e.error_rate) OR e.error_rate < 0 OR e.error_rate > 100 THEN 'error_rate_range' END,
      CASE WHEN e.latency_ms < 0 AND NOT isnan(e.latency_ms) THEN 'latency_non_negative' END,
      CASE WHEN e.request_volume < 0 THEN 'request_volume_non_negative' END,
      CASE WHEN isnan(e.cpu_utilization) OR e.cpu_utilization < 0 OR e.cpu_utilization > 100
           THEN 'cpu_utilization_range' END,
      CASE WHEN isnan(e.memory_utilization) OR e.memory_utilization < 0 OR e.memory_utilization > 100
           THEN 'memory_utilization_range' END,
      CASE WHEN d.incident_id IS NOT NULL THEN 'incident_id_unique' END
    ], lambda x: x IS NOT NULL) AS quality_issues
  FROM incident_extract e LEFT JOIN dup d ON e.incident_id = d.incident_id
)
"""

QUALITY_SUMMARY_SQL = TAGGED_EXTRACT_SQL + """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE len(quality_issues) = 0) AS valid_records,
       count(*) FILTER (WHERE len(quality_issues) > 0) AS invalid_records
FROM t
"""

RULE_HIT_COUNTS_SQL = TAGGED_EXTRACT_SQL + """
SELECT r.rule_id, r.label, count(t.quality_issues) AS violations
FROM quality_rules r LEFT JOIN t ON list_contains(t.quality_issues, r.rule_id)
GROUP BY r.rule_id, r.label
"""

TAG_VIOLATIONS_SQL = TAGGED_EXTRACT_SQL + "SELECT * FROM t"

SPLIT_VALID_SQL = TAGGED_EXTRACT_SQL + """
SELECT * EXCLUDE (quality_issues) FROM t WHERE len(quality_issues) = 0
"""

SPLIT_QUARANTINE_SQL = TAGGED_EXTRACT_SQL + "SELECT * FROM t WHERE len(quality_issues) > 0"

TAG_DUPLICATE_KEYS_SQL = """
SELECT incident_id, created_at,
       CASE WHEN incident_id IS NOT NULL AND count(incident_id) OVER (PARTITION BY incident_id) > 1
            THEN ['incident_id_unique'] ELSE []::VARCHAR[] END AS quality_issues
FROM incident_extract
"""

CONTRACT_DECLARED_VIOLATIONS_SQL = """
WITH e AS (SELECT COLUMNS(*)::VARCHAR FROM incident_extract),
u AS (SELECT * FROM e UNPIVOT INCLUDE NULLS (v FOR field_name IN (COLUMNS(*))))
SELECT c.field_name, 'null' AS kind, count(u.field_name) FILTER (WHERE u.v IS NULL) AS violations
FROM contract_fields c LEFT JOIN u ON u.field_name = c.field_name
WHERE NOT c.nullable GROUP BY c.field_name
UNION ALL
SELECT c.field_name, 'not_allowed', count(u.field_name) FILTER (
         WHERE u.v IS NOT NULL AND NOT list_contains(c.allowed, u.v))
FROM contract_fields c LEFT JOIN u ON u.field_name = c.field_name
WHERE c.allowed IS NOT NULL GROUP BY c.field_name
"""


QUARANTINE_DAILY_BY_RULE_SQL = TAGGED_EXTRACT_SQL + """
SELECT DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER) AS created_date,
       u.rule_id, count(*) AS violations
FROM t, unnest(t.quality_issues) AS u(rule_id)
GROUP BY ALL
"""


def quarantine_daily_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows of a full load per UTC creation date and broken rule.

    Shows where data quality drifts at the source: a rule whose daily count
    jumps points at the day and the defect.  Rows without a creation time form
    their own NULL date.
    """
    from ..functions.lifecycle import utc_date
    tagged = tagging.quarantined_rows(Inputs(spark, folder).tagged_extract())
    return (tagged.select(utc_date("created_at").alias("created_date"),
                          F.explode("quality_issues").alias("rule_id"))
            .groupBy("created_date", "rule_id").agg(F.count(F.lit(1)).alias("violations")))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Incident ids occurring in two or more extract rows, with their counts."""
    return tagging.duplicate_keys(Inputs(spark, folder).table("incident_extract").select("incident_id"),
                                  "incident_id")


def _kind_counts(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return tagging.rule_violation_counts(inp.table("incident_extract"), inp.rules_of_kind(kind))


def rule_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each not-null rule over every extract row."""
    return _kind_counts(spark, folder, R.NOT_NULL)


def rule_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each allowed-values rule (exact, case-sensitive)."""
    return _kind_counts(spark, folder, R.ALLOWED_VALUES)


def rule_min_value(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each inclusive-minimum rule (NaN passes)."""
    return _kind_counts(spark, folder, R.MIN_VALUE)


def rule_range(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each inclusive-range rule (NaN fails)."""
    return _kind_counts(spark, folder, R.RANGE)


def rule_column_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose resolution time is not strictly after creation."""
    return _kind_counts(spark, folder, R.COLUMN_ORDER)


def tag_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract row with the ids of all rules it breaks."""
    return Inputs(spark, folder).tagged_extract()


def tag_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract row, tagged when its non-NULL id occurs more than once."""
    extract = Inputs(spark, folder).table("incident_extract").select("incident_id", "created_at")
    return tagging.tag_duplicate_keys(extract, "incident_id", "incident_id_unique")


def split_valid(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze candidate: extract rows that break no rule."""
    return tagging.valid_rows(Inputs(spark, folder).tagged_extract())


def split_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows that break at least one rule, with the rule ids."""
    return tagging.quarantined_rows(Inputs(spark, folder).tagged_extract())


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, valid and invalid rows of a full load."""
    return tagging.load_report(Inputs(spark, folder).tagged_extract())


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each of the rules, zeros included, with the rule's label."""
    inp = Inputs(spark, folder)
    return tagging.rule_hit_counts(inp.tagged_extract(), inp.rules)


def contract_declared_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values breaking the contract's declared nullability and allowed lists.

    Opt-in checks the shipped rules leave out: one row per (field, kind), all
    counted in one pass over the extract.
    """
    inp = Inputs(spark, folder)
    extract = inp.table("incident_extract")
    checks = []
    for f in inp.fields:
        if not f.nullable:
            checks.append((f.name, "null", F.col(f.name).isNull()))
        if f.allowed is not None:
            c = F.col(f.name)
            checks.append((f.name, "not_allowed", c.isNotNull() & ~c.isin(list(f.allowed))))
    counts = extract.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    entries = [F.struct(F.lit(n).alias("field_name"), F.lit(k).alias("kind"), F.col(f"c{i}").alias("violations"))
               for i, (n, k, _) in enumerate(checks)]
    return counts.select(F.inline(F.array(*entries)))
