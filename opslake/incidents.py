"""The incident preset: declared contract, shipped rule set and layer column lists.

The operators are generic; this module only names the incident columns.  The
same contract and rules ship as the ``contract_fields`` and ``quality_rules``
tables, which the named queries read; the constants here serve callers that
have no such tables (and the tests).
"""

from __future__ import annotations

from .functions.lifecycle import DERIVED_COLUMNS
from .functions.rules import QualityRule

KEY = "incident_id"

# The declared incident contract: (name, type, nullable) in CSV order.
CONTRACT = (
    ("incident_id", "string", False),
    ("created_at", "timestamp", False),
    ("resolved_at", "timestamp", True),
    ("service", "string", False),
    ("region", "string", False),
    ("severity", "string", False),
    ("category", "string", False),
    ("status", "string", False),
    ("description", "string", False),
    ("affected_users", "integer", False),
    ("error_rate", "double", False),
    ("latency_ms", "double", False),
    ("request_volume", "long", False),
    ("cpu_utilization", "double", False),
    ("memory_utilization", "double", False),
    ("root_cause", "string", True),
    ("resolution", "string", True),
    ("resolver_team", "string", True),
    ("source_system", "string", False),
    ("environment", "string", False),
    ("created_by", "string", False),
    ("ingested_at", "timestamp", False),
)

RAW_COLUMNS = tuple(name for name, _, _ in CONTRACT)
SILVER_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

# Gold incident summary: grain, then measures.
SUMMARY_GRAIN = ("created_date", "service", "region", "severity")
SUMMARY_COLUMNS = SUMMARY_GRAIN + ("incident_count", "resolved_count", "open_count",
                                   "avg_duration_minutes")
# Gold resolution performance: grain, then measures.
RESOLUTION_GRAIN = ("resolution_date", "service", "severity")
RESOLUTION_COLUMNS = RESOLUTION_GRAIN + ("resolved_incident_count", "duration_observation_count",
                                         "avg_resolution_minutes", "median_resolution_minutes",
                                         "max_resolution_minutes")

_CATEGORIES = ("availability", "performance", "security", "deployment", "dependency", "data",
               "infrastructure")

# The shipped rule set, in file order: id, kind, column or pair, domain, label.
SHIPPED_RULES = (
    QualityRule("incident_id_not_null", "not_null", "incident_id", label="critical", position=1),
    QualityRule("incident_id_unique", "unique", "incident_id", label="critical", position=2),
    QualityRule("created_at_not_null", "not_null", "created_at", label="critical", position=3),
    QualityRule("resolved_at_after_created_at", "resolved_at_greater_than_created_at",
                column_pair=("created_at", "resolved_at"), label="critical", position=4),
    QualityRule("severity_valid", "allowed_values", "severity",
                allowed=("SEV1", "SEV2", "SEV3", "SEV4"), label="high", position=5),
    QualityRule("category_valid", "allowed_values", "category", allowed=_CATEGORIES,
                label="high", position=6),
    QualityRule("status_valid", "allowed_values", "status", allowed=("OPEN", "RESOLVED"),
                label="high", position=7),
    QualityRule("affected_users_non_negative", "greater_than_or_equal", "affected_users",
                min_value=0.0, label="high", position=8),
    QualityRule("error_rate_range", "range", "error_rate", min_value=0.0, max_value=100.0,
                label="high", position=9),
    QualityRule("latency_non_negative", "greater_than_or_equal", "latency_ms", min_value=0.0,
                label="medium", position=10),
    QualityRule("request_volume_non_negative", "greater_than_or_equal", "request_volume",
                min_value=0.0, label="medium", position=11),
    QualityRule("cpu_utilization_range", "range", "cpu_utilization", min_value=0.0,
                max_value=100.0, label="high", position=12),
    QualityRule("memory_utilization_range", "range", "memory_utilization", min_value=0.0,
                max_value=100.0, label="high", position=13),
)
