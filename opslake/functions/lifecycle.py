"""Silver lifecycle columns as built-in Column expressions.

Every expression stays inside whole-stage code generation; none needs a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Severity codes and the priority each one maps to.
SEVERITY_PRIORITY = {"SEV1": 1, "SEV2": 2, "SEV3": 3, "SEV4": 4}
# Lifecycle status codes.
STATUS_OPEN = "OPEN"
STATUS_RESOLVED = "RESOLVED"
KNOWN_STATUSES = (STATUS_OPEN, STATUS_RESOLVED)

# Derived Silver columns, in the order they are appended.
DERIVED_COLUMNS = (
    "incident_duration_minutes",
    "severity_priority",
    "is_resolved",
    "created_date",
    "resolution_status_consistent",
)

_SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_col(c))


def duration_minutes(created, resolved) -> Column:
    """Minutes between two instants, each floored to whole epoch seconds first.

    NULL when either end is NULL; negative spans are kept.
    """
    return (F.unix_seconds(_col(resolved)) - F.unix_seconds(_col(created))) / F.lit(60.0)


def severity_priority(severity) -> Column:
    """1 to 4 for exactly SEV1 to SEV4, NULL for anything else."""
    s = _col(severity)
    expr = None
    for code, prio in SEVERITY_PRIORITY.items():
        expr = F.when(s == code, F.lit(prio)) if expr is None else expr.when(s == code, F.lit(prio))
    return expr.cast("int")


def is_resolved(status) -> Column:
    """status = 'RESOLVED', case-sensitive; NULL for a NULL status."""
    return _col(status) == F.lit(STATUS_RESOLVED)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def status_consistent(status, resolved_at) -> Column:
    """RESOLVED with a resolution time, or OPEN without one.

    FALSE for any other status or a mismatch, NULL for a NULL status.
    """
    s, r = _col(status), _col(resolved_at)
    return (
        F.when(s.isNull(), F.lit(None).cast("boolean"))
        .when(s == STATUS_RESOLVED, r.isNotNull())
        .when(s == STATUS_OPEN, r.isNull())
        .otherwise(F.lit(False))
    )


def derived_columns(created_at="created_at", resolved_at="resolved_at",
                    severity="severity", status="status") -> dict[str, Column]:
    """The five Silver columns, keyed by name, in output order."""
    return {
        "incident_duration_minutes": duration_minutes(created_at, resolved_at),
        "severity_priority": severity_priority(severity),
        "is_resolved": is_resolved(status),
        "created_date": utc_date(created_at),
        "resolution_status_consistent": status_consistent(status, resolved_at),
    }
