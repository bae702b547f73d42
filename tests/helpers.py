import datetime as dt

from pyspark.sql import types as T

from opslake.incidents import CONTRACT
from opslake.sources.contract import contract_schema, fields_from_rows

FIELDS = fields_from_rows(CONTRACT)
SCHEMA = contract_schema(FIELDS)


def ts(s: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(s, fmt).replace(tzinfo=dt.timezone.utc)


def incident(incident_id="INC-1", **over):
    """A made-up, clean 22-column incident row for the tests; keyword arguments override columns."""
    row = {
        "incident_id": incident_id, "created_at": ts("2025-09-01 10:00:00"),
        "resolved_at": ts("2025-09-01 11:30:00"), "service": "checkout", "region": "eu-west-1",
        "severity": "SEV2", "category": "availability", "status": "RESOLVED",
        "description": "checkout errors", "affected_users": 10, "error_rate": 1.5,
        "latency_ms": 120.0, "request_volume": 1000, "cpu_utilization": 40.0,
        "memory_utilization": 50.0, "root_cause": "bad deploy", "resolution": "rolled back",
        "resolver_team": "sre", "source_system": "monitor", "environment": "prod",
        "created_by": "oncall", "ingested_at": ts("2025-09-01 12:00:00"),
    }
    row.update(over)
    return tuple(row[f.name] for f in FIELDS)


def incidents_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def sorted_rows(df, *cols):
    return [tuple(r) for r in (df.orderBy(*cols) if cols else df).collect()]
