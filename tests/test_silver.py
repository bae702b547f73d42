import datetime as dt

from opslake.incidents import SILVER_COLUMNS
from opslake.operators.silver import filter_resolved, silver_enrich, trim_dimensions

from .helpers import incident, incidents_df, ts


def one(spark, **over):
    return silver_enrich(incidents_df(spark, [incident("A", **over)])).first()


def test_resolved_row_derived_values(spark):
    r = one(spark, service="  checkout ", region=" eu ")
    assert r["service"] == "checkout" and r["region"] == "eu"
    assert r["incident_duration_minutes"] == 90.0
    assert r["severity_priority"] == 2 and r["is_resolved"] is True
    assert r["created_date"] == dt.date(2025, 9, 1) and r["resolution_status_consistent"] is True


def test_open_row_and_inconsistent_statuses(spark):
    r = one(spark, status="OPEN", resolved_at=None)
    assert r["incident_duration_minutes"] is None and r["is_resolved"] is False
    assert r["resolution_status_consistent"] is True
    assert one(spark, status="RESOLVED", resolved_at=None)["resolution_status_consistent"] is False
    assert one(spark, status="OPEN")["resolution_status_consistent"] is False
    assert one(spark, status="UNKNOWN")["resolution_status_consistent"] is False
    assert one(spark, status=None)["resolution_status_consistent"] is None
    assert one(spark, status=None)["is_resolved"] is None


def test_duration_floors_each_end_to_seconds(spark):
    r = one(spark, created_at=ts("2025-09-01 10:00:00.900000"), resolved_at=ts("2025-09-01 10:00:01.100000"))
    assert abs(r["incident_duration_minutes"] - 1 / 60) < 1e-12
    r = one(spark, created_at=ts("2025-09-01 10:00:00.100000"), resolved_at=ts("2025-09-01 10:00:00.900000"))
    assert r["incident_duration_minutes"] == 0.0
    assert one(spark, resolved_at=ts("2025-09-01 09:00:00"))["incident_duration_minutes"] == -60.0


def test_severity_priority_is_exact(spark):
    assert [one(spark, severity=s)["severity_priority"] for s in ["SEV1", "SEV4", "sev1", " SEV1", "", None]] \
        == [1, 4, None, None, None, None]


def test_trim_removes_spaces_only(spark):
    r = one(spark, service="\tpay ", region=" eu ")
    assert r["service"] == "\tpay" and r["region"] == " eu"
    df = trim_dimensions(incidents_df(spark, [incident("A", service=None)]))
    assert df.first()["service"] is None


def test_created_date_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = one(spark, created_at=ts("2025-09-02 03:00:00"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r["created_date"] == dt.date(2025, 9, 2)


def test_columns_and_row_count(spark):
    df = incidents_df(spark, [incident("A"), incident("A"), incident("B", status=None)])
    out = silver_enrich(df)
    assert tuple(out.columns) == SILVER_COLUMNS and out.count() == 3


def test_filter_resolved(spark):
    df = incidents_df(spark, [incident("A"), incident("B", resolved_at=None), incident("C", status="resolved"),
                              incident("D", status=None)])
    assert [r["incident_id"] for r in filter_resolved(df).collect()] == ["A"]
