import datetime as dt

from pyspark.sql import functions as F

from opslake.incidents import RESOLUTION_COLUMNS, SUMMARY_COLUMNS, SUMMARY_GRAIN
from opslake.operators import gold

D = dt.date(2025, 9, 1)


def summary_input(spark, rows):
    return spark.createDataFrame(rows, "created_date date, service string, region string, severity string, "
                                       "status string, incident_duration_minutes double")


def resolution_input(spark, rows):
    return spark.createDataFrame(rows, "resolved_at timestamp, service string, severity string, status string, "
                                       "incident_duration_minutes double")


def test_summary_counts_and_mean(spark):
    df = summary_input(spark, [(D, "s", "r", "SEV1", "RESOLVED", 60.0), (D, "s", "r", "SEV1", "RESOLVED", 120.0),
                               (D, "s", "r", "SEV1", "OPEN", None)])
    r = gold.incident_summary(df).first()
    assert tuple(gold.incident_summary(df).columns) == SUMMARY_COLUMNS
    assert (r["incident_count"], r["resolved_count"], r["open_count"], r["avg_duration_minutes"]) == (3, 2, 1, 90.0)


def test_summary_only_open_has_null_mean_and_nulls_group(spark):
    df = summary_input(spark, [(D, "s", "r", "SEV1", "OPEN", None), (None, None, "r", None, "BAD", None),
                               (None, None, "r", None, "OPEN", None)])
    out = {(r["created_date"], r["service"]): r for r in gold.incident_summary(df).collect()}
    assert out[(D, "s")]["avg_duration_minutes"] is None
    assert out[(None, None)]["incident_count"] == 2 and out[(None, None)]["open_count"] == 1


def test_resolution_exact_median_and_nulls(spark):
    t = dt.datetime(2025, 9, 1, 12, tzinfo=dt.timezone.utc)
    df = resolution_input(spark, [(t, "s", "SEV1", "RESOLVED", 30.0), (t, "s", "SEV1", "RESOLVED", None),
                                  (t, "s", "SEV1", "RESOLVED", 90.0)])
    out = gold.resolution_performance(df)
    assert tuple(out.columns) == RESOLUTION_COLUMNS
    r = out.first()
    assert tuple(r)[3:] == (3, 2, 60.0, 60.0, 90.0) and r["resolution_date"] == D


def test_resolution_all_null_durations_and_exclusions(spark):
    t = dt.datetime(2025, 9, 1, 12, tzinfo=dt.timezone.utc)
    df = resolution_input(spark, [(t, "s", "SEV1", "RESOLVED", None), (t, "s", "SEV1", "RESOLVED", None),
                                  (t, "s", "SEV1", "OPEN", 5.0), (None, "s", "SEV1", "RESOLVED", 5.0)])
    rows = gold.resolution_performance(df).collect()
    assert len(rows) == 1 and tuple(rows[0])[3:] == (2, 0, None, None, None)
    assert gold.resolution_performance(df.limit(0)).count() == 0


def test_approx_median_is_an_observed_value_near_the_middle(spark):
    t = dt.datetime(2025, 9, 1, 12, tzinfo=dt.timezone.utc)
    values = [float(v) for v in range(1, 1002)]
    df = resolution_input(spark, [(t, "s", "SEV1", "RESOLVED", v) for v in values])
    approx = gold.resolution_performance(df, exact_median=False).first()["median_resolution_minutes"]
    n = len(values)
    rank = values.index(approx) + 1
    assert abs(rank - (n + 1) // 2) <= 0.01 * n + 1


def test_top_rows_sorted_nulls_first(spark):
    df = summary_input(spark, [(D, "b", "r", "SEV1", "OPEN", None), (None, "a", "r", "SEV1", "OPEN", None)]
                       + [(D + dt.timedelta(days=i), "a", "r", "SEV1", "OPEN", None) for i in range(12)])
    out = gold.top_rows(gold.incident_summary(df), SUMMARY_GRAIN, 10).collect()
    assert len(out) == 10 and out[0]["created_date"] is None
    assert [(r["created_date"], r["service"]) for r in out[1:3]] == [(D, "a"), (D, "b")]
