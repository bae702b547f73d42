"""CSV typing against a brute-force reader written with Python's csv module."""

import csv as pycsv
import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq

from opslake.sources import csv

from .helpers import FIELDS

INT_RE = re.compile(r"[+-]?[0-9]+")
DBL_RE = re.compile(r"NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
LIMITS = {"int": 2**31, "bigint": 2**63}


def brute_cell(raw, sql_type):
    if raw is None or raw == "":
        return None
    if sql_type == "string":
        return raw
    if sql_type in LIMITS:
        if not INT_RE.fullmatch(raw):
            return None
        v = int(raw)
        return v if -LIMITS[sql_type] <= v < LIMITS[sql_type] else None
    if sql_type == "double":
        return float(raw) if DBL_RE.fullmatch(raw) else None
    if sql_type == "timestamp":
        if not TS_RE.fullmatch(raw):
            return None
        try:
            fmt = "%Y-%m-%dT%H:%M:%S.%f" if "." in raw else "%Y-%m-%dT%H:%M:%S"
            return dt.datetime.strptime(raw, fmt).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            return None
    raise AssertionError(sql_type)


def brute_parse(lines):
    out = []
    for file_name, line_no, line in lines:
        if line_no == 0 or line.strip() == "":
            continue
        cells = next(pycsv.reader([line], quotechar='"', doublequote=True))
        cells = (cells + [None] * len(FIELDS))[:len(FIELDS)]
        batch = file_name[:-4] if file_name.endswith(".csv") else file_name
        out.append((batch, line_no) + tuple(brute_cell(c, f.sql_type) for c, f in zip(cells, FIELDS)))
    return out


def norm(row):
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            v = "NaN"
        if isinstance(v, dt.datetime):
            v = v.astimezone(dt.timezone.utc)
        out.append(v)
    return tuple(out)


def spark_parse(spark, lines):
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    return csv.parse_batch_lines(df, FIELDS)


# Made-up CSV lines for the test, including quoting and unreadable cells.
HEADER = ",".join(f.name for f in FIELDS)
LINES = [
    ("b1.csv", 0, HEADER),
    ("b1.csv", 1, 'INC-1,2025-09-01T10:00:00,2025-09-01T11:00:00.5,svc , r1,SEV1,data,RESOLVED,'
                  '"say ""hi, there""",5,1.5,2e2,7,NaN,.5,,,,m,prod,u,2025-09-01T12:00:00'),
    ("b1.csv", 2, "INC-2,2025-02-30T10:00:00,n/a,svc,r1,SEV1,data,OPEN,d, 7,1,204.5,x,12e3,1,2,a,b,c,m,prod,u"),
    ("b1.csv", 3, "INC-3,2025-09-01T10:00:00"),
    ("b1.csv", 4, ""),
    ("b1.csv", 5, "INC-4,2025-09-01 10:00:00,,s,r,SEV2,data,OPEN,d,99999999999,1,1,1,1,1,,,,m,prod,u,x,extra,more"),
    ("b2.csv", 0, HEADER),
]


def test_small_lines_against_brute_force(spark):
    got = sorted(norm(r) for r in spark_parse(spark, LINES).collect())
    assert got == sorted(norm(r) for r in brute_parse(LINES))
    assert len(got) == 4


def test_quoted_cell_and_unreadable_cells(spark):
    rows = {r["incident_id"]: r for r in spark_parse(spark, LINES).collect()}
    assert rows["INC-1"]["description"] == 'say "hi, there"' and rows["INC-1"]["service"] == "svc "
    assert rows["INC-1"]["latency_ms"] == 200.0 and math.isnan(rows["INC-1"]["cpu_utilization"])
    assert rows["INC-2"]["created_at"] is None and rows["INC-2"]["affected_users"] is None
    assert rows["INC-3"]["resolved_at"] is None and rows["INC-4"]["affected_users"] is None


def test_parse_failures_lists_unreadable_cells(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = sorted(tuple(r) for r in csv.parse_failures(df, FIELDS).collect())
    assert ("b1", 2, "created_at", "2025-02-30T10:00:00") in got
    assert ("b1", 2, "affected_users", " 7") in got
    assert ("b1", 5, "affected_users", "99999999999") in got
    assert ("b1", 5, "ingested_at", "x") in got
    assert all(f != "description" for _, _, f, _ in got)


def test_landed_lines_table_against_brute_force(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01", "batch_lines.parquet")
    table = pq.read_table(path).to_pylist()
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in table]
    got = sorted(norm(r) for r in csv.parse_batch_lines(spark.read.parquet(path), FIELDS).collect())
    assert got == sorted(norm(r) for r in brute_parse(lines))


def test_files_on_storage_match_lines(spark, workdir):
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "b1.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(line for f, _, line in LINES if f == "b1.csv") + "\n")
    from_files = csv.read_contract_csv(spark, folder, FIELDS)
    from_lines = spark_parse(spark, LINES).drop("line_no")
    assert sorted(norm(r) for r in from_files.collect()) == sorted(norm(r) for r in from_lines.collect())


def test_header_check_is_opt_in(spark, workdir):
    import pytest
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    # made-up file whose header swaps two contract names
    names = [f.name for f in FIELDS]
    names[1], names[2] = names[2], names[1]
    with open(os.path.join(folder, "b9.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(names) + "\n" + LINES[1][2] + "\n")
    assert csv.read_contract_csv(spark, folder, FIELDS).count() == 1
    with pytest.raises(Exception):
        csv.read_contract_csv(spark, folder, FIELDS, check_header=True).collect()
