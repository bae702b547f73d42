"""The daily backlog against counting open incidents at every instant, and its two laws."""

import datetime as dt
import os
import random
from collections import defaultdict

from opslake.operators.backlog import daily_backlog
from opslake.operators.silver import silver_enrich
from opslake.plans import layer_queries
from opslake.plans.inputs import Inputs

from .helpers import incident, incidents_df, ts


def by_counting(rows):
    """(date, service) -> opened, resolved, open at the end, peak; ``rows`` are (service, created, resolved)."""
    first, last = min(c.date() for _, c, _ in rows), max(c.date() for _, c, _ in rows)
    of_service, out = defaultdict(list), {}
    for service, created, resolved in rows:
        of_service[service].append((created, resolved))
    for service, spans in of_service.items():
        day = first
        while day <= last:
            start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
            end = start + dt.timedelta(days=1)
            instants = {start} | {t for span in spans for t in span if t and start <= t < end}

            def open_at(t):
                return sum(c <= t and (r is None or r > t) for c, r in spans)

            out[day, service] = (sum(start <= c < end for c, _ in spans), sum(bool(r) and start <= r < end for _, r in spans),
                                 sum(c < end and (r is None or r >= end) for c, r in spans), max(map(open_at, instants)))
            day += dt.timedelta(days=1)
    return out


def result(df):
    rows = df.collect()
    found = {(r.backlog_date, r.service): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_hand_written_days(spark):
    day = "2025-09-0{} {}".format
    spans = [("pay", day(1, "10:00:00"), day(1, "12:00:00")), ("pay", day(1, "12:00:00"), day(3, "00:00:00")),
             ("pay", day(1, "23:59:59.9"), None), (None, day(3, "08:00:00"), day(9, "00:00:00"))]
    rows = [incident(f"I{i}", service=s, created_at=ts(c), resolved_at=r and ts(r)) for i, (s, c, r) in enumerate(spans)]
    d = [dt.date(2025, 9, i) for i in (1, 2, 3)]
    # The second incident opens as the first resolves; the third day begins as the second resolves.
    assert result(daily_backlog(silver_enrich(incidents_df(spark, rows)))) == {
        (d[0], "pay"): (3, 1, 2, 2), (d[1], "pay"): (0, 0, 2, 2), (d[2], "pay"): (0, 1, 1, 1),
        (d[0], None): (0, 0, 0, 0), (d[1], None): (0, 0, 0, 0), (d[2], None): (1, 0, 1, 1)}


def test_busy_service_equals_counting(spark):
    draw, start = random.Random(6), ts("2025-09-01 20:00:00")
    rows = []
    for i in range(300):
        created = start + dt.timedelta(seconds=draw.randrange(0, 200_000, 30))
        resolved = draw.choice([None, created + dt.timedelta(seconds=draw.randrange(30, 90_000, 30))])
        rows.append(("gateway" if i % 10 else "pay", created, resolved))
    silver = silver_enrich(incidents_df(spark, [incident(f"I{i}", service=s, created_at=c, resolved_at=r) for i, (s, c, r) in enumerate(rows)]))
    assert result(daily_backlog(silver)) == by_counting(rows)


def test_no_incidents(spark):
    assert daily_backlog(silver_enrich(incidents_df(spark, []))).collect() == []


def test_query_equals_counting_and_keeps_its_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = result(layer_queries.daily_backlog(spark, folder))
    utc = dt.timezone.utc
    rows = [tuple(t if i == 0 else t and dt.datetime.fromtimestamp(t / 1e6, utc) for i, t in enumerate(r)) for r in
            Inputs(spark, folder).valid_silver().selectExpr("service", "unix_micros(created_at)", "unix_micros(resolved_at)").collect()]
    assert found == by_counting(rows)
    for (day, service), (opened, resolved, left, peak) in found.items():
        before = found.get((day - dt.timedelta(days=1), service), (0, 0, 0, 0))[2]
        assert left == before + opened - resolved and peak >= left
