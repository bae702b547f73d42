"""Tagging, splitting and Gold reconciliation on random rows, against a plain-Python evaluator."""

import math
from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings, strategies as st

from opslake.incidents import SHIPPED_RULES
from opslake.operators import gold, tagging
from opslake.operators.silver import silver_enrich

from .helpers import FIELDS, incident, incidents_df, ts

RULES = list(SHIPPED_RULES)

ids = st.sampled_from(["INC-1", "INC-2", "INC-3", "inc-1", "INC-1 ", None])
severity = st.sampled_from(["SEV1", "SEV2", "SEV3", "SEV4", "sev1", " SEV2", "", "SEV99", None])
category = st.sampled_from(["availability", "data", "Data", "other", "", None])
status = st.sampled_from(["OPEN", "RESOLVED", "resolved", " OPEN", "UNKNOWN", None])
number = st.one_of(st.none(), st.just(math.nan), st.floats(-200, 200, allow_nan=False))
count = st.one_of(st.none(), st.integers(-1000, 1000))
when = st.sampled_from([None, ts("2025-09-01 10:00:00"), ts("2025-09-01 10:00:00.500000"),
                        ts("2025-09-01 09:00:00"), ts("2025-09-02 00:00:00")])

row = st.builds(lambda i, sev, cat, stt, u, er, lat, vol, cpu, mem, c, r: incident(
    i, severity=sev, category=cat, status=stt, affected_users=u, error_rate=er, latency_ms=lat,
    request_volume=vol, cpu_utilization=cpu, memory_utilization=mem, created_at=c, resolved_at=r),
    ids, severity, category, status, count, number, number, count, number, number, when, when)


def expected_tags(rows):
    names = [f.name for f in FIELDS]
    key_counts = Counter(r[0] for r in rows if r[0] is not None)
    out = []
    for r in rows:
        v = dict(zip(names, r))
        tags = []
        for rule in RULES:
            x = v.get(rule.column_name) if rule.column_name else None
            if rule.check_kind == "not_null":
                hit = x is None
            elif rule.check_kind == "allowed_values":
                hit = x is not None and x not in rule.allowed
            elif rule.check_kind == "greater_than_or_equal":
                hit = x is not None and not (isinstance(x, float) and math.isnan(x)) and x < rule.min_value
            elif rule.check_kind == "range":
                hit = x is not None and ((isinstance(x, float) and math.isnan(x))
                                         or x < rule.min_value or x > rule.max_value)
            elif rule.check_kind == "resolved_at_greater_than_created_at":
                a, b = v["created_at"], v["resolved_at"]
                hit = a is not None and b is not None and b <= a
            else:
                continue
            if hit:
                tags.append(rule.rule_id)
        if v["incident_id"] is not None and key_counts[v["incident_id"]] > 1:
            tags.append("incident_id_unique")
        out.append(tags)
    return out


DESCRIPTION = [f.name for f in FIELDS].index("description")


def numbered(rows):
    """Carry each row's position in ``description``, which no rule reads."""
    return [r[:DESCRIPTION] + (str(i),) + r[DESCRIPTION + 1:] for i, r in enumerate(rows)]


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=80))
def test_tags_match_plain_python(spark, rows):
    rows = numbered(rows)
    got = {int(r["description"]): list(r["quality_issues"])
           for r in tagging.tag_violations(incidents_df(spark, rows), RULES).collect()}
    assert got == dict(enumerate(expected_tags(rows)))


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60))
def test_split_partitions_and_gold_reconciles(spark, rows):
    tagged = tagging.tag_violations(incidents_df(spark, rows), RULES)
    valid, bad = tagging.valid_rows(tagged), tagging.quarantined_rows(tagged)
    assert valid.count() + bad.count() == len(rows)
    assert valid.groupBy("incident_id").count().where("count > 1").count() == 0
    silver = silver_enrich(valid)
    summary = gold.incident_summary(silver)
    total = summary.groupBy().sum("incident_count").first()[0] or 0
    assert total == silver.count()
    res = gold.resolution_performance(silver).groupBy().sum("resolved_incident_count").first()[0] or 0
    assert res == silver.where("status = 'RESOLVED' AND resolved_at IS NOT NULL").count()
