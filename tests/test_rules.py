import math

from pyspark.sql import functions as F

from opslake.functions.rules import QualityRule, rules_from_rows, violation
from opslake.incidents import SHIPPED_RULES
from opslake.operators import tagging

from .helpers import incident, incidents_df


def tags_by_id(df):
    return {r["incident_id"]: list(r["quality_issues"]) for r in df.collect()}


def test_clean_row_has_empty_tags(spark):
    out = tagging.tag_violations(incidents_df(spark, [incident("A")]), list(SHIPPED_RULES))
    assert tags_by_id(out) == {"A": []}


def test_each_kind_and_rule_order(spark):
    rows = [
        incident("A", severity="SEV99", affected_users=-10, error_rate=150.0),
        incident("B", resolved_at=None, status="OPEN"),
        incident("C", severity="sev1", category="other", status="resolved"),
        incident("D", latency_ms=-1.0, request_volume=-5, cpu_utilization=100.5, memory_utilization=-0.1),
    ]
    out = tags_by_id(tagging.tag_violations(incidents_df(spark, rows), list(SHIPPED_RULES)))
    assert out["A"] == ["severity_valid", "affected_users_non_negative", "error_rate_range"]
    assert out["B"] == []
    assert out["C"] == ["severity_valid", "category_valid", "status_valid"]
    assert out["D"] == ["latency_non_negative", "request_volume_non_negative", "cpu_utilization_range",
                        "memory_utilization_range"]


def test_null_passes_except_not_null(spark):
    rows = [incident("A", severity=None, status=None, affected_users=None, error_rate=None,
                     resolved_at=None, latency_ms=None)]
    out = tags_by_id(tagging.tag_violations(incidents_df(spark, rows), list(SHIPPED_RULES)))
    assert out == {"A": []}
    rows = [incident(None, created_at=None, resolved_at=None)]
    tagged = tagging.tag_violations(incidents_df(spark, rows), list(SHIPPED_RULES)).collect()
    assert list(tagged[0]["quality_issues"]) == ["incident_id_not_null", "created_at_not_null"]


def test_nan_fails_range_but_passes_minimum(spark):
    rows = [incident("A", error_rate=math.nan, latency_ms=math.nan)]
    out = tags_by_id(tagging.tag_violations(incidents_df(spark, rows), list(SHIPPED_RULES)))
    assert out["A"] == ["error_rate_range"]


def test_equal_or_earlier_resolution_violates(spark):
    from .helpers import ts
    rows = [incident("A", resolved_at=ts("2025-09-01 10:00:00")),
            incident("B", resolved_at=ts("2025-09-01 09:30:00")),
            incident("C", resolved_at=ts("2025-09-01 10:00:00.000001"))]
    out = tags_by_id(tagging.tag_violations(incidents_df(spark, rows), list(SHIPPED_RULES)))
    assert out["A"] == ["resolved_at_after_created_at"]
    assert out["B"] == ["resolved_at_after_created_at"]
    assert out["C"] == []


def test_duplicates_tag_every_copy_but_not_null_keys(spark):
    rows = [incident("A"), incident("A"), incident("B", severity="SEV9"), incident("B"),
            incident(None), incident(None), incident("C")]
    for check in (True, False):
        out = tagging.tag_violations(incidents_df(spark, rows), list(SHIPPED_RULES), broadcast_check=check)
        got = sorted((r["incident_id"] or "", tuple(r["quality_issues"])) for r in out.collect())
        assert got == [("", ("incident_id_not_null",)), ("", ("incident_id_not_null",)),
                       ("A", ("incident_id_unique",)), ("A", ("incident_id_unique",)),
                       ("B", ("incident_id_unique",)), ("B", ("severity_valid", "incident_id_unique")),
                       ("C", ())]


def test_duplicates_scoped_per_batch(spark):
    df = incidents_df(spark, [incident("A"), incident("A"), incident("B")])
    df = df.withColumn("batch_id", F.when(F.col("incident_id") == "B", "b2").otherwise(
        F.monotonically_increasing_id().cast("string")))
    out = tagging.tag_violations(df, list(SHIPPED_RULES), scope=("batch_id",))
    assert all(list(r["quality_issues"]) == [] for r in out.collect())


def test_split_partitions_input_and_report(spark):
    rows = [incident("A"), incident("A"), incident("B", severity="X"), incident("C")]
    tagged = tagging.tag_violations(incidents_df(spark, rows), list(SHIPPED_RULES))
    valid, bad = tagging.valid_rows(tagged), tagging.quarantined_rows(tagged)
    assert valid.count() + bad.count() == 4
    assert [r["incident_id"] for r in valid.collect()] == ["C"]
    assert "quality_issues" not in valid.columns
    assert tuple(tagging.load_report(tagged).first()) == (4, 1, 3)


def test_validate_returns_both_sides(spark):
    rows = [incident("A"), incident("A"), incident("B")]
    valid, bad = tagging.validate(incidents_df(spark, rows), list(SHIPPED_RULES))
    assert [r["incident_id"] for r in valid.collect()] == ["B"] and bad.count() == 2


def test_duplicate_keys_report(spark):
    df = incidents_df(spark, [incident("A"), incident("B"), incident("A"), incident(None),
                              incident(None), incident("C")]).select("incident_id")
    out = [tuple(r) for r in tagging.duplicate_keys(df, "incident_id").collect()]
    assert sorted(out, key=str) == sorted([("A", 2), (None, 2)], key=str)


def test_rule_hit_counts_include_zeros(spark):
    rows = [incident("A", severity="X"), incident("B")]
    tagged = tagging.tag_violations(incidents_df(spark, rows), list(SHIPPED_RULES))
    hits = {r["rule_id"]: (r["label"], r["violations"]) for r in
            tagging.rule_hit_counts(tagged, list(SHIPPED_RULES)).collect()}
    assert len(hits) == 13 and hits["severity_valid"] == ("high", 1) and hits["status_valid"] == ("high", 0)


def test_unknown_rule_kind_is_rejected():
    import pytest
    with pytest.raises(ValueError):
        rules_from_rows([{"rule_id": "x", "check_kind": "regex", "position": 1}])
    with pytest.raises(ValueError):
        violation(QualityRule("u", "unique", "incident_id"))


def test_plan_grows_linearly_with_rules(spark):
    df = incidents_df(spark, [incident("A")])

    def plan_size(n):
        rules = [QualityRule(f"r{i}", "greater_than_or_equal", "latency_ms", min_value=float(i), position=i)
                 for i in range(n)]
        out = tagging.valid_rows(tagging.tag_violations(df, rules))
        return len(out._jdf.queryExecution().optimizedPlan().toString())

    small, large = plan_size(4), plan_size(16)
    assert large < small * 6


def test_no_python_udf_in_tagging_plan(spark):
    df = incidents_df(spark, [incident("A")])
    plan = tagging.tag_violations(df, list(SHIPPED_RULES))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_contract_rules_are_opt_in_checks(spark):
    from opslake.functions.rules import contract_rules
    from opslake.sources.contract import ContractField
    fields = [ContractField("incident_id", "string", False), ContractField("resolved_at", "timestamp", True),
              ContractField("environment", "string", False, ("prod", "staging", "dev"))]
    rules = contract_rules(fields)
    assert [r.rule_id for r in rules] == ["incident_id_declared_not_null", "environment_declared_not_null",
                                          "environment_declared_allowed"]
    df = spark.createDataFrame([("A", None, "prod"), (None, None, "Prod"), ("C", None, None)],
                               "incident_id string, resolved_at timestamp, environment string")
    out = {r["incident_id"]: list(r["quality_issues"]) for r in tagging.tag_violations(df, rules).collect()}
    assert out == {"A": [], None: ["incident_id_declared_not_null", "environment_declared_allowed"],
                   "C": ["environment_declared_not_null"]}


def test_uniqueness_rule_must_check_the_key(spark):
    import pytest
    df = incidents_df(spark, [incident("A")])
    other = [QualityRule("service_unique", "unique", "service", position=1)]
    with pytest.raises(ValueError):
        tagging.tag_violations(df, other, key="incident_id")


def test_salted_shuffle_path_gives_the_same_tags(spark, monkeypatch):
    rows = [incident("HOT") for _ in range(40)] + [incident("A"), incident("A"), incident("B"),
                                                    incident(None), incident(None)]
    df = incidents_df(spark, rows).repartition(4)
    expected = sorted((r["incident_id"] or "", tuple(r["quality_issues"]))
                      for r in tagging.tag_violations(df, list(SHIPPED_RULES)).collect())
    monkeypatch.setattr(tagging, "BROADCAST_KEYS_MAX_ROWS", 0)
    monkeypatch.setattr(tagging, "HOT_KEY_MIN_ROWS", 10)
    out = tagging.tag_violations(df, list(SHIPPED_RULES))
    got = sorted((r["incident_id"] or "", tuple(r["quality_issues"])) for r in out.collect())
    assert got == expected
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_salted_path_respects_scope(spark, monkeypatch):
    rows = [incident("HOT") for _ in range(30)] + [incident("A"), incident("A")]
    df = incidents_df(spark, rows).withColumn(
        "batch_id", F.when(F.col("incident_id") == "A", F.monotonically_increasing_id().cast("string"))
        .otherwise(F.lit("b1")))
    monkeypatch.setattr(tagging, "BROADCAST_KEYS_MAX_ROWS", 0)
    monkeypatch.setattr(tagging, "HOT_KEY_MIN_ROWS", 10)
    out = tagging.tag_violations(df, list(SHIPPED_RULES), scope=("batch_id",)).collect()
    tags = {(r["incident_id"], tuple(r["quality_issues"])) for r in out}
    assert tags == {("HOT", ("incident_id_unique",)), ("A", ())}
