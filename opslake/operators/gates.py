"""Dataset quality gates as reports ``(gate, violations, passed)``.

Each report is computed in a single pass: the checked table and the table it
is reconciled with are projected to a few narrow marker columns, unioned, and
reduced by one global aggregate of ``count_if`` / ``sum`` expressions.  No
join is needed and every predicate counts offending *rows* once.  Schema gates
compare column names on the driver and cost nothing.

``enforce`` collects the (at most a handful of) report rows and raises
``GateFailed`` when any gate has violations; jobs call it before publishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, functions as F

from ..functions.lifecycle import KNOWN_STATUSES, SEVERITY_PRIORITY, STATUS_OPEN, STATUS_RESOLVED
from ..functions.lifecycle import is_resolved, severity_priority, utc_date
from ..incidents import RESOLUTION_COLUMNS, RESOLUTION_GRAIN, SILVER_COLUMNS, SUMMARY_COLUMNS, SUMMARY_GRAIN

SILVER_GATES = ("gate_silver_columns", "gate_row_count", "gate_durations", "gate_derived_fields",
                "gate_lifecycle")
SUMMARY_GATES = ("gate_summary_columns", "gate_summary_total", "gate_summary_counts",
                 "gate_summary_grain")
RESOLUTION_GATES = ("gate_resolution_columns", "gate_resolution_total", "gate_resolution_metrics",
                    "gate_resolution_grain")
GOLD_GATES = SUMMARY_GATES + RESOLUTION_GATES

_SRC = "__src"


class GateFailed(ValueError):
    """A dataset failed one or more gates; nothing may be published."""

    def __init__(self, failures: list[Row]):
        self.failures = failures
        super().__init__("; ".join(f"{r['gate']}: {r['violations']} violation(s)" for r in failures))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def missing_columns(df: DataFrame, required) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


# Row predicates (TRUE = offending row) --------------------------------------

def duration_violation() -> Column:
    ir, d = F.col("is_resolved"), F.col("incident_duration_minutes")
    return _true(ir.isNull() | (ir & (d.isNull() | (d < 0))) | (~ir & d.isNotNull()))


def derived_field_violation() -> Column:
    sev, st, created = F.col("severity"), F.col("status"), F.col("created_at")
    prio, day, res = F.col("severity_priority"), F.col("created_date"), F.col("is_resolved")
    return _true(
        sev.isNull() | ~sev.isin(list(SEVERITY_PRIORITY)) | st.isNull() | ~st.isin(list(KNOWN_STATUSES))
        | created.isNull()
        | prio.isNull() | ~prio.eqNullSafe(severity_priority(sev))
        | day.isNull() | ~day.eqNullSafe(utc_date(created))
        | res.isNull() | ~res.eqNullSafe(is_resolved(st))
    )


def lifecycle_violation() -> Column:
    st, r, flag = F.col("status"), F.col("resolved_at"), F.col("resolution_status_consistent")
    return _true(
        st.isNull() | ~st.isin(list(KNOWN_STATUSES))
        | ((st == STATUS_RESOLVED) & r.isNull()) | ((st == STATUS_OPEN) & r.isNotNull())
        | ~F.coalesce(flag, F.lit(False))
    )


def summary_count_violation() -> Column:
    ic, rc, oc = F.col("incident_count"), F.col("resolved_count"), F.col("open_count")
    return _true(ic.isNull() | (ic <= 0) | rc.isNull() | (rc < 0) | oc.isNull() | (oc < 0)
                 | ~(rc + oc).eqNullSafe(ic))


def resolution_metric_violation() -> Column:
    n, obs = F.col("resolved_incident_count"), F.col("duration_observation_count")
    metrics = [F.col("avg_resolution_minutes"), F.col("median_resolution_minutes"),
               F.col("max_resolution_minutes")]
    any_negative = metrics[0] < 0
    any_present = metrics[0].isNotNull()
    any_absent = metrics[0].isNull()
    for m in metrics[1:]:
        any_negative = any_negative | (m < 0)
        any_present = any_present | m.isNotNull()
        any_absent = any_absent | m.isNull()
    return _true(n.isNull() | (n <= 0) | obs.isNull() | (obs < 0) | (obs > n) | any_negative
                 | ((obs == 0) & any_present) | ((obs > 0) & any_absent))


# Report assembly ------------------------------------------------------------

def _rows(agg: DataFrame, entries: list[tuple[str, Column]]) -> DataFrame:
    structs = [F.struct(F.lit(name).alias("gate"), v.cast("bigint").alias("violations"))
               for name, v in entries]
    return (agg.select(F.inline(F.array(*structs)))
            .select("gate", "violations", (F.col("violations") == 0).alias("passed")))


def _grain_repeats(df: DataFrame, grain) -> DataFrame:
    """One row per grain value that occurs in more than one row (NULLs equal)."""
    return df.groupBy(*grain).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)


def silver_gate_report(silver: DataFrame, bronze: DataFrame, gates=SILVER_GATES) -> DataFrame:
    """The five Silver gates, evaluated on ``silver`` against the ``bronze`` it came from."""
    missing = len(missing_columns(silver, SILVER_COLUMNS))
    wanted_rows = [g for g in gates if g in ROW_GATES]
    if missing and wanted_rows:
        raise GateFailed([Row(gate="gate_silver_columns", violations=missing, passed=False)])
    marks = [F.lit(True).alias(_SRC)] + [ROW_GATES[g]().alias(g) for g in wanted_rows]
    parts = silver.select(*marks)
    if "gate_row_count" in gates:
        parts = parts.unionByName(
            bronze.select(F.lit(False).alias(_SRC), *[F.lit(False).alias(g) for g in wanted_rows]))
    agg_cols = [F.count_if(F.col(_SRC)).alias("__silver_rows"),
                F.count_if(~F.col(_SRC)).alias("__bronze_rows")]
    agg_cols += [F.count_if(F.col(g)).alias(g) for g in wanted_rows]
    agg = parts.agg(*agg_cols)
    entries = []
    for g in gates:
        if g == "gate_silver_columns":
            entries.append((g, F.lit(missing)))
        elif g == "gate_row_count":
            entries.append((g, F.abs(F.col("__silver_rows") - F.col("__bronze_rows"))))
        else:
            entries.append((g, F.col(g)))
    return _rows(agg, entries)


ROW_GATES = {"gate_durations": duration_violation, "gate_derived_fields": derived_field_violation,
             "gate_lifecycle": lifecycle_violation}


def blocking_rows(silver: DataFrame) -> DataFrame:
    """The rows of ``silver`` that a row-wise gate counts as violations, with ``failed_gates`` in gate order."""
    failed = F.array_compact(F.array(*[F.when(violation(), F.lit(gate)) for gate, violation in ROW_GATES.items()]))
    return silver.withColumn("failed_gates", failed).where(F.size("failed_gates") > 0)


def _eligible() -> Column:
    return (F.col("status") == STATUS_RESOLVED) & F.col("resolved_at").isNotNull()


def gold_gate_report(summary: DataFrame | None, resolution: DataFrame | None, silver: DataFrame,
                     gates=GOLD_GATES) -> DataFrame:
    """Incident-summary and resolution gates, reconciled against ``silver`` in one pass.

    Each Gold table contributes its rows (count and row predicate) and its
    repeated grain values; Silver contributes one narrow row per record with an
    eligibility flag.  One global aggregate over the union answers every gate,
    so Silver is scanned once however many gates are asked for.
    """
    tables = {"summary": (summary, SUMMARY_GATES, SUMMARY_COLUMNS, SUMMARY_GRAIN, "incident_count",
                          summary_count_violation, 1, 3),
              "resolution": (resolution, RESOLUTION_GATES, RESOLUTION_COLUMNS, RESOLUTION_GRAIN,
                             "resolved_incident_count", resolution_metric_violation, 4, 5)}
    blank = dict(__cnt=F.lit(0).cast("bigint"), __bad=F.lit(False), __dup=F.lit(False), __elig=F.lit(False))

    def part(df, src, **cols):
        vals = {**blank, **cols}
        return df.select(F.lit(src).alias(_SRC), *[vals[k].alias(k) for k in blank])

    parts, missing = [], {}
    for name, (df, names, required, grain, count_col, row_violation, src_rows, src_dup) in tables.items():
        wanted = [g for g in gates if g in names]
        if not wanted:
            continue
        columns_gate, total_gate, rows_gate, grain_gate = names
        missing[name] = len(missing_columns(df, required))
        if missing[name] and any(g != columns_gate for g in wanted):
            raise GateFailed([Row(gate=columns_gate, violations=missing[name], passed=False)])
        if total_gate in wanted or rows_gate in wanted:
            parts.append(part(df, src_rows, __cnt=F.col(count_col).cast("bigint"),
                              __bad=row_violation() if rows_gate in wanted else F.lit(False)))
        if grain_gate in wanted:
            parts.append(part(_grain_repeats(df, grain), src_dup, __dup=F.lit(True)))
    if any(g in gates for g in ("gate_summary_total", "gate_resolution_total")):
        elig = _true(_eligible()) if "gate_resolution_total" in gates else F.lit(False)
        parts.append(part(silver, 2, __elig=elig))
    src = F.col(_SRC)
    if parts:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        agg = union.agg(
            F.coalesce(F.sum(F.when(src == 1, F.col("__cnt"))), F.lit(0)).alias("__summary_total"),
            F.coalesce(F.sum(F.when(src == 4, F.col("__cnt"))), F.lit(0)).alias("__resolution_total"),
            F.count_if(src == 2).alias("__silver_rows"),
            F.count_if((src == 2) & F.col("__elig")).alias("__eligible_rows"),
            F.count_if((src == 1) & F.col("__bad")).alias("__summary_bad"),
            F.count_if((src == 4) & F.col("__bad")).alias("__resolution_bad"),
            F.count_if(src == 3).alias("__summary_dup"),
            F.count_if(src == 5).alias("__resolution_dup"),
        )
    else:
        agg = silver.sparkSession.range(1)
    measure = {
        "gate_summary_columns": lambda: F.lit(missing.get("summary", 0)),
        "gate_summary_total": lambda: F.abs(F.col("__summary_total") - F.col("__silver_rows")),
        "gate_summary_counts": lambda: F.col("__summary_bad"),
        "gate_summary_grain": lambda: F.col("__summary_dup"),
        "gate_resolution_columns": lambda: F.lit(missing.get("resolution", 0)),
        "gate_resolution_total": lambda: F.abs(F.col("__resolution_total") - F.col("__eligible_rows")),
        "gate_resolution_metrics": lambda: F.col("__resolution_bad"),
        "gate_resolution_grain": lambda: F.col("__resolution_dup"),
    }
    return _rows(agg, [(g, measure[g]()) for g in gates])


def summary_gate_report(summary: DataFrame, silver: DataFrame, gates=SUMMARY_GATES) -> DataFrame:
    """The four incident-summary gates, reconciled against ``silver``."""
    return gold_gate_report(summary, None, silver, gates)


def resolution_gate_report(resolution: DataFrame, silver: DataFrame, gates=RESOLUTION_GATES) -> DataFrame:
    """The four resolution gates, reconciled against the eligible rows of ``silver``."""
    return gold_gate_report(None, resolution, silver, gates)


def sla_gate_report(breaches: DataFrame, silver: DataFrame) -> DataFrame:
    """Resolved counts add up to the eligible Silver rows, and the grain is unique."""
    counted = breaches.select(F.col("resolved_incident_count").alias("n"), F.lit(0).alias("dup"))
    eligible = silver.where(_eligible()).select(F.lit(-1).cast("bigint").alias("n"), F.lit(0).alias("dup"))
    repeats = _grain_repeats(breaches, RESOLUTION_GRAIN).select(F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("dup"))
    sums = counted.unionByName(eligible).unionByName(repeats).agg(
        F.coalesce(F.abs(F.sum("n")), F.lit(0)).alias("n"), F.coalesce(F.sum("dup"), F.lit(0)).alias("dup"))
    return _rows(sums, [("gate_sla_total", F.col("n")), ("gate_sla_grain", F.col("dup"))])


def enforce(report: DataFrame) -> list[Row]:
    """Collect a gate report (a few rows) and raise ``GateFailed`` if any gate failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise GateFailed(failed)
    return rows
