"""Quality rules as boolean Column expressions.

A rule is *violated* only when its condition evaluates to TRUE, so a NULL
value passes every kind except ``not_null``.  Comparisons are exact: no
trimming or case folding.  Spark orders NaN above every number, so NaN breaks
an upper bound but passes a lower one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
COLUMN_ORDER = "resolved_at_greater_than_created_at"
ALLOWED_VALUES = "allowed_values"
MIN_VALUE = "greater_than_or_equal"
RANGE = "range"
KNOWN_KINDS = (NOT_NULL, UNIQUE, COLUMN_ORDER, ALLOWED_VALUES, MIN_VALUE, RANGE)


@dataclass(frozen=True)
class QualityRule:
    rule_id: str
    check_kind: str
    column_name: str | None = None
    column_pair: tuple[str, str] | None = None
    allowed: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None
    label: str | None = None
    position: int = 0
    note: str | None = field(default=None, compare=False)

    @property
    def is_unique(self) -> bool:
        return self.check_kind == UNIQUE


def violation(rule: QualityRule) -> Column:
    """Condition that is TRUE exactly when a row breaks ``rule``.

    ``unique`` is not a row-level condition; see ``operators.tagging``.
    """
    kind = rule.check_kind
    if kind == NOT_NULL:
        return F.col(rule.column_name).isNull()
    if kind == ALLOWED_VALUES:
        return ~F.col(rule.column_name).isin(list(rule.allowed or ()))
    if kind == MIN_VALUE:
        return F.col(rule.column_name) < F.lit(rule.min_value)
    if kind == RANGE:
        c = F.col(rule.column_name)
        return (c < F.lit(rule.min_value)) | (c > F.lit(rule.max_value))
    if kind == COLUMN_ORDER:
        earlier, later = rule.column_pair or ("created_at", "resolved_at")
        return F.col(later) <= F.col(earlier)
    raise ValueError(f"rule {rule.rule_id!r} has no row-level condition for kind {kind!r}")


def rules_from_rows(rows) -> list[QualityRule]:
    """Build rules from records shaped like the ``quality_rules`` table, in position order."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        kind = d["check_kind"]
        if kind not in KNOWN_KINDS:
            raise ValueError(f"unknown rule kind {kind!r} for rule {d['rule_id']!r}")
        pair = d.get("column_pair")
        allowed = d.get("allowed")
        out.append(QualityRule(
            rule_id=d["rule_id"], check_kind=kind, column_name=d.get("column_name"),
            column_pair=tuple(pair) if pair is not None else None,
            allowed=tuple(allowed) if allowed is not None else None,
            min_value=d.get("min_value"), max_value=d.get("max_value"),
            label=d.get("label"), position=d.get("position") or 0, note=d.get("note"),
        ))
    ids = [r.rule_id for r in out]
    if len(set(ids)) != len(ids):
        raise ValueError("rule ids must be unique")
    return sorted(out, key=lambda r: r.position)


def rules_from_table(rules_df: DataFrame) -> list[QualityRule]:
    """Load a rule set table (a small configuration table) onto the driver."""
    return rules_from_rows(rules_df.orderBy("position").collect())


def contract_rules(fields) -> list[QualityRule]:
    """Opt-in rules from a contract's declarations, which the shipped rules leave unchecked.

    ``<field>_declared_not_null`` for every field declared not nullable and
    ``<field>_declared_allowed`` for every field with an allowed list; they can be
    appended to a rule set for tagging.
    """
    out = []
    for i, f in enumerate(fields):
        if not f.nullable:
            out.append(QualityRule(f"{f.name}_declared_not_null", NOT_NULL, f.name, label="declared",
                                   position=1000 + 2 * i))
        if f.allowed is not None:
            out.append(QualityRule(f"{f.name}_declared_allowed", ALLOWED_VALUES, f.name,
                                   allowed=tuple(f.allowed), label="declared", position=1001 + 2 * i))
    return out
