"""Rule tagging, duplicate detection and the valid / quarantine split.

``quality_issues`` is built in one flat projection (one ``when`` per rule
inside a single array) rather than a chain of array unions, so the plan stays
linear in the number of rules and a filter on the tags can be pushed without
blowing up the expression.

Duplicate keys are found with a partial (map-side) aggregate on the key alone
and joined back.  A hot key - one id holding a large share of all rows - costs
one row after the partial aggregate.  When the set of repeated keys is small,
which is checked by measuring it first, it is broadcast so the wide rows are
not shuffled at all; otherwise hot keys are broadcast on their own and their
rows salted across shuffle partitions (see ``mark_repeated_keys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.rules import QualityRule, violation

ISSUES = "quality_issues"
_DUP_FLAG = "__dup_key"
# Largest set of repeated keys that is broadcast instead of shuffled (rows, bytes).
BROADCAST_KEYS_MAX_ROWS = 2_000_000
BROADCAST_KEYS_MAX_BYTES = 64 * 1024 * 1024
# In a shuffle join, a key with at least this many rows is salted over this many buckets.
HOT_KEY_MIN_ROWS = 1_000_000
SALT_BUCKETS = 64
# Hot keys are at most (rows / HOT_KEY_MIN_ROWS); this bounds their broadcast.
HOT_KEYS_MAX_ROWS = 2_000_000


def duplicate_keys(df: DataFrame, *columns: str, sort: bool = True) -> DataFrame:
    """``(columns..., count)`` for values seen in two or more rows, most frequent first.

    NULL forms a group of its own like any other value.
    """
    out = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    return out.orderBy(F.col("count").desc()) if sort else out


def _repeated_key_set(df: DataFrame, key: str, scope: tuple[str, ...]) -> DataFrame:
    """Distinct non-NULL keys occurring more than once within their scope, with ``__n`` rows."""
    cols = [F.col(c).alias(f"__s{i}") for i, c in enumerate(scope)] + [F.col(key).alias(_DUP_FLAG)]
    return (df.where(F.col(key).isNotNull())
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > 1))


def repeated_keys(df: DataFrame, key: str, scope: tuple[str, ...] = ()) -> DataFrame:
    """The repeated-key set (with row counts) that ``mark_repeated_keys`` joins back.

    Computed separately it can be materialised once and reused by several plans.
    """
    return _repeated_key_set(df, key, tuple(scope))


def _join_keys(df: DataFrame, keys: DataFrame, key: str, scope) -> Column:
    cond = df[key] == keys[_DUP_FLAG]
    for i, c in enumerate(scope):
        cond = cond & df[c].eqNullSafe(keys[f"__s{i}"])
    return cond


def mark_repeated_keys(df: DataFrame, key: str, broadcast_check: bool = True,
                       scope: tuple[str, ...] = (), keys: DataFrame | None = None) -> DataFrame:
    """Append boolean ``__dup_key``: the row's non-NULL key occurs more than once.

    ``scope`` columns (for example a batch id) restrict the count to rows that
    share them; NULL scopes are one scope.  ``keys`` is a set from ``repeated_keys`` (default: computed
    here).  With ``broadcast_check`` the set is measured first and, within
    ``BROADCAST_KEYS_MAX_*``, broadcast: the wide rows are never shuffled.  A
    larger set is shuffle-joined, and keys with at least ``HOT_KEY_MIN_ROWS``
    rows - at most total/threshold of them, so a small set - are handled apart:
    they are broadcast and their rows get a salt that spreads them over
    ``SALT_BUCKETS`` shuffle partitions, so no task receives a whole hot key.
    The salt comes from the row's position in its input partition, which a
    retried task over scanned input reproduces; exact copies of one row still
    get different salts.
    """
    scope = tuple(scope)
    if keys is None:
        keys = _repeated_key_set(df, key, scope)
    plain = keys.drop("__n")
    if broadcast_check:
        plain, broadcast = measured_broadcast(plain, F.length(_DUP_FLAG))
    if not broadcast_check or broadcast:
        joined = df.join(plain, _join_keys(df, plain, key, scope), "left")
        return joined.select(*[df[c] for c in df.columns], plain[_DUP_FLAG].isNotNull().alias(_DUP_FLAG))
    # Hot keys: broadcast on their own (at most total / HOT_KEY_MIN_ROWS of them).
    hot = (keys.where(F.col("__n") >= HOT_KEY_MIN_ROWS)
           .select(*[F.col(f"__s{i}").alias(f"__hs{i}") for i in range(len(scope))],
                   F.col(_DUP_FLAG).alias("__hk")))
    hot, _ = measured_broadcast(hot, F.length("__hk"), max_rows=HOT_KEYS_MAX_ROWS)
    hot_cond = F.col(key) == F.col("__hk")
    for i, c in enumerate(scope):
        hot_cond = hot_cond & F.col(c).eqNullSafe(F.col(f"__hs{i}"))
    # NULL keys match nothing; the salt keeps them from meeting in one task.
    salt = F.when(F.col("__hk").isNotNull() | F.col(key).isNull(), F.pmod(F.monotonically_increasing_id(), F.lit(SALT_BUCKETS)))
    salted = (df.join(hot, hot_cond, "left")
              .select(*df.columns, F.col("__hk").isNotNull().alias("__hot"),
                      F.coalesce(salt, F.lit(-1)).cast("int").alias("__salt")))
    # Other repeated keys: a shuffle join on (scope, key, salt); hot rows carry salts no
    # key has.  The join key is one struct on each side.  Compared field by field,
    # Catalyst would see the cold salt is always -1, turn that equality into a filter
    # and shuffle on the key alone - sending every row of a hot key to one task.
    scope_fields = [f"s{i}" for i in range(len(scope))]
    cold = (keys.where(F.col("__n") < HOT_KEY_MIN_ROWS)
            .select(F.col(_DUP_FLAG).alias("__ck"),
                    F.struct(*[F.col(f"__s{i}").alias(n) for i, n in enumerate(scope_fields)],
                             F.col(_DUP_FLAG).alias("k"), F.lit(-1).alias("salt")).alias("__ckey")))
    salted = salted.withColumn("__skey", F.struct(*[F.col(c).alias(n) for c, n in zip(scope, scope_fields)],
                                                  F.col(key).alias("k"), F.col("__salt").alias("salt")))
    cold_cond = F.col("__skey") == F.col("__ckey")
    second = salted.join(cold, cold_cond, "left")
    return second.select(*df.columns, (F.col("__hot") | F.col("__ck").isNotNull()).alias(_DUP_FLAG))


def measured_broadcast(small: DataFrame, row_bytes: Column | None = None,
                       max_rows: int | None = None, max_bytes: int | None = None) -> tuple[DataFrame, bool]:
    """``(frame, broadcast?)``: ``small`` marked for broadcast only if it is within the bounds."""
    max_rows = BROADCAST_KEYS_MAX_ROWS if max_rows is None else max_rows
    max_bytes = BROADCAST_KEYS_MAX_BYTES if max_bytes is None else max_bytes
    size = F.coalesce(F.sum(row_bytes), F.lit(0)) if row_bytes is not None else F.lit(0)
    stats = small.agg(F.count(F.lit(1)).alias("n"), size.alias("b")).first()
    if stats["n"] <= max_rows and stats["b"] <= max_bytes:
        return F.broadcast(small), True
    return small, False


def checked_broadcast(small: DataFrame, row_bytes: Column | None = None,
                      max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Measure ``small`` and mark it for broadcast only within the bounds.

    The measurement is its own (narrow, partially aggregated) job; nothing is
    cached, so no memory is held between queries.  Beyond the bounds the frame
    is returned as is and the join shuffles both sides.
    """
    return measured_broadcast(small, row_bytes, max_rows, max_bytes)[0]


def issues_expression(rules: list[QualityRule], duplicate_flag: Column | None = None) -> Column:
    """``array<string>`` of broken rule ids: row rules in order, then the unique rule.

    A concatenation of one-element-or-empty arrays: no higher-order function,
    so the expression (and any filter on its size) stays in generated code.
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(violation(r), F.array(F.lit(r.rule_id))).otherwise(empty)
             for r in rules if not r.is_unique]
    if duplicate_flag is not None:
        parts += [F.when(duplicate_flag, F.array(F.lit(r.rule_id))).otherwise(empty)
                  for r in rules if r.is_unique]
    if not parts:
        return empty
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def unique_rule_key(rules: list[QualityRule], key: str) -> str:
    """The key the uniqueness rule checks (the upsert key is always checked)."""
    for r in rules:
        if r.is_unique and r.column_name:
            if r.column_name != key:
                raise ValueError(f"uniqueness rule {r.rule_id!r} checks {r.column_name!r}, not key {key!r}")
    return key


def tag_violations(df: DataFrame, rules: list[QualityRule], key: str = "incident_id",
                   broadcast_check: bool = True, scope: tuple[str, ...] = (),
                   repeated: DataFrame | None = None) -> DataFrame:
    """Input columns plus ``quality_issues`` (``[]`` when clean, never NULL).

    Duplicates are counted over all input rows, invalid ones included (within
    ``scope``, e.g. per batch file); every copy of a repeated non-NULL key is
    tagged, NULL keys never are.
    """
    unique_rule_key(rules, key)
    if any(r.is_unique for r in rules):
        marked = mark_repeated_keys(df, key, broadcast_check, scope, repeated)
        return marked.select(*df.columns, issues_expression(rules, F.col(_DUP_FLAG)).alias(ISSUES))
    return df.select(*df.columns, issues_expression(rules).alias(ISSUES))


def tag_duplicate_keys(df: DataFrame, key: str = "incident_id", tag: str = "incident_id_unique",
                       broadcast_check: bool = True) -> DataFrame:
    """Input columns plus ``quality_issues`` = ``[tag]`` for repeated keys, else ``[]``."""
    marked = mark_repeated_keys(df, key, broadcast_check)
    issues = F.when(F.col(_DUP_FLAG), F.array(F.lit(tag))).otherwise(F.array().cast("array<string>"))
    return marked.select(*df.columns, issues.alias(ISSUES))


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows that break no rule, without the tag column."""
    return tagged.where(F.size(ISSUES) == 0).drop(ISSUES)


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """Rows that break at least one rule, with their tags."""
    return tagged.where(F.size(ISSUES) > 0)


def validate(df: DataFrame, rules: list[QualityRule], key: str = "incident_id") -> tuple[DataFrame, DataFrame]:
    """``(valid rows, quarantined rows with tags)`` of one load, from one tagging plan."""
    tagged = tag_violations(df, rules, key)
    return valid_rows(tagged), quarantined_rows(tagged)


def load_report(tagged: DataFrame) -> DataFrame:
    """One row: total, valid and invalid record counts of a tagged load."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.size(ISSUES) == 0).alias("valid_records"),
        F.count_if(F.size(ISSUES) > 0).alias("invalid_records"),
    )


def rule_hit_counts(tagged: DataFrame, rules: list[QualityRule], with_label: bool = True) -> DataFrame:
    """Violations per rule (zeros included), counted in one pass over the tags."""
    counts = tagged.agg(*[
        F.count_if(F.array_contains(ISSUES, r.rule_id)).alias(f"c{i}") for i, r in enumerate(rules)
    ])
    entries = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.label).cast("string").alias("label"),
                        F.col(f"c{i}").alias("violations")) for i, r in enumerate(rules)]
    out = counts.select(F.inline(F.array(*entries)))
    return out if with_label else out.drop("label")


def rule_violation_counts(df: DataFrame, rules: list[QualityRule]) -> DataFrame:
    """``rule_id, violations`` for row-level rules, evaluated directly (no tagging)."""
    counts = df.agg(*[F.count_if(violation(r)).alias(f"c{i}") for i, r in enumerate(rules)])
    entries = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"c{i}").alias("violations"))
               for i, r in enumerate(rules)]
    return counts.select(F.inline(F.array(*entries)))
