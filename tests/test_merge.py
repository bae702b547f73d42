import pytest

from opslake.operators.merge import UpsertError, retain_unmatched, union_aligned, upsert_by_key


def snap(spark, rows):
    return spark.createDataFrame(rows, "incident_id bigint, service string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("check", [True, False])
def test_insert_replace_retain(spark, check):
    existing = snap(spark, [(1, "a"), (2, "b"), (3, "c")])
    incoming = snap(spark, [(2, "B"), (4, "d")])
    assert rows(upsert_by_key(existing, incoming, broadcast_check=check)) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    assert rows(retain_unmatched(existing, incoming, broadcast_check=check)) == [(1, "a"), (3, "c")]


def test_upsert_is_idempotent(spark):
    existing = snap(spark, [(1, "a"), (2, "b")])
    incoming = snap(spark, [(2, "B"), (5, "e")])
    once = upsert_by_key(existing, incoming)
    assert rows(upsert_by_key(once, incoming)) == rows(once)


def test_columns_align_by_name(spark):
    existing = snap(spark, [(1, "a")])
    incoming = spark.createDataFrame([("z", 9)], "service string, incident_id bigint")
    out = upsert_by_key(existing, incoming)
    assert out.columns == ["incident_id", "service"] and rows(out) == [(1, "a"), (9, "z")]
    assert rows(union_aligned(existing, incoming.union(spark.createDataFrame([("y", 1)], incoming.schema)))) \
        == [(1, "a"), (1, "y"), (9, "z")]


def test_repeated_incoming_key_raises(spark):
    with pytest.raises(UpsertError):
        upsert_by_key(snap(spark, [(1, "a")]), snap(spark, [(2, "x"), (2, "y")]))


def test_other_columns_raise(spark):
    extra = spark.createDataFrame([(2, "x", 1)], "incident_id bigint, service string, extra int")
    with pytest.raises(UpsertError):
        upsert_by_key(snap(spark, [(1, "a")]), extra)


def test_null_keys_never_match(spark):
    existing = snap(spark, [(None, "a"), (1, "b")])
    incoming = snap(spark, [(None, "z")])
    assert rows(retain_unmatched(existing, incoming)) == [(1, "b"), (None, "a")]
