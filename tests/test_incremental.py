import datetime as dt
import os

import pytest

from opslake.incidents import SHIPPED_RULES
from opslake.operators import batches
from opslake.plans.jobs import Lake

from .helpers import FIELDS, incident

RULES = list(SHIPPED_RULES)


def lines_of(file_name, rows):
    """CSV lines (header first) for made-up incident rows."""
    def cell(v):
        if v is None:
            return ""
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%dT%H:%M:%S")
        s = str(v)
        return '"' + s.replace('"', '""') + '"' if ("," in s or '"' in s) else s
    out = [(file_name, 0, ",".join(f.name for f in FIELDS))]
    out += [(file_name, i + 1, ",".join(cell(v) for v in r)) for i, r in enumerate(rows)]
    return out


# Three made-up batches: two new keys; an update and a new key; a new key and an invalid row.
BATCHES = [
    ("batch_0001.csv", [incident("INC-1"), incident("INC-2")]),
    ("batch_0002.csv", [incident("INC-1", severity="SEV3", affected_users=250), incident("INC-3")]),
    ("batch_0003.csv", [incident("INC-4"), incident("INC-5", severity="SEV99")]),
]


def test_replay_plan(spark):
    landing_df = spark.createDataFrame(
        [("b2.csv", dt.datetime(2025, 9, 2)), ("b1.csv", dt.datetime(2025, 9, 2)), ("_x.csv", dt.datetime(2025, 9, 1)),
         ("old.csv", dt.datetime(2025, 8, 1)), ("a b.csv", dt.datetime(2025, 9, 3))],
        "file_name string, landed_at timestamp")
    ledger = spark.createDataFrame([(1, "old"), (2, "gone")], "seq bigint, batch_id string")
    got = {r["batch_id"]: (r["action"], r["apply_order"]) for r in batches.replay_plan(landing_df, ledger).collect()}
    assert got == {"b1": ("apply", 1), "b2": ("apply", 2), "_x": ("rejected", None), "old": ("skipped", None),
                   "a b": ("rejected", None)}
