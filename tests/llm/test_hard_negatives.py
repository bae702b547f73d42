"""Hard negatives against sorting all inner products; all vectors are made up for the tests."""

import numpy as np
import pytest

from opslake.llm import hard_negatives
from opslake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, window long"


def mined(spark, rows, **options):
    table = spark.createDataFrame([(i, v, label, "x", 0, 0) for i, v, label in rows], SCHEMA)
    return sorted(map(tuple, mine_hard_negatives(table, lambda i: i % 5 == 0, **options).collect()))


def expected(rows, positives=5, negatives=3):
    usable = [(i, v, label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    width = max([len(v) for _, v, _ in usable], default=0)
    whole = [np.floor(256 * np.array([*v, *[0] * (width - len(v))], np.float32).astype(float)).astype(int) for _, v, _ in usable]
    out = []
    for (i, _, label), anchor in zip(usable, whole):
        if i % 5:
            continue
        ranked = sorted((-int(anchor @ v), j, other) for (j, _, other), v in zip(usable, whole) if j != i)
        for score, j, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:negatives]
            out += [(i, j, rank, r[1], -score, -r[0]) for rank, r in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.25, 0.5, 3.0])
def test_equals_sorting_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 25)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TASK", 90)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(6, 40))
    rows = [(i, [float(x) for x in (centres[i % 6] + draw.normal(size=40) * spread) / 6], int(draw.integers(0, 4))) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 4) for i in range(30)]  # ties
    found = mined(spark, rows)
    assert found == expected(rows) and len(found) > 100


def test_odd_rows_and_too_few_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.4], 1), (2, [0.9], 2), (3, None, 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1),
            (6, [float("inf"), 1.0], 2), (7, [1.0, 1.0], None), (None, [1.0, 1.0], 1), (10, [-1.0, -1.0], 3), (15, [0.0, 0.0], 2),
            (20, [], 2), (25, [1.0, 0.4], 1)]
    assert mined(spark, rows) == expected(rows) != []
    assert mined(spark, []) == []
    assert mined(spark, [(0, [], 1), (1, [], 1)]) == []
