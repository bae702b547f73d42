"""Filter interactions against removing documents one filter at a time; all texts are made up for the tests."""

import itertools
import random
import re

from opslake.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, source string, hash string, part int, failed long"


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(i, t, s, "x", 0, 1) for i, t, s in rows], SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(docs, marks).collect()
    assert len({tuple(r)[:3] for r in found}) == len(found)
    return {tuple(r)[:3]: tuple(r)[3:] for r in found}


def test_every_order_equals_removal_step_by_step(spark):
    draw = random.Random(4)
    prose = [" ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(250)) for _ in range(4)]
    texts = [None, "", "", " \t", "Short one", prose[0], prose[0], prose[0] + " ", prose[1] + " A|B", prose[1] + " A|B",
             "same " * 300, prose[2].upper(), prose[2].upper(), prose[3], "word " * 50_000 + "#"]
    rows = [(i, t, [None, "", "web", "book"][i % 4]) for i, t in enumerate(texts)] + [(None, prose[0], "web")]
    labels = [(i, (i % 3 != 0) * 1 if i != 4 else None, i % 2) for i in range(12)] + [(None, 1, 1)]
    marks = {i: (q, t) for i, q, t in labels if i is not None}

    documents = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)}
        documents.append((source or "", "".join(f for f in fails if fails[f]), *marks.get(i, (0, 0))))
    want = {}
    for part in {d[0] for d in documents}:
        own, lost = [d for d in documents if d[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                lost[name] += len(removed)
                redundant = sum(name in d[1] for d in own) - len(removed)
                left = [d for d in left if name not in d[1]]
                want[part, order, step] = (len(left), len(removed), redundant, sum(d[1] == name for d in own),
                                           sum(d[2] == 1 for d in removed), sum(d[3] == 1 for d in removed))
        for key in [k for k in want if k[0] == part]:
            want[key] += (lost[key[1][key[2] - 1]],)
    assert audited(spark, rows, labels) == want


def test_repeated_rows_are_not_copies_of_each_other(spark):
    found = audited(spark, [(1, "twice", "web"), (1, "twice", "web"), (2, "twice", "web")], [])
    assert found["web", "EABCD", 1][:2] == (2, 1)


def test_empty_tables(spark):
    assert audited(spark, [], []) == {}
