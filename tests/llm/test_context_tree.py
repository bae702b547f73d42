"""Context-tree scores against the recursion written out, and the unigram score; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from opslake.llm import context_tree
from opslake.llm.context_tree import DEPTH, score_texts

SCHEMA = "doc_id long, text string, block string, learn int, score int"


def scored(spark, texts, learnt):
    docs = spark.createDataFrame([(i, t, "x", 0, 0) for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r for r in score_texts(docs, F.col("doc_id").isin([*learnt, -1])).collect()}


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def decisions(text):
    """(context, bits before, bit) of every binary decision of a text."""
    data = b"\n" * DEPTH + " ".join(tokens(text)).encode() + b"\n"
    for at in range(DEPTH, len(data)):
        bits = f"{data[at]:08b}"
        for k in range(8):
            yield data[at - DEPTH:at], bits[:k], int(bits[k])


def tree_score(learnt_texts, text):
    counts = defaultdict(lambda: [0, 0])
    for learnt in learnt_texts:
        for context, before, bit in decisions(learnt):
            for depth in range(DEPTH + 1):
                counts[context[DEPTH - depth:], before][bit] += 1
    longer = defaultdict(set)
    for context, before in counts:
        if context:
            longer[context[1:], before].add((context, before))

    def own(node):
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    weights = {}

    def weight(node):
        if node not in weights:
            if len(node[0]) == DEPTH:
                weights[node] = own(node)
            else:
                below = sum(weight(n) for n in longer[node])
                high = max(own(node), below)
                weights[node] = high + math.log((math.exp(own(node) - high) + math.exp(below - high)) / 2)
        return weights[node]

    def chance(context, before, depth):
        """That the bit is 1, by the node and those of its longer contexts that were met."""
        node = context[DEPTH - depth:], before
        if node not in counts:
            return 0.5
        alone = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
        if depth == DEPTH or (context[DEPTH - depth - 1:], before) not in counts:
            return alone
        stops = math.exp(own(node) - weight(node)) / 2
        return stops * alone + (1 - stops) * chance(context, before, depth + 1)

    total = 0.0
    for context, before, bit in decisions(text):
        one = chance(context, before, 0)
        total += math.log10(one if bit else 1 - one)
    return total


def test_scores_equal_the_recursion(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "BYTES_PER_BLOCK", 1000)
    draw = random.Random(2)
    parts = ["an", "the", "tion", "é", "漢", "re", "S"]
    texts = [" ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(60)) for _ in range(12)]
    texts += [None, "", " \n ", "  Two\t words ", "x", "never met: 0123", texts[0], texts[0]]
    learnt = [i for i in range(len(texts)) if i % 4]
    counts = Counter(w for i in learnt for w in [*tokens(texts[i]), "\n"])
    total = sum(counts.values())
    found = scored(spark, texts, learnt)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row, own = found[i], [*tokens(text), "\n"]
        assert (row.learn, row.n_tokens, row.n_known, row.train_tokens) == (i in learnt, len(own), sum(w in counts for w in own), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(tree_score([texts[j] for j in learnt], text))


def test_long_text_and_nothing_to_learn_from(spark):
    found = scored(spark, ["ab cd " * 100_000, "zz"], [])
    assert found[1].score == pytest.approx(24 * math.log10(0.5))
    assert (found[0].n_tokens, found[0].n_known, found[0].train_tokens) == (200_001, 0, 0)
    assert scored(spark, [], []) == {}
