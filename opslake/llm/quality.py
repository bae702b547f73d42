"""Document quality by a sparse ensemble of rules over text statistics.

Small decision trees are grown on a bounded sample of labelled documents; every
path from a root to a node is a rule, a conjunction of thresholds.  A logistic
regression with a lasso penalty keeps few of them, and the kept rules are
compiled into one Spark column, so scoring runs no Python.

Defined results: a null text counts as empty and gets the score of its
statistics like any other; without labelled documents every score is 0.5.
Repeated label rows count repeatedly; null labels are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.samples import bounded_rows
from opslake.llm.staging import free_name

SAMPLE_ROWS = 20_000
GOOD_FROM = 0.3

# One condition: statistic, threshold, whether the statistic lies above it.
Rule = tuple[tuple[str, float, bool], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, all of them Spark expressions."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ")

    def share(kept: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kept}]+", "")) / size

    return {
        "characters": F.length(text).cast("double"),
        "capitals": share(r"\p{Lu}"),
        "bars": share("|"),
        "shouts": share("!?"),
        "symbols": share("*#$%&@~^<>{}="),
        "digits": share("0-9"),
        "stops": share(".,;:"),
        "word_length": size / F.size(words),
        "new_words": F.size(F.array_distinct(words)) / F.size(words),
    }


@dataclass
class RuleModel:
    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, stats: dict[str, Column]) -> Column:
        """Probability that the label is 1, as one column over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, threshold, above in rule:
                holds &= stats[name] > threshold if above else stats[name] <= threshold
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _grow(x: np.ndarray, y: np.ndarray, names: list[str], tried: np.ndarray, depth: int, path: Rule) -> list[Rule]:
    """The paths of a tree that splits on the statistic with the largest fall in squared error."""
    least = max(5, len(y) // 200)
    if depth == 0 or len(y) < 2 * least or y.min() == y.max():
        return []
    best = (1e-9, -1, 0.0)
    total, n = y.sum(), len(y)
    for k in tried:
        order = np.argsort(x[:, k], kind="stable")
        value, left = x[order, k], np.cumsum(y[order])[:-1]
        count = np.arange(1, n)
        gain = left ** 2 / count + (total - left) ** 2 / (n - count) - total ** 2 / n
        gain[(value[1:] == value[:-1]) | (count < least) | (n - count < least)] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], k, float((value[at] + value[at + 1]) / 2))
    _, k, threshold = best
    if k < 0:
        return []
    found = []
    for above in (False, True):
        side = (x[:, k] > threshold) == above
        rule = (*path, (names[k], threshold, above))
        found += [rule, *_grow(x[side], y[side], names, tried, depth - 1, rule)]
    return found


def _lasso(rules: np.ndarray, y: np.ndarray, penalty: float, steps: int = 800) -> tuple[float, np.ndarray]:
    """Logistic weights by accelerated proximal gradient steps; the intercept is not penalised."""
    x = np.column_stack([np.ones(len(y)), rules])
    rate = 4 * len(y) / max(np.linalg.norm(x.T @ x, 2), 1e-9)
    w = ahead = np.zeros(x.shape[1])
    for t in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        ahead = new + t / (t + 3) * (new - w)
        w = new
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 12, depth: int = 3,
              penalty: float = 0.0005) -> RuleModel:
    """Rules and weights from statistics ``x`` (rows by ``names``) and labels 0 or 1."""
    if not len(y):
        return RuleModel(0.0, [])
    draw = np.random.default_rng(5)
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        rows = draw.integers(0, len(y), len(y))
        tried = draw.choice(len(names), max(1, 2 * len(names) // 3), replace=False)
        rules |= dict.fromkeys(_grow(x[rows], y[rows], names, tried, depth, ()))
    at = {n: i for i, n in enumerate(names)}
    holds = np.ones((len(y), len(rules)))
    for j, rule in enumerate(rules):
        for name, threshold, above in rule:
            holds[:, j] *= (x[:, at[name]] > threshold) == above
    intercept, weights = _lasso(holds, y, penalty)
    return RuleModel(intercept, [(r, float(w)) for r, w in zip(rules, weights) if w])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Learn from about ``sample_rows`` rows of ``labels`` (doc_id, quality) and their documents."""
    sample = bounded_rows(labels.where("quality in (0, 1)").select("doc_id", "quality"), sample_rows)
    stats = statistics(F.col("text"))
    # The sample's size is bounded, so it goes to the texts and not the texts to it.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "quality", *[c.alias(n) for n, c in stats.items()]).collect())
    rows.sort()
    table = np.array([r[1:] for r in rows], float).reshape(-1, len(stats) + 1)
    return fit_rules(table[:, 1:], table[:, 0], list(stats))


def with_quality(docs: DataFrame, model: RuleModel, name: str = "score") -> DataFrame:
    """``docs`` with the score of every document in the column ``name``."""
    held = free_name(docs, "statistics")
    stats = statistics(F.col("text"))
    counted = docs.withColumn(held, F.struct(*[c.alias(n) for n, c in stats.items()]))
    return counted.withColumn(name, model.score({n: F.col(held)[n] for n in stats})).drop(held)


def keep_good(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The documents that the model does not reject, all columns unchanged."""
    stats = statistics(F.col("text"))
    # A function's argument is computed once; a plain filter would repeat the statistics in every rule.
    bound = F.array(F.struct(*[c.alias(n) for n, c in stats.items()]))
    return docs.where(F.transform(bound, lambda s: model.score({n: s[n] for n in stats}))[0] >= GOOD_FROM)
