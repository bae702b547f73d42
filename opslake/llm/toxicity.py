"""Toxic text by non-negative positive-unlabelled learning.

Only documents confirmed as toxic count as examples; all other text is
unlabelled, and may be toxic too.  A linear classifier over words that are more
frequent in the confirmed documents minimises a risk in which the share of toxic
text among the unlabelled, the class prior, is taken out, and which never turns
negative.  Words are counted over all documents.  The samples that the weights are
fitted to are bounded, and every document is scored on its whole text.

Defined results: a null text counts as empty and gets the score of a text
without any telling word; without a confirmed document every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.samples import bounded_rows
from opslake.llm.text_arrays import LETTERS, Spans, lower_ascii, slices, words
from opslake.operators.tagging import checked_broadcast

POSITIVE_ROWS = 5_000
UNLABELLED_ROWS = 20_000
VOCABULARY = 256
# The share of the confirmed documents that a telling word must occur in.
LEAST_SHARE = 0.01
# Insults are inflected in many languages: leading parts of a word count as words too.
STEM_BYTES = (4, 6)


@dataclass
class ToxicModel:
    vocabulary: np.ndarray  # sorted fingerprints of lower-case words
    weights: np.ndarray
    intercept: float


def _words(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices with the fingerprints of every word and its stems, and the text each stands in."""
    for part, data, offsets in slices(batch):
        data = lower_ascii(data)
        starts, ends, first = words(data, offsets, LETTERS)
        at, spans = np.repeat(np.arange(part.num_rows), np.diff(first)), Spans(data)
        found, where = [spans.of(starts, ends)], [at]
        for size in STEM_BYTES:
            longer = ends - starts > size
            found.append(spans.of(starts[longer], starts[longer] + size))
            where.append(at[longer])
        yield part, np.concatenate(found), np.concatenate(where)


def _documents_with(texts: DataFrame, among: np.ndarray | None = None) -> dict[int, int]:
    """In how many texts each word occurs; of the sorted words ``among`` only, else of those in enough texts to be telling."""
    shared = texts.sparkSession.sparkContext.broadcast(among)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, at in _words(batch):
                if shared.value is not None:
                    known = np.isin(found, shared.value)
                    found, at = found[known], at[known]
                order = np.lexsort([at, found])
                found, at = found[order], at[order]
                once = np.append(True, (found[1:] != found[:-1]) | (at[1:] != at[:-1]))[:len(found)]
                word, documents = np.unique(found[once], return_counts=True)
                yield pa.record_batch({"word": pa.array(word.view(np.int64)), "documents": pa.array(documents, pa.int64())})

    counts = texts.mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    least = 1 if among is not None else max(5, LEAST_SHARE * texts.count())
    return {r["word"] & (1 << 64) - 1: r["documents"] for r in counts.where(F.col("documents") >= least).collect()}


def _telling_words(texts: DataFrame, toxic: DataFrame) -> np.ndarray:
    """Words in enough confirmed documents that are twice as frequent there as in all other text.

    All documents are counted.  A word must be in a hundredth of the confirmed ones, so at
    most a hundred times as many words as a document has on average reach the driver.
    """
    ids = checked_broadcast(toxic, F.lit(8))
    confirmed, others = texts.join(ids, "doc_id", "left_semi"), texts.join(ids, "doc_id", "left_anti")
    hits = _documents_with(confirmed)
    word = np.array(sorted(hits), np.uint64)
    if not len(word):
        return word
    rest = _documents_with(others, word)
    hit = np.array([hits[int(w)] for w in word], float)
    lift = hit / confirmed.count() / ((np.array([rest.get(int(w), 0) for w in word]) + 1) / max(1, others.count()))
    best = np.lexsort([word, -hit * np.log(lift)])
    return np.sort(word[best[lift[best] > 2][:VOCABULARY]])


def _present(found: np.ndarray, at: np.ndarray, vocabulary: np.ndarray, texts: int) -> np.ndarray:
    """Which text holds which word of the vocabulary."""
    out = np.zeros((texts, len(vocabulary)), bool)
    if len(vocabulary):
        place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
        hit = vocabulary[place] == found
        out[at[hit], place[hit]] = True
    return out


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
                     rate: float = 0.05, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept with the smallest non-negative positive-unlabelled logistic risk."""
    p = np.column_stack([positive, np.ones(len(positive))]).astype(np.float32)
    u = np.column_stack([unlabelled, np.ones(len(unlabelled))]).astype(np.float32)
    w = np.zeros(p.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        as_positive = prior * (p.T @ (sp - 1)) / len(p)
        as_negative = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        risk = np.mean(-np.log1p(-su + 1e-7)) - prior * np.mean(-np.log1p(-sp + 1e-7))
        # Below zero the negative part only shows overfitting: step back from it.
        slope = as_positive + as_negative if risk >= 0 else -as_negative
        slope[:-1] += ridge * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w = w - rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, positive_rows: int = POSITIVE_ROWS,
                 unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicModel:
    """Learn from confirmed toxic documents of ``labels`` (doc_id, toxic) and other text of ``docs``.

    The class prior is the share of toxic rows among the labelled ones.
    """
    known = labels.where("toxic in (0, 1)")
    toxic = known.where("toxic = 1").select("doc_id").distinct()
    n_known, n_toxic = known.count(), toxic.count()
    if not n_toxic:
        return ToxicModel(np.array([], np.uint64), np.array([]), -30.0)
    confirmed = F.broadcast(bounded_rows(toxic, positive_rows))
    texts = docs.select("doc_id", "text")
    samples = (texts.join(confirmed, "doc_id").withColumn("positive", F.lit(True))
               .unionByName(bounded_rows(texts, unlabelled_rows).withColumn("positive", F.lit(False))))
    vocabulary = _telling_words(texts, toxic)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found, at in _words(batch):
                held = np.packbits(_present(found, at, vocabulary, part.num_rows), axis=1)
                yield pa.record_batch({"positive": part.column("positive"),
                                       "held": pa.array([r.tobytes() for r in held], pa.binary())})

    counted = samples.mapInArrow(rows, "positive boolean, held binary").groupBy("positive", "held").count().collect()
    sides = []
    for side in (True, False):
        held = sorted((r["held"], r["count"]) for r in counted if r["positive"] == side)
        bits = np.frombuffer(b"".join(h for h, _ in held), np.uint8).reshape(len(held), -1)
        sides.append(np.repeat(np.unpackbits(bits, axis=1, count=len(vocabulary)) if held else
                               np.zeros((0, len(vocabulary)), np.uint8), [n for _, n in held], axis=0))
    if not all(map(len, sides)):
        return ToxicModel(np.array([], np.uint64), np.array([]), -30.0)
    weights, intercept = fit_non_negative(*sides, prior=min(0.9, n_toxic / n_known))
    return ToxicModel(vocabulary, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """``doc_id, score`` for every document: the probability that it is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for part, found, at in _words(batch):
                total = _present(found, at, fitted.vocabulary, part.num_rows) @ fitted.weights + fitted.intercept
                yield pa.record_batch({"doc_id": part.column("doc_id"),
                                       "score": pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))), pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
