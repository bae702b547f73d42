"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Training is follow-the-regularised-leader with elastic-net penalties, one
document at a time, on a sample of at most about ``TRAIN_ROWS_PER_LANGUAGE``
documents per language.  The inverse document frequencies come from all
documents that may be learnt from.  A temperature fitted on a fifth of the
sample that training leaves out turns the scores into probabilities.

Defined results: ``und`` with score 0 for a text that is null or has no letter,
or when no labelled document exists.  Every text counts whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.samples import bounded_sample
from opslake.llm.text_arrays import slices

UNDETERMINED = "und"
TRAIN_ROWS_PER_LANGUAGE = 1000
FEATURE_BITS = 15
ORDERS = (2, 3)
EPOCHS = 4


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature x language, inverse document frequency and temperature included


def _grams(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices with the feature of every character n-gram and the first n-gram of each text."""
    for part, data, offsets in slices(batch):
        texts = part.column("text").fill_null("").to_pylist()
        lowered = [f" {t} ".lower() for t in texts]
        points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) for t in lowered])
        first = np.append(0, ends)
        found = []
        key = points
        for n in range(2, max(ORDERS) + 1):
            key = key[:-1] * np.uint32(0x01000193) ^ points[n - 1:]
            if n in ORDERS:
                found.append((key * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS))
        # A text's n-grams start inside it; those that would run into the next text are left out.
        pieces, starts, total = [], [0], 0
        for d in range(len(texts)):
            for n, grams in zip(ORDERS, found):
                piece = grams[first[d]:max(first[d], first[d + 1] - n + 1)]
                pieces.append(piece)
                total += len(piece)
            starts.append(total)
        yield part, np.concatenate(pieces), np.array(starts)


def _document_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents each feature occurs; the last entry is the number of documents."""
    size = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for _, grams, starts in _grams(batch):
                for a, b in zip(starts, starts[1:]):
                    seen = np.zeros(size, bool)
                    seen[grams[a:b]] = True
                    total[:-1] += seen
                    total[-1] += 1
        kept = np.flatnonzero(total)
        yield pa.record_batch({"feature": pa.array(kept, pa.int32()), "n": pa.array(total[kept], pa.int64())})

    out = np.zeros(size + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def _vectors(sample: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, features and term frequencies of the sampled documents."""
    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, grams, starts in _grams(batch):
                rows = [np.unique(grams[a:b], return_counts=True) for a, b in zip(starts, starts[1:])]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "lang": part.column("lang"),
                    "features": pa.array([f.astype(np.uint16).tobytes() for f, _ in rows], pa.binary()),
                    "share": pa.array([(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in rows], pa.binary())})

    rows = (sample.select("doc_id", "lang", "text")
            .mapInArrow(sparse, "doc_id long, lang string, features binary, share binary").collect())
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))
    return [(r["lang"], np.frombuffer(r["features"], np.uint16).astype(np.int64), np.frombuffer(r["share"], np.float32))
            for r in rows]


def follow_leader(examples: list[tuple[int, np.ndarray, np.ndarray]], features: int, classes: int, epochs: int = EPOCHS,
                  rate: float = 0.5, lasso: float = 0.02, ridge: float = 0.1) -> np.ndarray:
    """Weights (feature x class) by FTRL-proximal updates with elastic-net penalties."""
    z = np.zeros((features, classes))
    n = np.zeros((features, classes))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - lasso, 0)
        return -pull / (ridge + (1 + np.sqrt(n[at])) / rate)

    order = np.random.default_rng(11)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            label, at, value = examples[i]
            w = weights(at)
            score = value @ w
            miss = np.exp(score - score.max())
            miss /= miss.sum()
            miss[label] -= 1
            step = value[:, None] * miss
            grown = n[at] + step ** 2
            z[at] += step - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(slice(None))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores with the smallest log loss on documents left out of training."""
    def loss(t: float) -> float:
        s = scores / t
        top = s.max(axis=1)
        return float(np.mean(np.log(np.exp(s - top[:, None]).sum(axis=1)) + top - s[np.arange(len(s)), labels]))

    return min(np.geomspace(0.02, 20, 120), key=loss) if len(labels) else 1.0


def fit_languages(docs: DataFrame, rows_per_language: int = TRAIN_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` with columns ``doc_id, text, lang``; rows without ``lang`` count for frequencies only."""
    labelled = docs.where("lang is not null")
    found = _vectors(bounded_sample(labelled, "lang", rows_per_language))
    languages = sorted({lang for lang, _, _ in found})
    if not languages:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32))
    seen = _document_counts(docs)
    rarity = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    examples = []
    for lang, at, share in found:
        value = share * rarity[at]
        examples.append((languages.index(lang), at, value * 30))
    left_out, used = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    weights = follow_leader(used or examples, 1 << FEATURE_BITS, len(languages))
    scores = np.array([value @ weights[at] for _, at, value in left_out])
    heat = _temperature(scores, np.array([label for label, _, _ in left_out]))
    return LanguageModel(languages, (weights * rarity[:, None] * 30 / heat).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, columns = shared.value.languages, np.ascontiguousarray(shared.value.weights.T)
        for batch in batches:
            for part, grams, starts in _grams(batch):
                known = part.column("letters").to_numpy(zero_copy_only=False).astype(bool) & bool(languages)
                names, best = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
                if known.any():
                    scores = np.stack([np.add.reduceat(np.append(w[grams], 0), starts[:-1]) for w in columns], axis=1)
                    scores /= np.maximum(np.diff(starts), 1)[:, None]
                    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
                    odds /= odds.sum(axis=1, keepdims=True)
                    names[known] = np.array(languages, object)[odds.argmax(axis=1)[known]]
                    best[known] = odds.max(axis=1)[known]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                       "score": pa.array(best, pa.float64())})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double")
