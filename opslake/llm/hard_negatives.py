"""Hard negatives for contrastive training, by threshold joins over an inverted index.

An anchor's positives are the rows of its own label most similar to it; its hard negatives
are the most similar rows of other labels that stay below a share of a positive's score.
Both are threshold joins, so most rows are ruled out without their whole inner product:

* Dimensions are ordered by their weight.  A row's postings end where the norm of all its
  later dimensions, times the longest anchor, falls below the threshold: the rest is omitted.
* Partial scores are accumulated over the postings, a few dimensions at a time.  A row goes
  when its partial score and the norms of what remains cannot reach any anchor's threshold.
* Thresholds start high and are lowered until every window has enough rows.  What earlier
  rows of a task have filled sets the threshold for the later ones.

Anchors are handled in groups of bounded size.  A group is sent to all tasks, every row of
the table passes by, and each task returns its few best rows of each window.

Defined results: rows with a null id, label or vector, or with a component that is null or
not finite, take no part.  Shorter vectors are extended by zeros.  An anchor is never its own
positive, nor is a row that repeats its id.  Ties go to the smaller id.  Fewer rows than asked for
are all returned; an anchor without positives has no row.  Scores are exact integers, as long
as the product of two vectors' norms stays below 2**53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.staging import stage
from opslake.session import new_work_dir

SCALE = 256
ANCHORS_AT_ONCE = 20_000
ROWS_PER_TASK = 5_000
# Anchors compared with one batch of rows at once, and dimensions between two prunings.
ANCHORS_PER_BLOCK, DIMENSIONS_PER_STEP = 256, 16
# Shares of the highest possible score that serve as thresholds before all rows are taken.
LOWERED = (0.8, 0.6, 0.4, 0.2)

_FOUND = "window long, id long, score long"


class PostingIndex:
    """Rows by their leading dimensions; the rest is left out while it cannot reach ``least``."""

    def __init__(self, rows: np.ndarray, longest: float, least: float):
        heavy = np.argsort(-(rows ** 2).sum(axis=0), kind="stable")
        rows = rows[:, heavy]
        rest = np.sqrt(np.cumsum((rows ** 2)[:, ::-1], axis=1)[:, ::-1])
        rest = np.column_stack([rest, np.zeros(len(rows))])
        postings = (rest * longest >= least).sum(axis=1) if least > 0 else np.full(len(rows), rows.shape[1] + 1)
        self.order = np.argsort(-postings, kind="stable")
        self.heavy, self.rows, self.rest, self.postings = heavy, rows[self.order], rest[self.order], postings[self.order]

    def reaching(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``row, anchor, score`` of all pairs with a score of at least ``least[anchor]``."""
        anchors = anchors[:, self.heavy]
        rest = np.sqrt(np.cumsum((anchors ** 2)[:, ::-1], axis=1)[:, ::-1])
        rest = np.column_stack([rest, np.zeros(len(anchors))])
        # Bounds are rounded; half a unit keeps them on the safe side of integer scores.
        least = least - 0.5
        live = np.flatnonzero(self.postings > 0)
        partial = np.zeros((len(live), len(anchors)))
        for at in range(0, anchors.shape[1], DIMENSIONS_PER_STEP):
            to = min(at + DIMENSIONS_PER_STEP, anchors.shape[1])
            listed = int(np.searchsorted(-self.postings[live], -at, "left"))  # rows whose postings reach these dimensions
            partial[:listed] += self.rows[live[:listed], at:to] @ anchors[:, at:to].T
            # Rows whose postings ended before keep the bound of where they ended.
            seen = np.full(len(live), to)
            seen[listed:] = -(-self.postings[live[listed:]] // DIMENSIONS_PER_STEP) * DIMENSIONS_PER_STEP
            seen = np.minimum(seen, anchors.shape[1])
            bound = partial + self.rest[live, seen][:, None] * rest[:, seen].T
            reach = (bound >= least).any(axis=1)
            live, partial = live[reach], partial[reach]
        scores = self.rows[live] @ anchors.T
        row, anchor = np.nonzero(scores >= least)
        return self.order[live[row]], anchor, scores[row, anchor]


def _best(found: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` best columns (window, id, score) of every window, ties by the smaller id."""
    found = found[:, np.lexsort([found[1], -found[2], found[0]])]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < count]


def _worst(held: np.ndarray, windows: int, count: int) -> np.ndarray:
    """The score that a new row needs to enter each window: that of its last row, once it is full."""
    worst = np.full(windows, -np.inf)
    full = np.bincount(held[0], minlength=windows) == count
    last = np.flatnonzero(np.append(held[0][1:] != held[0][:-1], True)) if held.shape[1] else np.array([], int)
    last = last[full[held[0][last]]]
    worst[held[0][last]] = held[2][last]
    return worst


def _search(rows: DataFrame, anchors: np.ndarray, labels: np.ndarray, own: np.ndarray | None, low: np.ndarray, high: np.ndarray,
            count: int) -> DataFrame:
    """The ``count`` best rows of every window: scores from ``low`` to ``high`` with one anchor.

    ``low`` and ``high`` hold a row per anchor and a column per window.  With ``own``,
    the anchors' ids, rows of the anchor's label but another id are searched, else rows
    of other labels.  Window ``w`` of anchor ``a`` is number ``a * windows + w``.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, labels, own, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, labels, own, low, high = shared.value
        per_anchor = low.shape[1]
        norms = np.sqrt((anchors ** 2).sum(axis=1))
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            ids, of_row = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)
            longest = np.sqrt((vectors ** 2).sum(axis=1)).max(initial=0)
            for label in np.unique(labels):
                fits = np.flatnonzero((of_row == label) == (own is not None))
                of_label = np.flatnonzero(labels == label)
                for start in range(0, len(of_label) if len(fits) else 0, ANCHORS_PER_BLOCK):
                    block = of_label[start:start + ANCHORS_PER_BLOCK]
                    for share in (*LOWERED, -np.inf):
                        worst = _worst(held, low.size, count).reshape(low.shape)[block]
                        needed = np.maximum(low[block], worst)
                        # An empty window (its end below its start) is full from the beginning.
                        needed[high[block] < needed] = np.inf
                        top = np.minimum(high[block].max(axis=1), norms[block] * longest)
                        least = np.maximum(needed.min(axis=1), share * np.maximum(top, 0) if share > 0 else -np.inf)
                        asked = np.isfinite(needed).any(axis=1) | (needed == -np.inf).any(axis=1)
                        if not asked.any():
                            break
                        at, least = block[asked], least[asked]
                        index = PostingIndex(vectors[fits], norms[at].max(), least.min())
                        row, anchor, score = index.reaching(anchors[at], least)
                        row, anchor = fits[row], at[anchor]
                        other = ids[row] != own[anchor] if own is not None else np.ones(len(row), bool)
                        new = [held]
                        for w in range(per_anchor):
                            inside = other & (score >= low[anchor, w]) & (score <= high[anchor, w])
                            new.append(np.stack([anchor[inside] * per_anchor + w, ids[row[inside]], score[inside].astype(np.int64)]))
                        # A lower threshold finds the rows of the higher one again.
                        held = _best(np.unique(np.concatenate(new, axis=1), axis=1), count)
                        # Done where no threshold was raised above what the windows still need.
                        worst = _worst(held, low.size, count).reshape(low.shape)[at]
                        needed = np.maximum(low[at], worst)
                        needed[high[at] < needed] = np.inf
                        block = at[needed.min(axis=1) < least]
                        if not len(block):
                            break
        yield pa.record_batch({"window": held[0], "id": held[1], "score": held[2]})

    found = rows.mapInArrow(search, _FOUND)
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _prepared(vectors: DataFrame) -> DataFrame:
    """``id, label, vector`` of the rows that take part: whole numbers, all of one length."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    width, rows = usable.agg(F.max(F.size("embedding")), F.count("*")).first()
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(max(1, width or 0)) - F.size("embedding")))
    return stage(usable.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), filled.alias("vector"))
                 .repartition(-(-rows // ROWS_PER_TASK) or 1), "vectors")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95) -> DataFrame:
    """The hard negatives of every anchor and positive among ``vectors`` (vec_id, embedding, label).

    ``is_anchor`` tells from an id whether the row is an anchor.  A negative scores from
    ``lowest`` to ``highest`` percent of its positive.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.
    """
    rows = _prepared(vectors)
    spark, anchors = rows.sparkSession, rows.where(is_anchor(F.col("id")))
    groups = -(-anchors.count() // ANCHORS_AT_ONCE)
    path = new_work_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for group in range(groups):
        # Both collections are bounded by the size of a group.
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect()
        if not chosen:
            continue
        ids, labels = np.array([r.id for r in chosen]), np.array([r.label for r in chosen])
        matrix = np.array([r.vector for r in chosen], float)
        every = np.full((len(ids), 1), np.inf)
        near = _search(rows, matrix, labels, ids, -every, every, positives).collect()
        low, high = np.full((len(ids), positives), 1.0), np.full((len(ids), positives), 0.0)
        for r in near:
            low[r.window, r.rank - 1] = -(-r.score * lowest // 100)
            high[r.window, r.rank - 1] = r.score * highest // 100
        pairs = spark.createDataFrame([(r.window * positives + r.rank - 1, int(ids[r.window]), r.id, r.score) for r in near],
                                      "window long, anchor_id long, positive_id long, positive_score long")
        (_search(rows, matrix, labels, None, low, high, negatives).join(pairs, "window")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)
