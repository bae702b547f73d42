"""Near duplicates: an exact Jaccard join of word shingles by parity sketches.

A document's set is its distinct five-word shingles.  Two sets with similarity
of at least 0.8 differ in few shingles, so when shingles are dealt into more
parts than that and XOR-hashed per part, some parts must agree: each differing
shingle changes one part at most.  Documents that share no part are never
compared; the others are verified on their whole sets.

* Sizes fall into bands of ratio 1.25, and a document is sketched for its own
  band and the one below, where smaller partners lie.
* Parts are first met as four bytes each.  Only documents with as many repeated
  parts as a similar text must share keep their sets and take part in later shuffles.
* Equal sets are one class from the start.  A class is first verified against
  the smallest holder of each of its parts; other pairs of a part are compared
  only where these links have not joined them.

Defined results: letters A-Z are lower-cased and words are separated by ASCII
white space; a text of one to four words is one shingle; a text without words,
or null, has an empty set and no link.  Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.components import connected
from opslake.llm.repeats import repeat_filter, sets_that_repeat
from opslake.llm.staging import stage
from opslake.llm.text_arrays import NOT_SPACE, Spans, lower_ascii, mix, slices, words

SHINGLE_WORDS = 5
# Similarity of 0.8: sets of sizes a and b then differ in at most (a + b) / 9 shingles.
SIMILAR = "100 * shared >= 80 * (size_a + size_b - shared)"
# Small sets are dealt out in several ways, so that one of them leaves few parts empty.
SMALL, SMALL_DEALS = 64, 4

# 64-bit words of the parity bits that tell most dissimilar pairs apart without their sets.
PARITY_WORDS = 16

# A text's shingles are dealt out up to eight times, so fewer texts are handled at once than elsewhere.
BYTES_AT_ONCE = 1 << 19

_SALT = np.uint64(0x2545F4914F6CDD1D)


def _bands() -> np.ndarray:
    """The smallest size of each band; a partner at most 1.25 times as large lies in the same or the next one."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(-(-first[-1] * 5 // 4))
        if first[-1] == first[-2]:
            first[-1] += 1
    return np.array(first)


BANDS = _bands()


def shingles(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices with the sorted distinct shingle fingerprints of each text, and where each text's begin."""
    for part, data, offsets in slices(batch, size=BYTES_AT_ONCE):
        data = lower_ascii(data)
        starts, ends, first = words(data, offsets, NOT_SPACE)
        word = Spans(data).of(starts, ends)
        count = np.diff(first)
        made = np.maximum(count - SHINGLE_WORDS + 1, np.minimum(count, 1))
        text = np.repeat(np.arange(len(count)), made)
        at = np.arange(len(text)) + (first[:-1] - np.cumsum(made) + made)[text]
        found = np.zeros(len(text), np.uint64)
        for k in range(SHINGLE_WORDS):
            inside = at + k < first[text + 1]
            found[inside] = mix(found[inside] * np.uint64(3) + word[at[inside] + k])
        order = np.lexsort([found, text])
        found, text = found[order], text[order]
        new = np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))[:len(found)]
        found, text = found[new], text[new]
        yield part, found, np.searchsorted(text, np.arange(len(count) + 1))


def sketch(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parity sketches of all texts: ``keys, view, text, needed``.

    A view is one text dealt out for one band; ``view`` gives that of each key,
    ``text`` and ``needed`` that view's text and the number of its keys that any
    similar text shares.
    """
    sizes = np.diff(first)
    band = np.searchsorted(BANDS, sizes, "right") - 1
    views = []
    for step in (0, 1):
        for deal in range(SMALL_DEALS):
            of = band - step
            fits = (sizes > 0) & (of >= 0) & ((deal == 0) | (BANDS[np.maximum(of, 0) + 1] <= SMALL))
            if step:  # no smaller partner can be as small as the lower band
                fits &= 4 * sizes <= 5 * (BANDS[np.maximum(of, 0) + 1] - 1)
            at = np.flatnonzero(fits)
            views.append(np.stack([at, of[at], np.full(len(at), deal)]))
    text, label, deal = np.concatenate(views, axis=1)
    differing = (BANDS[label + 1] - 1) // 4
    parts = np.where(differing, differing + differing // 4 + 2, 1)
    cell = np.append(0, np.cumsum(parts))

    view = np.repeat(np.arange(len(text)), sizes[text])
    own = found[np.arange(len(view)) + (first[text] - np.cumsum(sizes[text]) + sizes[text])[view]]
    dealt = mix(own + _SALT * (deal[view] + 1).astype(np.uint64)) >> np.uint64(32)
    place = cell[view] + ((dealt * parts[view].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    parity = np.zeros(cell[-1], np.uint64)
    np.bitwise_xor.at(parity, place, own)
    filled = np.bincount(place, minlength=cell[-1]) > 0

    of_cell = np.repeat(np.arange(len(text)), parts)
    empty = np.bincount(of_cell[~filled], minlength=len(text))
    needed = parts - differing - empty
    # Where agreement may lie in empty parts alone, however the text is dealt out, these count too.
    least = np.full((len(sizes), 2), np.iinfo(np.int64).min)
    side = band[text] - label
    np.maximum.at(least, (text, side), needed)
    kept = filled | (least[text, side] <= 0)[of_cell]
    slot = np.arange(cell[-1]) - cell[of_cell]
    tag = ((label << 44) + (deal << 40))[of_cell] + slot
    return mix(parity + mix(tag.astype(np.uint64) * _SALT))[kept], of_cell[kept], text, np.maximum(needed, 1)


def parity_bits(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` words per text; every shingle flips one bit.

    Two texts differ in at least as many shingles as bits.
    """
    bits = np.zeros((len(first) - 1) * PARITY_WORDS, np.uint64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    word = (found >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(bits, text * PARITY_WORDS + word.astype(np.int64), np.uint64(1) << (found & np.uint64(63)))
    return bits


def _view_names(doc_ids: pa.Array, text: np.ndarray) -> np.ndarray:
    """A 64-bit name for each view, from its document's id and its place among the document's views."""
    ids = doc_ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
    order = np.argsort(text, kind="stable")
    place = np.empty(len(text), np.uint64)
    place[order] = np.arange(len(text)) - np.searchsorted(text[order], text[order])
    return mix(mix(ids)[text] + place)


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, size, digest, views, shingles, bits``; the last three only where a similar text may exist.

    A view holds sketch keys, and the number of them that any similar text shares.
    """
    text = docs.select("doc_id", "text")

    def views_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        for part, found, first in shingles(batch):
            keys, view, text, needed = sketch(found, first)
            yield keys, view, _view_names(part.column("doc_id"), text), needed

    def names_twice(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.repeat(batch.column("name").to_numpy().view(np.uint64), 2)

    characters = text.agg(F.sum(F.length("text"))).first()[0] or 0
    likely = stage(sets_that_repeat(text, views_of, characters // 8), "likely-views")
    # The filter holds what occurs twice, so all of these names.
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(likely, names_twice, likely.count()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found, first in shingles(batch):
                keys, view, text, needed = sketch(found, first)
                enough = shared.value.might_repeat(_view_names(part.column("doc_id"), text))
                keys, view = keys[enough[view]], view[enough[view]]
                held_keys = np.bincount(view, minlength=len(text))
                order = np.lexsort([view, text[view]])
                views = np.flatnonzero(enough)
                views = views[np.argsort(text[views], kind="stable")]
                key_first = np.append(0, np.cumsum(held_keys[views]))
                view_first = np.searchsorted(text[views], np.arange(part.num_rows + 1))
                view_rows = pa.StructArray.from_arrays(
                    [pa.array(needed[views], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(key_first, pa.int32()), pa.array(keys[order].view(np.int64)))],
                    ["needed", "keys"])
                sizes = np.diff(first)
                kept = np.diff(view_first) > 0
                held = np.append(0, np.cumsum(np.where(kept, sizes, 0)))
                total = np.append(np.uint64(0), np.cumsum(mix(found)))
                own = found[np.repeat(kept, sizes)]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "size": pa.array(sizes, pa.int64()),
                    "digest": pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)),
                    "views": pa.ListArray.from_arrays(pa.array(view_first, pa.int32()), view_rows),
                    "shingles": pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(own.view(np.int64))),
                    "bits": pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(kept * PARITY_WORDS)), pa.int32()),
                        pa.array(parity_bits(own, np.append(0, np.cumsum(sizes[kept]))).view(np.int64)))})

    return stage(text.mapInArrow(rows, "doc_id long, size long, digest long, "
                                       "views array<struct<needed:int,keys:array<long>>>, shingles array<long>, bits array<long>"), "sketches")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))).where(SIMILAR).select("a", "b"))


def _apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs whose two documents are not in one component yet."""
    for side in ("a", "b"):
        names = joined.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}"))
        pairs = pairs.join(names, side, "left").withColumn(f"in_{side}", F.coalesce(f"in_{side}", side))
    return pairs.where("in_a != in_b").select("a", "b")


def _still_open(keys: DataFrame, sets: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs (a, b) in different components that may be similar.

    Such a pair shares the needed number of a view's keys, all of them held by
    several components.  So it meets in one of the rarest, when one less than
    that number, the most frequent ones, are left out of each view.  Pairs whose
    parity bits differ too much are dropped where they meet.
    """
    named = keys.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    mixed = (named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .where("low != high and n > 2").select("key", "n"))
    frequent = Window.partitionBy("doc_id", "view").orderBy(F.desc("n"), "key")
    rare = stage(named.join(mixed, "key").join(sets.select("doc_id", "size", "bits"), "doc_id")
                 .withColumn("place", F.row_number().over(frequent)).where("place >= needed")
                 .select("key", "doc_id", "component", "size", "bits"), "open-parts")
    other = rare.select("key", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "component", "size", "bits")))
    differing = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return (rare.join(other, "key").where("doc_id < other_doc_id and component != other_component")
            .where(9 * differing <= F.col("size") + F.col("other_size"))
            .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).distinct())


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest document reachable over links of similar sets."""
    sketched = _sketched(docs)
    classes = sketched.where("size > 0").groupBy("size", "digest").agg(F.min("doc_id").alias("doc_id"))
    sets = stage(sketched.where("size(views) > 0").select("doc_id", "size", "views", "shingles", "bits")
                 .join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "sets")
    keys = (sets.select("doc_id", F.posexplode("views").alias("view", "held"))
            .select("doc_id", "view", "held.needed", F.explode("held.keys").alias("key")))
    holders = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("holders")).where("holders > 1")
    stars = stage(keys.join(holders, "key").where("doc_id != a").groupBy("a", F.col("doc_id").alias("b"))
                  .agg(F.count("*").alias("agreeing")), "stars")

    # First one likely link for every class, then the rest of the stars, then all pairs that are still apart.
    likely = stars.groupBy("b").agg(F.max_by("a", F.struct("agreeing", -F.col("a"))).alias("a"))
    links = stage(_verified(likely, sets), "similar")
    joined = connected(links)
    links = links.unionByName(stage(_verified(_apart(stars.select("a", "b"), joined), sets), "similar"))
    joined = stage(connected(links), "joined")

    pairs = _still_open(keys, sets, joined).join(stars, ["a", "b"], "left_anti")
    links = links.unionByName(stage(_verified(pairs, sets), "similar"))
    joined = connected(links)

    groups = classes.groupBy("size", "digest").agg(F.min("doc_id").alias("first"))
    found = groups.join(joined.withColumnRenamed("node", "first"), "first", "left").select(
        "size", "digest", F.coalesce("component", "first").alias("component_id"))
    return sketched.select("doc_id", "size", "digest").join(found, ["size", "digest"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with the smallest of each group of near duplicates, all columns unchanged."""
    groups = near_copy_groups(docs)
    gone = stage(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
