"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names (capitalised words inside a sentence) and
units are replaced by typed placeholders, other words are lower-cased.  Windows
of ``WINDOW`` template words are joined by hash.  A second template keeps the
capitalised words as plain words, so a text written in capitals, in title case or
in small letters only matches too.

Windows whose placeholders hold the item's own values always count.  Other values
have to agree: along a run of neighbouring windows, a value of the item must always
stand for the same value of the document.  Two values of the item may become one.

A filter of fixed size, made from the benchmark's windows, keeps all other
document windows out of the join, whatever the size of either side.

An item of fewer than ``WINDOW`` words is one window of its whole length.  Where
placeholders leave too few plain words, as in a short question or a list of numbers,
the item's own words are compared, and a document has to hold all of them in a row.

Defined results: null texts have no window; an item of one or two words is found
wherever they stand, but no document is dropped for an item of fewer than
``LEAST_PLAIN`` words alone; repeated items or documents give one row per id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.staging import stage
from opslake.llm.text_arrays import LETTERS, Spans, lower_ascii, mix, slices, words

WINDOW = 10
# At least so many words of a window are not placeholders.
LEAST_PLAIN = 5
FILTER_BITS = 24
# Every word of a text takes several arrays, so fewer texts are handled at once than elsewhere.
BYTES_AT_ONCE = 1 << 19
# A word; in scripts that put no spaces between words, a character.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]|[\p{L}\p{M}\p{N}]+"

# Number words and units that become placeholders.
NUMBER_WORDS = ("zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty "
                "sixty seventy eighty ninety hundred thousand million").split()
UNITS = ("mm cm m km in ft yd mi mg g kg lb lbs oz t ml l s sec min h hr hrs hz khz mhz ghz v w kw kwh j kj kcal "
         "meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles "
         "gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres gallon gallons "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "dollar dollars cent cents euro euros percent degrees").split()

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_CLOSING = np.zeros(256, bool)
_CLOSING[[10, 33, 46, 58, 63]] = True
# Small letters of all characters up to three bytes long, where they take as many bytes.
_SMALL = np.array([ord(small) if len(small) == 1 and (ord(small) < 0x800) == (c < 0x800) and ord(small) > 127 else c
                   for c, small in ((c, chr(c).lower()) for c in range(1 << 16))], np.int32)


def _fingerprints(names: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(names).encode(), np.uint8)
    ends = np.cumsum([len(n) for n in names])
    return np.sort(Spans(data).of(ends - [len(n) for n in names], ends))


def _among(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found


def _lower(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text in small letters, and where a capital letter begins."""
    lowered = lower_ascii(data)
    capital = lowered != data
    for size, lead, end in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0)):
        at = np.flatnonzero((data >= lead) & (data < end))
        code = data[at].astype(np.int32) - lead
        for k in range(1, size):
            code = code << 6 | data[at + k] & 63
        small = _SMALL[code]
        at, small = at[small != code], small[small != code]
        capital[at] = True
        for k in range(size - 1, 0, -1):
            lowered[at + k] = 128 | small & 63
            small = small >> 6
        lowered[at] = lead | small
    return lowered, capital


class Windows(NamedTuple):
    """Windows of one size in a slice: hash, text, first word among all words and in the text, windows needed for a match."""

    part: pa.RecordBatch
    size: int
    own: bool  # all words stand for themselves
    template: np.ndarray
    text: np.ndarray
    at: np.ndarray
    place: np.ndarray
    needed: np.ndarray
    word: np.ndarray  # of all words, as is ``slot``, which tells the placeholders
    slot: np.ndarray


def _windows(batch: pa.RecordBatch, sizes: set[tuple[int, bool]] | None) -> Iterator[Windows]:
    """The windows of documents in the ``sizes`` (size, own) that the items have; without ``sizes``, those of items."""
    numbers, units = _fingerprints(NUMBER_WORDS), _fingerprints(UNITS)
    for part, data, offsets in slices(batch, size=BYTES_AT_ONCE):
        if not len(data):
            continue
        # A point or comma between digits belongs to the number.
        digit = np.concatenate([[False], _DIGIT[data], [False]])
        inner = ((data == 44) | (data == 46)) & digit[:-2] & digit[2:]
        lowered, capital = _lower(data)
        starts, ends, first = words(np.where(inner, np.uint8(48), data), offsets, LETTERS | _DIGIT)
        word = Spans(lowered).of(starts, ends)
        text = np.repeat(np.arange(part.num_rows), np.diff(first))

        closed = np.append(0, np.cumsum(_CLOSING[data]))
        opens = np.append(True, (closed[starts[1:]] > closed[ends[:-1]]) | (text[1:] != text[:-1]))[:len(starts)]
        kind = np.where(_DIGIT[data[starts]] | _among(word, numbers), 1, np.where(_among(word, units), 2, 0))
        name = capital[starts] & ~opens & (kind == 0)
        length = np.diff(first)[text]
        place = np.arange(len(word)) - first[text]
        named = np.cumsum(np.append(0, np.append(name, np.zeros(WINDOW, bool))))
        covered = np.zeros(part.num_rows, bool)
        for form, kinds in enumerate((np.where(name, 3, kind), kind, np.zeros_like(kind))):
            own = form == 2
            if sizes is not None and not any(o == own for _, o in sizes):
                continue
            code = np.append(np.where(kinds > 0, mix(kinds.astype(np.uint64)), word), np.zeros(WINDOW, np.uint64))
            plain = np.cumsum(np.append(0, np.append(kinds == 0, np.zeros(WINDOW, bool))))
            template = np.zeros(len(word), np.uint64)
            for size in range(1, WINDOW + 1):
                template = template * np.uint64(0x9E3779B97F4A7C15) + code[size - 1:size - 1 + len(word)]
                if sizes is not None and (size, own) not in sizes:
                    continue
                wanted = place + size <= length
                if sizes is None:
                    wanted &= (length == size) | (size == WINDOW)
                if not own:
                    wanted &= plain[size:size + len(word)] - plain[:len(word)] >= LEAST_PLAIN
                elif sizes is None and size == WINDOW:
                    wanted &= ~covered[text]
                if form == 1:  # without a name in it, a window has the same template as before
                    wanted &= named[size:size + len(word)] > named[:len(word)]
                at = np.flatnonzero(wanted)
                covered[text[at]] = True
                needed = length[at] - size + 1 if own else np.ones(len(at), np.int64)
                yield Windows(part, size, own, mix(template[at]), text[at], at, place[at], needed, word, kinds > 0)


def _rows(id_column: str, wanted: np.ndarray | None = None, sizes: set[tuple[int, bool]] | None = None):
    """Arrow function from texts to their windows, only those in the filter ``wanted`` where given."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in _windows(batch, sizes):
                kept = np.arange(len(w.at))
                if wanted is not None:
                    bit = (w.template >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    kept = np.flatnonzero((wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
                out = {"template": pa.array(w.template[kept].view(np.int64)),
                       id_column: w.part.column(id_column).take(pa.array(w.text[kept])), "place": pa.array(w.place[kept]),
                       "slots": pa.array([w.word[a:a + w.size][w.slot[a:a + w.size]].view(np.int64) for a in w.at[kept]],
                                         pa.list_(pa.int64()))}
                if sizes is None:
                    out |= {"size": pa.array(np.full(len(kept), w.size)), "own": pa.array(np.full(len(kept), w.own)),
                            "needed": pa.array(w.needed[kept])}
                yield pa.record_batch(out)
    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_windows``: documents that hold template windows of a benchmark item, verbatim or with consistent values."""
    items = stage(benchmark.select("item_id", "text").mapInArrow(
        _rows("item_id"), "template long, item_id long, place long, slots array<long>, size long, own boolean, needed long"),
        "benchmark-windows")
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    # At most one number for each bit of the filter.
    places = items.select(F.shiftrightunsigned("template", 64 - FILTER_BITS).alias("place")).distinct().collect()
    for (place,) in places:
        bits[place >> 3] |= 1 << (place & 7)
    sizes = {(size, own) for size, own in items.select("size", "own").distinct().collect()}
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows("doc_id", shared.value, sizes)(batches)

    found = docs.select("doc_id", "text").mapInArrow(rows, "template long, doc_id long, place long, slots array<long>")
    pair = F.transform(F.arrays_zip(F.col("i.slots").alias("item"), F.col("d.slots").alias("doc")),
                       lambda s: F.struct(s["item"].alias("item"), s["doc"].alias("doc")))
    met = (found.alias("d").join(items.alias("i"), "template")
           .select("doc_id", "item_id", "needed", (F.col("d.place") - F.col("i.place")).alias("shift"), F.col("i.place").alias("place"),
                   pair.alias("values"), (F.col("i.slots") == F.col("d.slots")).alias("verbatim")))
    # Neighbouring windows have the same distance to their rank.
    rank = F.dense_rank().over(Window.partitionBy("doc_id", "item_id", "needed", "shift").orderBy("place"))
    runs = (met.withColumn("run", F.col("place") - rank).groupBy("doc_id", "item_id", "needed", "shift", "run")
            .agg(F.count_distinct("place").alias("all"), F.count_distinct(F.when(F.col("verbatim"), F.col("place"))).alias("verbatim"),
                 F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")))
    one_each = F.size(F.array_distinct(F.transform("values", lambda v: v["item"]))) == F.size("values")
    return (runs.select("doc_id", "item_id", "needed", F.when(one_each, F.col("all")).otherwise(F.col("verbatim")).alias("n"))
            .where("n >= needed").groupBy("doc_id", "item_id").agg(F.sum("n").alias("n_windows")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, all columns unchanged.

    Items of a few words, such as "Yes." or "The answer", stand in clean texts too and don't count here.
    """
    telling = benchmark.where(F.regexp_count("text", F.lit(WORD)) >= LEAST_PLAIN)
    leaks = stage(find_leaks(docs, telling).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
