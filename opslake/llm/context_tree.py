"""Language-model scores of whole texts by context-tree weighting over bytes.

Every byte is eight binary decisions.  Each decision has a tree of contexts, the up to
five bytes before it, and every node of a tree holds the Krichevsky-Trofimov estimate of
its decision.  A node's weight is half its own estimate and half the product of its
longer contexts, so the estimates of all depths are mixed by how well they fit the corpus.

The counts cover every text that may be learnt from and live in a distributed table:

1. Tasks count their distinct six-byte strings; these are merged per pair of last context bytes.
2. Weights are summed from the longest contexts up.  Only the two upper levels, at most
   65,535 nodes whatever the corpus, pass through the driver.
3. From there every string of the corpus gets its probability.
4. Texts are dealt into blocks.  A block asks for each of its distinct strings once, and
   adds up the answers per text.

The same way counts words for a unigram score, to compare with.

Defined results: A-Z become small letters.  The tokens are the words between ASCII white space, then one
end; the bytes are those of the words, a space between two, and a line feed for the end.  A null or empty
text has the end alone.  Each row is scored by itself, repeated ones included.  Without a text to learn
from, every decision has probability one half.  64-bit fingerprints stand for words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.staging import stage
from opslake.llm.text_arrays import NOT_SPACE, Spans, lower_ascii, mix, slices, words

DEPTH = 5
END, SPACE = 10, 32
# The end of a text among the fingerprints of words.
END_WORD = np.uint64(0x5851F42D4C957F2D)
# Small enough for the arrays of one step to stay in a processor cache.
BYTES_AT_ONCE = 1 << 18
BYTES_PER_BLOCK = 1 << 24
SORTED_AT_ONCE = 1 << 21
STRINGS, WORDS = 0, 1

_COUNTS = "kind int, slice int, keys binary, counts binary, total long, known long"
_TOP = "node int, zeros long, ones long, longer double"
_ASKED = "kind int, slice int, block int, keys binary"
_ANSWERS = "kind int, block int, keys binary, found binary"
_SCORES = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"

_HALF = math.log(0.5)
_SMALL = np.array([[math.lgamma(n + 0.5), math.lgamma(n + 1)] for n in range(64)])


def _log_gamma(n: np.ndarray, plus: float) -> np.ndarray:
    """The logarithm of the gamma function at ``n + plus``, for whole ``n`` and a ``plus`` of a half or one."""
    x = np.maximum(n, 64) + plus
    large = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)
    return np.where(n < 64, _SMALL[np.minimum(n, 63), int(plus == 1)], large)


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1) - math.log(math.pi)


def texts_as_keys(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch with ``strings, where each text's begin, words, text of each``.

    A string's key holds the context from its last byte back, then the byte itself.
    """
    for part, data, offsets in slices(batch, size=BYTES_AT_ONCE):
        data, n = lower_ascii(data), len(offsets) - 1
        starts, ends, first = words(data, offsets, NOT_SPACE)
        of_text = np.repeat(np.arange(n), np.diff(first))
        # Kept are the bytes of words, and the one white space before each word but a text's first.
        kept = NOT_SPACE[data]
        later = starts[1:][of_text[1:] == of_text[:-1]]
        kept[later - 1] = True
        found = np.append(Spans(data).of(starts, ends), np.full(n, END_WORD))
        data = np.where(NOT_SPACE[data], data, np.uint8(SPACE))[kept]
        before = np.append(0, np.cumsum(kept))[offsets]
        stream = np.concatenate([np.full(7, END, np.uint8), np.insert(data, before[1:], np.uint8(END))])
        # Eight bytes at every place, the byte itself highest.
        window = np.ndarray(len(stream) - 7, "<u8", stream, strides=(1,))
        context = (window << np.uint64(8)) >> np.uint64(64 - 8 * DEPTH)
        begin = before + np.arange(n + 1)
        for k in range(DEPTH):  # No context reaches into the text before: ends stand there.
            at = begin[:-1][begin[:-1] + k < begin[1:]] + k
            own = np.uint64(8 * (DEPTH - k))
            context[at] = ((context[at] >> own) << own if k else np.uint64(0)) | np.uint64(int.from_bytes(bytes([END] * (DEPTH - k))))
        yield (part, (context << np.uint64(8)) | (window >> np.uint64(56)), begin,
               found, np.append(of_text, np.arange(n)))


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], np.diff(np.append(starts, len(keys)))


class Counter:
    """Counts keys that arrive in small arrays; sorts them in larger ones."""

    def __init__(self):
        self.fresh, self.fresh_size, self.held = [], 0, []

    def add(self, keys: np.ndarray) -> None:
        self.fresh.append(keys)
        self.fresh_size += len(keys)
        if self.fresh_size >= SORTED_AT_ONCE:
            self._sort()

    def _sort(self) -> None:
        self.held.append(_distinct(np.concatenate([np.zeros(0, np.uint64), *self.fresh])))
        self.fresh, self.fresh_size = [], 0
        if len(self.held) > 8 and sum(len(k) for k, _ in self.held[1:]) > len(self.held[0][0]):
            self.held = [_merged(*(np.concatenate(c) for c in zip(*self.held)))]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        self._sort()
        return _merged(*(np.concatenate(c) for c in zip(*self.held)))


def _slice_of(kind: int, keys: np.ndarray, slices: int, even: bool = False) -> np.ndarray:
    """Strings are merged with all that share their last two context bytes; ``even`` deals them out one by one."""
    whole = keys >> np.uint64(8 * (DEPTH - 1)) if kind == STRINGS and not even else keys
    return (mix(whole + np.uint64(1)) % np.uint64(slices)).astype(np.int64)


def _by_slice(at: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    order = np.argsort(at, kind="stable")
    at = at[order]
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1])[:len(at)])
    columns = [c[order] for c in columns]
    for a, b in zip(starts, np.append(starts[1:], len(at))):
        yield int(at[a]), [c[a:b].tobytes() for c in columns]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column)])


def count_keys(docs: DataFrame, slices: int) -> DataFrame:
    """Every distinct string and word of ``docs`` (text, learn) with its count in the texts to learn from, 0 included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt, others = {STRINGS: Counter(), WORDS: Counter()}, {STRINGS: Counter(), WORDS: Counter()}
        for batch in batches:
            for part, strings, begin, found, word_text in texts_as_keys(batch):
                learn = part.column("learn").to_numpy(zero_copy_only=False)
                for kind, keys, known in ((STRINGS, strings, np.repeat(learn, np.diff(begin))), (WORDS, found, learn[word_text])):
                    learnt[kind].add(keys[known])
                    others[kind].add(keys[~known])
        for kind in learnt:
            (keys, counts), (other, _) = learnt[kind].counts(), others[kind].counts()
            keys, counts = _merged(np.append(keys, other), np.append(counts, np.zeros(len(other), np.int64)))
            for at, (k, c) in _by_slice(_slice_of(kind, keys, slices), keys, counts):
                yield pa.record_batch({"kind": pa.array([kind], pa.int32()), "slice": pa.array([at], pa.int32()), "keys": [k], "counts": [c],
                                       "total": [0], "known": [0]})

    def merge(group: pa.Table) -> pa.Table:
        keys, counts = _merged(_joined(group["keys"], np.uint64), _joined(group["counts"], np.int64))
        return pa.table({"kind": group["kind"][:1], "slice": group["slice"][:1], "keys": [keys.tobytes()], "counts": [counts.tobytes()],
                         "total": [int(counts.sum())], "known": [int(np.count_nonzero(counts))]})

    return docs.select("text", "learn").mapInArrow(count, _COUNTS).groupBy("kind", "slice").applyInArrow(merge, _COUNTS)


class Decisions:
    """The context trees of one bit of the byte, for all strings of a slice, down from contexts of two bytes."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bit: int):
        byte, context = (keys & np.uint64(255)).astype(np.int64), keys >> np.uint64(8)
        node = (1 << bit) | (byte >> (8 - bit))
        at = (node.astype(np.uint64) << np.uint64(8 * DEPTH)) | context
        self.order = np.argsort(at, kind="stable")
        self.ones = ((byte >> (7 - bit)) & 1)[self.order]
        at, counts = at[self.order], counts[self.order]
        zeros, ones, longer = counts * (1 - self.ones), counts * self.ones, None
        self.levels = []
        for depth in range(DEPTH, 0, -1):
            starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            zeros, ones = np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts)
            longer = None if longer is None else np.add.reduceat(longer, starts)
            parent = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(at))))
            at = at[starts]
            if depth == 1:
                self.top = at.astype(np.int64), zeros, ones, longer
                self.to_top = parent
                break
            own = estimate(zeros, ones)
            weight = own if longer is None else np.logaddexp(own, longer) + _HALF
            stops = np.ones(len(own)) if longer is None else np.exp(own + _HALF - weight)
            self.levels.append((parent, stops, zeros, ones))
            longer, at = weight, at >> np.uint64(8)

    def log10(self, mixed: np.ndarray, rest: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Logarithm of each string's bit, given what the upper levels have mixed, left over and would say alone."""
        node = self.top[0]
        mixed, rest, stop, below = mixed[node], rest[node], stop[node], self.to_top
        for parent, stops, zeros, ones in reversed(self.levels):
            mixed, rest, stop = step_down(mixed[below], rest[below], stop[below], stops, zeros, ones)
            below = parent
        chance = stop[below]
        found = np.empty(len(chance))
        found[self.order] = np.log10(np.where(self.ones == 1, chance, 1 - chance))
        return found


def step_down(mixed, rest, stop, stops, zeros, ones):
    """One level deeper: the node takes its share ``stops`` of what is left; a context never met changes nothing."""
    met, own = zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1)
    return mixed + rest * stops * own, rest * (1 - stops), np.where(met, mixed + rest * own, stop)


def _upper_levels(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``mixed, rest, stop`` after contexts of one byte, by decision and byte: 65,536 numbers each."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, number in zip(batch["keys"], batch["counts"]):
                keys, number = np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(number.as_buffer(), np.int64)
                for bit in range(8):
                    node, zeros, ones, longer = Decisions(keys, number, bit).top
                    yield pa.record_batch({"node": node.astype(np.int32), "zeros": zeros, "ones": ones, "longer": longer})

    zeros, ones, longer = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), np.zeros(1 << 16)
    for r in counts.select("keys", "counts").mapInArrow(sums, _TOP).groupBy("node").agg(
            F.sum("zeros"), F.sum("ones"), F.sum("longer")).collect():
        zeros[r[0]], ones[r[0]], longer[r[0]] = r[1:]
    own = estimate(zeros, ones)
    weight = np.logaddexp(own, longer) + _HALF
    all_zeros, all_ones, all_longer = (x.reshape(256, 256).sum(axis=1) for x in (zeros, ones, weight))
    root = estimate(all_zeros, all_ones)
    root_stops = np.exp(root + _HALF - np.logaddexp(root, all_longer) - _HALF)
    start = np.zeros(256), np.ones(256), np.full(256, 0.5)
    mixed, rest, stop = (np.repeat(x, 256) for x in step_down(*start, root_stops, all_zeros, all_ones))
    return step_down(mixed, rest, stop, np.exp(own + _HALF - weight), zeros, ones)


def probabilities(counts: DataFrame, slices: int) -> DataFrame:
    """``kind, slice, keys, found``: the log10 probability of each string and the count of each word, dealt out evenly."""
    upper = counts.sparkSession.sparkContext.broadcast(_upper_levels(counts.where(F.col("kind") == STRINGS)))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, keys, number in zip(batch["kind"].to_pylist(), batch["keys"], batch["counts"]):
                keys, number = np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(number.as_buffer(), np.int64)
                found = number.astype(float)
                if kind == STRINGS:
                    found = sum(Decisions(keys, number, bit).log10(*upper.value) for bit in range(8))
                for at, (k, f) in _by_slice(_slice_of(kind, keys, slices, even=True), keys, found):
                    yield pa.record_batch({"kind": pa.array([kind], pa.int32()), "slice": pa.array([at], pa.int32()), "keys": [k], "found": [f]})

    return counts.select("kind", "keys", "counts").mapInArrow(answer, "kind int, slice int, keys binary, found binary")


class Answers:
    """Finds the values of many keys: most by one look into a hashed table, the others by binary search."""

    def __init__(self, keys: np.ndarray, found: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.found = keys[order], found[order]
        self.shift = np.uint64(64 - max(4, len(keys).bit_length() + 1))
        self.place = np.zeros(1 << (64 - int(self.shift)), np.int64)
        self.place[self._hash(self.keys)] = np.arange(len(keys))

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = self.place[self._hash(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.searchsorted(self.keys, keys[missed])
        return self.found[at]


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of every document of ``docs`` (doc_id, text) by what is learnt from those where ``learn`` holds.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score``: the number of tokens and of
    those met in learning, all tokens learnt from, and log10 probabilities of the text, by single words with
    half a count added to each and by the context trees.  ``score`` over the number of bytes is the code length.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BYTES_PER_BLOCK + 1
    counts = stage(count_keys(docs, blocks), "context-counts")
    total, known = counts.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("known")).first()
    total, known = total or 0, known or 0
    answers = probabilities(counts, blocks)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    def ask(group: pa.Table) -> pa.Table:
        rows, held = {"kind": [], "slice": [], "keys": []}, {STRINGS: Counter(), WORDS: Counter()}
        for batch in group.to_batches():
            for _, strings, _, found, _ in texts_as_keys(batch):
                held[STRINGS].add(strings)
                held[WORDS].add(found)
        for kind, counter in held.items():
            keys = counter.counts()[0]
            for at, (k,) in _by_slice(_slice_of(kind, keys, blocks, even=True), keys):
                for name, value in zip(rows, (kind, at, k)):
                    rows[name].append(value)
        return pa.table({"kind": pa.array(rows["kind"], pa.int32()), "slice": pa.array(rows["slice"], pa.int32()),
                         "block": pa.array([group["block"][0].as_py()] * len(rows["kind"]), pa.int32()), "keys": pa.array(rows["keys"], pa.binary())})

    def reply(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.table({"kind": pa.array([], pa.int32()), "block": pa.array([], pa.int32()), "keys": pa.array([], pa.binary()), "found": pa.array([], pa.binary())})
        table = Answers(_joined(known["keys"], np.uint64), _joined(known["found"], float))
        found = [table.of(np.frombuffer(k.as_buffer(), np.uint64)).tobytes() for k in asked["keys"]]
        return pa.table({"kind": asked["kind"], "block": asked["block"], "keys": asked["keys"], "found": pa.array(found, pa.binary())})

    def add_up(texts: pa.Table, replies: pa.Table) -> pa.Table:
        kinds = replies["kind"].to_numpy()
        strings_of, words_of = (Answers(_joined(replies.filter(kinds == kind)["keys"], np.uint64),
                                        _joined(replies.filter(kinds == kind)["found"], float)) for kind in (STRINGS, WORDS))
        made = []
        for batch in texts.to_batches():
            for part, strings, begin, found, word_text in texts_as_keys(batch):
                n, count = len(part), words_of.of(found)
                base = np.log10((count + 0.5) / (total + 0.5 * (known + 1)))
                made.append(pa.table({
                    "doc_id": part["doc_id"], "learn": part["learn"], "n_tokens": np.bincount(word_text, minlength=n),
                    "n_known": np.bincount(word_text[count > 0], minlength=n), "base_score": np.bincount(word_text, base, n),
                    "score": np.add.reduceat(strings_of.of(strings), begin[:-1])}))
        return pa.concat_tables(made)

    asked = dealt.groupBy("block").applyInArrow(ask, _ASKED)
    replies = asked.groupBy("kind", "slice").cogroup(answers.groupBy("kind", "slice")).applyInArrow(reply, _ANSWERS)
    scores = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(add_up, _SCORES)
    return scores.select("doc_id", "learn", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
