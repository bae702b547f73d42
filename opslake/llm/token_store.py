"""Token files compressed with a Re-Pair grammar per shard, readable from any position.

Documents are encoded in ascending ``doc_id`` order and written as shards of
whole documents.  In a shard, frequent pairs of neighbouring ids are replaced by
new symbols, round after round; the shard stores the rules, and the number of
ids behind every symbol, so that a range of ids is decoded without the rest.  No
symbol spans two documents.

Defined results: a null text is an empty document of one end id.  Rows with
equal ids are ordered by text, a null ``doc_id`` comes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.staging import stage
from opslake.llm.text_arrays import slices
from opslake.llm.tokens import encoder

END_ID = 2
SHARD_IDS = 1 << 20
# A pair must be replaced so often for its rule to pay.
LEAST_USES = 4
ROUNDS = 8
_TABLE_BITS = 18

_SHARDS = ("part int, first long, vocabulary int, doc_ids array<long>, lengths array<long>, "
           "left_ids binary, right_ids binary, sizes binary, symbols binary")


class Grammar:
    """Rules ``vocabulary + k -> left[k] right[k]`` and the ids behind each new symbol."""

    def __init__(self, vocabulary: int, left: np.ndarray, right: np.ndarray, sizes: np.ndarray):
        self.vocabulary, self.left, self.right, self.sizes = vocabulary, left, right, sizes

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        rule = symbols >= self.vocabulary
        out = np.ones(len(symbols), np.int64)
        out[rule] = self.sizes[symbols[rule] - self.vocabulary]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        while (rule := symbols >= self.vocabulary).any():
            out = np.repeat(symbols, 1 + rule)
            at = (np.cumsum(1 + rule) - 2)[rule]
            used = symbols[rule] - self.vocabulary
            out[at], out[at + 1] = self.left[used], self.right[used]
            symbols = out
        return symbols

    def read(self, symbols: np.ndarray, start: int, length: int) -> np.ndarray:
        """Ids ``start`` to ``start + length`` of the decoded sequence, expanding only what covers them."""
        ends = np.cumsum(self.lengths(symbols))
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + length, "left") + 1
        skipped = start - (ends[a - 1] if a else 0)
        return self.expand(symbols[a:b])[skipped:skipped + length]


def compress(ids: np.ndarray, end_id: int = END_ID) -> tuple[Grammar, np.ndarray]:
    """The grammar of ``ids`` and the symbols that stand for them."""
    vocabulary = int(ids.max(initial=0)) + 1
    symbols = ids.astype(np.uint32)
    grammar = Grammar(vocabulary, *(np.array([], np.uint32) for _ in range(3)))
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pair = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slot = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
        owner = np.zeros(1 << _TABLE_BITS, np.uint64)
        owner[slot] = pair  # pairs that lose their slot get another chance in the next round
        usable = (owner[slot] == pair) & (symbols[:-1] != end_id)
        uses = np.bincount(slot[usable], minlength=len(owner))
        value = np.where(uses >= LEAST_USES, (uses << _TABLE_BITS) + np.arange(1, len(owner) + 1), 0)
        worth = value[slot] * usable
        # Of overlapping pairs the more frequent is replaced, of equal ones the first.
        taken = worth > 0
        taken[1:] &= worth[1:] > worth[:-1]
        taken[:-1] &= worth[:-1] >= worth[1:]
        at = np.flatnonzero(taken)
        paying = np.bincount(slot[at], minlength=len(owner)) >= LEAST_USES
        at = at[paying[slot[at]]]
        if not len(at):
            break
        made, which = np.flatnonzero(paying), (np.cumsum(paying) - 1)[slot[at]]
        left, right = (owner[made] >> np.uint64(32)).astype(np.uint32), (owner[made] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        sizes = (grammar.lengths(left) + grammar.lengths(right)).astype(np.uint32)
        symbols = symbols.copy()
        symbols[at] = vocabulary + len(grammar.left) + which
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        grammar = Grammar(vocabulary, *(np.concatenate(x) for x in (
            (grammar.left, left), (grammar.right, right), (grammar.sizes, sizes))))
    return grammar, symbols


def write_tokens(docs: DataFrame, tokenizer: str, spaces: bool = True, end_id: int = END_ID, names_as_text: bool = False) -> DataFrame:
    """Write the shards of all documents and return them as read back.

    ``tokenizer`` is the JSON text of a tokenizer; ``names_as_text`` keeps names of special
    tokens inside texts from becoming these tokens.  ``part`` and ``first`` place
    a shard: the ids before it in its part, and parts follow each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value, spaces, names_as_text).encode
        part, first, held, names, sizes = TaskContext.get().partitionId(), 0, [], [], []

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(held)
            grammar, symbols = compress(ids, end_id)
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()),
                "vocabulary": pa.array([grammar.vocabulary], pa.int32()),
                "doc_ids": pa.array([names], pa.list_(pa.int64())), "lengths": pa.array([sizes], pa.list_(pa.int64())),
                "left_ids": pa.array([grammar.left.tobytes()], pa.binary()),
                "right_ids": pa.array([grammar.right.tobytes()], pa.binary()),
                "sizes": pa.array([grammar.sizes.tobytes()], pa.binary()),
                "symbols": pa.array([symbols.tobytes()], pa.binary())})

        for batch in batches:
            for rows, _, _ in slices(batch):
                ids, starts = encode(rows.column("text").fill_null(""), end_id)
                held.append(ids)
                names += rows.column("doc_id").to_pylist()
                sizes += np.diff(starts).tolist()
                if sum(map(len, held)) >= SHARD_IDS:
                    yield shard()
                    first, held, names, sizes = first + sum(sizes), [], [], []
        if names:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stage(ordered.mapInArrow(shards, _SHARDS), "token-shards")


def read_tokens(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the shards.

    ``start`` counts the ids of all documents before it.
    """
    spark = shards.sparkSession
    # One row per written partition.
    totals = shards.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before, offsets = 0, {}
    for part, n in sorted(map(tuple, totals.groupBy("part").agg(F.sum("n")).collect())):
        offsets[part], before = before, before + n
    shared = spark.sparkContext.broadcast(offsets)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = Grammar(row["vocabulary"], *(np.frombuffer(row[k], np.uint32) for k in ("left_ids", "right_ids", "sizes")))
                ids = memoryview(grammar.expand(np.frombuffer(row["symbols"], np.uint32)).astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["first"] + shared.value[row["part"]], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())})

    return shards.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
