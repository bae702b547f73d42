"""Repeated 64-bit keys of a distributed set: a filter of the keys, and the sets of keys that hold many of them.

Both send only four bytes per key, dealt by the key's leading bits.

* ``repeat_filter`` sets two bits for each key met at least twice.  The filter has a
  fixed greatest size, so it can be broadcast at any input size: a fuller filter lets
  more single keys through, it never hides a repeated one.
* ``sets_that_repeat`` tells each set how many of its keys were met elsewhere.  No
  table of all keys is kept, so it tells sets apart as well at any input size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The largest filter is 2**28 bits, 32 MiB.
MAX_FILTER_BITS = 28
KEYS_PER_SLICE = 1 << 20
# Keys that a task gathers before it sends them on.
KEYS_PER_SEND = 1 << 22

# Fewer where each key is sent with its set.
OWNED_KEYS_PER_SEND = 1 << 21

_SENT = "slice int, keys binary"
_OWNED = "slice int, source long, n_sets int, keys binary, sets binary, names binary, missing binary"
_MET = "source long, n_sets int, sets binary, names binary, missing binary"


class RepeatFilter:
    """Tells which keys may occur more than once. False positives only."""

    def __init__(self, slice_bits: int, filter_bits: int, bits: np.ndarray):
        self.slice_bits, self.filter_bits, self.bits = slice_bits, filter_bits, bits

    def might_repeat(self, keys: np.ndarray) -> np.ndarray:
        part = (keys >> np.uint64(64 - self.slice_bits)).astype(np.int64)
        rest = ((keys >> np.uint64(32 - self.slice_bits)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        width = self.filter_bits - self.slice_bits
        found = np.ones(len(keys), dtype=bool)
        for place in _places(rest, width):
            at = (part << width) + place
            found &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        return found


def _places(rest: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a key inside its slice, from the leading and the trailing bits of its rest."""
    return rest >> (32 - width), rest & ((1 << width) - 1)


def _slice_bits(expected_keys: int) -> int:
    return min(20, max(5, math.ceil(math.log2(max(1, expected_keys) / KEYS_PER_SLICE + 1))))


def _send(keys: np.ndarray, slice_bits: int) -> pa.RecordBatch:
    """Rows (slice, sorted keys), with at most two copies of a key: two prove that it repeats."""
    keys = np.sort(keys)
    if len(keys) > 2:
        keys = keys[np.concatenate([[True, True], keys[2:] != keys[:-2]])]
    part = (keys >> np.uint64(64 - slice_bits)).astype(np.int64)
    rest = ((keys >> np.uint64(32 - slice_bits)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(keys) else np.array([], int)
    ends = np.append(starts[1:], len(keys))
    return pa.record_batch({"slice": pa.array(part[starts], pa.int32()),
                            "keys": pa.array([rest[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})


def repeat_filter(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  expected_keys: int) -> RepeatFilter:
    """Build the filter over all keys that ``keys_of`` makes from the Arrow batches of ``rows``.

    ``expected_keys`` sets the number of slices and the filter's size; a wrong
    guess costs time or selectivity, not correctness.
    """
    slice_bits = _slice_bits(expected_keys)
    filter_bits = min(MAX_FILTER_BITS, max(slice_bits + 8, math.ceil(math.log2(16 * max(1, expected_keys)))))
    width = filter_bits - slice_bits

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                n += len(keys)
                if n >= KEYS_PER_SEND:
                    yield _send(np.concatenate(held), slice_bits)
                    held, n = [], 0
        if n:
            yield _send(np.concatenate(held), slice_bits)

    def mark(group: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group["keys"]]))
        rest = np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.int64)
        on = np.zeros(1 << width, dtype=np.uint8)
        for place in _places(rest, width):
            on[place] = 1
        return pa.table({"slice": group["slice"][:1].cast(pa.int32()),
                         "keys": pa.array([np.packbits(on, bitorder="little").tobytes()], pa.binary())})

    bits = np.zeros(1 << (filter_bits - 3), dtype=np.uint8)
    size = 1 << (width - 3)
    for row in rows.mapInArrow(send, _SENT).groupBy("slice").applyInArrow(mark, _SENT).collect():
        bits[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["keys"], np.uint8)
    return RepeatFilter(slice_bits, filter_bits, bits)


def _send_owned(held: list[tuple], slice_bits: int) -> pa.RecordBatch:
    """Rows (slice, keys, the set of each key); the first one also names the sets and says how many repeated keys each still misses.

    Of a key's copies here two are sent on, which prove that it repeats; the others count at once.
    """
    keys, names, needed = (np.concatenate([x[k] for x in held]) for k in (0, 2, 3))
    before = np.cumsum([0, *(len(x[2]) for x in held)])
    own = np.concatenate([x[1] + n for x, n in zip(held, before)])
    order = np.argsort(keys)
    keys, own = keys[order], own[order]
    more = np.append([False, False], keys[2:] == keys[:-2])[:len(keys)]
    missing = needed - np.bincount(own[more], minlength=len(names))
    keys, own = keys[~more], own[~more].astype(np.min_scalar_type(len(names)))
    part = (keys >> np.uint64(64 - slice_bits)).astype(np.int64)
    rest = ((keys >> np.uint64(32 - slice_bits)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    ends = np.append(starts[1:], len(keys))
    # Named by what it holds: a task that runs again sends the same.
    source = int.from_bytes(hashlib.blake2b(names.tobytes(), digest_size=8).digest(), "little", signed=True)
    others = [None] * (len(starts) - 1)
    return pa.record_batch({
        "slice": pa.array(part[starts], pa.int32()), "source": pa.array([source] * len(starts), pa.int64()),
        "n_sets": pa.array([len(names)] * len(starts), pa.int32()),
        "keys": pa.array([rest[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        "sets": pa.array([own[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        "names": pa.array([names.astype(np.uint64).tobytes(), *others], pa.binary()),
        "missing": pa.array([missing.astype(np.int64).tobytes(), *others], pa.binary())})


def _meet(group: pa.Table) -> pa.Table:
    """The sets of the keys that occur more than once in a slice, for each source."""
    keys = [np.frombuffer(x.as_buffer(), np.uint32) for x in group["keys"]]
    ends = np.cumsum([len(x) for x in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    sets = [np.frombuffer(x.as_buffer(), np.min_scalar_type(n.as_py()))[hit].tobytes()
            for x, n, hit in zip(group["sets"], group["n_sets"], np.split(again, ends[:-1]))]
    return pa.table({"source": group["source"], "n_sets": group["n_sets"], "sets": pa.array(sets, pa.binary()),
                     "names": group["names"], "missing": group["missing"]})


def _enough(group: pa.Table) -> pa.Table:
    """The names of a source's sets that miss no more repeated keys."""
    n = group["n_sets"][0].as_py()
    met = sum(np.bincount(np.frombuffer(x.as_buffer(), np.min_scalar_type(n)), minlength=n) for x in group["sets"])
    # Repeated rows can make equal sources; their counts are added, which lets through more sets, not fewer.
    named = group.filter(group["names"].is_valid())
    if not named.num_rows:
        raise RuntimeError("the input changed while its keys were compared: write it to a table first")
    found = [np.frombuffer(names.as_buffer(), np.int64)[met >= np.frombuffer(missing.as_buffer(), np.int64)]
             for names, missing in zip(named["names"], named["missing"])]
    return pa.table({"name": np.concatenate(found)})


def sets_that_repeat(rows: DataFrame, sets_of: Callable[[pa.RecordBatch], Iterator[tuple]], expected_keys: int) -> DataFrame:
    """``name`` of each set that holds enough keys which occur more than once in all of ``rows``.

    ``sets_of`` makes ``keys, own, names, needed`` from an Arrow batch: the keys, the place of
    each key's set, and for each set a 64-bit name and the number of repeated keys that is enough.
    """
    slice_bits = _slice_bits(expected_keys)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for found in sets_of(batch):
                if len(found[0]):
                    held.append(found)
                    n += len(found[0])
                if n >= OWNED_KEYS_PER_SEND:
                    yield _send_owned(held, slice_bits)
                    held, n = [], 0
        if n:
            yield _send_owned(held, slice_bits)

    return (rows.mapInArrow(send, _OWNED).groupBy("slice").applyInArrow(_meet, _MET)
            .where("names is not null or octet_length(sets) > 0").groupBy("source").applyInArrow(_enough, "name long"))
