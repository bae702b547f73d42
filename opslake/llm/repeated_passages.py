"""Removes every byte that lies in a string of 200 bytes occurring elsewhere too.

All 200-byte windows of all texts take part, at every position.  The smallest
fingerprint of the 72-byte strings inside a window names it, so equal windows
have equal names, and neighbouring windows mostly share theirs: a run of them is
one row.  Runs whose name occurs once drop out through a filter of fixed size;
the others meet by name, where every window is compared by its own fingerprint.

Runs at the edge of a shared passage hold each document's own text too, so a passage
in very many documents makes as many different runs of one name.  Names of more than
``MANY_RUNS`` runs therefore do not meet in one task: their windows are counted by
fingerprint, with partial counts, and the repeated ones joined back to their rows.
Equal runs inside one task are settled there, and two of them sent on at most.

Defined results: a null text counts as empty; texts shorter than a window keep
all bytes; repeated rows repeat each other's text, so both lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.repeats import repeat_filter
from opslake.llm.staging import stage
from opslake.llm.text_arrays import Spans, mix, slices

WINDOW = 200
NAME_BYTES = 72
# Text and runs handled at once; every byte of text needs about a hundred bytes of arrays.
TEXT_BYTES, RUNS_AT_ONCE = 1 << 19, 1 << 10
# Runs of one name that may meet in one task, and bytes of runs compared at once.
MANY_RUNS, COMPARED_BYTES = 1000, 1 << 23
# The filter of names with more runs has a fixed size; a name let through in error is counted the other way, with the same result.
MANY_BITS = 24


def _sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours, from running minima of blocks in both directions."""
    n = len(x) - size + 1
    blocks = np.full(-(-len(x) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[size - 1:size - 1 + n])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Slices with ``data, offsets, spans, name, start, end, text``: runs of windows with one name.

    The windows of a run start at ``start`` to ``end - 1``.
    """
    for part, data, offsets in slices(batch, size=TEXT_BYTES):
        if len(data) < WINDOW:
            continue
        spans = Spans(data)
        at = np.arange(len(data) - NAME_BYTES + 1)
        least = _sliding_least(spans.of(at, at + NAME_BYTES), WINDOW - NAME_BYTES + 1)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
        whole = np.arange(len(least)) + WINDOW <= offsets[1:][text]
        new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))
        start = np.flatnonzero(new & whole)
        # A run ends where the next one starts, or with the last window of its text.
        border = np.append(np.flatnonzero(new), len(least))
        end = np.minimum(border[np.searchsorted(border, start, "right")], offsets[1:][text[start]] - WINDOW + 1)
        yield part, data, offsets, spans, least[start], start, end, text[start]


def _repeats_inside(spans: Spans, name: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs that hold the string of their name twice, as text with a short period does: their own windows may be equal."""
    sizes = end - start + WINDOW - NAME_BYTES
    first = np.cumsum(sizes) - sizes
    at = np.repeat(start - first, sizes) + np.arange(sizes.sum())
    return np.add.reduceat(spans.of(at, at + NAME_BYTES) == np.repeat(name, sizes), first, dtype=np.int64) > 1


def _place(name: np.ndarray) -> np.ndarray:
    """The bit of a name in the filter of frequent names."""
    return (mix(name) >> np.uint64(64 - MANY_BITS)).astype(np.int64)


def _window_prints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all windows of the runs' bytes, the run each lies in, and its place there."""
    found, of, at = [], [], []
    for k in range(0, len(texts), 4096):
        part = [x.as_py() for x in texts.slice(k, 4096)]
        sizes = np.array([len(x) for x in part])
        first, windows = np.cumsum(sizes) - sizes, sizes - WINDOW + 1
        own = np.repeat(np.arange(len(part)), windows)
        place = np.arange(len(own)) - (np.cumsum(windows) - windows)[own]
        begin = first[own] + place
        found.append(Spans(np.frombuffer(b"".join(part), np.uint8)).of(begin, begin + WINDOW))
        of.append(own + k)
        at.append(place)
    return np.concatenate(found), np.concatenate(of), np.concatenate(at)


def _ranges(table: pa.Table, of: np.ndarray, at: np.ndarray) -> pa.Table:
    """``row, start, end`` of repeated windows, given in order; neighbours in a run make one range."""
    new = np.append(True, (np.diff(at) != 1) | (np.diff(of) > 0))[:len(of)]
    lead, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(of)])
    base = table["start"].to_numpy()[of[lead]]
    out = pa.table({"row": table["row"].take(pa.array(of[lead])), "start": pa.array(base + at[lead]),
                    "end": pa.array(base + at[last] + WINDOW)})
    return out.filter(out["row"].is_valid()).combine_chunks()


def _repeated(found: np.ndarray) -> np.ndarray:
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    repeated = np.zeros(len(found), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated


def _compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Ranges of the windows that occur twice in runs which are all here."""
    yield from table.filter(table["bytes"].is_null()).select(["row", "start", "end"]).to_batches()
    table = table.filter(table["bytes"].is_valid()).combine_chunks()
    if table.num_rows:
        found, of, at = _window_prints(pa.concat_arrays(table["bytes"].chunks))
        hit = _repeated(found)
        yield from _ranges(table, of[hit], at[hit]).to_batches()


def _count_windows(runs: DataFrame) -> DataFrame:
    """``row, start, end`` of repeated windows in runs of frequent names, wherever the runs are."""
    def prints(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        if batch.num_rows:
            yield _window_prints(batch.column("bytes"))[0]

    settled, runs = runs.where("bytes is null").select("row", "start", "end"), runs.where("bytes is not null")
    n = runs.agg(F.sum(F.octet_length("bytes") - (WINDOW - 1))).first()[0]
    if not n:
        return settled
    shared = runs.sparkSession.sparkContext.broadcast(repeat_filter(runs, prints, n))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            found, of, at = _window_prints(batch.column("bytes"))
            hit = shared.value.might_repeat(found)
            found, of, at = found[hit], of[hit], at[hit]
            # Windows met twice here are settled; one row tells the others of them.
            twice = _repeated(found)
            for b in _ranges(table, of[twice], at[twice]).to_batches():
                nothing = pa.nulls(b.num_rows, pa.int64())
                yield pa.record_batch([nothing, nothing, *b.columns], ["print", "copies", "row", "start", "end"])
            known, once = np.unique(found[twice]), ~twice
            start = table["start"].to_numpy()[of[once]] + at[once]
            row = pa.concat_arrays([*table["row"].take(pa.array(of[once])).chunks, pa.nulls(len(known), pa.int64())])
            start = np.append(start, np.zeros(len(known), np.int64))
            yield pa.record_batch({
                "print": pa.array(np.append(found[once], known).view(np.int64)),
                "copies": pa.array(np.repeat([1, 2], [once.sum(), len(known)])),
                "row": row, "start": pa.array(start), "end": pa.array(start + WINDOW)})

    windows = stage(runs.mapInArrow(send, "print long, copies long, row long, start long, end long"), "passage-windows")
    again = stage(windows.where("print is not null").groupBy("print").agg(F.sum("copies").alias("copies"))
                  .where("copies > 1").select("print"), "repeated-windows")
    return (settled.unionByName(windows.where("print is null").select("row", "start", "end"))
            .unionByName(windows.where("row is not null").join(again, "print").select("row", "start", "end")))


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``row, start, end``: byte ranges covered by repeated windows; ``row`` is :func:`row_key`."""
    text = docs.select(row_key(), "text")

    def names(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, _, spans, name, start, end, _ in _runs(batch):
            if len(name):
                yield mix(name)
            for k in range(0, len(name), RUNS_AT_ONCE):
                own = slice(k, k + RUNS_AT_ONCE)
                yield mix(name[own][_repeats_inside(spans, name[own], start[own], end[own])])

    size = text.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(text, names, size // 60))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, _, name, _, _, _ in _runs(batch):
                found, n = np.unique(name[shared.value.might_repeat(mix(name))], return_counts=True)
                yield pa.record_batch({"place": pa.array(_place(found)), "name": pa.array(found.view(np.int64)), "n": pa.array(n)})

    places = (text.mapInArrow(count, "place long, name long, n long").groupBy("name", "place").agg(F.sum("n").alias("n"))
              .where(F.col("n") > MANY_RUNS).select("place").distinct().collect())
    bits = np.zeros(1 << (MANY_BITS - 3), np.uint8)
    for (place,) in places:
        bits[place >> 3] |= 1 << (place & 7)
    frequent = docs.sparkSession.sparkContext.broadcast(bits)

    def send(batches: Iterator[pa.RecordBatch], many: bool) -> Iterator[pa.RecordBatch]:
        met: dict[int, int] = {}
        for batch in batches:
            for part, data, offsets, spans, name, start, end, of in _runs(batch):
                place = _place(name)
                often = (frequent.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                again = np.flatnonzero(shared.value.might_repeat(mix(name)) & (often == many))
                rows, whole = part.column("row"), spans.of(start[again], end[again] + WINDOW - 1)
                out: dict[str, list] = {"name": [], "row": [], "start": [], "end": [], "bytes": []}
                for i, key in zip(again.tolist(), whole.tolist()):
                    a, b, row = int(start[i]), int(end[i]) + WINDOW - 1, rows[int(of[i])].as_py()
                    first = int(offsets[of[i]])
                    copies = met[key] = met.get(key, 0) + 1
                    if copies <= 2:  # the second stands for all further copies
                        for k, v in zip(out, (int(name[i].view(np.int64)), row if copies == 1 else None, a - first, b - first,
                                              data[a:b].tobytes())):
                            out[k].append(v)
                    if copies > 1:
                        for k, v in zip(out, (row, row, a - first, b - first, None)):
                            out[k].append(v)
                yield pa.record_batch([pa.array(v, pa.binary() if k == "bytes" else pa.int64()) for k, v in out.items()], list(out))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= COMPARED_BYTES:
                # The runs are sorted by name; the last name may go on.
                table = pa.Table.from_batches(held).combine_chunks()
                names = table["name"].to_numpy()
                whole = int(np.searchsorted(names, names[-1]))
                yield from _compare(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield from _compare(pa.Table.from_batches(held))

    runs = "name long, row long, start long, end long, bytes binary"
    few = (text.mapInArrow(lambda batches: send(batches, False), runs).repartition("name").sortWithinPartitions("name")
           .mapInArrow(compare, "row long, start long, end long"))
    if not places:
        return few
    return few.unionByName(_count_windows(stage(text.mapInArrow(lambda batches: send(batches, True), runs), "frequent-runs")))


def row_key():
    """Names a row by its id and text, so that repeated ids do not mix."""
    return F.xxhash64("doc_id", "text").alias("row")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (binary) of every document."""
    ranges = repeated_bytes(docs).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "ranges"))):
                data, kept, at, spans = (text or "").encode(), [], 0, 0
                for r in found or []:
                    if r["start"] > at or not spans:
                        spans += 1
                        kept.append(data[at:r["start"]])
                    at = max(at, r["end"])
                kept.append(data[at:])
                whole = b"".join(kept)
                out.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(whole), "n_spans": spans, "kept": whole})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return (docs.select("doc_id", "text", row_key()).join(ranges, "row", "left").select("doc_id", "text", "ranges")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
