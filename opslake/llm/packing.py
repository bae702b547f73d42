"""Order-preserving packing of documents into training sequences.

The documents of a partition form one stream of ids.  Dynamic programming
chooses where to cut it into windows of at most ``length`` ids: a window costs
the padding that it needs, plus a penalty where its end cuts a sentence's
document, and a larger one inside a sentence.  The best earlier cut lies in a
sliding window, so a monotone queue finds it in constant time.

Defined results: a null text is an empty document of one end id; repeated rows
are packed repeatedly; other columns are ignored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.text_arrays import BYTES_AT_ONCE, slices
from opslake.llm.tokens import encoder

SEQUENCE_IDS = 4096
END_ID = 2
# Penalties in ids of padding: for a cut between two sentences, and inside one.
SENTENCE_CUT, INNER_CUT = 8, 64
# Inside long sentences a cut is possible every so many ids.
INNER_STEP = 256
IDS_AT_ONCE = 1 << 20

_SEQUENCES = ("sequence_id long, n_tokens int, ids binary, "
              "pieces array<struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>>")


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest chain of places from the first to the last with steps of at most ``length``.

    ``places`` ascend from 0, neighbours at most ``length`` apart.  A step costs
    ``length`` minus its size, and the penalty of the place where it ends.
    """
    at, cost, back = places.tolist(), [0.0] * len(places), [0] * len(places)
    queue = deque([(0, 0)])  # (cost + place, index), costs ascending
    for j, penalty in enumerate(penalties.tolist()[1:], 1):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        least, back[j] = queue[0]
        value = least + penalty + length  # cost + place of the new end
        cost[j] = value - here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def _cuts(ids: np.ndarray, doc_ends: np.ndarray, closing: np.ndarray, length: int) -> list[int]:
    """Window ends for a stream of ids: documents end at ``doc_ends``, ``closing`` tells the ids that end a sentence."""
    kind = np.zeros(len(ids) + 1, np.int8)
    kind[::INNER_STEP] = 1
    kind[1:][closing[ids]] = 2
    kind[doc_ends] = 3
    kind[0] = kind[-1] = 3
    places = np.flatnonzero(kind)
    return choose_cuts(places, np.array([0, INNER_CUT, SENTENCE_CUT, 0])[kind[places]], length)


def _closing_ids(vocabulary: dict[str, int]) -> np.ndarray:
    """Which ids are made of full stops, question and exclamation marks only."""
    out = np.zeros(max(vocabulary.values()) + 1, bool)
    out[[i for token, i in vocabulary.items() if token.removesuffix("</w>") and not token.removesuffix("</w>").strip(".?!")]] = True
    return out


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_IDS, spaces: bool = False,
         names_as_text: bool = False, text_bytes: int = BYTES_AT_ONCE) -> DataFrame:
    """Sequences of at most ``length`` ids with the pieces of documents that they hold.

    ``ids`` are little-endian unsigned 32-bit integers without the padding.  With
    ``names_as_text``, names of special tokens inside texts don't become these tokens.
    So many ``text_bytes`` are encoded at once: fewer take less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value, spaces, names_as_text)
        closing = _closing_ids(own.tokenizer.get_vocab())
        number = TaskContext.get().partitionId() << 40
        # The stream not yet packed: ids, and per document id, ids before it here (negative if it began earlier), size.
        ids, names, starts, sizes = np.array([], np.uint32), [], np.array([], np.int64), np.array([], np.int64)

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal ids, names, starts, sizes, number
            ends = starts + sizes
            cuts = _cuts(ids, ends, closing, length)
            if not last:
                cuts.pop()  # the last window goes on with the next documents
            rows, a = [], 0
            for b in cuts:
                pieces = []
                for d in range(int(np.searchsorted(ends, a, "right")), int(np.searchsorted(starts, b, "left"))):
                    left, right = max(a, int(starts[d])), min(b, int(ends[d]))
                    pieces.append({"doc_id": names[d], "start": left - int(starts[d]), "length": right - left,
                                   "doc_tokens": int(sizes[d]), "offset": left - a})
                rows.append({"sequence_id": number, "n_tokens": b - a, "ids": ids[a:b].astype("<u4").tobytes(), "pieces": pieces})
                number, a = number + 1, b
            first = int(np.searchsorted(ends, a, "right"))
            ids, names, starts, sizes = ids[a:], names[first:], starts[first:] - a, sizes[first:]
            return pa.RecordBatch.from_pylist(rows, _arrow_schema())

        for batch in batches:
            for rows, _, _ in slices(batch, size=text_bytes):
                new, at = own.encode(rows.column("text").fill_null(""), END_ID)
                starts, sizes = np.append(starts, at[:-1] + len(ids)), np.append(sizes, np.diff(at))
                ids, names = np.concatenate([ids, new]), names + rows.column("doc_id").to_pylist()
                if len(ids) >= IDS_AT_ONCE:
                    yield emit(last=False)
        if names:
            yield emit(last=True)

    return docs.select("doc_id", "text").mapInArrow(sequences, _SEQUENCES)


def _arrow_schema() -> pa.Schema:
    piece = pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset")])
    return pa.schema([("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("ids", pa.binary()), ("pieces", pa.list_(piece))])


def list_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece with the CRC-32 of its ids, read from the packed sequences."""
    def digest(p):
        own = F.substring("ids", p["offset"].cast("int") * 4 + 1, p["length"].cast("int") * 4)
        return F.struct(p["doc_id"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"),
                        F.crc32(own).alias("ids_crc32"), p["doc_tokens"].alias("doc_tokens"), p["offset"].alias("offset"))

    rows = sequences.select("sequence_id", F.transform("pieces", digest).alias("pieces"))
    return rows.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
