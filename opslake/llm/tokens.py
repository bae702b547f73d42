"""Tokenising whole texts word by word, with every distinct word encoded once per worker.

Merges of a byte-pair vocabulary never cross a single space between two other
characters, so the ids of a text are the ids of its words.  Looking words up is
many times faster than encoding running text and gives the same ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from opslake.llm.text_arrays import Spans

# With more words than this, a worker forgets those that it met in one slice of texts only.  A word takes about 35 bytes.
WORDS_KEPT = 700_000
# New words are encoded in lines of so many.
WORDS_PER_LINE = 256
# Tells a text's first word, which has no space before it, from the same word elsewhere.
_OPENING = np.uint64(0x5851F42D4C957F2D)

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# A space beside other white space belongs to a longer run, which must not be cut.
_LONG_SPACE = r" [\s\pZ\x{0B}\x{85}\x{1C}-\x{1F}]|[\s\pZ\x{0B}\x{85}\x{1C}-\x{1F}] "


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, to be sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts with a tokenizer given as JSON text.

    ``spaces`` tells whether the vocabulary keeps white space, as byte-level
    ones do.  The name of a special token inside a text becomes that token, as the
    tokenizers library has it, or with ``names_as_text`` the ids of its letters.
    """

    def __init__(self, tokenizer: str, spaces: bool, names_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.spaces = Tokenizer.from_str(tokenizer), spaces
        self.tokenizer.encode_special_tokens = names_as_text
        self.after_space = self._ids_after_space() if spaces else None
        # Known words: their sorted 64-bit fingerprints, where the ids of each lie in ``ids``, and whether it was met again.
        self.keys, self.starts, self.sizes = np.array([], np.uint64), np.array([], np.int64), np.array([], np.int32)
        self.ids, self.again = np.array([], np.uint32), np.array([], bool)

    def _ids_after_space(self) -> np.ndarray:
        """Which ids stand for a string that starts with a space; byte-level vocabularies write that as ``Ġ``."""
        names, added = self.tokenizer.get_vocab(), self.tokenizer.get_added_tokens_decoder()
        out = np.zeros(max(names.values(), default=0) + 1, bool)
        out[[i for name, i in names.items() if name.startswith(" " if i in added else "Ġ")]] = True
        return out

    def _forget_rare(self) -> None:
        """Keep the words that were met again since they were learned or last kept."""
        starts, sizes = self.starts[self.again], self.sizes[self.again]
        self.keys, self.sizes, self.starts = self.keys[self.again], sizes, np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids = self.ids[np.repeat(starts - self.starts, sizes) + np.arange(sizes.sum())]
        self.again = np.zeros(len(self.keys), bool)

    def _learn(self, keys: np.ndarray, words: pa.Array, opening: bool) -> None:
        """Add words, which follow a space unless they are ``opening`` ones."""
        in_line = np.zeros(len(words), bool)
        if not (opening and self.spaces):
            trimmed = pc.and_(pc.equal(pc.utf8_trim_whitespace(words), words), pc.greater(pc.binary_length(words), 0))
            in_line = trimmed.to_numpy(zero_copy_only=False)
        sizes, ids = np.zeros(len(words), np.int64), []
        for some, encode in ((in_line, self._encode_lines), (~in_line, self._encode_singly)):
            found, sizes[some] = encode(words.filter(pa.array(some)), "" if opening or not self.spaces else " ")
            ids.append(found)
        order = np.argsort(~in_line, kind="stable")
        starts = np.empty(len(words), np.int64)
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.again = np.insert(self.again, at, False)
        self.ids = np.concatenate([self.ids, *ids])

    def _encode_singly(self, words: pa.Array, before: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and the number of ids of each."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast([before + w for w in words.to_pylist()], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def _encode_lines(self, words: pa.Array, _: str) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_singly`` for words without white space at their ends: many together, told apart by the spaces before them."""
        names, ids, sizes = words.to_pylist(), [np.array([], np.uint32)], [np.array([], np.int64)]
        for a in range(0, len(names), WORDS_PER_LINE):
            line = names[a:a + WORDS_PER_LINE]
            own, size = self._encode_by_space(line) or self._encode_by_place(line)
            ids.append(own)
            sizes.append(size)
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_by_space(self, line: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of a line of words and the number of ids of each, if an id that starts with a space marks every word."""
        if not self.spaces or any(" " in word for word in line):
            return None
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(line)], add_special_tokens=False)[0].ids, np.uint32)
        starts = np.flatnonzero(self.after_space[ids])
        return (ids, np.diff(starts, append=len(ids))) if len(starts) == len(line) else None

    def _encode_by_place(self, line: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_by_space`` for any words, by where the ids lie in the line."""
        found = self.tokenizer.encode(" " + " ".join(line), add_special_tokens=False)
        ends = np.cumsum([len(word) + 1 for word in line])
        places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        return np.array(found.ids, np.uint32), np.bincount(np.searchsorted(ends, places, "right"), minlength=len(line))

    def _find(self, keys: np.ndarray, words: pa.Array, opening: bool) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word start, and their number; ``opening`` words have no space before them."""
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[at] != keys
        new |= at == len(self.keys)
        self.again[at[~new]] = True
        if new.any():
            fresh, which = np.unique(keys[new], return_index=True)
            self._learn(fresh, words.take(pa.array(np.flatnonzero(new)[which])), opening)
            at = np.searchsorted(self.keys, keys)
        return self.starts[at], self.sizes[at]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words one after the other, and the number of words before each text."""
        if self.spaces and pc.any(pc.match_substring_regex(texts, _LONG_SPACE)).as_py():
            parts = [_BETWEEN_WORDS.split(t) for t in texts.to_pylist()]
            return pa.array([w for p in parts for w in p], pa.large_string()), np.cumsum([0, *map(len, parts)])
        parts = pc.split_pattern(texts, " ")
        return parts.flatten(), np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (no nulls), each followed by ``end_id``; where each text starts, and the end."""
        if not len(texts):
            return np.array([], np.uint32), np.array([0])
        if len(self.keys) > WORDS_KEPT:
            self._forget_rare()
        words, first = self._split(texts)
        coded = words.cast(pa.large_string()).dictionary_encode()
        names, place = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        ends = np.frombuffer(names.buffers()[1], np.int64)[names.offset:names.offset + len(names) + 1]
        keys = Spans(np.frombuffer(names.buffers()[2] or b"", np.uint8)[:ends[-1]]).of(ends[:-1], ends[1:])
        starts, sizes = (x[place] for x in self._find(keys, names, opening=False))
        if self.spaces:
            opening = place[first[:-1]]
            starts[first[:-1]], sizes[first[:-1]] = self._find(keys[opening] ^ _OPENING, names.take(pa.array(opening)), opening=True)
        before = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        ends = before[first[1:]]
        return np.insert(ids, ends, np.uint32(end_id)), np.append(0, ends + np.arange(1, len(ends) + 1))


@lru_cache(maxsize=2)
def encoder(tokenizer: str, spaces: bool, names_as_text: bool = False) -> WordEncoder:
    """The worker's own encoder, kept from task to task."""
    return WordEncoder(tokenizer, spaces, names_as_text)
