"""Words of whole texts as 64-bit hashes, computed for a batch at a time.

Arrow hands a Python task its texts as one run of UTF-8 bytes.  Everything
here works on that run with numpy: word bounds come from a table of separator
bytes, and words are hashed eight bytes at a time, so no Python object is made
per word.  Two different words share a hash with a chance of about
2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one numpy pass looks at; bounds the memory of a task.
BLOCK_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C13)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Marks the byte values of inclusive ranges."""
    marked = np.zeros(256, dtype=bool)
    for low, high in ranges:
        marked[low : high + 1] = True
    return marked


#: White space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
#: All ASCII except digits and lower-case letters (texts are lower-cased first).
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread uint64 values evenly over all 64 bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Keeps the first 0 to 8 bytes of a little-endian number.
_LEADING = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of consecutive texts.

    ``hashes``: one per word; ``first``: index of each text's first word, with
    the number of words at the end; ``starts`` and ``ends``: byte bounds of
    each word in ``data``; ``text_starts``: byte bounds of the texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes as one array, and the bounds of each text; a
    null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = True) -> Words:
    """Split every text at runs of separator bytes and hash its words;
    ``lower`` maps A-Z to a-z first and leaves all other letters alone."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    joined = inside[cuts] & inside[cuts + 1]
    begins[cuts[joined]] = True
    stops[cuts[joined]] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(_hash_words(data, starts, ends), np.searchsorted(starts, bounds), starts, ends, bounds, data)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Take in eight bytes of every word that still has some, until none has."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight_from = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64)
    rows, at = np.arange(len(starts)), starts
    while len(rows):
        chunk = eight_from[at] & _LEADING[np.minimum(left, 8)]
        out[rows] = mix(out[rows] * _BASE + chunk)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


def runs_of(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that begin at each word; the
    last ``length - 1`` words begin none."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= _BASE
        out += words[k : k + n]
    return mix(out)


def whole_runs(words: Words, length: int) -> np.ndarray:
    """Marks the words that begin a run of ``length`` inside their own text."""
    n = max(0, len(words.hashes) - length + 1)
    last = np.repeat(words.first[1:], words.counts())[:n]
    return np.arange(n) + length <= last


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text;
    a longer text is a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def beginnings(words: Words, length: int) -> np.ndarray:
    """Hash of the first ``length`` (up to 8) bytes of each word; words of
    fewer bytes are taken whole."""
    padded = np.append(words.data, np.zeros(8, np.uint8))
    eight_from = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    return mix(eight_from[words.starts] & _LEADING[np.minimum(words.ends - words.starts, length)]) + np.uint64(length)
