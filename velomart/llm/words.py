"""Words of whole Arrow string columns as 64-bit hashes, without a Python string per word.

An Arrow string column keeps all its texts in one buffer of UTF-8 bytes.  White
space is ASCII in that encoding, so word borders, lower-casing and hashing are
array operations on bytes.  Long buffers are taken in pieces cut at white space
or at text borders, which bounds the memory whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; the working arrays take about forty times as much.
PIECE_BYTES = 1 << 20
#: Text bytes that one slice of a column holds, unless a single text is longer.
SLICE_BYTES = 4 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes outside words when punctuation does not belong to them: all of ASCII but letters and digits.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_RADIX = np.uint64(0x9E3779B97F4A7C15)
#: A random 64-bit value per byte, the same in every process.
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(PIECE_BYTES + 1, _RADIX)
_DOWN = _powers(PIECE_BYTES + 1, np.uint64(pow(int(_RADIX), -1, 2**64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 borders of its texts; NULL is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    borders = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[borders[0]:borders[-1]], borders - borders[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``SLICE_BYTES`` of text each; a longer text comes alone."""
    if not batch.num_rows:
        return
    _, borders = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(borders, borders[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def word_spans(raw: np.ndarray, borders: np.ndarray, between: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Byte start and end of every word: the longest runs within one text without a byte of ``between``."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = ~between[raw]
    before = np.empty_like(solid)
    before[0] = False
    before[1:] = solid[:-1]
    inner = borders[(borders > 0) & (borders < len(raw))]
    starts = solid & ~before
    starts[inner] = solid[inner]
    ends = ~solid & before
    ends[inner] = before[inner]
    stops = np.flatnonzero(ends)
    return np.flatnonzero(starts), np.append(stops, len(raw)) if solid[-1] else stops


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, A-Z taken as a-z.  Equal words have equal hashes wherever they stand."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = int(np.searchsorted(ends, base + PIECE_BYTES, side="right"))
        if last <= first:
            out[first] = _hash_long(raw[base:ends[first]])
            first += 1
            continue
        piece = raw[base:ends[last - 1]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * _UP[:len(piece)], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * _DOWN[a]
        first = last
    return mix(out)


def _hash_long(word: np.ndarray) -> np.uint64:
    """The same hash for one word longer than a piece."""
    total, factor = 0, 1
    for i in range(0, len(word), PIECE_BYTES):
        part = word[i:i + PIECE_BYTES]
        total += factor * int(np.sum(_BYTE_VALUES[part] * _UP[:len(part)], dtype=np.uint64))
        factor = factor * pow(int(_RADIX), len(part), 2**64) % 2**64
    return np.uint64(total % 2**64)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the n + 1 borders of the texts among them."""
    raw, borders = text_bytes(column)
    starts, ends = word_spans(raw, borders)
    return hash_words(raw, starts, ends), np.searchsorted(starts, borders, side="left")


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    n = min(length, len(words))
    runs = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        runs = runs * _RADIX + words[i:len(words) - n + 1 + i]
    return np.unique(mix(runs + np.uint64(n)))
