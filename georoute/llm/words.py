"""Word hashes of whole Arrow text columns, computed in numpy without a loop per word.

A word is a longest run of word bytes. Both word alphabets below are closed under UTF-8:
every byte of a non-ASCII character is a word byte, so words of bytes are words of
characters. A-Z count as a-z unless told otherwise. Equal words have equal 64-bit hashes; two different words
share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the scratch memory for very long texts.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _alphabet(outside: set[int]) -> np.ndarray:
    return np.array([b not in outside for b in range(256)])


#: Letters, digits and all non-ASCII characters.
ALPHANUMERIC = _alphabet({b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha())})
#: Everything but white space.
NON_SPACE = _alphabet({0x20, *range(0x09, 0x0E)})


class Words(NamedTuple):
    """``hashes`` of all words in order; text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_exact_codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_codes = _exact_codes.copy()
_codes[65:91] = _codes[97:123]
_power = np.empty(0, np.uint64)
_inverse = np.empty(0, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _power, _inverse
    if len(_power) < n:
        _power, _inverse = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    return _power, _inverse


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offsets between them; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][: len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end (exclusive); no word crosses a text's edge."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = alphabet[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold: bool = True) -> np.ndarray:
    """The hash of each span of bytes; ``fold`` counts A-Z as a-z."""
    codes = _codes if fold else _exact_codes
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK)))
        begin, end = starts[at], ends[to - 1]
        power, inverse = _tables(max(CHUNK * 2, int(end - begin)))
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(codes[data[begin:end]] * power[: end - begin], out=sums[1:])
        s, e = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = mix((sums[e] - sums[s]) * inverse[s])
        at = to
    return hashes


def hash_words(column: pa.Array, alphabet: np.ndarray, fold: bool = True) -> Words:
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets, alphabet)
    return Words(hash_spans(data, starts, ends, fold), np.searchsorted(starts, offsets))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    h = np.full(n, size, np.uint64)
    for i in range(size):
        h = (h + words[i:i + n]) * np.uint64(_BASE)
        h ^= h >> np.uint64(29)
    return mix(h)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words of one text; a shorter text
    is one shingle, a text without words has none."""
    if not len(words):
        return words
    return np.unique(run_hashes(words, min(size, len(words))))


def row_slices(batches: Iterator[pa.RecordBatch], text: str,
               limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        ends = text_bytes(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
