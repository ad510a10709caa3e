"""Word and shingle hashes of whole texts, computed on Arrow buffers.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; ``A-Z`` are lower-cased, all other characters
stay as they are. Since UTF-8 never uses those bytes inside a longer character,
words can be cut and hashed on the raw bytes of an Arrow string column, a few
vector operations per batch instead of one Python call per word.

A word's hash is a polynomial over its bytes modulo 2**64 with a random value
per byte, taken from running sums and then mixed. All constants are fixed, so
every task and every run gives the same hash for the same word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is taken as one piece.
CHUNK_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = _BYTE_VALUES[LOWER]

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64, kept and extended between calls."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the bounds of its texts in them; NULL texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds


def _chunks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, last
        first = last


class Words(NamedTuple):
    """Words of a group of rows: those of the ``i``-th row are ``bounds[i]`` to ``bounds[i + 1]``, in text order."""

    bounds: np.ndarray
    hashes: np.ndarray
    #: Per word, a number for each beginning of 4, 5, 6 and 7 bytes, lower-cased; 0 where the word is no longer than that.
    beginnings: np.ndarray
    #: The last two bytes, lower-cased, as a number.
    endings: np.ndarray


def words_of(texts: pa.Array, edges: bool = False) -> Iterator[Words]:
    """The words of a string column, a group of rows at a time; beginnings and endings only with ``edges``."""
    data, bounds = text_buffer(texts)
    for first, last in _chunks(bounds):
        start, end = int(bounds[first]), int(bounds[last])
        rows = bounds[first : last + 1] - start
        part = data[start:end]
        if not len(part):
            none = np.zeros(0, np.uint64)
            yield Words(np.zeros(last - first + 1, np.int64), none, none.reshape(0, 4), none)
            continue
        inside = ~SPACE[part]
        cut = np.zeros(len(part) + 1, dtype=bool)
        cut[rows] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | cut[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | cut[1:-1]
        begin, stop = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _power_table(_BASE, len(part))[: len(part)], out=sums[1:])
        hashes = mix((sums[stop] - sums[begin]) * _power_table(_INVERSE, len(part))[begin])
        places = np.searchsorted(begin, rows)
        if not edges:
            yield Words(places, hashes, hashes[:0], hashes[:0])
            continue
        lower = np.concatenate((LOWER[part], np.zeros(7, np.uint8)))
        beginnings = np.zeros((len(begin), 4), dtype=np.uint64)
        number = np.zeros(len(begin), dtype=np.uint64)
        for k in range(7):
            number = number * np.uint64(256) + lower[begin + k]
            if k >= 3:
                beginnings[:, k - 3] = np.where(stop - begin > k + 1, number, 0)
        endings = lower[stop - 1].astype(np.uint64) * np.uint64(256) + np.where(stop - 2 >= begin, lower[stop - 2], 0).astype(np.uint64)
        yield Words(places, hashes, beginnings, endings)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    factors = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) for k in range(width)]
    for bounds, words, _, _ in words_of(texts):
        joined = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k, factor in enumerate(factors):
            joined += words[k : k + len(joined)] * factor
        joined = mix(joined)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                found = np.sort(joined[a : b - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                short = np.uint64(b - a)
                for k in range(b - a):
                    short = np.multiply(words[a + k : a + k + 1], factors[k]) + short
                yield mix(short)
            else:
                yield np.zeros(0, dtype=np.uint64)
