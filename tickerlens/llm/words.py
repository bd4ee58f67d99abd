"""Words, shingles and sentences of many texts at once, as numpy arrays.

Executors receive texts in Arrow batches. The functions here work on the UTF-8 bytes of a batch
without creating a Python string per word: byte masks find the words, and a running polynomial
hash gives every word a 64-bit hash by subtracting two prefix sums.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes treat A-Z as a-z. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
#: Texts are taken in slices of about this many bytes, so that the arrays below stay small.
SLICE_BYTES = 1 << 21

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True


def _odd_numbers(count: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


#: A random value per byte.
EXACT = _odd_numbers(256, 11)
#: The same, but capital and small ASCII letters share theirs.
IGNORE_CASE = EXACT.copy()
IGNORE_CASE[ord("A") : ord("Z") + 1] = IGNORE_CASE[ord("a") : ord("z") + 1]
#: Factors of the first, second, ... word of a shingle.
_PLACE = _odd_numbers(64, 12)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers_up_to(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < count:
        size = 1 << count.bit_length()
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = (made[0], made[1])
    return _powers[0][:count], _powers[1][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit given."""
    out = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out ^= out >> np.uint64(shift)
        out *= np.uint64(factor)
    return out ^ (out >> np.uint64(31))


class Bytes(NamedTuple):
    """The bytes of consecutive texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """One entry per word: index of its text within the slice, byte range and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Bytes]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield Bytes(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of 64-bit values; equal ranges hash alike wherever they stand."""
    power, inverse = powers_up_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def words_of(texts: Bytes, between: np.ndarray = _IS_SPACE) -> Words:
    """All words of a slice, in order. ``between`` flags the bytes that separate words."""
    solid = ~between[texts.data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(solid))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(text, start, end, range_hashes(IGNORE_CASE[texts.data], start, end))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``size``-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    for texts in text_slices(column):
        words = words_of(texts)
        bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
        count = len(words.hash)
        sums = np.zeros(max(0, count - size + 1), np.uint64)
        for k in range(size):
            sums += words.hash[k : k + len(sums)] * _PLACE[k]
        sums = mix(sums)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(sums[a : b - size + 1])
            elif b > a:
                yield mix((words.hash[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True) + _PLACE[b - a + size])
            else:
                yield np.empty(0, np.uint64)
