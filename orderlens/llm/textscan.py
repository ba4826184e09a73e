"""Vectorised word scanning of Arrow text batches.

The operators that look at every word of every document hash words straight
from the UTF-8 bytes of an Arrow batch. Batches are cut into slices of about a
megabyte, so memory stays bounded however many rows a batch has; one longer
text makes a slice of its own and is still read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Words(NamedTuple):
    """The words of a slice: their row, byte span in the slice, and 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class Slice(NamedTuple):
    """Consecutive rows of a batch with their text bytes; row i spans offsets[i]:offsets[i+1]."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string array into slices of about `limit` bytes. A null text counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, last - first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _BASE_INVERSE
        _inverses = np.cumprod(steps)


class Hasher:
    """Hashes any byte span of a slice in constant time from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        _grow_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _inverses[start])


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a space, tab, line break or one of the controls between them."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a lower-case ASCII letter, a digit or part of a non-ASCII character."""
    return ((data >= 97) & (data <= 122)) | (data >= 128) | ((data >= 48) & (data <= 57))


def scan_words(piece: Slice, belongs=lambda data: ~is_space(data)) -> Words:
    """Find and hash the runs of bytes that `belongs` accepts; none spans two rows."""
    inside = np.zeros(len(piece.data) + 2, bool)
    inside[1:-1] = belongs(piece.data)
    edge = inside[1:] != inside[:-1]
    starts = edge & inside[1:]
    ends = edge & inside[:-1]
    cut = piece.offsets[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    starts[cut] = True
    ends[cut] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    row = np.searchsorted(piece.offsets, start, "right") - 1
    return Words(row, start, end, Hasher(piece.data).spans(start, end))


def distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different (row, value) pairs, sorted."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def windows(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of `size` words inside one row.

    With `short`, a row with fewer words gives one run of all its words.
    """
    count = len(words.hash)
    total = np.zeros(count, np.uint64)
    fits = np.zeros(count, bool)
    if count >= size:
        fits[:count - size + 1] = words.row[:count - size + 1] == words.row[size - 1:]
    if short and count:
        first = np.flatnonzero(np.r_[True, words.row[1:] != words.row[:-1]])
        lengths = np.diff(np.r_[first, count])
        few = lengths < size
        fits[first[few]] = True
    for k in range(min(size, count)):
        factor = np.uint64(pow(0xD6E8FEB86659FD93, k, 1 << 64))
        same = words.row[k:] == words.row[:count - k]
        total[:count - k] += np.where(same, words.hash[k:] * factor, np.uint64(0))
    return words.row[fits], mix(total[fits])
