"""Numpy views of Arrow text columns: bytes, words and rolling hashes.

The operators read whole batches of documents as arrays, so a task spends its
time in vectorised code and not in a loop over characters. Every hash depends
on the content alone and is equal in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Texts are worked through in slices of about this size, which bounds a task's memory."""

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

#: Words end at a space or at the control characters tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, lower-case letters and everything beyond ASCII.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[0x30:0x3A] = LETTERS_DIGITS[0x61:0x7B] = LETTERS_DIGITS[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a slice of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            series = np.full(n + n // 4, base, np.uint64)
            series[0] = 1
            _powers[k] = np.cumprod(series)
    return _powers


class Rolling:
    """Hashes of any run of symbols in constant time, from prefix sums of a polynomial."""

    def __init__(self, symbols: np.ndarray):
        power, self._inverse = _powers_to(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * power[: len(symbols)], out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` symbols."""
        n = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


@dataclass
class Words:
    """Where the words of some texts begin and end, and ``first[i]``: the first word of text i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    codes: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of the bytes that ``inside`` marks, within each text, with a 64-bit code each."""
    mask = inside[data]
    begins, ends = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    ends[:-1] &= ~mask[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = mask[edges]
    ends[edges - 1] = mask[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, offsets), Rolling(byte_codes(data)).hashes(start, end))


def word_codes(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words between white space, and the first word of each text."""
    data, offsets = utf8(column)
    codes, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in slices(offsets):
        part = data[offsets[a] : offsets[b]]
        found = words(lower_ascii(part) if lower else part, offsets[a : b + 1] - offsets[a], NOT_SPACE)
        codes.append(found.codes)
        first.append(found.first[1:] + first[-1][-1])
    return np.concatenate(codes), np.concatenate(first)


def whole_runs(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` symbols that stay within one text."""
    size = np.diff(first)
    count = np.maximum(size - length + 1, 0)
    return ranges(first[:-1], count)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... (count[0] of them), start[1], ..."""
    total = int(count.sum())
    shift = np.repeat(start - np.concatenate([[0], np.cumsum(count)[:-1]]) if len(start) else start, count)
    return np.arange(total, dtype=np.int64) + shift


def covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Marks of the symbols that the runs from ``starts`` cover."""
    step = np.bincount(starts, minlength=size + 1) - np.bincount(starts + length, minlength=size + 1)
    return np.cumsum(step[:-1]) > 0


def least(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, where its smallest is; the first of equals."""
    at, low, step = np.arange(len(values), dtype=np.int32), values, 1
    while step < width:
        shift = min(step, width - step)
        n = max(0, len(low) - shift)
        left = low[:n] <= low[shift:]
        at = np.where(left, at[:n], at[shift:])
        low = np.where(left, low[:n], low[shift:])
        step += shift
    return at


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts from their UTF-8 bytes, one after another."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())
