"""Vectorised words and rolling hashes over Arrow string columns.

Texts are handled as one byte buffer with an offset per text. A hash of any
byte range or run of words comes from two prefix sums, so the cost per text
grows with its length only, whatever the window. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the control characters tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: As above, with ASCII punctuation as separators too; letters outside ASCII stay.
NOT_ALNUM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

PIECE_BYTES = 1 << 18
PIECE_RUNS = 1 << 16

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 1 << 64, 256, np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 12, 1 << int(n).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the input bits over the output; different inputs stay different."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins (one more at the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(offsets: np.ndarray, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``most`` bytes, so that work arrays stay small."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start] + (end - start).astype(np.uint64))


def rolling(prefix: np.ndarray, length: int) -> np.ndarray:
    """From prefix sums: the hash of every ``length`` consecutive values; one for each start."""
    if len(prefix) <= length:
        return np.zeros(0, np.uint64)
    out = prefix[length:] - prefix[:-length]
    out *= powers(_INVERSE, len(out))
    return mix(out)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values; one for each start.

    A hash doesn't depend on where its run lies, so they are made piece by piece: work
    arrays and the powers kept for the next call stay small however long the texts are.
    """
    out = np.empty(max(0, len(values) - length + 1), np.uint64)
    for at in range(0, len(out), PIECE_RUNS):
        part = values[at : at + PIECE_RUNS + length - 1]
        prefix = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers(_BASE, len(part)), out=prefix[1:])
        out[at : at + PIECE_RUNS] = rolling(prefix, length)
    return out


class Words:
    """Words of consecutive texts: ``start`` and ``end`` in ``data``, and where each text's words begin (``first``)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE):
        self.data = data
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = separators[data]
        self.start = np.flatnonzero(~gap[1:-1] & (gap[:-2] | begins[:-1]))
        self.end = np.flatnonzero(~gap[1:-1] & (gap[2:] | begins[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return range_hashes(prefix_hashes(self.data, lower), self.start, self.end)

    def texts(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_hashes(column: pa.Array | pa.ChunkedArray, lower: bool = False, separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and where each text's words begin (one more at the end)."""
    data, offsets = text_buffer(column)
    found, firsts, n = [], [np.zeros(1, np.int64)], 0
    for a, b in pieces(offsets):
        words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], separators)
        found.append(words.hashes(lower))
        firsts.append(words.first[1:] + n)
        n += len(words.start)
    return np.concatenate(found) if found else np.zeros(0, np.uint64), np.concatenate(firsts)


def inside(first: np.ndarray, length: int) -> np.ndarray:
    """For each start of ``length`` values in a row: whether they all belong to one text."""
    n = int(first[-1])
    if n < length:
        return np.zeros(0, bool)
    ok = np.ones(n - length + 1, bool)
    for back in range(1, length):
        at = first[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row."""
    return np.arange(int(size.sum())) + np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    have, out = 1, values
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    return np.minimum(out[: len(out) - (width - have)], out[width - have :]) if have < width else out


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of ``length`` that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, n), -1)
    return np.cumsum(steps[:-1]) > 0
