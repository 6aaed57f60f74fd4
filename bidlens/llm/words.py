"""Words of whole Arrow columns of text as 64-bit hashes, computed on bytes with numpy.

A word is a run of bytes other than space and 0x09 to 0x0D; other white space belongs to words.
Python workers use this inside ``mapInArrow``: a column of text goes in, one hash for each word comes
out, and no Python object is made for a word. Text is hashed in pieces of half a megabyte that end
between words, so that memory stays near four times the text however long one document is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one to one), in a new array."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0xD1342543DE82EF95
_BACK = pow(_BASE, -1, 1 << 64)
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = PIECE if n <= PIECE else 1 << int(n).bit_length()
    if size not in _tables:
        _tables.clear()
        _tables[size] = _powers(_BASE, size + 1), _powers(_BACK, size + 1)
    return _tables[size]


class Words(NamedTuple):
    """Words of all documents of a column, one after another."""

    data: np.ndarray  #: the column's bytes
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    hash: np.ndarray  #: 64-bit hash of each word
    first: np.ndarray  #: word at which each document begins, and the number of words at the end

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins in them; null rows are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def _piece_ends(data: np.ndarray, rows: np.ndarray) -> list[int]:
    """Places to cut the bytes: about every PIECE bytes, after a space or where a row begins."""
    ends, at = [], 0
    while at < len(data):
        to = min(at + PIECE, len(data))
        while to < len(data):
            spaces = np.flatnonzero(_SPACE[data[max(at, to - 4096) : to]])
            row = rows[np.searchsorted(rows, to, "right") - 1]
            best = max(row, max(at, to - 4096) + spaces[-1] + 1 if len(spaces) else 0)
            if best > at:
                to = int(best)
                break
            to = min(to + PIECE, len(data))  # one word longer than a piece
        ends.append(to)
        at = to
    return ends


def words_of(column: pa.Array, lower: bool = False, apart: np.ndarray = _SPACE) -> Words:
    """Hash every word of a text column; ``lower`` takes A-Z as a-z.

    ``apart`` says for each of the 256 bytes whether it separates words; it must say so of white space.
    """
    data, rows = column_bytes(column)
    table = _LOWER if lower else _BYTE
    starts, ends, hashes, at = [], [], [], 0
    for to in _piece_ends(data, rows):
        piece = data[at:to]
        inside = np.empty(len(piece) + 2, bool)
        inside[0] = inside[-1] = False
        np.logical_not(apart[piece], out=inside[1:-1])
        begin = inside[1:] & ~inside[:-1]
        stop = inside[:-1] & ~inside[1:]
        cuts = rows[np.searchsorted(rows, at, "right") : np.searchsorted(rows, to, "left")] - at
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a row ends and the next begins without a space
        begin[cuts] = stop[cuts] = True
        begin, stop = np.flatnonzero(begin), np.flatnonzero(stop)
        power, back = _power_tables(len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * power[: len(piece)], out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * back[begin] + (stop - begin).astype(np.uint64)))
        starts.append(begin + at)
        ends.append(stop + at)
        at = to
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    hashed = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return Words(data, start, end, hashed, np.searchsorted(start, rows))


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last size - 1 words begin no window."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # runs of 1, 2, 4, ... words, joined into the run asked for
    run, length, total, done = word_hashes, 1, None, 0
    while True:
        if size & length:
            part = run[done : done + n]
            total = part.copy() if total is None else total * np.uint64(pow(_BASE, length, 1 << 64)) + part
            done += length
        if done == size:
            return mix(total)
        run = run[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + run[length:]
        length *= 2


def window_starts(words: Words, size: int) -> np.ndarray:
    """Words that begin a window of ``size`` words within their document."""
    n = len(words.hash)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    return np.flatnonzero(left >= size)


def byte_slices(column: pa.Array, most: int = 1 << 20):
    """Row ranges (start, count) of a text column with about ``most`` bytes each, one row at least.

    Arrays for each word and byte take many times the text, so small slices keep workers small.
    """
    _, rows = column_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(rows, rows[at] + most, "right")) - 1)
        yield at, to - at
        at = to
