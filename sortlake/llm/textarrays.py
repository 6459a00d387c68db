"""Words of whole text columns as NumPy arrays.

An Arrow text column is one run of UTF-8 bytes with row offsets. Working on
those bytes finds and hashes all words of many texts with a few array
operations instead of one Python call for each word. Rows are handled in
blocks of about a megabyte, so memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Block(NamedTuple):
    """Some neighbouring rows of a text column; text i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte span, row within the block and 64-bit hash of every word, in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks of rows; nulls are empty texts, a longer text is a block of its own.

    Arrow keeps the memory of earlier columns for later use, which can be more than all else that a worker holds, so it
    is given back first.
    """
    pa.default_memory_pool().release_unused()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield Block(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def folded_bytes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A table from each byte to the byte a word holds for it; 0 for bytes that part words."""
    table = np.arange(256, dtype=np.uint8)
    if fold_case:
        table[65:91] += 32
    table[0] = 255  # a NUL character can be part of a word; UTF-8 has no byte 255
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = folded_bytes(b" \t\n\v\f\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one function)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_cached: dict[str, np.ndarray] = {"up": _powers(_BASE, 1), "down": _powers(_BASE_INVERSE, 1)}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; only the usual length is kept."""
    if n > 2 * _SLICE_BYTES:
        return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    if len(_cached["up"]) < n:
        _cached.update(up=_powers(_BASE, 2 * _SLICE_BYTES), down=_powers(_BASE_INVERSE, 2 * _SLICE_BYTES))
    return _cached["up"], _cached["down"]


def find_words(block: Block, letters: np.ndarray = SPACED) -> Words:
    """Every word of the block. ``letters`` is a table of :func:`folded_bytes`."""
    data, offsets = block.data, block.offsets
    inside = letters[data] != 0
    joined = np.zeros(len(data) + 1, bool)  # a word goes on over this byte border
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    start = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    code = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        low = start[done]
        last = max(done + 1, int(np.searchsorted(end, low + _SLICE_BYTES, side="right")))
        part = _BYTE_CODES[letters[data[low : end[last - 1]]]]
        up, down = _tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        a, b = start[done:last] - low, end[done:last] - low
        code[done:last] = mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
        done = last
    return Words(start, end, row, code)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of one text, and the index of each run's first word."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.full(n, size, np.uint64)
    for k in range(size):
        code = code * _BASE + words.code[k : k + n]
    first = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return mix(code[first]), first
