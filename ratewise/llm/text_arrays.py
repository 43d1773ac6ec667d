"""Texts as numpy arrays: bytes, words and hashes of whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled together up to this many bytes; a longer text is handled alone.
BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class TextBlock:
    """Consecutive texts of a batch: rows ``first`` up to ``first + len(starts)``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The UTF-8 bytes of a string column, in blocks of at most ``limit`` bytes or one text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield TextBlock(first, raw[at[first] : at[last]], at[first:last] - at[first], at[first + 1 : last + 1] - at[first])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values that spreads every bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    x = x ^ (x >> np.uint64(29))
    x = x * _MIX
    return x ^ (x >> np.uint64(32))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for exponents up to ``n``."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64)
        up[0] = down[0] = 1
        _powers, _inverses = np.cumprod(up), np.cumprod(down)
    return _powers, _inverses


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many spans, from one running sum.

    Equal spans have equal hashes wherever they stand. ``values`` are integers
    from 1 up; spans that differ share a hash only by chance.
    """
    up, down = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(is_word: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of ``is_word`` within each text, and the words before each text (one more than texts)."""
    n = len(is_word)
    fresh = np.zeros(n + 1, bool)
    fresh[text_starts] = True
    fresh[0] = fresh[n] = True
    before = np.empty(n + 1, bool)
    before[0], before[1:] = False, is_word
    after = np.empty(n + 1, bool)
    after[:n], after[n] = is_word, False
    starts = np.flatnonzero(after & (~before | fresh))
    ends = np.flatnonzero(before & (~after | fresh))
    return starts, ends, np.append(np.searchsorted(starts, text_starts), len(starts))
