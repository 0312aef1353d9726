"""Numpy views of Arrow text columns, and word hashes computed on them.

Operators that look at every word of a corpus work on whole Arrow batches
at once. Texts are cut into blocks of a few megabytes (a text is never
divided), so memory follows the block and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def blocks(batch: pa.RecordBatch, column: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``block_bytes`` of text each.

    Yields the rows, the texts' UTF-8 bytes laid end to end and the offsets of
    the texts in them. A null text counts as empty.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][: len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(32)
    values *= np.uint64(_MULTIPLIER)
    values ^= values >> np.uint64(29)
    values *= np.uint64(_BASE)
    values ^= values >> np.uint64(32)
    return values


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, BLOCK_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = np.uint64(_BASE_INVERSE)
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


class RunningHash:
    """Hashes of any stretches of one sequence, each in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverse = _power_tables(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each stretch [start, end)."""
        value = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64) * np.uint64(_MULTIPLIER))


#: A random 64-bit symbol for every byte, and the same with A-Z read as a-z.
BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_SYMBOLS = BYTE_SYMBOLS.copy()
FOLDED_SYMBOLS[65:91] = BYTE_SYMBOLS[97:123]

#: Space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


@dataclass
class Words:
    """The white-space separated words of a block of texts."""

    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # 64-bit hash of each word
    bounds: np.ndarray    # text i has the words bounds[i]:bounds[i + 1]
    stretches: RunningHash    # hashes any other stretch of the bytes

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text that each word lies in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find the words of every text; ``fold_case`` reads A-Z as a-z."""
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[text_starts] = inside[text_starts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = inside[
        offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    symbols = (FOLDED_SYMBOLS if fold_case else BYTE_SYMBOLS)[data]
    stretches = RunningHash(symbols)
    return Words(starts, ends, stretches.of(starts, ends), np.searchsorted(starts, offsets),
                 stretches)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for every i; empty runs give 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one stretch [start, end)."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, ends, 1)
    return np.cumsum(change[:-1]) > 0
