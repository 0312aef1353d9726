"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with period q: words q apart are the same. Runs are
looked for on a grid: a long enough run of period q holds a place i of every grid
as wide as its repeats, with the same word at i and i + q. How far the two places
agree to either side gives the run's ends.

That is a question for longest common extensions. Only suffixes at places whose
number modulo ``MODULUS`` lies in a difference cover are sorted. Any two places
reach two such places after the same few words, and a table of range minima over
the common prefixes of sorted suffixes answers the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.text_arrays import RunningHash, blocks, covered, words

#: Every number below MODULUS is a difference of two members of COVER, modulo MODULUS.
MODULUS = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
#: Pairs of places that are compared at once.
CHUNK = 1 << 20


@dataclass(frozen=True)
class RunLimits:
    """A run has at least ``least_words`` words and ``least_repeats`` periods."""

    least_words: int = 24
    least_repeats: int = 3

    def length(self, period: np.ndarray) -> np.ndarray:
        return np.maximum(self.least_words, self.least_repeats * period)


def _steps_to_cover() -> np.ndarray:
    """For two residues, after how many words both places lie in the cover."""
    inside = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    steps = np.zeros((MODULUS, MODULUS), np.int64)
    for one in range(MODULUS):
        for two in range(MODULUS):
            steps[one, two] = np.argmax(inside[one:one + MODULUS] & inside[two:two + MODULUS])
    return steps


STEPS = _steps_to_cover()


class CommonExtensions:
    """Answers from how many words on two places of a sequence agree.

    The sequence must end with MODULUS symbols or more that stand nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        n_blocks = len(symbols) // MODULUS
        self._places = (np.arange(n_blocks)[:, None] * MODULUS + COVER).reshape(-1)
        self._places = self._places[self._places + MODULUS <= len(symbols)]
        self._member = np.zeros(MODULUS, np.int64)
        self._member[COVER] = np.arange(len(COVER))
        self._sort()

    def _sort(self) -> None:
        """Sort the sampled suffixes, read as blocks of MODULUS words, by doubling
        the number of blocks; then find the blocks that neighbours share."""
        size = len(self._places)
        hashes = RunningHash(self._symbols).of(self._places, self._places + MODULUS)
        rank = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
        ranks, step = [rank], len(COVER)  # the next block of a suffix is so many samples on
        while rank.max() < size - 1:
            after = np.zeros(size, np.int64)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (size + 1) + after, return_inverse=True)[1].astype(np.int64)
            ranks.append(rank)
            step *= 2
        order = np.argsort(rank)
        one, two, shared = order[:-1].copy(), order[1:].copy(), np.zeros(size - 1, np.int32)
        for power in reversed(range(len(ranks))):
            same = np.flatnonzero(np.maximum(one, two) < size)
            same = same[ranks[power][one[same]] == ranks[power][two[same]]]
            shared[same] += 1 << power
            one[same] += len(COVER) << power
            two[same] += len(COVER) << power
        self._rank, self._minima = rank, [shared]
        while 1 << len(self._minima) < size:
            last, half = self._minima[-1], 1 << len(self._minima) - 1
            self._minima.append(np.minimum(last[:-half], last[half:]))

    def _shared_blocks(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Blocks that the suffixes at two different sampled places share."""
        one, two = (self._rank[x // MODULUS * len(COVER) + self._member[x % MODULUS]] for x in (one, two))
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp((high - low).astype(float))[1] - 1
        result = np.zeros(len(low), np.int64)
        for number in np.unique(level):
            at, row = np.flatnonzero(level == number), self._minima[number]
            result[at] = np.minimum(row[low[at]], row[high[at] - (1 << number)])
        return result

    def of(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many words agree from each pair of different places on."""
        steps = STEPS[one % MODULUS, two % MODULUS]
        length = agreement(self._symbols, one, two, steps)
        far = np.flatnonzero(length == steps)
        one, two, total = one[far], two[far], length[far]
        total += MODULUS * self._shared_blocks(one + total, two + total)
        length[far] = total + agreement(self._symbols, one + total, two + total,
                                        np.full(len(far), MODULUS))
        return length


def agreement(symbols: np.ndarray, one: np.ndarray, two: np.ndarray, most: np.ndarray,
              direction: int = 1) -> np.ndarray:
    """Equal symbols from both places on, up to ``most``; direction -1 goes left."""
    length = np.zeros(len(one), np.int64)
    active = np.flatnonzero(most > 0)
    while len(active):
        at = length[active] * direction
        active = active[symbols[one[active] + at] == symbols[two[active] + at]]
        length[active] += 1
        active = active[length[active] < most[active]]
    return length


def _grid(bounds: np.ndarray, limits: RunLimits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that every run holds a place and the one a period
    later, a part at a time. Text i has the places bounds[i]:bounds[i + 1]."""
    sizes = np.diff(bounds)
    n_periods = np.where(sizes >= limits.least_words, sizes // limits.least_repeats, 0)
    text = np.repeat(np.arange(len(sizes)), n_periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(n_periods) - n_periods, n_periods) + 1
    width = limits.length(period) - period
    number = -(-(sizes[text] - period) // width)
    total = np.append(0, np.cumsum(number))
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(total, total[first] + CHUNK, "right")) - 1)
        part, count = slice(first, last), number[first:last]
        turn = np.arange(total[last] - total[first]) - np.repeat(total[part] - total[first], count)
        yield np.repeat(bounds[text[part]], count) + turn * np.repeat(width[part], count), np.repeat(
            period[part], count)
        first = last


def _closed(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a symbol of its own before every text and enough of them at both ends.
    Returns the longer sequence and where each text's first symbol is in it."""
    starts = bounds[:-1] + np.arange(len(bounds) - 1) + 2 * MODULUS
    result = np.arange(len(symbols) + len(starts) + 4 * MODULUS).astype(np.uint64)
    place = np.arange(len(symbols)) + np.repeat(starts - bounds[:-1], np.diff(bounds))
    # Symbols are hashes, so none of them is a small number.
    result[place] = symbols | np.uint64(1 << 63)
    return result, starts


def find_runs(symbols: np.ndarray, bounds: np.ndarray,
              limits: RunLimits = RunLimits()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs, by start and then period.

    ``symbols`` holds 64-bit hashes of the words of texts laid end to end; text i
    has those of bounds[i]:bounds[i + 1].
    """
    # Most texts have no run. Those show it by places that agree on few words.
    closed, starts = _closed(symbols, bounds)
    sizes, least = np.diff(bounds), limits.least_words - limits.least_words // limits.least_repeats
    suspects = np.zeros(len(sizes), bool)
    for place, period in _grid(bounds, limits):
        text = np.searchsorted(bounds, place, "right") - 1
        at = place - bounds[text] + starts[text]
        same = np.flatnonzero((closed[at] == closed[at + period]) & ~suspects[text])
        at, period, text = at[same], period[same], text[same]
        most = np.full(len(at), least)
        found = (agreement(closed, at, at + period, most)
                 + agreement(closed, at - 1, at + period - 1, most, -1)) >= least
        suspects[text[found]] = True
    none = np.zeros(0, np.int64)
    if not suspects.any():
        return none, none, none

    # Their words alone are sorted, once for each direction.
    own = np.flatnonzero(suspects)
    chosen = np.repeat(suspects, sizes)
    own_bounds = np.append(0, np.cumsum(sizes[own]))
    closed, starts = _closed(symbols[chosen], own_bounds)
    size = len(closed)
    right, left = CommonExtensions(closed), CommonExtensions(closed[::-1].copy())
    runs = np.zeros((0, 3), np.int64)
    for place, period in _grid(own_bounds, limits):
        text = np.searchsorted(own_bounds, place, "right") - 1
        at = place - own_bounds[text] + starts[text]
        same = np.flatnonzero(closed[at] == closed[at + period])
        at, period, text = at[same], period[same], text[same]
        end = at + period + right.of(at, at + period)
        start = at - left.of(size - at, size - at - period)
        long = end - start >= limits.length(period)
        shift = (bounds[own[text]] - starts[text])[long]
        runs = np.concatenate([runs, np.stack([start[long] + shift, end[long] + shift, period[long]], 1)])
        # The same stretch is also found with multiples of its smallest period.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        first = np.ones(len(runs), bool)
        first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1], runs[:, 2]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(documents: DataFrame, limits: RunLimits = RunLimits()) -> DataFrame:
    """Find all runs of every text and keep only the first period of each.

    Returns doc_id, n_words, runs (start, counted in words from 0, length and
    period, by start and then period) and text: the words that stay, joined by
    single spaces. A word stays unless a run holds it after its first period. Null,
    empty and blank texts have no words and give an empty text. Repeated rows are
    treated each; other columns than doc_id and text are not read.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                found = words(data, offsets)
                start, end, period = find_runs(found.hashes, found.bounds, limits)
                text_of = np.searchsorted(found.bounds, start, "right") - 1
                run_bounds = np.searchsorted(text_of, np.arange(rows.num_rows + 1))
                stays = ~covered(start + period, end, len(found.starts))
                texts, raw = [], data.tobytes()
                for i in range(rows.num_rows):
                    parts = raw[offsets[i]:offsets[i + 1]].split()
                    if run_bounds[i] < run_bounds[i + 1]:
                        kept = np.flatnonzero(stays[found.bounds[i]:found.bounds[i + 1]])
                        parts = [parts[x] for x in kept]
                    texts.append(b" ".join(parts).decode())
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - found.bounds[text_of]), pa.array(end - start), pa.array(period)],
                    fields=list(RUN))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(found.bounds)),
                     pa.ListArray.from_arrays(run_bounds.astype(np.int32), runs),
                     pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "text"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapse, "doc_id long, n_words long, "
                  "runs array<struct<start: long, length: long, period: long>>, text string")
