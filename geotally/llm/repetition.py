"""Quality rules on text that repeats itself.

A suffix array over a text's words puts equal stretches next to each other.
The longest common prefixes of neighbours then give every maximal repeated
stretch. A text is rejected if these stretches cover too much of it, or if one
of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.text_arrays import IS_SPACE, RunningHash, Words, blocks, covered, mix, sums, words

WINDOW = 5
IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class Limits:
    """What a text may have at most, or must have at least.

    Long stretches weigh more than short ones, so fewer words may lie in them.
    The longest one may grow with the text, as a long text can quote a passage
    twice and still be sound.
    """

    least_words: int = 10
    window_share: float = 0.2     # of words in windows of WINDOW words found twice
    repeated_share: float = 0.13  # of words in repeated stretches of least_repeat words
    least_repeat: int = 10
    longest_repeat: int = 100     # words, or longest_share of the text if that is more
    longest_share: float = 0.05


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes of a sequence of whole numbers, by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    size, step = len(rank), 1
    order = np.argsort(rank, kind="stable")
    while size and rank.max() < size - 1:
        after = np.zeros(size, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (size + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
        step *= 2
        if step >= size:
            break
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix and the next one in order."""
    size = len(symbols)
    one, two = order[:-1], order[1:]
    hashes = RunningHash(mix(symbols.astype(np.uint64) + np.uint64(1)))
    length = np.zeros(max(size - 1, 0), np.int64)
    for power in reversed(range(size.bit_length())):
        a, b = one + length, two + length
        fits = np.flatnonzero(np.maximum(a, b) + (1 << power) <= size)
        a, b = a[fits], b[fits]
        same = hashes.of(a, a + (1 << power)) == hashes.of(b, b + (1 << power))
        length[fits[same]] += 1 << power
    return length


def _repeats(found: Words, text_of: np.ndarray, in_windows: np.ndarray,
             least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in repeated stretches of ``least`` words, and the longest by text.

    Only runs of words in repeated windows can hold such a stretch, so the
    suffix array covers those runs alone, each closed by a symbol of its own.
    """
    n_texts, at = len(found.bounds) - 1, np.flatnonzero(in_windows)
    repeated, longest = np.zeros(len(in_windows), bool), np.zeros(n_texts, np.int64)
    if not len(at):
        return repeated, longest
    closes = np.append((np.diff(at) > 1) | (np.diff(text_of[at]) > 0), True)
    symbols = np.unique(found.hashes[at] ^ mix(text_of[at] + 1), return_inverse=True)[1]
    place = np.arange(len(at)) + np.cumsum(closes) - closes
    sequence = np.arange(len(at) + closes.sum()) + len(at)
    sequence[place] = symbols
    origin = np.zeros(len(sequence), np.int64)
    origin[place] = at
    order = suffix_array(sequence)
    prefix = common_prefixes(sequence, order)
    length = np.zeros(len(sequence), np.int64)
    length[order] = np.maximum(np.append(prefix, 0), np.append(0, prefix))
    long = np.flatnonzero(length >= least)
    start = origin[long]
    np.maximum.at(longest, text_of[start], length[long])
    return covered(start, start + length[long], len(in_windows)), longest


def measure(data: np.ndarray, offsets: np.ndarray, limits: Limits) -> dict[str, np.ndarray]:
    """Counts and verdicts for texts given as UTF-8 bytes laid end to end."""
    found = words(data, offsets)
    n_words = np.diff(found.bounds)
    text_of = found.text_of

    # Windows found twice or more in the same text.
    last = np.repeat(found.bounds[1:], n_words)
    window = np.arange(len(text_of))
    window = window[window + WINDOW <= last]
    hashes = RunningHash(found.hashes).of(window, window + WINDOW) ^ mix(text_of[window] + 1)
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    twice = np.zeros(len(window), bool)
    twice[order[same]] = twice[order[same + 1]] = True
    in_windows = covered(window[twice], window[twice] + WINDOW, len(text_of))
    n_repeat = sums(in_windows, found.bounds)
    repeated, longest = _repeats(found, text_of, in_windows, limits.least_repeat)
    n_covered = sums(repeated, found.bounds)

    # Lines with a word that an earlier line of the text equals.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts, len(data))[1:].astype(np.int64)
    ends -= data[ends - 1] == 10
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(offsets, starts, side="right") - 1
    lines = found.stretches.of(starts, ends) ^ mix(line_text + 1)
    first = np.unique(lines, return_index=True)[1]
    n_texts = len(n_words)
    n_dup = np.bincount(line_text, minlength=n_texts) - np.bincount(line_text[first], minlength=n_texts)

    failed = (n_words < limits.least_words) | (n_repeat > limits.window_share * n_words)
    kept = (~failed & (n_covered <= limits.repeated_share * n_words)
            & (longest <= np.maximum(limits.longest_repeat, limits.longest_share * n_words)))
    return {
        "n_words": n_words,
        "word_chars": sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums(IS_SYMBOL[data], offsets),
        "n_dup_lines": n_dup,
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": kept,
        "n_covered_words": n_covered,
        "longest_repeat": longest,
    }


SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, n_covered_words long, "
          "longest_repeat long")


def rate_documents(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts and verdict for every row of doc_id and text.

    A null, empty or blank text has no words and fails. Repeated rows are
    rated each; other columns are not read.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                found = measure(data, offsets, limits)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, SCHEMA)


def keep_good_documents(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows whose text passes, with all their columns. Null, empty and blank
    texts fail; repeated rows stay or go together."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                yield rows.filter(pa.array(measure(data, offsets, limits)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
