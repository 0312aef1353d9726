"""Byte-level BPE encoding of whole texts, one distinct pre-token at a time.

Byte-level BPE never merges across the pieces of its split pattern. A corpus
repeats most of those pieces, so they are found for a block of texts at once,
and only pieces that a worker has not met before go through the tokenizer.
The ids are those of encoding every text in full.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex

from geotally.llm.text_arrays import RunningHash, mix

#: The split pattern of byte-level BPE vocabularies, which ``split`` follows.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

SPACE, LETTER, NUMBER, OTHER = range(4)
CACHE_PIECES = 2_000_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Space, letter, number or other for every code point."""
    points = [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    every = "".join(map(chr, points))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            table[points[found.start()]:points[found.end() - 1] + 1] = kind
    return table


def split(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Starts of all pieces of texts laid end to end as code points."""
    if not len(points):
        return np.zeros(0, np.int64)
    kind = np.append(_classes()[points], SPACE)
    begins = np.ones(len(points) + 4, bool)
    begins[1:len(points)] = kind[1:-1] != kind[:-2]
    first = np.zeros(len(points) + 4, bool)
    first[text_starts] = True
    first[len(points):] = True
    begins |= first
    # White space before a word: its last character stands alone or, if it is
    # a plain space, opens the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE))
    last = last[~first[last + 1]]
    begins[last] = True
    begins[last[points[last] == 32] + 1] = False
    # Contractions take one or two letters along with their apostrophe.
    quote = np.flatnonzero(points == 39)
    quote = quote[begins[quote] & (kind[quote + 1] == LETTER) & ~first[quote + 1]]
    if len(quote):
        padded = np.append(points, [0, 0])
        one, two = padded[quote + 1], np.where(first[quote + 2], 0, padded[quote + 2])
        short = np.isin(one, [ord(x) for x in "stmd"])
        long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                | (one == ord("l")) & (two == ord("l")))
        begins[quote[short | long] + 1] = False
        begins[quote[short] + 2] = True
        begins[quote[long] + 3] = True
    return np.flatnonzero(begins[: len(points)])


@dataclass
class Encoded:
    """Ids of a block of texts: text i has ids[bounds[i]:bounds[i + 1]]."""

    ids: np.ndarray
    bounds: np.ndarray


class PieceEncoder:
    """Encodes blocks of texts with ``encode_pieces``, which maps a list of
    distinct pieces to their ids. Known pieces are kept, up to a bound on
    their number that has no effect on the result."""

    def __init__(self, encode_pieces: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode_pieces = encode_pieces
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids = self._encode_pieces(pieces)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        rows = np.arange(len(ids)) + len(self._starts) - 1
        self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(lengths))
        self._ids = np.append(self._ids, np.concatenate([np.asarray(x, np.uint32) for x in ids]))
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._rows = np.insert(self._rows, at, rows)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Encoded:
        """Encode texts given as UTF-8 bytes laid end to end."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        characters = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
        text_starts = characters[offsets]
        starts = split(points, text_starts[:-1])
        ends = np.append(starts[1:], len(points)).astype(np.int64)
        hashes = RunningHash(mix(points + np.uint32(1))).of(starts, ends)
        distinct, example, piece = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > CACHE_PIECES:
            self._forget()
        at = np.searchsorted(self._hashes, distinct)
        known = at < len(self._hashes)
        known[known] = self._hashes[at[known]] == distinct[known]
        if not known.all():
            new = example[~known]
            self._learn(distinct[~known], [points[a:b].tobytes().decode("utf-32-le")
                                           for a, b in zip(starts[new], ends[new])])
            at = np.searchsorted(self._hashes, distinct)
        rows = self._rows[at] if len(at) else np.zeros(0, np.int64)
        rows = rows[piece]
        lengths = self._starts[rows + 1] - self._starts[rows]
        bounds = np.zeros(len(rows) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        source = np.arange(bounds[-1]) + np.repeat(self._starts[rows] - bounds[:-1], lengths)
        return Encoded(self._ids[source], bounds[np.searchsorted(starts, text_starts)])


@lru_cache(maxsize=2)
def file_encoder(path: str) -> PieceEncoder:
    """A worker's encoder for a byte-level BPE file of the tokenizers library.

    Strings of special tokens inside a text are ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceEncoder(encode_pieces)
