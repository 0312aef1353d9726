"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes. A dictionary from the byte at which a token
ends to the token's number is made for each of them; the ends that both have cut
the text into groups, and tokens that overlap within a group are linked. Ends are
met in stretches of ``WINDOW`` bytes, so memory does not follow a text's length.

How many documents link two ids shows which id of one vocabulary stands for an id
of the other. These counts cover all documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.pretokens import file_encoder
from geotally.llm.tables import stored
from geotally.llm.text_arrays import blocks

WINDOW = 1 << 18
BLOCK_BYTES = 500_000
SPACE_MARK = "▁"
CACHE_PIECES = 500_000
#: Linked pairs of ids whose counts are broadcast, at about 50 bytes each. More
#: are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


class Vocabulary:
    """The bytes of every id, and the ids as text."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others follow from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in own]
    return {chr(x): x for x in own} | {chr(256 + i): x for i, x in enumerate(others)}


@lru_cache(maxsize=1)
def byte_level_vocabulary(path: str) -> Vocabulary:
    """Ids of a byte-level BPE file of the tokenizers library."""
    from tokenizers import Tokenizer

    to_byte, entries = _byte_characters(), Tokenizer.from_file(path).get_vocab()
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        # Entries outside the byte alphabet, if any, are spelled as they are.
        tokens[number] = (bytes(map(to_byte.__getitem__, entry)) if to_byte.keys() >= set(entry)
                          else entry.encode())
    return Vocabulary(tokens)


class PieceModel:
    """A sentencepiece BPE model that encodes words it has met before from memory."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.vocabulary = Vocabulary([
            bytes([int(x[3:5], 16)]) if self._model.is_byte(i) else x.replace(SPACE_MARK, " ").encode()
            for i, x in enumerate(pieces)])
        # If no piece has a space after another character, none reaches over the
        # start of a word, and words can be encoded one by one.
        apart = all(SPACE_MARK not in x.lstrip(SPACE_MARK) for x in pieces)
        self._words = re.compile(" +[^ ]*" if apart else "(?s).+")
        self._known: dict[str, list[int]] = {}

    def _encode_word(self, word: str) -> list[int]:
        ids = self._known.get(word)
        if ids is None:
            # The model puts a space of its own first, but not before an empty text.
            ids = self._model.encode(word[1:]) or [self._model.piece_to_id(SPACE_MARK)]
            if len(self._known) >= CACHE_PIECES:
                self._known.clear()
            if len(word) < 100:
                self._known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text that begins with the space which the model adds."""
        return np.fromiter(chain.from_iterable(map(self._encode_word, self._words.findall(text))),
                           np.int64)


@lru_cache(maxsize=1)
def _piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side end up to each end that both have."""
    cuts_a, cuts_b = [], []
    length = int(max(ends_a[-1], ends_b[-1])) if len(ends_a) and len(ends_b) else 0
    edges = np.arange(0, length + WINDOW, WINDOW)
    at_a, at_b = np.searchsorted(ends_a, edges, "right"), np.searchsorted(ends_b, edges, "right")
    for i in range(len(edges) - 1):
        index_a = dict(zip(ends_a[at_a[i]:at_a[i + 1]].tolist(), range(at_a[i] + 1, at_a[i + 1] + 1)))
        index_b = dict(zip(ends_b[at_b[i]:at_b[i + 1]].tolist(), range(at_b[i] + 1, at_b[i + 1] + 1)))
        common = sorted(index_a.keys() & index_b.keys())
        cuts_a.append(np.fromiter(map(index_a.__getitem__, common), np.int64, len(common)))
        cuts_b.append(np.fromiter(map(index_b.__getitem__, common), np.int64, len(common)))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *cuts_a]), np.concatenate([none, *cuts_b])


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all tokens of both sides that share a byte."""
    starts_a = np.append(0, ends_a[:-1]) if len(ends_a) else ends_a
    first = np.searchsorted(ends_b, starts_a, "right")
    number = np.searchsorted(ends_b, ends_a, "left") - first + 1
    before = np.cumsum(number) - number
    one = np.repeat(np.arange(len(ends_a)), number)
    return one, np.arange(len(one)) + np.repeat(first - before, number)


@dataclass
class Alignment:
    """Groups and links of one text's tokens."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    cuts_a: np.ndarray    # group i holds the tokens of a up to cuts_a[i], after the last group's
    cuts_b: np.ndarray
    links_a: np.ndarray   # linked ids, one pair for each link
    links_b: np.ndarray

    def written(self) -> bytes:
        """All groups as ``a1,a2|b1;a3|b2,b3``."""
        size = len(self.ids_a) + len(self.ids_b)
        if not size:
            return b""
        # Every group's tokens of a stand before its tokens of b.
        sizes_a, sizes_b = np.diff(self.cuts_a, prepend=0), np.diff(self.cuts_b, prepend=0)
        place_a = np.arange(len(self.ids_a)) + np.repeat(self.cuts_b - sizes_b, sizes_a)
        place_b = np.arange(len(self.ids_b)) + np.repeat(self.cuts_a, sizes_b)
        ids, marks = np.zeros(size, np.int64), np.zeros(size, np.int64)
        ids[place_a], ids[place_b] = self.ids_a, self.ids_b
        marks[place_a[self.cuts_a - 1]], marks[place_b[self.cuts_b - 1]] = 1, 2
        table, width = _spelled_ids(int(ids.max()).bit_length())
        return b"".join(table[ids + marks * width].tolist())[:-1]


@lru_cache(maxsize=4)
def _spelled_ids(bits: int) -> tuple[np.ndarray, int]:
    """All ids of so many bits as text, with each of the three marks after it."""
    width = 1 << bits
    return np.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(width)], object), width


def align(ids_a: np.ndarray, ids_b: np.ndarray, a: Vocabulary, b: Vocabulary) -> Alignment:
    """Groups and links of two encodings of the same bytes."""
    ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    one, two = links(ends_a, ends_b)
    return Alignment(ids_a, ids_b, *common_ends(ends_a, ends_b), ids_a[one], ids_b[two])


SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "pairs array<long>, times array<int>")


def _aligned(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row for each text: sizes, the digest of its groups, and its distinct
    linked pairs of ids (a * 2**32 + b) with the number of their links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, a = file_encoder(byte_level_file), byte_level_vocabulary(byte_level_file)
        model = _piece_model(piece_file)
        b = model.vocabulary
        nothing = np.zeros(0, np.int64)
        for batch in batches:
            for rows, data, offsets in blocks(batch, block_bytes=BLOCK_BYTES):
                encoded, raw, found = encoder.encode(data, offsets), data.tobytes(), []
                for i in range(rows.num_rows):
                    text = raw[offsets[i]:offsets[i + 1]]
                    ids_a = encoded.ids[encoded.bounds[i]:encoded.bounds[i + 1]].astype(np.int64)
                    ids_b = model.encode(text.decode())
                    if len(text) < 2 or a.spell(ids_a) != text or b.spell(ids_b) != text:
                        found.append((0, 0, 0, 0, "", nothing, nothing))
                        continue
                    x = align(ids_a, ids_b, a, b)
                    pairs, times = np.unique(x.links_a << 32 | x.links_b, return_counts=True)
                    found.append((len(ids_a), len(ids_b), len(x.cuts_a), len(x.links_a),
                                  hashlib.sha256(x.written()).hexdigest(), pairs, times))
                *columns, pairs, times = zip(*found)
                bounds = np.append(0, np.cumsum([len(x) for x in pairs])).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, np.concatenate(x).astype(kind))
                         for x, kind in ((pairs, np.int64), (times, np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *map(pa.array, columns), *lists],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    # Both tokenizers see the space that the second one adds.
    return documents.select(F.col("doc_id").cast("long"), F.concat(F.lit(" "), "text").alias("text")
                            ).mapInArrow(run, SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids: pair, n (documents that link them) and best
    (whether no other pair of the same first id has more)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("pair").alias("n"))
    first_id = F.shiftright("pair", 32)
    most = counts.groupBy(first_id.alias("a")).agg(F.max("n").alias("most"))
    return counts.join(most, first_id == most.a).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_documents(documents: DataFrame, folder: str, byte_level_file: str,
                    piece_file: str) -> DataFrame:
    """Align the tokens of a byte-level BPE (a) and a sentencepiece model (b).

    ``folder`` takes intermediate tables and must be shared by all executors.
    Returns for every row: doc_id; n_a, n_b, n_groups and n_links; n_best, the
    links to the id of b that most documents link with the id of a, ties
    included; count_sum, over all links the number of documents that link their
    two ids; groups_sha256, the digest of all groups.

    Null and empty texts have no tokens, nor have texts that a tokenizer does
    not spell exactly; their numbers are 0 and their digest is empty. Rows with
    equal doc_id are documents of their own. Other columns are not read.
    """
    aligned = _aligned(documents, os.fspath(byte_level_file), os.fspath(piece_file))
    aligned = aligned.withColumn("row", F.monotonically_increasing_id())
    aligned = stored(aligned, f"{folder}/aligned")
    counts = stored(link_counts(aligned), f"{folder}/counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    scores = (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x"))
              .select("row", F.col("x.pairs").alias("pair"), F.col("x.times").cast("long").alias("times"))
              .join(counts, "pair").groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                   F.sum(F.col("n") * F.col("times")).alias("count_sum")))
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
