"""Byte-level BPE through a sentencepiece model made from a rank file.

The model holds one piece for every entry of the vocabulary, its bytes
written as characters and its score the negative rank, so that the best merge
is the one of lowest rank. Texts pass unchanged through its normaliser.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.pretokens import PieceEncoder
from geotally.llm.text_arrays import blocks

#: Byte b is written as the character FIRST_CHARACTER + b, none of them a space.
FIRST_CHARACTER = 0x100


def _as_characters(data: bytes) -> str:
    return "".join(chr(FIRST_CHARACTER + b) for b in data)


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary entries and their ranks, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _nested(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """The sentencepiece model of a vocabulary, as a protocol buffer.

    Piece number and rank agree. Unused ranks and the unknown piece, which
    comes last, get names that no text can match.
    """
    by_rank = {rank: piece for piece, rank in ranks.items()}
    size = max(by_rank) + 1
    normal, unknown, unused, bpe = 1, 2, 5, 2
    out = []
    for rank in range(size):
        name, kind = (_as_characters(by_rank[rank]), normal) if rank in by_rank else (
            f"<unused{rank}>", unused)
        out.append(_nested(1, _nested(1, name.encode()) + b"\x15" + struct.pack("<f", -rank)
                           + _number(3, kind)))
    out.append(_nested(1, _nested(1, b"<unk>") + b"\x15" + struct.pack("<f", 0)
                       + _number(3, unknown)))
    absent = (1 << 64) - 1
    out.append(_nested(2, _number(3, bpe) + _number(4, size + 1) + _number(40, size)
                       + b"".join(_number(field, absent) for field in (41, 42, 43))))
    out.append(_nested(3, _nested(1, b"identity") + b"".join(_number(x, 0) for x in (3, 4, 5))))
    return b"".join(out)


@lru_cache(maxsize=2)
def _model(path: str):
    """A worker's encoder and the bytes of every id."""
    import sentencepiece

    ranks = read_ranks(path)
    model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        data = [piece.encode() for piece in pieces]
        # A piece that is itself an entry is never merged from smaller ones.
        ids = [[ranks[x]] if x in ranks else None for x in data]
        rest = [i for i, x in enumerate(ids) if x is None]
        found = model.encode([_as_characters(data[i]) for i in rest], num_threads=1) if rest else []
        for i, own in zip(rest, found):
            ids[i] = own
        return ids

    entries = [bytes(ord(c) - FIRST_CHARACTER for c in name) if model.id_to_piece(i)[0] != "<" else b""
               for i, name in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    starts = np.zeros(len(entries) + 1, np.int64)
    np.cumsum(list(map(len, entries)), out=starts[1:])
    return PieceEncoder(encode_pieces), starts, np.frombuffer(b"".join(entries), np.uint8)


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode whole texts; returns doc_id and ids, an array of int.

    A null or empty text has no ids. Repeated rows stay; only doc_id and text
    are read of the table.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _model(ranks_path)[0]
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                found = encoder.encode(data, offsets)
                ids = pa.ListArray.from_arrays(found.bounds.astype(np.int32),
                                               found.ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for.

    Takes and returns doc_id and ids. Null ids decode to no bytes.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, starts, data = _model(ranks_path)
        for batch in batches:
            lists = batch.column("ids")
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            ids = lists.flatten().to_numpy()
            decoded = []
            for first, last in zip(bounds[:-1], bounds[1:]):
                own = ids[first:last]
                lengths = starts[own + 1] - starts[own]
                ends = np.cumsum(lengths)
                source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(
                    starts[own] - ends + lengths, lengths)
                decoded.append(data[source].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(decoded, pa.binary())],
                ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids array<int>, decoded binary")
