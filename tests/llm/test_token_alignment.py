"""Aligned tokens against the tokenizer libraries and a plain count of links."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geotally.llm import queries
from geotally.llm.token_alignment import align_documents, byte_level_vocabulary
from geotally.session import work_dir

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encode():
    """Ids and their bytes by both libraries, each text encoded in full."""
    one, two = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    tokens = byte_level_vocabulary(BYTE_LEVEL).tokens

    def spelled(i: int) -> bytes:
        piece = two.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()

    def run(text: str):
        return ([(i, tokens[i]) for i in one.encode(" " + text, add_special_tokens=False).ids],
                [(i, spelled(i)) for i in two.encode(text)])
    return run


def _expected(rows, encode) -> list[tuple]:
    """The aligned rows, found byte by byte."""
    results, holders = [], defaultdict(set)
    for number, (doc_id, text) in enumerate(rows):
        a, b = encode(text) if text else ([], [])
        if not text or any(b"".join(x for _, x in t) != (" " + text).encode() for t in (a, b)):
            results.append((doc_id, 0, 0, 0, "", []))
            continue
        of_byte = [[i for i, (_, x) in enumerate(t) for _ in x] for t in (a, b)]
        links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(*of_byte)))]
        groups, start = [], 0
        for at in range(1, len(of_byte[0]) + 1):
            if at == len(of_byte[0]) or all(t[at] != t[at - 1] for t in of_byte):
                groups.append("|".join(
                    ",".join(str(t[i][0]) for i in dict.fromkeys(where[start:at]))
                    for t, where in zip((a, b), of_byte)))
                start = at
        for pair in links:
            holders[pair].add(number)
        results.append((doc_id, len(a), len(b), len(groups),
                        hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    most = defaultdict(int)
    for (one, _), found in holders.items():
        most[one] = max(most[one], len(found))
    return sorted(((i, a, b, g, len(links), sum(len(holders[x]) == most[x[0]] for x in links),
                    sum(len(holders[x]) for x in links), sha) for i, a, b, g, sha, links in results), key=str)


def _found(table) -> list[tuple]:
    return sorted(map(tuple, table.collect()), key=str)


# Made-up texts: white space at all places, bytes without a piece of their own,
# strings of special tokens, the space mark itself, repeated rows and ids.
ROWS = list(enumerate([
    None, "", " ", "  ", "a", " a ", "two  spaces   three", "line\n\n breaks \n", "tab\t \tx\r\n",
    "naïve é́ ﬁ Ａ", "你好 世界 \U0001f600\U0001f600", "a▁b", "▁", "<s> </s> <|endoftext|> <unk><0x0A>", "\x00 x\x01",
    "x" * 5000, "ab " * 4000, "internationalization of tokenizers", "internationalization of tokenizers",
    "can't won't they'll", "1234567890 12 345,67",
])) + [(3, "the same id"), (None, "no id"), (None, None)]


def test_aligned_tokens_equal_a_search_by_bytes(spark, encode):
    table = spark.createDataFrame([(i, t, 5, "x") for i, t in ROWS],
                                  "doc_id long, text string, pairs int, row string")
    found = _found(align_documents(table, work_dir(spark, "t"), BYTE_LEVEL, PIECES))
    assert found == _expected(ROWS, encode)
    assert align_documents(table.limit(0), work_dir(spark, "t"), BYTE_LEVEL, PIECES).collect() == []


@pytest.mark.parametrize("broadcast", [True, False])
def test_aligned_documents(spark, sf0001, encode, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr("geotally.llm.token_alignment.BROADCAST_PAIRS", 0)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert _found(queries.aligned_tokens(spark, sf0001)) == _expected(rows, encode)


def test_long_texts_are_met_in_stretches(spark, encode, monkeypatch):
    rows = [(1, "some words and then more of them, " * 9000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert _found(align_documents(table, work_dir(spark, "t"), BYTE_LEVEL, PIECES)) == _expected(rows, encode)
