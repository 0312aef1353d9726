"""Token files and BPE encoding against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile

import numpy as np
import pytest

from geotally.llm import pretokens, queries, token_files
from geotally.llm.piece_bpe import decode_ids, encode_texts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made-up texts with the odd cases of splitting: runs of white space,
# contractions, marks, digits of other scripts and broken-looking words.
TEXTS = [
    None, "", " ", "a", "  a", "a  ", "it's they'll we've I'm you'd 're 'x '", "don't'll''s",
    "tab\there\n\n  two\r\n lines ", "12 345,67 ٤٥ ½", "naïve über é́",
    "你好 \U0001f600\U0001f600 ​ x　y", "<|endoftext|> <unk> <unused5>",
    "x" * 5000, "ab " * 4000, "!?" * 300 + "\x00\x1f\x85 z", "same text", "same text",
]


def _rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def tiktoken_encoding():
    import tiktoken
    with open(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def test_piece_bpe_equals_tiktoken_and_round_trips(spark, tiktoken_encoding):
    ranks = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    rows = decode_ids(encode_texts(_rows(spark), ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == tiktoken_encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_piece_bpe_digests_equal_tiktoken_on_documents(spark, sf0001, tiktoken_encoding):
    found = {r.doc_id: r for r in queries.piece_bpe_digests(spark, sf0001).collect()}
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids = tiktoken_encoding.encode_ordinary(row.text or "")
        got = found.pop(row.doc_id)
        assert got.n_tokens == len(ids)
        assert got.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert not found


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == 16 * bits * 8
    assert (token_files.unpack(packed, bits)[:1000] == ids).all()


def _expected(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_token_files_hold_every_document_in_order(spark):
    folder = f"{tempfile.mkdtemp()}/tokens"
    token_files.write_token_files(_rows(spark), f"file://{folder}",
                                  f"{TOKENIZERS}/byte_bpe_50k.json", 50_257)
    rows = token_files.map_token_files(spark, f"file://{folder}", queries.ids_crc32, "crc").collect()
    start = 0
    for row, ids in zip(sorted(rows), _expected(TEXTS), strict=True):
        assert (row.start, row.n_tokens, row.crc) == (start, len(ids), queries.ids_crc32(np.array(ids)))
        start += len(ids)


def test_token_files_of_an_empty_table(spark):
    folder = f"file://{tempfile.mkdtemp()}/tokens"
    token_files.write_token_files(_rows(spark).limit(0), folder, f"{TOKENIZERS}/byte_bpe_50k.json", 50_257)
    assert token_files.map_token_files(spark, folder, len, "n").collect() == []


def test_token_file_digests_on_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    found = sorted(queries.token_file_digests(spark, sf0001).collect())
    start = 0
    for row, got, ids in zip(rows, found, _expected([r.text for r in rows]), strict=True):
        assert tuple(got) == (row.doc_id, start, len(ids), queries.ids_crc32(np.array(ids)))
        start += len(ids)
