"""Packed sequences hold every token once, and the curve keeps neighbours close."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from geotally.llm import queries
from geotally.llm.packing import SEQUENCE, hilbert_keys, pack_documents
from geotally.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_curve_visits_every_cell_in_steps_of_one():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def _ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def _check_layout(rows: list) -> None:
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= SEQUENCE


def test_every_token_lies_in_one_piece(spark):
    texts = [None, "", "a", "same " * 700, "same " * 700, "x y z " * 5000, "é\n", *["tiny"] * 50]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = pack_documents(table, work_dir(spark, "t"), TOKENIZER, queries.VOCABULARY).collect()
    _check_layout(rows)
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(pieces[r.doc_id])
        pieces[r.doc_id].extend(np.frombuffer(r.ids, "<u4"))
    for i, text in enumerate(texts):
        assert pieces[i] == _ids(text)
    assert pack_documents(table.limit(0), work_dir(spark, "t"), TOKENIZER, queries.VOCABULARY).collect() == []


def test_documents_of_one_language_lie_together(spark, sf001):
    rows = queries.packed_sequences(spark, sf001).orderBy("sequence_id", "offset").collect()
    _check_layout(rows)
    tokens = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) * SEQUENCE < 1.02 * tokens
    language = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    order = [language[r.doc_id] for r in rows if r.start == 0]
    same = np.mean([a == b for a, b in zip(order[1:], order[:-1])])
    by_chance = sum((order.count(x) / len(order)) ** 2 for x in set(order))
    assert same > (1 + by_chance) / 2
