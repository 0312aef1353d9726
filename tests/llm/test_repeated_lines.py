"""Shared lines against a plain count over all documents."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from geotally.llm import queries
from geotally.llm.repeated_lines import SharedLine, drop_shared_lines
from geotally.session import work_dir

SPACES = "[\x20\x09-\x0D]+"


def _key(line: str) -> str:
    line = re.sub(f"^{SPACES}|{SPACES}$", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), line)


def _expected(rows: list[tuple[int | None, str | None]], limits: SharedLine) -> list[tuple]:
    """doc_id, text, n_lines and n_dropped of each row; a null doc_id is the last document."""
    def order(doc_id: int | None) -> tuple:
        return (doc_id is None, doc_id or 0)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[_key(line)].add(order(doc_id))
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < limits.least_characters
                or len(holders[_key(x)]) < limits.least_documents
                or min(holders[_key(x)]) == order(doc_id)]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=str)


def _found(table) -> list[tuple]:
    return sorted(map(tuple, table.collect()), key=str)


# Made-up texts: odd line ends, letters outside A-Z, repeated rows and ids.
ROWS = [
    (5, "A shared line here\nonly in five\n\nshort"), (3, "\t a SHARED line here \r\nshort\n"),
    (9, "a shared line here\na shared line here\nÄ line with umlauts"), (4, None), (6, ""), (7, "\n\n"),
    (8, "ä line with umlauts\nÄ line with umlauts\x0b"), (10, "nine char\n ten chars"), (11, "nine char\nten chars "),
    (12, "exactly 10\nexactly 10"), (13, "EXACTLY 10"), (14, "a shared line here"),
    (20, "the same row twice"), (20, "the same row twice"), (21, "first of two texts\nonly in five"),
    (21, "second of two texts\nfirst of two texts\na shared line here"),
    (None, "a shared line here\nonly without an id"), (None, "only without an id"),
    (30, "long line " * 20_000), (31, "long line " * 20_000 + "\nend"),
    (32, "\n".join(f"line number {i % 7000}" for i in range(20_000))), (33, "line number 6999\nLINE number 7"),
]


def test_lines_equal_a_plain_count(spark):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS],
                                  "doc_id long, text string, hash string, position int")
    for limits in (SharedLine(), SharedLine(least_characters=3, least_documents=3)):
        found = _found(drop_shared_lines(table, work_dir(spark, "t"), limits))
        assert found == _expected(ROWS, limits)
    assert drop_shared_lines(table.limit(0), work_dir(spark, "t")).collect() == []


def test_line_digests_of_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    expected = [(i, n, d, hashlib.sha256(t.encode()).hexdigest())
                for i, t, n, d in _expected(rows, SharedLine())]
    found = _found(queries.documents_without_shared_lines(spark, sf001))
    assert found == sorted(expected, key=str)
    assert sum(r[2] for r in found) > 100
