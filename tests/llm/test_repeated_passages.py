"""Repeated passages against a comparison of all 50-word stretches."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from geotally.llm.repeated_passages import find_passages, remove_passages
from geotally.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _check(rows: list[tuple[int, str]], found: list, least: int = 50) -> None:
    """Exactly the stretches of ``least`` words that an earlier document has are
    covered."""
    texts = {i: WORD.findall(t or "") for i, t in rows}
    covered = defaultdict(set)
    for r in found:
        assert r.end - r.start >= least
        covered[r.doc_id].update(range(r.start, r.end))
    first: dict[tuple, int] = {}
    repeated = defaultdict(set)
    for i, own in sorted(texts.items()):
        for at in range(len(own) - least + 1):
            if first.setdefault(tuple(own[at:at + least]), i) < i:
                repeated[i].update(range(at, at + least))
    assert covered == repeated


def test_passages_of_made_up_texts(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10 ** 6)}"
    shared = [[word() for _ in range(n)] for n in (50, 51, 64, 120, 34, 49)]
    rows = [(1000, ""), (1001, "short"), (1002, " ".join(shared[3])), (1003, " ".join(shared[3]))]
    for i in range(150):
        parts = [[word() for _ in range(rng.randrange(40))] for _ in range(3)]
        parts[1:1] = rng.sample(shared, 1)
        rows.append((i, "\n".join(" ".join(x) for x in parts) + " "))
    table = spark.createDataFrame([*[(i, t, 3) for i, t in rows], (2000, None, 1)],
                                  "doc_id long, text string, places int")
    found = find_passages(table, work_dir(spark, "t")).collect()
    _check(rows, found)

    passages = spark.createDataFrame(found)
    left = {r.doc_id: r.text for r in remove_passages(table, passages).collect()}
    assert len(left) == len(rows) + 1 and left[2000] is None and left[1003] == ""
    for i, text in rows:
        gone = {at for r in found if r.doc_id == i for at in range(r.start, r.end)}
        assert WORD.findall(left[i]) == [w for at, w in enumerate(WORD.findall(text)) if at not in gone]


def test_passages_of_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    _check(rows, find_passages(documents, work_dir(spark, "t")).collect())


def test_only_whole_passages_count(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, words[:49]), (2, ["a", *words[5:45], "b"]), (3, ["c", *words[:60]]), (4, words[:49] + ["d"]),
            (5, words[100:140] + words[:40]), (6, words[100:140] + words[40:80]), (7, words[:80])]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in rows], "doc_id long, text string")
    found = find_passages(table, work_dir(spark, "t")).collect()
    assert [tuple(r) for r in found] == [(7, 0, 60, 3)]


def test_passages_reach_as_far_as_any_earlier_document_has_them(spark):
    words = [f"w{i}" for i in range(90)]
    rows = [(1, words[10:70]), (2, words[:65]), (3, words[20:80]), (4, ["x", *words, "y"])]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in rows], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in find_passages(table, work_dir(spark, "t")).collect()}
    assert found == {2: (10, 65, 1), 3: (0, 50, 1), 4: (1, 81, 1)}


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(80))
    table = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text), (10, None)],
                                  "doc_id long, text string")
    assert [tuple(r) for r in find_passages(table, work_dir(spark, "t")).collect()] == [(9, 0, 80, 4)]
    empty = table.limit(0)
    found = find_passages(empty, work_dir(spark, "t"))
    assert found.collect() == [] and remove_passages(empty, found).collect() == []


def test_common_passage_spread_over_many_sorted_ranges(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10 ** 6)}"
    passage = [word() for _ in range(60)]
    rows = [(i, " ".join([word(), word(), *passage[i % 3:], word()])) for i in range(300)]
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "12"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        table = spark.createDataFrame(rows, "doc_id long, text string")
        _check(rows, find_passages(table, work_dir(spark, "t")).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
