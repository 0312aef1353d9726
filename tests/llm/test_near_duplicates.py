"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from geotally.llm import queries
from geotally.llm.near_duplicates import (Similarity, _beside_centres, _difference, _difference_keys,
                                          group_documents, keep_one_of_each_group)
from geotally.llm.tables import components
from geotally.session import work_dir


def _shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def _groups(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, bool]]:
    sets = {i: _shingles(t, size) for i, t in rows}
    holders, parent = defaultdict(list), {i: i for i, _ in rows}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        common: dict[int, int] = defaultdict(int)
        for shingle in own:
            for j in holders[shingle]:
                common[j] += 1
            holders[shingle].append(i)
        for j, n in common.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i, _ in rows}


def _found(table) -> dict[int, tuple[int, int, bool]]:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in table.collect()}


def test_groups_on_documents_equal_all_pairs(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert _found(queries.near_duplicate_groups(spark, sf001)) == _groups(rows, 2)


@pytest.fixture(scope="module")
def family() -> list[tuple[int, str | None]]:
    """Made-up texts: copies of one text with a few words changed in each, so
    that most copies are close to the text and not to each other."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    rows: list[tuple[int, str | None]] = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"),
                                          (1004, "one"), (1005, "two")]
    for i in range(120):
        words = list(base)
        for at in rng.sample(range(200), rng.choice([0, 2, 9, 10, 14])):
            words[at] = f"x{rng.random()}"
        rows.append((i, " ".join(words)))
    return rows


def test_groups_of_a_large_family_equal_all_pairs(spark, family):
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in family],
                                  "doc_id long, text string, set_id int, component int")
    found = _found(group_documents(table, work_dir(spark, "t"), Similarity(2)))
    assert found == _groups(family, 2)
    kept = keep_one_of_each_group(table, work_dir(spark, "t"), Similarity(2))
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in found.items() if x[2]}


@pytest.mark.parametrize("percent", [60, 80, 95, 100])
def test_linked_sets_share_a_difference_key(percent):
    rng = np.random.default_rng(percent)
    base = np.sort(rng.integers(1, 1 << 62, 60))
    sets = []
    for _ in range(150):
        start = sets[rng.integers(len(sets))] if sets and rng.random() < 0.7 else base
        kept = start[rng.random(len(start)) > rng.choice([0, 0.03, 0.1, 0.3])]
        sets.append(np.unique(np.append(kept, rng.integers(1, 1 << 62, rng.integers(0, 8)))))
    like = Similarity(2, percent)
    described = [_difference(base, x, like) for x in sets]
    times = Counter(d for *_, differences in described for d in differences)
    found = []
    for weight, margin, differences in described:
        shared = sorted((times[d], d) for d in differences if times[d] > 1)
        keys = _difference_keys(weight, margin, np.array([d for _, d in shared], np.int64), 7, like)
        found.append((weight <= margin, *keys))
    n_links = 0
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            common = len(np.intersect1d(one, two))
            linked = 100 * common >= percent * (len(one) + len(two) - common)
            if linked and not (found[i][0] and found[j][0]):
                n_links += 1
                (_, a, b), (_, c, d) = found[i], found[j]
                assert set(a) & (set(c) | set(d)) or set(b) & set(c)
    assert n_links > 0


def test_sets_that_differ_too_much_do_not_meet():
    base = np.arange(1, 201)
    like, keys = Similarity(2), []
    for lacking in (45, 120):
        weight, margin, differences = _difference(base, base[lacking:], like)
        assert weight > margin
        keys.append(_difference_keys(weight, margin, differences, 7, like))
    (a, b), (c, d) = keys
    assert not set(a) & (set(c) | set(d)) and not set(b) & set(c)


def test_sets_are_described_beside_the_most_typical_one(spark):
    like, base = Similarity(2), np.arange(1, 101)
    # All lack what only the base has, and set 1 lacks nothing else.
    sets = {7: base, 1: base[9:], 2: base[15:], 3: np.append(base[9:80], [500, 501]), 4: base[9:95]}
    rows = []
    for i in (1, 2, 3, 4):
        weight, margin, differences = _difference(base, sets[i], like)
        rows.append((i, 7, weight, margin, differences.tolist()))
    found = _beside_centres(spark.createDataFrame(
        rows, "a long, b long, weight long, margin long, differences array<long>"), like).collect()
    assert sorted(r.a for r in found) == [1, 2, 3, 4, 7]
    for r in found:
        weight, margin, differences = _difference(sets[1], sets[r.a], like)
        assert (r.b, r.centre, r.weight, r.margin) == (7, 1, weight, margin)
        assert sorted(r.differences) == sorted(differences.tolist())


def test_odd_rows(spark):
    same = "a b c d e f g h"
    table = spark.createDataFrame([(None, same), (7, same), (7, same), (8, None), (None, "z y")],
                                  "doc_id long, text string")
    rows = group_documents(table, work_dir(spark, "t")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(None, 4, 7, False), (7, 4, 7, True), (7, 4, 7, True), (8, 0, 8, True), (None, 1, None, True)],
        key=str)
    assert group_documents(table.limit(0), work_dir(spark, "t")).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(200, i) for i in range(100, 150)] + [(5, 5)]
    found = components(spark.createDataFrame(links, "a long, b long"), work_dir(spark, "t")).collect()
    expected = {i: 1 for i in range(2, 61)} | {i: 100 for i in [*range(101, 150), 200]}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
