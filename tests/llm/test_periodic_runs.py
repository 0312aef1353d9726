"""Runs and collapsed texts against a plain search for every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from geotally.llm.periodic_runs import COVER, MODULUS, RunLimits, collapse_runs, find_runs
from geotally.llm.text_arrays import mix


def _runs(words: list, limits: RunLimits = RunLimits()) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // limits.least_repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(limits.least_words, limits.least_repeats * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda x: (x[0], x[2]))


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in gone)


def test_cover_has_every_difference():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def _periodic(rng: random.Random) -> list[int]:
    """Made-up words: stretches of random periods, some nested, between others."""
    words: list[int] = []
    for _ in range(rng.randrange(6)):
        words += [rng.randrange(rng.choice([2, 4, 1000])) for _ in range(rng.randrange(40))]
        part = [rng.randrange(3) for _ in range(rng.randrange(1, 20))]
        if rng.random() < 0.3:
            part = part * 4 + [rng.randrange(3)]
        words += (part * rng.randrange(1, 9))[rng.randrange(len(part)):]
    return words


@pytest.mark.parametrize("limits", [RunLimits(), RunLimits(6, 3), RunLimits(10, 2)])
def test_runs_of_made_up_words(limits):
    rng = random.Random(limits.least_words)
    texts = [_periodic(rng) for _ in range(400)] + [[1] * 3000, [1, 2] * 700 + [1], [], [5] * 24, [5] * 23]
    symbols = mix(np.array([x for t in texts for x in t]) + 1)
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    start, end, period = find_runs(symbols, bounds, limits)
    expected = [(a + at, a + at + n, q) for at, t in zip(bounds, texts) for a, n, q in _runs(t, limits)]
    assert list(zip(start, end, period)) == expected
    assert len(expected) > 100


def test_collapsed_documents(spark):
    # Made-up texts: odd white space, repeated rows, and a very long text.
    texts = [None, "", " \n ", "one", "a\tb\n" * 30, " x  y z " + "no no\x0b" * 20 + "end", "same " * 24, "same " * 23,
             "a b c d e f g h i " * 3 + "a", "é ü " * 40 + "ü", "same " * 24,
             " ".join(str(i % 997) for i in range(30_000)), " ".join(map(str, range(60_000)))]
    rows = [*enumerate(texts), (3, "go on " * 30), (None, "go on " * 30)]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in rows],
                                  "doc_id long, text string, n_words int, runs string")
    expected = []
    for doc_id, text in rows:
        words = [x.decode() for x in (text or "").encode().split()]
        long = len(words) > 50_000
        runs = [] if long else [(0, 30_000, 997)] if len(words) == 30_000 else _runs(words)
        expected.append((doc_id, len(words), runs, _collapsed(words, runs)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(table).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert collapse_runs(table.limit(0)).collect() == []
