"""Quality rules on texts that repeat themselves."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from geotally.llm.repetition import Limits, keep_good_documents, measure, rate_documents


def _verdict(n_words: int, repeat: int, times: int = 1) -> tuple[bool, bool]:
    """base_failed and kept of a text of different words, in which ``times``
    stretches of ``repeat`` words stand twice."""
    words = [f"w{i}" for i in range(n_words - repeat * times)]
    for i in range(times):
        start = i * (repeat + 5)
        words += words[start:start + repeat]
        words.append(f"end{i}")
    data = " ".join(words).encode()
    found = measure(np.frombuffer(data, np.uint8), np.array([0, len(data)]), Limits())
    return bool(found["base_failed"][0]), bool(found["kept"][0])


def test_long_repeats_may_cover_less_than_short_ones():
    assert _verdict(1000, 20, times=4) == (False, False)
    assert _verdict(1000, 8, times=10) == (False, True)
    assert _verdict(1000, 20, times=2) == (False, True)


def test_longest_repeat_grows_with_the_text():
    assert _verdict(20_000, 300) == (False, True)
    assert _verdict(2_000, 115) == (False, False)
    assert _verdict(2_000, 95) == (False, True)


def _repeated(words: list[str], size: int) -> set[int]:
    """Places of all words in windows of ``size`` words found twice or more."""
    windows = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return {i + j for i in range(len(words) - size + 1) if windows[tuple(words[i:i + size])] > 1
            for j in range(size)}


def _expected(text: str | None, limits: Limits = Limits()) -> tuple:
    """The counts and verdict of a text, one window size after the other."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    filled = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n_repeat, longest = len(_repeated(words, 5)), 0
    covered = _repeated(words, limits.least_repeat)
    if covered:
        longest = limits.least_repeat
        while _repeated(words, longest + 1):
            longest += 1
    failed = n < 10 or 100 * n_repeat > 20 * n
    kept = not failed and len(covered) <= limits.repeated_share * n and longest <= max(
        limits.longest_repeat, limits.longest_share * n)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)),
            n_repeat, failed, kept, len(covered), longest)


def _found(table) -> list[tuple]:
    return sorted(map(tuple, table.collect()), key=str)


# Made-up texts: odd white space and lines, repeats of all lengths, ties and repeated rows.
ROWS = [
    (1, None), (2, ""), (3, " \n\t\n"), (4, "a b c d e f g h i"), (5, "a b c d e f g h i j"), (6, "é ü\x0bñ # $ %\n# $ %\n\n# $ %"),
    (7, "x " * 40), (8, "one two three four five " * 2 + " ".join(map(str, range(60)))),
    (9, " ".join(map(str, [*range(60), *range(12), *range(100, 160)]))), (9, "another text of the same id, of ten words or more"),
    (None, "a b c d e f g h i j"), (None, "a b c d e f g h i j"), (10, "Line\nline\nLine \nLine\n  \n  "),
    (11, " ".join(str(i) for i in range(120_000))),
]


def test_ratings_equal_a_plain_count(spark, sf0001):
    table = spark.createDataFrame([(i, t, 5, True) for i, t in ROWS],
                                  "doc_id long, text string, n_words int, kept boolean")
    assert _found(rate_documents(table)) == sorted(((i, *_expected(t)) for i, t in ROWS), key=str)
    assert rate_documents(table.limit(0)).collect() == []
    kept = keep_good_documents(table)
    assert kept.columns == table.columns
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t in ROWS if _expected(t)[6])

    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in documents.collect() if len(r.text or "") < 30_000]
    found = {r[0]: r[1:] for r in map(tuple, rate_documents(documents).collect())}
    assert {i: found[i] for i, _ in rows} == {i: _expected(t) for i, t in rows}
