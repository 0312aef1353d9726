"""License scan and url rules against plain Python versions."""

from __future__ import annotations

import re

import pytest

from geotally.llm import queries
from geotally.llm.licenses import scan_licenses
from geotally.llm.url_rules import judge_urls

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}


def _base(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(places), places[0][0] if places else None,
            places[-1][0] if places else None, ",".join(sorted({x[1] for x in places})))


@pytest.mark.parametrize("size", ["sf0001", "sf001"])
def test_license_names_in_documents(spark, request, size):
    folder = request.getfixturevalue(size)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.license_labels(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _base(texts[r.doc_id])
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1


def test_license_notices(spark):
    texts = [
        (None, "", 0.0), ("", "", 0.0), ("MIT-License! mit\nlicense MIT MIT License", "mit", 1.0),
        ("cc by cc by-nc 4.0", "cc-by,cc-by-nc", 1.0), ("by cc; license apache gnu", "", 0.0),
        ("Redistribution and use in source and binary forms, with or without changes, are permitted "
         "provided that the following conditions are met:", "bsd", 20 / 21),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
         "software", "mit", 1.0), ("é " * 3000 + "Apache License", "apache", 1.0),
    ]
    table = spark.createDataFrame([(i, x[0], "w") for i, x in enumerate(texts)],
                                  "doc_id long, text string, words string")
    rows = scan_licenses(table).collect()
    for r in rows:
        text, labels, score = texts[r.doc_id]
        assert (r.labels, r.score) == (labels, pytest.approx(score)), text
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _base(text)
    assert len(rows) == len(texts) and scan_licenses(table.limit(0)).collect() == []


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software."""
WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED"""


def test_license_texts_from_a_table(spark):
    rows = [("mit-full", MIT_TEXT, "sublicense, and/or sell copies of the Software", False),
            ("as-is", WARRANTY, "as is", False), ("as-is", WARRANTY, "as is", False),
            ("never", WARRANTY, "not in the text", False), ("empty", "", "", False)]
    rows += [(f"l{i}", f"license number{i} of many", f"number{i} of", False) for i in range(300)]
    licenses = spark.createDataFrame(rows, "label string, text string, phrase string, is_name boolean")
    texts = [f"x = 1\n# {MIT_TEXT}\n{WARRANTY}", MIT_TEXT.replace("sell", "rent"), MIT_TEXT.replace("notice", "note"),
             "and/or sell copies of the Software", "License number7 of many, license number299 of few",
             f"{MIT_TEXT} " * 50, "as is " * 5000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(table.union(table.where("doc_id = 0")), licenses).collect()}
    assert found == {0: "as-is,mit-full", 1: "", 2: "mit-full", 3: "", 4: "l7", 5: "mit-full", 6: ""}
    assert scan_licenses(table.union(table), licenses).count() == 2 * len(texts)
    assert {r.labels for r in scan_licenses(table, licenses.limit(0)).collect()} == {""}


def _verdict(url: str | None, rules: list[tuple[str, str]]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.translate(LOWER)
    fits = [(len(e), e, v) for e, v in rules
            if f".{host}".endswith("." + e.split("/", 1)[0]) and path.startswith("/" + e.split("/", 1)[1])]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


URLS = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://A.Net/x?y#z", "x://y.net?a/",
        "http://a.example.net/en/1", "http://example.net/en", "http://badexample.com/de/", "a://b://c.net/",
        "http://example.com/de/#top", "http://example.com/DE/", "http://org/fr/?q", "http://x.org//fr/",
        "http://user@x.net:80/", "http://.net/", "http://a..org/fr/x/y/z", "http://é.net/\n", "http://x.net/",
        "http://x.net/", f"http://{'a.' * 3000}net/{'b/' * 3000}"]


def test_verdicts_on_odd_urls(spark):
    table = spark.createDataFrame([(i, u, "taken") for i, u in enumerate(URLS)],
                                  "page_id long, url string, rule string")
    rules = spark.createDataFrame(queries.CRAWL_RULES, "entry string, verdict string")
    rows = judge_urls(table, rules).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == _verdict(URLS[r.page_id], queries.CRAWL_RULES)
    assert {r.verdict for r in judge_urls(table, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(table.limit(0), rules).collect() == []


def test_verdicts_with_a_long_list(spark):
    rules = [(f"s{i}.example/{'x/' * (i % 3)}", "block") for i in range(0, 5000, 2)]
    table = spark.createDataFrame([(f"http://www.s{i}.example/x/{i}",) for i in range(5000)], "url string")
    found = judge_urls(table, spark.createDataFrame(rules, "entry string, verdict string")).collect()
    by_entry = {e.split("/", 1)[0]: e for e, _ in rules}
    for r in found:
        entry = by_entry.get(r.host.removeprefix("www."))
        fits = entry and r.path.startswith("/" + entry.split("/", 1)[1])
        assert (r.rule, r.verdict) == ((entry, "block") if fits else (None, "allow"))


def test_verdicts_on_pages(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = queries.url_verdicts(spark, sf001).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert tuple(r)[1:] == _verdict(urls[r.page_id], queries.CRAWL_RULES)
