"""The whole corpus pipeline on a small table with a case for every stage."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path) -> str:
    # Made-up documents; the credential in the last one is invented too.
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    shared, own = words(60), words(120)
    texts = [" ".join(own), " ".join([*own[:60], "changed", *own[61:]]), "too short", None,
             "again and again " * 50, " ".join([*words(50), *shared]), " ".join([*words(50), *shared, *words(9)]),
             " ".join([*words(30), 'token = "0123456789abcdef0123456789abcdef"', *words(30)])]
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), i) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars int, set_id int"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    return f"file://{tmp_path}"


def test_pipeline(spark, folder):
    from tokenizers import Tokenizer
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts: dict[int, str] = {}
    for r in rows:
        texts[r.doc_id] = texts.get(r.doc_id, "") + tokenizer.decode(np.frombuffer(r.ids, "<u4").tolist())
    texts = {i: t.removesuffix("!") for i, t in texts.items()}  # the end id
    assert set(texts) == {0, 5, 6, 7}
    assert texts[0] == before[0] and texts[5] == before[5]
    assert texts[6].split() == [*before[6].split()[:50], *before[6].split()[110:]]
    assert texts[7] == before[7].replace('token = "0123456789abcdef0123456789abcdef', "[secret]")


def test_all_stages_but_the_last_keep_the_columns(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, documents, folder)
        assert found.dtypes == documents.dtypes
        assert stage(spark, documents.limit(0), folder).collect() == []
