"""Nearest vectors against a comparison with all vectors."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from geotally.llm import queries
from geotally.llm.vector_graph import SHARD_VECTORS, nearest_vectors
from geotally.session import work_dir


def _nearest(rows: list[tuple[int, list]], every: int = 50) -> dict[int, list[tuple[int, float]]]:
    rows = [(i, v) for i, v in rows if i is not None and v and None not in v
            and np.isfinite(v).all() and np.any(v)]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    found = {}
    for i in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[i] / (norms * norms[i])
        order = [j for j in np.lexsort((ids, -scores.round(12))) if ids[j] != ids[i]][:5]
        found[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return found


def _recall(rows: list, expected: dict) -> float:
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == {i for i, x in expected.items() if x}
    hits = 0
    for i, own in found.items():
        assert len(own) == len(expected[i]) and own == sorted(own, key=lambda x: (-x[1], x[0]))
        hits += len({x for x, _ in own} & {x for x, _ in expected[i]})
    return hits / sum(map(len, expected.values()))


def test_recall_on_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert _recall(queries.nearest_embeddings(spark, folder).collect(), _nearest(rows)) >= 0.95


def test_recall_in_several_full_shards(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((300, 32))
    vectors = (centres[rng.integers(0, 300, 3 * SHARD_VECTORS)]
               + 0.6 * rng.standard_normal((3 * SHARD_VECTORS, 32))).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = nearest_vectors(table, work_dir(spark, "t")).collect()
    assert _recall(found, _nearest([(i, v.tolist()) for i, v in enumerate(vectors)])) >= 0.9


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.standard_normal(3 + i // 50 % 2).tolist()) for i in range(600)] + [(650, [1.0] * 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, work_dir(spark, "t"), shard_vectors=100).collect()
    lengths = {i: len(v) for i, v in rows}
    assert all(lengths[r.query_id] == lengths[r.vec_id] for r in found)
    for length in (3, 4):
        same = [(i, v) for i, v in rows if len(v) == length]
        assert _recall([r for r in found if lengths[r.query_id] == length], _nearest(same)) >= 0.95
    assert 650 not in {r.query_id for r in found}


def test_many_equal_vectors_in_several_shards(spark):
    rng = np.random.default_rng(2)
    same = [1.0, 2.0, 0.5, 0.0]
    rows = [(i, same if i % 3 else rng.standard_normal(4).tolist()) for i in range(900)]
    odd = [(1000, None), (1050, []), (1100, [0.0] * 4), (1150, [1.0, None, 0.0, 0.0]),
           (1200, [float("nan")] * 4), (1250, [float("inf"), 0.0, 0.0, 1.0]), (None, same), (50, rows[50][1]),
           (1300, [1e-30, 0.0, 1e-30, 0.0]), (1350, [3e37, 0.0, 3e37, 0.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, code int")
    found = nearest_vectors(table, work_dir(spark, "t"), shard_vectors=100).collect()
    assert _recall(found, _nearest(rows + odd[8:])) >= 0.98
    copies = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 50]
    assert copies == [1, 2, 4, 5, 7]
    assert next(r.score for r in found if r.query_id == 50) == pytest.approx(1)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])],
                                  "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, work_dir(spark, "t")).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in rows] == [(0, 1, 2), (0, 2, 1)]
    assert nearest_vectors(table.limit(0), work_dir(spark, "t")).collect() == []
    assert nearest_vectors(table.limit(1), work_dir(spark, "t")).collect() == []
