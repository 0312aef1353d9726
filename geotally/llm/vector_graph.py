"""Nearest vectors by cosine, through robust-pruned directed graphs.

Vectors are dealt to shards, each with a graph of its own. A new vector finds
its neighbours by a greedy search of the graph so far. Pruning then keeps an
edge only if no kept neighbour is clearly nearer to its end, so that edges lead
in all directions. One task builds a shard's graph and then lets all queries stream
past it, each of which searches the graph with a beam.

Equal vectors are one node of a graph, which knows as many of their smallest
ids as a query can need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.tables import stored

SHARD_VECTORS = 12_000
EDGES = 32
BEAM = 64
#: A neighbour is dropped if a kept one is this many times nearer to it.
RELAX = 1.2
BATCH = 1_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


class VectorGraph:
    """A graph over unit vectors; edges[i] are the neighbours of i, then -1."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.edges = np.full((len(vectors), EDGES), -1, np.int32)
        done = 0
        while done < len(vectors):  # in batches that at most double the graph
            new = np.arange(done, min(len(vectors), done + min(BATCH, max(done, EDGES))))
            near = self.search(vectors[new], done) if done else np.broadcast_to(new, (len(new), len(new)))
            self.edges[new] = self._prune(new, near)
            self._link_back(new)
            done = new[-1] + 1

    def _starts(self, size: int) -> np.ndarray:
        return np.unique(np.linspace(0, size - 1, EDGES).astype(np.int64))

    def search(self, queries: np.ndarray, size: int) -> np.ndarray:
        """The BEAM nearest nodes found for each query, nearest first, then -1."""
        n, starts = len(queries), self._starts(size)
        seen = np.zeros((n, size), bool)
        seen[:, starts] = True
        nodes = np.full((n, BEAM), -1, np.int64)
        far = np.full((n, BEAM), np.inf, np.float32)
        nodes[:, :len(starts)], far[:, :len(starts)] = starts, -queries @ self.vectors[starts].T
        open_ = np.isfinite(far)
        active = np.arange(n)
        while len(active):
            next_ = np.where(open_[active], far[active], np.inf).argmin(axis=1)
            going = open_[active, next_]
            active, next_ = active[going], next_[going]
            if not len(active):
                break
            open_[active, next_] = False
            found = self.edges[nodes[active, next_]].astype(np.int64)
            new = (found >= 0) & ~seen[active[:, None], found]
            seen[active[:, None], np.where(found >= 0, found, starts[0])] = True
            distance = np.where(new, -np.einsum("qed,qd->qe", self.vectors[found], queries[active]), np.inf)
            all_far = np.concatenate([far[active], distance], axis=1)
            best = np.argpartition(all_far, BEAM - 1, axis=1)[:, :BEAM]
            far[active] = np.take_along_axis(all_far, best, 1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), best, 1)
            open_[active] = np.take_along_axis(
                np.concatenate([open_[active], new], axis=1), best, 1) & np.isfinite(far[active])
        order = np.argsort(far, axis=1, kind="stable")
        return np.where(np.isfinite(np.take_along_axis(far, order, 1)),
                        np.take_along_axis(nodes, order, 1), -1)

    def _prune(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Diverse neighbours for ``nodes`` among the candidates ``near``."""
        vectors = self.vectors[near]
        far = 2 - 2 * np.einsum("ncd,nd->nc", vectors, self.vectors[nodes])
        far[(near < 0) | (near == nodes[:, None])] = np.inf
        order = np.argsort(far, axis=1, kind="stable")
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        vectors = np.take_along_axis(vectors, order[:, :, None], 1)
        between = 2 - 2 * vectors @ vectors.transpose(0, 2, 1)
        left, rows = np.isfinite(far), np.arange(len(nodes))
        kept = np.full((len(nodes), EDGES), -1, np.int32)
        for place in range(EDGES):
            nearest = left.argmax(axis=1)
            some = left[rows, nearest]
            if not some.any():
                break
            kept[some, place] = near[rows, nearest][some]
            left &= RELAX * between[rows, nearest] > far
            left[rows, nearest] = False
        return kept

    def _link_back(self, new: np.ndarray) -> None:
        """Add the reverse of all edges of ``new``, and prune again."""
        ends = self.edges[new].reshape(-1)
        begins = np.repeat(new, EDGES)[ends >= 0]
        ends = ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        ends, begins = ends[order], begins[order]
        nodes, first, count = np.unique(ends, return_index=True, return_counts=True)
        for start in range(0, int(count.max(initial=0)), EDGES):
            some = count > start
            place = first[some, None] + start + np.arange(EDGES)
            inside = place < (first + count)[some, None]
            added = np.where(inside, begins[np.minimum(place, len(begins) - 1)], -1)
            # An edge that is there already doesn't count twice.
            added[(added[:, :, None] == self.edges[nodes[some]][:, None, :]).any(axis=2)] = -1
            self.edges[nodes[some]] = self._prune(
                nodes[some], np.concatenate([self.edges[nodes[some]], added], axis=1))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


class _Shard:
    """The graph over one shard's distinct vectors, and the ids that have them."""

    def __init__(self, nodes: pa.Table):
        self.vectors = _matrix(nodes["embedding"], len(nodes))
        self.norms = np.linalg.norm(self.vectors.astype(np.float64), axis=1)
        self.ids = nodes["ids"].to_pylist()
        self.place = {code: i for i, code in enumerate(nodes["code"].to_pylist())}
        self.graph = VectorGraph(_unit(self.vectors))

    def nearest(self, queries: pa.RecordBatch, wanted: int) -> Iterator[pa.RecordBatch]:
        """Up to ``wanted`` rows of code, vec_id and score for each query."""
        asked, codes = _matrix(queries.column("embedding"), len(queries)), queries.column("code").to_pylist()
        for first in range(0, len(queries), BATCH):
            result = []
            part = asked[first:first + BATCH]
            for i, found in enumerate(self.graph.search(_unit(part), len(self.vectors)), first):
                found = found[found >= 0][:2 * wanted]
                if codes[i] in self.place:  # equal vectors are always among the nearest
                    found = np.union1d(found, [self.place[codes[i]]])
                query = asked[i].astype(np.float64)
                scores = self.vectors[found].astype(np.float64) @ query
                scores /= self.norms[found] * np.linalg.norm(query)
                best = sorted((-s, x) for s, at in zip(scores.tolist(), found) for x in self.ids[at])
                result += [(codes[i], x, -s) for s, x in best[:wanted]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*result), (pa.int64(), pa.int64(), pa.float64()))],
                ["code", "vec_id", "score"])


def _search_shards(rows: DataFrame, wanted: int) -> DataFrame:
    """Nearest vectors in each shard for the queries dealt to it.

    ``rows`` come sorted by shard, length and asks: the vectors of a shard, then its
    queries. A task builds a shard's graph once and lets the queries stream past it.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(x).to_numpy() for x in ("shard", "length", "asks")], axis=1)
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for first, last in pairwise([0, *changes, len(keys)]):
                if first == last:
                    continue
                part = batch.slice(first, last - first)
                if key != tuple(keys[first, :2]):
                    key, nodes, shard = tuple(keys[first, :2]), [], None
                if not keys[first, 2]:
                    nodes.append(part)
                elif nodes:  # a shard may lack vectors of the queries' length
                    shard = shard or _Shard(pa.Table.from_batches(nodes))
                    yield from shard.nearest(part, wanted)

    return rows.mapInArrow(search, "code long, vec_id long, score double")


def nearest_vectors(embeddings: DataFrame, folder: str, every: int = 50, neighbours: int = 5,
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Find the nearest vectors of each row whose vec_id ``every`` divides.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; equal scores rank by vec_id. Rows with equal vec_id are one
    row. Rows without vec_id take no part, nor do vectors that are null, zero
    or hold null or non-finite components. Vectors are compared with those of
    equal length. The search is approximate: on 36,000 vectors in three shards it finds
    at least nine in ten of the true neighbours. ``folder`` takes intermediate tables and must be shared by
    all executors.
    """
    wanted = neighbours + 1
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)).withColumn("code", F.xxhash64("embedding"))
    order = Window.partitionBy("code", "embedding").orderBy("vec_id")
    nodes = (rows.withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= wanted)
             .groupBy("code", "embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
             .withColumn("length", F.size("embedding")))
    nodes = stored(nodes, f"{folder}/nodes")
    shards = -(-nodes.count() // shard_vectors) or 1
    asking = stored(rows.where(F.col("vec_id") % every == 0).select("vec_id", "code", "embedding")
                    .distinct(), f"{folder}/queries")
    queries = asking.select("code", "embedding").distinct().withColumn("length", F.size("embedding"))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = (nodes.withColumn("shard", F.pmod(F.xxhash64("code"), F.lit(shards)).cast("int"))
             .withColumn("asks", F.lit(0))
             .unionByName(queries.withColumn("shard", every_shard).withColumn("asks", F.lit(1)),
                          allowMissingColumns=True))
    found = _search_shards(dealt.repartitionById(shards, "shard")
                           .sortWithinPartitions("shard", "length", "asks", "code"), wanted)
    nearest_first = [F.col("score").desc(), F.col("vec_id")]
    found = (found.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy(*nearest_first)))
             .where(F.col("n") <= wanted).drop("n"))
    return (asking.select(F.col("vec_id").alias("query_id"), "code").join(found, "code")
            .where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*nearest_first)))
            .where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score"))
