"""Near-duplicate documents by MinHash with tensored banding.

A hash table's key joins one band of a left collection with one band of a
right collection. BANDS bands on either side give BANDS * BANDS tables from
2 * BANDS * BAND_SIZE minhashes, about the square root of what separate tables
would take. Documents that meet in a table are compared on their full shingle
sets.

In a table, documents are first compared with a pivot instead of with each
other. Where that leaves a table's documents unconnected, each is described by
what sets it apart from a base that most of them resemble: the shingles it adds
and those it lacks. Two documents of which at least one is not linked with the
base can only be linked if they differ from it in the same way, so they are dealt
to new tables by the rarest differences that they share with others. There, pivots
follow each other until no comparison is left that could connect two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.tables import components, stored
from geotally.llm.text_arrays import RunningHash, blocks, mix, words

BANDS = 16
BAND_SIZE = 3
#: Among differences, a table has one pivot in the first round, and each round has
#: so many times as many as the one before.
PIVOT_GROWTH = 4
#: Classes of documents that are linked with their base, by how much they differ.
#: Those of other documents are as wide.
CLASSES = 4
#: Tasks that the comparisons with one pivot are dealt to.
PARTS = 16
#: Most rows, of 64 marks each, in the table that tells which texts are wanted.
MARK_ROWS = 1 << 19


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if their sets of shingles have at least
    ``percent`` of 100 parts of their union in common."""

    shingle_words: int = 5
    percent: int = 80


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and their bounds. A text with
    fewer words than a shingle has all of them as its only one."""
    found = words(data, offsets, fold_case=True)
    n_words = np.diff(found.bounds)
    last = np.repeat(found.bounds[1:], n_words)
    at = np.arange(len(last))
    short = np.repeat(n_words < size, n_words)
    begins = np.where(short, np.isin(at, found.bounds[:-1]), at + size <= last)
    start = np.flatnonzero(begins)
    hashes = RunningHash(found.hashes).of(start, np.minimum(start + size, last[start]))
    text = found.text_of[start]
    first = np.sort(np.unique(hashes ^ mix(text + 1), return_index=True)[1])
    return hashes[first], np.searchsorted(text[first], np.arange(len(n_words) + 1))


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for each set that does not depend on the order of its members."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=total[1:])
    return mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _bands(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of all bands, left ones first, for sets that begin at ``starts``."""
    factors = mix(np.arange(1, 2 * BANDS * BAND_SIZE + 1)) | np.uint64(1)
    keys = np.zeros((len(starts), 2 * BANDS), np.uint64)
    for number, factor in enumerate(factors):
        band = number // BAND_SIZE
        least = np.minimum.reduceat(hashes * factor, starts)
        keys[:, band] = mix(keys[:, band] + least + np.uint64(band))
    return keys.view(np.int64)


def _sketches(documents: DataFrame, like: Similarity) -> DataFrame:
    """doc_id, n_shingles, set_id and the band keys of both collections."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                hashes, bounds = _shingles(data, offsets, like.shingle_words)
                sizes = np.diff(bounds)
                filled = sizes > 0
                keys = np.zeros((len(sizes), 2 * BANDS), np.int64)
                if filled.any():
                    keys[filled] = _bands(hashes, bounds[:-1][filled])
                sides = [pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS,
                                                  np.ascontiguousarray(side).reshape(-1))
                         for side in (keys[:, :BANDS], keys[:, BANDS:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes),
                     pa.array(_set_ids(hashes, bounds), mask=~filled), *sides],
                    ["doc_id", "n_shingles", "set_id", "left", "right"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id long, left array<long>, right array<long>")


def _tables(sets: DataFrame, folder: str) -> DataFrame:
    """Documents that share a table: table, set_id and prominence.

    Only band keys that several sets have are combined. Prominence is larger
    for sets whose keys are common: the text that others are copies of.
    """
    def shared(side: str) -> DataFrame:
        keys = sets.select("set_id", F.explode(side).alias("key"))
        common = keys.groupBy("key").agg(F.count("key").alias("n")).where("n > 1")
        return (keys.join(common, "key").groupBy("set_id")
                .agg(F.collect_list("key").alias(side), F.sum("n").alias(f"n_{side}")))

    keys = stored(shared("left").join(shared("right"), "set_id"), f"{folder}/keys")
    rows = (keys.withColumn("prominence", F.col("n_left") + F.col("n_right")
                            + F.pmod("set_id", F.lit(1 << 20)) / (1 << 20))
            .select("set_id", "prominence", F.explode("left").alias("l"), "right")
            .select("set_id", "prominence", "l", F.explode("right").alias("r"))
            .select(F.xxhash64("l", "r").alias("table"), "set_id", "prominence"))
    several = rows.groupBy("table").agg(F.count("table").alias("n")).where("n > 1")
    return stored(rows.join(several.select("table"), "table"), f"{folder}/tables")


def _sets_of(documents: DataFrame, wanted: DataFrame, like: Similarity) -> DataFrame:
    """set_id and shingles of the documents in ``wanted`` (doc_id), and of a few more.

    Every wanted doc_id leaves a mark in a small table that goes to all tasks, so
    that the texts are read where they lie. Others that fall on a mark do no harm.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch):
                hashes, bounds = _shingles(data, offsets, like.shingle_words)
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(hashes, bounds)), lists], ["set_id", "shingles"])

    n_rows = min(MARK_ROWS, wanted.count() // 4 + 1)
    place = F.xxhash64(F.col("doc_id").cast("long"))
    row, mark = F.pmod(place, F.lit(n_rows)).alias("row"), F.shiftrightunsigned(place, 58).cast("int").alias("mark")
    marks = wanted.select(row, mark).groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, mark)")).alias("marks"))
    return (documents.select("text", row, mark).join(F.broadcast(marks), "row")
            .where(F.getbit("marks", F.col("mark")) == 1).select("text")
            .mapInArrow(build, "set_id long, shingles array<long>").dropDuplicates(["set_id"]))


def _beside_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """For every batch, a, b, the sorted set of b and the set of a for each pair."""
    pivot, own = None, np.zeros(0, np.int64)
    for batch in batches:
        one, two = (batch.column(x).to_numpy() for x in ("a", "b"))
        lists = batch.column("shingles")
        bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        pairs = []
        for i in range(len(one)):
            members = values[bounds[i]:bounds[i + 1]]
            if one[i] == two[i]:
                pivot, own = two[i], np.sort(members)
                continue
            assert pivot == two[i]
            pairs.append((one[i], two[i], own, members))
        yield pairs


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The set of a for all pairs (a, b), dealt out for _beside_pivots."""
    # The pivot's own set comes first in every part of its comparisons.
    pairs = pairs.withColumn("part", F.pmod("a", F.lit(PARTS)))
    rows = pairs.union(pairs.select(F.col("b").alias("a"), "b", "part").distinct())
    return (rows.join(sets, rows.a == sets.set_id).select("a", "b", "part", "shingles")
            .repartition("b", "part").sortWithinPartitions("b", "part", F.col("a") != F.col("b")))


def _confirm(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _beside_pivots(batches):
            linked = []
            for a, b, own, members in rows:
                at = np.minimum(np.searchsorted(own, members), len(own) - 1)
                common = int((own[at] == members).sum())
                if 100 * common >= like.percent * (len(own) + len(members) - common):
                    linked.append((a, b))
            found = np.array(linked, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return _with_sets(pairs, sets).mapInArrow(compare, "a long, b long")


def _difference(own: np.ndarray, members: np.ndarray, like: Similarity) -> tuple[int, int, np.ndarray]:
    """Weight and margin of a set beside its base, and all shingles that only one of
    the two has.

    Say a set x lacks r of the base's n shingles, and s = 100 + percent. Then two
    sets are linked exactly if 2 * s times the number of differences they share is
    at least weight(x) + weight(y), where weight(x) = 2 * percent * |x| + 2 * s * r
    - s * n. The weight is above margin = (100 - percent) * n for sets that are not
    linked with the base, and from -margin to margin for those that are.
    """
    at = np.minimum(np.searchsorted(own, members), len(own) - 1)
    shared = own[at] == members
    lacking = np.ones(len(own), bool)
    lacking[at[shared]] = False
    scale = 100 + like.percent
    weight = 2 * like.percent * len(members) + 2 * scale * int(lacking.sum()) - scale * len(own)
    return weight, (100 - like.percent) * len(own), np.concatenate([members[~shared], own[lacking]])


def _difference_keys(weight: int, margin: int, differences: np.ndarray, base: int,
                     like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tables in which a set meets all sets that it may be linked with:
    those where it may be a pivot, and the others. A set may be a pivot in the tables
    of its own class of weights, and goes to those of lighter classes as well.

    Sets that share k of their differences also share one of the first
    |differences| - k + 1, in any order that is the same for all. Differences that
    no other set has can be left out before.
    """
    scale, width = 100 + like.percent, max(1, 2 * margin // CLASSES)

    def keys(other_weight: int, number: int) -> np.ndarray:
        least = max(1, -(-(weight + other_weight) // (2 * scale)))
        first = differences[:max(0, len(differences) - least + 1)].view(np.uint64)
        return mix(first ^ mix(np.array([base]).view(np.uint64) + np.uint64(number))).view(np.int64)

    def least_weight(number: int) -> int:
        if number < CLASSES:
            return number * 2 * margin // CLASSES - margin
        return margin + 1 + (number - CLASSES) * width

    if weight <= margin:
        number = min(CLASSES - 1, (weight + margin) * CLASSES // max(1, 2 * margin))
        return keys(margin + 1, number), np.zeros(0, np.int64)
    own = CLASSES + (weight - margin - 1) // width
    others = [np.zeros(0, np.int64)]
    # A set y has at most (weight(y) + margin) / (2 * percent) differences to share, so
    # those in lighter classes than this cannot be linked with the set.
    lightest = (like.percent * weight - scale * margin) / 100
    for number in range(own - 1, -1, -1):
        if least_weight(number + 1) <= lightest:
            break
        others.append(keys(least_weight(number), number))
    return keys(least_weight(own), own), np.concatenate(others)


def _differences(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """For all pairs of a set and its base (a, b): weight, margin and differences."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _beside_pivots(batches):
            found = [_difference(own, members, like) for _, _, own, members in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in rows], pa.int64()) for i in (0, 1)]
                + [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
                + [pa.array([x[2] for x in found], pa.list_(pa.int64()))],
                ["a", "b", "weight", "margin", "differences"])

    return _with_sets(pairs, sets).mapInArrow(
        describe, "a long, b long, weight long, margin long, differences array<long>")


def _beside_centres(found: DataFrame, like: Similarity) -> DataFrame:
    """The same sets and their bases, described beside the most typical set of each
    base (centre) instead of the base itself.

    What most sets of a base have against it says nothing about which of them are
    alike, but they would all meet by it. The centre is the set whose differences are
    closest to those that most have. Two sets differ by the differences that only one
    of them has, so no full set is read again.
    """
    bases = found.groupBy("b").agg(F.max("margin").alias("margin"), (F.count("a") + 1).alias("n_sets"))
    found = found.unionByName(bases.select(
        F.col("b").alias("a"), "b", (-F.col("margin")).alias("weight"), "margin",
        F.array().cast("array<long>").alias("differences")))
    rows = found.select("a", "b", F.explode("differences").alias("difference"))
    common = (rows.groupBy("b", "difference").agg(F.count("a").alias("n")).join(bases, "b")
              .where("2 * n > n_sets").groupBy("b").agg(F.collect_list("difference").alias("common")))
    typical = (2 * F.size(F.array_intersect("differences", "common")) - F.size("differences")
               + F.pmod("a", F.lit(1 << 20)) / (1 << 20))
    centres = found.join(common, "b").groupBy("b").agg(F.max_by("a", typical).alias("a"))
    own = found.join(centres, ["a", "b"]).select(
        "b", F.col("a").alias("centre"), F.col("weight").alias("its_weight"), F.col("differences").alias("its"))
    scale = 100 + like.percent
    its = F.coalesce("its", F.array().cast("array<long>"))
    apart = F.concat(F.array_except("differences", its), F.array_except(its, "differences"))
    return found.join(own, "b", "left").withColumn("apart", apart).select(
        "a", "b", F.coalesce("centre", "b").alias("centre"),
        (F.col("weight") + scale * (F.size("apart") - F.size("differences"))).alias("weight"),
        F.coalesce(scale * F.size("its") - F.col("its_weight"), "margin").alias("margin"),
        F.col("apart").alias("differences"))


def _meeting_places(found: DataFrame, like: Similarity) -> DataFrame:
    """Rows of new tables for sets that are described by their differences: table,
    set_id, prominence and leads (whether the set may be a pivot there).

    Of a base's differences only those count that several sets share, the rarest
    first. Copies that were each changed in their own way so have few left or none.
    """
    rows = found.select("a", "b", F.explode("differences").alias("difference"))
    often = rows.groupBy("b", "difference").agg(F.count("a").alias("n")).where("n > 1")
    shared = rows.join(often, ["b", "difference"]).groupBy("a", "b").agg(
        F.sort_array(F.collect_list(F.struct("n", "difference"))).alias("shared"))
    sets = found.withColumn("n_differences", F.size("differences")).drop("differences").join(
        shared, ["a", "b"]).select("*", F.col("shared.difference").alias("differences"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, weight, margin, size = (
                batch.column(x).to_numpy() for x in ("a", "b", "weight", "margin", "n_differences"))
            lists = batch.column("differences")
            bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            keys = [_difference_keys(int(weight[i]), int(margin[i]), values[bounds[i]:bounds[i + 1]],
                                     int(two[i]), like) for i in range(len(one))]
            for leads in (True, False):
                tables = [x[not leads] for x in keys]
                number = [len(x) for x in tables]
                # The less a set differs from the base, the more sets are like it.
                prominence = one % (1 << 20) / (1 << 20) - size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.zeros(0, np.int64), *tables])), pa.array(np.repeat(one, number)),
                     pa.array(np.repeat(prominence, number)), pa.array([leads] * sum(number), pa.bool_())],
                    ["table", "set_id", "prominence", "leads"])

    return sets.select("a", "b", "weight", "margin", "n_differences", "differences").mapInArrow(
        place, "table long, set_id long, prominence double, leads boolean")


def _unconnected(tables: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of the tables that hold several components, with their component."""
    rows = tables.join(labels, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    apart = (rows.groupBy("table").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("table"))
    return rows.join(apart, "table")


def _bases(tables: DataFrame, compared: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of a set and a base, such that sets of one table share a base.

    Pivots of one component count as the one that most sets were compared with, so
    that a large family has one base. A table takes the base of most of its sets.
    """
    def most_common(rows: DataFrame, key: str) -> DataFrame:
        order = F.col("n") + F.pmod("b", F.lit(1 << 20)) / (1 << 20)
        return (rows.groupBy(key, "b").agg(F.count("b").alias("n"))
                .groupBy(key).agg(F.max_by("b", order).alias("b")))

    pivots = (compared.join(labels.withColumnRenamed("set_id", "b"), "b", "left")
              .withColumn("component", F.coalesce("component", "b")))
    chosen = (pivots.select(F.col("a").alias("set_id"), "component")
              .join(most_common(pivots, "component"), "component").select("set_id", "b"))
    known = tables.join(chosen, "set_id", "left").select("table", F.coalesce("b", "set_id").alias("b"))
    return (tables.join(most_common(known, "table"), "table").select(F.col("set_id").alias("a"), "b")
            .where("a <> b").distinct())


def _joined(labels: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """The labels (set_id, component) after further links between sets."""
    ends = links
    for side in ("a", "b"):
        known = labels.select(F.col("set_id").alias(side), F.col("component").alias("c"))
        ends = ends.join(known, side, "left").withColumn(side, F.coalesce("c", side)).drop("c")
    moved = components(ends.where("a <> b").distinct(), f"{folder}/steps")
    follow = moved.select(F.col("node").alias("component"), F.col("component").alias("c"))
    rest = labels.join(follow, "component", "left").select(
        "set_id", F.coalesce("c", "component").alias("component"))
    return stored(rest.union(moved), f"{folder}/labels")


def _connect(tables: DataFrame, sets: DataFrame, like: Similarity, folder: str) -> DataFrame:
    """set_id and component for all sets that are linked with another."""
    # First, each set is compared with the most prominent set it meets.
    pivots = tables.groupBy("table").agg(F.max_by("set_id", "prominence").alias("b"),
                                         F.max("prominence").alias("top"))
    compared = (tables.join(pivots, "table").groupBy(F.col("set_id").alias("a"))
                .agg(F.max_by("b", "top").alias("b")).where("a <> b"))
    compared = stored(compared, f"{folder}/pairs")
    links = stored(_confirm(compared, sets, like), f"{folder}/links")
    labels = components(links, f"{folder}/components").withColumnRenamed("node", "set_id")
    rows = stored(_unconnected(tables, labels).select("table", "set_id"), f"{folder}/unconnected")
    if rows.isEmpty():
        return labels

    # Then, the sets of unconnected tables meet by their differences from a base.
    found = stored(_differences(_bases(rows, compared, labels), sets, like), f"{folder}/differences")
    found = stored(_beside_centres(found, like), f"{folder}/centres")
    near = found.where("weight <= margin and a <> centre").select("a", F.col("centre").alias("b"))
    labels = _joined(labels, near, f"{folder}/bases")
    members = stored(_meeting_places(found, like), f"{folder}/places")
    compared, number, slots = None, 0, 1
    while True:
        rows = _unconnected(members, labels)
        # A table is done when all of its sets that may be pivots have been.
        leading = rows.where("leads").select("table").distinct()
        rows = stored(rows.join(leading, "table", "left_semi"), f"{folder}/apart-{number}")
        if rows.isEmpty():
            return labels
        pivots = (rows.where("leads").groupBy("table", F.pmod("set_id", F.lit(slots)).alias("slot"))
                  .agg(F.max_by("set_id", "prominence").alias("b"),
                       F.max_by("component", "prominence").alias("of_b")))
        pairs = (rows.join(pivots, "table").where("component <> of_b")
                 .select(F.greatest("set_id", "b").alias("a"), F.least("set_id", "b").alias("b"))
                 .distinct())
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, f"{folder}/pairs-{number}")
        compared = pairs if compared is None else stored(compared.union(pairs), f"{folder}/compared-{number}")
        new = stored(_confirm(pairs, sets, like), f"{folder}/links-{number}")
        if not new.isEmpty():
            labels = _joined(labels, new, f"{folder}/components-{number}")
        members = rows.drop("component").join(
            pivots.select("table", F.col("b").alias("set_id")), ["table", "set_id"], "left_anti")
        number, slots = number + 1, slots * PIVOT_GROWTH


def group_documents(documents: DataFrame, folder: str, like: Similarity = Similarity()) -> DataFrame:
    """Put documents that are linked, directly or through others, in groups.

    ``folder`` takes intermediate tables and must be shared by all executors.
    Returns doc_id, n_shingles, component_id (the group's smallest doc_id) and
    kept (whether that is the document's own). A document without words has no
    shingles and a group of its own. Rows with equal doc_id are one document
    to ``kept``; a null doc_id counts as larger than all others. Columns other
    than doc_id and text are not read.
    """
    sketches = stored(_sketches(documents, like), f"{folder}/sketches")
    sets = sketches.where("set_id is not null").dropDuplicates(["set_id"])
    tables = _tables(sets, folder)
    met = tables.select("set_id").distinct()
    wanted = (sketches.join(met, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id"))
    wanted = stored(wanted, f"{folder}/wanted")
    shingles = stored(_sets_of(documents, wanted, like), f"{folder}/sets")
    labels = _connect(tables, shingles, like, folder)
    rows = (sketches.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
    first = rows.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return (rows.join(first, "component", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def keep_one_of_each_group(documents: DataFrame, folder: str,
                           like: Similarity = Similarity()) -> DataFrame:
    """The documents without near-duplicates of a smaller doc_id; all columns stay."""
    dropped = group_documents(documents, folder, like).where("not kept").select(
        F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents.doc_id.eqNullSafe(dropped.dropped_id), "left_anti")
