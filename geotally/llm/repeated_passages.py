"""Passages that repeat across documents, found with a sparse suffix array.

Every stretch of ``least_words`` words has a minimiser in its first WINDOW
words: the place with the least hash among its neighbouring word groups. Equal
stretches select equal places, so only the suffixes that begin at minimisers are
kept. They are sorted across the cluster, and each is compared with its
neighbours. The order is by hashes of words, not by letters: first by the opening,
the words that follow the minimiser in all of its stretches, then by the run, all
stretches with this minimiser. Suffixes with equal beginnings are neighbours
either way.

Neighbours with equal openings are a match, which is extended left and right. Where
all runs with an opening are equal, the match covers them whole. Where they differ,
it is extended word by word, to every stretch of the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.tables import stored
from geotally.llm.text_arrays import RunningHash, blocks, covered, words

WINDOW = 16
GROUP_WORDS = 5
#: Bits of a minimiser's hash that give way to its place, which breaks ties.
_PLACE = np.uint64((1 << 27) - 1)


def minimisers(hashes: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all stretches of ``least_words`` words within a text, and the
    place of least hash among the first WINDOW word groups of each."""
    n = len(hashes)
    last = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(n)
    groups = RunningHash(hashes).of(at, np.minimum(at + GROUP_WORDS, n))
    least = groups & ~_PLACE | at.astype(np.uint64)
    step = 1
    while step < WINDOW:  # WINDOW is a power of two
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    whole = np.flatnonzero(at + max(least_words, WINDOW + GROUP_WORDS - 1) <= last)
    return whole, (least[whole] & _PLACE).astype(np.int64)


def _runs(documents: DataFrame, least_words: int) -> DataFrame:
    """All runs of stretches with one minimiser: doc_id, start (in words), number
    of stretches, and hashes of the minimiser's opening and of the whole run."""
    opening = least_words - WINDOW + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                found = words(data, offsets)
                starts, places = minimisers(found.hashes, found.bounds, least_words)
                first = np.flatnonzero(np.diff(places, prepend=-1))
                stretches = np.diff(first, append=len(places))
                start, place = starts[first], places[first]
                text = np.searchsorted(found.bounds, start, side="right") - 1
                hashes = RunningHash(found.hashes)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(text)),
                     pa.array((start - found.bounds[text]).astype(np.int32)),
                     pa.array(stretches.astype(np.int32)),
                     pa.array(hashes.of(place, place + opening).view(np.int64)),
                     pa.array(hashes.of(start, start + stretches - 1 + least_words).view(np.int64))],
                    ["doc_id", "start", "stretches", "opening", "run"])

    return documents.mapInArrow(find, "doc_id long, start int, stretches int, opening long, run long")


def _matching_neighbours(runs: DataFrame) -> DataFrame:
    """Sort all suffixes and keep those that share their opening with a neighbour.

    Adds part, the number of the sorted range that a suffix lies in. The neighbours
    of a range's first and last suffix lie in other ranges, so these two always stay.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, matches = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is not None:
                batch = pa.concat_batches([last, batch])
            opening = batch.column("opening").to_numpy()
            equal = np.concatenate([[matches], opening[1:] == opening[:-1], [False]])
            kept = equal[:-1] | equal[1:]
            # The last suffix waits for the next batch, where its neighbour is.
            last, matches = batch.slice(len(kept) - 1), kept[-1]
            yield batch.slice(0, len(kept) - 1).filter(pa.array(kept[:-1]))
        if last is not None:
            yield last

    order = ["opening", "run", "doc_id", "start"]
    ordered = runs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "part", F.spark_partition_id())
    return ordered.mapInArrow(compare, ordered.schema)


def _parts() -> list[Column]:
    """The sorted ranges that hold a group of suffixes."""
    return [F.min("part").alias("first_part"), F.max("part").alias("last_part")]


def _join_by_part(suffixes: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join suffixes with the one row that ``groups`` has for each key.

    A group's row is repeated for each sorted range with suffixes of the group, so
    that no task gets more of a common group than one range holds.
    """
    parts = groups.withColumn("part", F.explode(F.sequence("first_part", "last_part")))
    return suffixes.join(parts.drop("first_part", "last_part"), [key, "part"])


def _stretches(texts: DataFrame, runs: DataFrame, least_words: int) -> DataFrame:
    """The hash of every stretch of ``runs`` (run, doc_id, start, stretches), with
    its number in the run."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                found = words(data, offsets)
                hashes = RunningHash(found.hashes)
                lists = rows.column("runs")
                text = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
                spans = lists.flatten()
                start = found.bounds[text] + spans.field("start").to_numpy()
                count, run = spans.field("stretches").to_numpy(), spans.field("run").to_numpy()
                end = start + count - 1 + least_words
                # Another text with the same doc_id can be the one that has the run.
                own = np.flatnonzero(end <= found.bounds[text + 1])
                own = own[hashes.of(start[own], end[own]).view(np.int64) == run[own]]
                text, start, count, run = text[own], start[own], count[own], run[own]
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(start, count) + number
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(run, count)), rows.column("doc_id").take(pa.array(np.repeat(text, count))),
                     pa.array(number.astype(np.int32)), pa.array(hashes.of(at, at + least_words).view(np.int64))],
                    ["run", "doc_id", "number", "stretch"])

    by_text = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stretches", "run")).alias("runs"))
    return texts.join(by_text, "doc_id").mapInArrow(find, "run long, doc_id long, number int, stretch long")


def find_passages(documents: DataFrame, folder: str, least_words: int = 50) -> DataFrame:
    """Passages of ``least_words`` words or more that documents of smaller doc_id
    have as well.

    Returns doc_id, start and end (in words, end exclusive) and source_id, the
    smallest doc_id that has ``least_words`` words of the passage. Passages
    cover exactly the stretches of ``least_words`` words that an earlier
    document has; stretches that touch form one passage, also if they come from
    several documents. Passages that repeat only within one don't count, and
    rows with equal doc_id are one document. Rows with null doc_id or text have
    no passages. ``folder`` takes intermediate tables and must be shared by all
    executors.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id is not null and text is not null")
    runs = stored(_runs(texts, least_words), f"{folder}/runs")
    matches = stored(_matching_neighbours(runs), f"{folder}/matches")
    openings = (matches.groupBy("opening")
                .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"),
                     (F.min("run") < F.max("run")).alias("differ"), *_parts())
                .where("source_id < last_id").drop("last_id"))
    shared = stored(_join_by_part(matches, openings, "opening").where("differ or source_id < doc_id")
                    .drop("opening"), f"{folder}/shared")
    alike = shared.where("not differ").select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + F.col("stretches") - 1).alias("last"),
        "source_id")

    # One document stands for all that have the same run, the earliest.
    differing = shared.where("differ").drop("source_id")
    earliest = differing.groupBy("run").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"),
        F.min("stretches").alias("stretches"), *_parts())
    stretches = stored(_stretches(texts, earliest, least_words), f"{folder}/stretches")
    sources = stretches.groupBy("stretch").agg(F.min("doc_id").alias("source_id"))
    repeated = F.when(F.col("source_id") < F.col("doc_id"), F.col("number"))
    extents = stretches.join(sources, "stretch").groupBy("run").agg(
        F.min("doc_id").alias("earliest_id"), F.min("source_id").alias("source_id"),
        F.min(repeated).alias("low"), F.max(repeated).alias("high"))
    extents = extents.join(earliest.select("run", "first_part", "last_part"), "run")
    whole = F.col("doc_id") > F.col("earliest_id")
    found = alike.union(_join_by_part(differing, extents, "run").select(
        "doc_id", (F.col("start") + F.when(whole, 0).otherwise(F.col("low"))).alias("first"),
        (F.col("start") + F.when(whole, F.col("stretches") - 1).otherwise(F.col("high"))).alias("last"),
        "source_id").where("first is not null"))

    order = Window.partitionBy("doc_id").orderBy("first")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) + least_words
    return (found.withColumn("opens", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int"))
            .withColumn("number", F.sum("opens").over(order))
            .groupBy("doc_id", "number")
            .agg(F.min("first").alias("start"), (F.max("last") + least_words).alias("end"),
                 F.min("source_id").alias("source_id"))
            .select("doc_id", "start", "end", "source_id"))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut ``passages`` (doc_id, start, end) out of their documents' texts.

    All rows and columns stay. Overlapping passages are cut once.
    """
    names = documents.columns
    cuts = "passages_to_cut"
    while cuts in names:
        cuts += "_"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                lists = rows.column(cuts)
                text = np.repeat(np.arange(rows.num_rows), lists.value_lengths().fill_null(0).to_numpy())
                spans = lists.flatten()
                found = words(data, offsets)
                # A cut takes the white space after its last word along.
                edges = np.append(found.starts, len(data))
                start = edges[found.bounds[text] + spans.field("start").to_numpy()]
                last = found.bounds[text] + spans.field("end").to_numpy()
                end = np.minimum(edges[last], offsets[text + 1])
                keep = ~covered(start, end, len(data))
                left = np.zeros(len(data) + 1, np.int64)
                np.cumsum(keep, out=left[1:])
                texts = pa.LargeStringArray.from_buffers(
                    rows.num_rows, pa.py_buffer(left[offsets]), pa.py_buffer(data[keep])).cast(pa.string())
                valid = rows.column("text").is_valid()
                texts = pa.array(texts.to_pylist(), pa.string(), mask=~np.asarray(valid)) if (
                    rows.column("text").null_count) else texts
                yield pa.RecordBatch.from_arrays(
                    [texts if name == "text" else rows.column(name) for name in names], names)

    by_text = passages.groupBy(F.col("doc_id").alias("of_id")).agg(
        F.collect_list(F.struct("start", "end")).alias(cuts))
    joined = documents.join(by_text, documents.doc_id == by_text.of_id, "left")
    return joined.select(*(documents[x] for x in names), by_text[cuts]).mapInArrow(cut, documents.schema)
