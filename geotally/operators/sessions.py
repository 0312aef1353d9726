"""Anchored sessions over GPS points.

A user's first point anchors a session.  A later point joins while its time
is at most ``max_span_s`` after the anchor's.  The first point beyond that
ends the session: with ``drop_boundary`` it is discarded and the point after
it anchors the next session, otherwise it anchors the next session itself.
This is not ``session_window`` (which measures gaps between neighbours).

Points are ordered per user either by time ``(epoch_s, file_name, line_no)``
or by file position ``(file_name, line_no)``.

Where a session ends depends on where it began, so the points of a user form a
chain.  It is cut into chunks, a day or a file each, that are worked on apart:

1. Each chunk is folded for every state in which it can be entered: no open
   session, or one anchored at any time before it.  Entry times between two
   bounds end the open session at the same point, and most chains soon meet,
   so a chunk becomes a short table from entry to exit.
2. These tables, a row for each chunk, are applied one after the other.
3. Each chunk is folded once more from the entry that holds, and gives one row
   for each session.  A session that goes on in later chunks is put together.

Steps 1 and 3 read the points from the same shuffle.  A trace without any gap
is spread like all others.
"""

import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers may not have this package on their path, so its code travels
# with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MAX_SPAN_S = 300
DAY_S = 86400

TIME_ORDER = "time"
FILE_ORDER = "file"

_POINT = ["user_id", "file_name", "line_no", "epoch_s", "latitude", "longitude"]
_LONG_AGO = -(2 ** 62)


class _Stretch:
    """Consecutive points of one user, and where sessions end in them."""

    def __init__(self, times: list[int], span: int, drop: bool):
        self.times, self.span, self.drop = times, span, drop
        self.ascending = all(a <= b for a, b in zip(times, times[1:]))
        self.exits: dict[int, int | None] = {}

    def beyond(self, start: int, time: int) -> int:
        """The first point from ``start`` on that is later than ``time``."""
        if self.ascending:
            return bisect_right(self.times, time, start)
        return next((i for i in range(start, len(self.times)) if self.times[i] > time), len(self.times))

    def sessions(self, start: int, anchor: int | None) -> Iterator[tuple[int, int, int]]:
        """First point, end and anchor time of all sessions from ``start`` on."""
        while anchor is not None or start < len(self.times):
            anchor = self.times[start] if anchor is None else anchor
            end = self.beyond(start, anchor + self.span)
            yield start, end, anchor
            if end == len(self.times):
                return
            start, anchor = end + self.drop, None

    def exit(self, start: int, anchor: int | None) -> int | None:
        """Anchor time of the session left open at the end, if any."""
        begun, left = [], None
        for first, end, own in self.sessions(start, anchor):
            if anchor is None or first > start:
                if first in self.exits:  # another chain has been here
                    left = self.exits[first]
                    break
                begun.append(first)
            left = own if end == len(self.times) else None
        self.exits.update(dict.fromkeys(begun, left))
        return left


def _tabulate(span: int, drop: bool, schema: pa.Schema) -> Callable:
    """Fold a chunk for every entry: a session anchored before ``bounds[i]``, but
    not before ``bounds[i - 1]``, becomes ``exits[i]``; a later one stays open."""

    def tabulate(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closed, bounds, exits, points = None, [], [], 0
        for batch in batches:
            stretch = _Stretch(batch["epoch_s"].to_pylist(), span, drop)
            latest = batch["latest"][0].as_py()
            closed, exits = stretch.exit(0, closed), [stretch.exit(0, x) for x in exits]
            reached, at = bounds[-1] if bounds else _LONG_AGO, 0
            while latest is not None and reached <= latest:
                at = stretch.beyond(at, reached + span)
                if at == len(batch):
                    break
                reached = stretch.times[at] - span
                bounds.append(reached)
                exits.append(stretch.exit(at + drop, None))
            points += len(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], f.type) for x, f in zip(
                [*(k.as_py() for k in key), points, closed, bounds, exits], schema)], schema=schema)

    return tabulate


def _carry(schema: pa.Schema) -> Callable:
    """Pass the open session through the chunks of a user: its anchor time, the
    chunk where it began, and the number of points before each chunk."""

    def carry(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, home, before = None, None, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                rows.append((row["user_id"], row["chunk"], anchor, home, before))
                before += row["points"]
                place = None if anchor is None else bisect_right(row["bounds"], anchor)
                if place is None or place < len(row["bounds"]):
                    anchor = row["closed"] if place is None else row["exits"][place]
                    home = None if anchor is None else row["chunk"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return carry


def _entered(points: DataFrame, span: int, drop: bool, order: str) -> DataFrame:
    """Points in order within their chunk, with the session open at its start:
    ``anchor``, ``home`` (the chunk where it began) and ``before``."""
    points = points.select(*_POINT)
    if order == TIME_ORDER:
        points = points.withColumn("chunk", F.floor(F.col("epoch_s") / DAY_S)).withColumn(
            "latest", F.col("chunk") * DAY_S - 1)
        within = ["epoch_s", "file_name", "line_no"]
    elif order == FILE_ORDER:
        earlier = Window.partitionBy("user_id").orderBy("file_name").rowsBetween(
            Window.unboundedPreceding, -1)
        latest = points.groupBy("user_id", "file_name").agg(F.max("epoch_s").alias("last")).select(
            "user_id", "file_name", F.max("last").over(earlier).alias("latest"))
        points = points.join(latest, ["user_id", "file_name"]).withColumn("chunk", F.col("file_name"))
        within = ["line_no"]
    else:
        raise ValueError(f"unknown order {order!r}")

    kind = points.schema["chunk"].dataType.simpleString()
    chunk = pa.string() if kind == "string" else pa.int64()
    table = pa.schema([("user_id", pa.string()), ("chunk", chunk), ("points", pa.int64()), ("closed", pa.int64()),
                       ("bounds", pa.list_(pa.int64())), ("exits", pa.list_(pa.int64()))])
    entry = pa.schema([("user_id", pa.string()), ("chunk", chunk), ("anchor", pa.int64()), ("home", chunk),
                       ("before", pa.int64())])

    dealt = points.repartition("user_id", "chunk")
    tables = dealt.sortWithinPartitions("user_id", "chunk", *within).groupBy("user_id", "chunk").applyInArrow(
        _tabulate(span, drop, table), f"user_id string, chunk {kind}, points long, closed long, "
                                      "bounds array<long>, exits array<long>")
    entries = tables.repartition("user_id").sortWithinPartitions("user_id", "chunk").groupBy("user_id").applyInArrow(
        _carry(entry), f"user_id string, chunk {kind}, anchor long, home {kind}, before long")
    # Joined where the points lie: a broadcast of the points would undo their order.
    # Every chunk has an entry, but an inner join would first drop null keys and so
    # shuffle the points again.
    return dealt.join(entries.hint("shuffle_hash"), ["user_id", "chunk"], "left").sortWithinPartitions(
        "user_id", "chunk", *within)


def tag_sessions(points: DataFrame, max_span_s: int = DEFAULT_MAX_SPAN_S,
                 drop_boundary: bool = True, order: str = TIME_ORDER) -> DataFrame:
    """Every point with the anchor time of its session, ``anchor_t``, which is null
    for a point that is ``dropped``.

    ``points`` needs user_id, file_name, line_no, epoch_s, latitude, longitude.
    """
    span, drop = int(max_span_s), bool(drop_boundary)

    def tag(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = None
        for i, batch in enumerate(batches):
            if i == 0:
                anchor = batch["anchor"][0].as_py()
            tags, left = [None] * len(batch), None
            for first, end, own in _Stretch(batch["epoch_s"].to_pylist(), span, drop).sessions(0, anchor):
                tags[first:end] = [own] * (end - first)
                left = own if end == len(batch) else None
            anchor = left
            yield batch.select(_POINT).append_column("anchor_t", pa.array(tags, pa.int64()))

    entered = _entered(points, span, drop, order)
    schema = T.StructType([entered.schema[c] for c in _POINT]).add("anchor_t", "long")
    return entered.groupBy("user_id", "chunk").applyInArrow(tag, schema).withColumn(
        "dropped", F.col("anchor_t").isNull())


def sessionize(points: DataFrame, max_span_s: int = DEFAULT_MAX_SPAN_S,
               drop_boundary: bool = True, order: str = TIME_ORDER) -> DataFrame:
    """One row per session: user_id, time_stamp (anchor time, double), duration
    (last kept point minus anchor, ms), latitude and longitude of the anchor,
    num_points, seq_start (the anchor's place in file order; null in time order).

    ``points`` needs the columns that :func:`tag_sessions` needs.
    """
    span, drop = int(max_span_s), bool(drop_boundary)
    entered = _entered(points, span, drop, order)
    kind = entered.schema["chunk"].dataType.simpleString()
    chunk = pa.string() if kind == "string" else pa.int64()
    part = pa.schema([("user_id", pa.string()), ("home", chunk), ("number", pa.int64()), ("chunk", chunk),
                      ("anchor_t", pa.int64()), ("last_t", pa.int64()), ("latitude", pa.float64()),
                      ("longitude", pa.float64()), ("place", pa.int64()), ("num_points", pa.int64())])

    def fold(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, own_chunk = (k.as_py() for k in key)
        open_, number, before = None, 0, None
        for batch in batches:
            if before is None:
                before, anchor = batch["before"][0].as_py(), batch["anchor"][0].as_py()
                if anchor is not None:
                    open_ = [user, batch["home"][0].as_py(), None, own_chunk, anchor, None, None, None, None, 0]
            stretch = _Stretch(batch["epoch_s"].to_pylist(), span, drop)
            done = []
            for first, end, anchor in stretch.sessions(0, open_ and open_[4]):
                if open_ is None:
                    open_ = [user, own_chunk, number, own_chunk, anchor, None, batch["latitude"][first].as_py(),
                             batch["longitude"][first].as_py(), before + first + 1, 0]
                    number += 1
                if end > first:
                    open_[5], open_[9] = stretch.times[end - 1], open_[9] + end - first
                if end < len(batch):
                    done.append(open_)
                    open_ = None
            before += len(batch)
            yield rows(done)
        if open_ is not None:  # may go on in the next chunk, which doesn't know its number
            open_[2] = None
            yield rows([open_])

    def rows(parts: list[list]) -> pa.RecordBatch:
        parts = [x for x in parts if x[9]]
        columns = zip(*parts) if parts else [[]] * len(part)
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, part)], schema=part)

    parts = entered.groupBy("user_id", "chunk").applyInArrow(
        fold, f"user_id string, home {kind}, number long, chunk {kind}, anchor_t long, last_t long, "
              "latitude double, longitude double, place long, num_points long")
    begun = [F.min_by(c, "chunk").alias(c) for c in ("latitude", "longitude", "place")]
    whole = parts.groupBy("user_id", "home", "number").agg(
        F.max("anchor_t").alias("anchor_t"), F.max_by("last_t", "chunk").alias("last_t"), *begun,
        F.sum("num_points").alias("num_points"))
    return whole.select(
        "user_id",
        (F.col("place") if order == FILE_ORDER else F.lit(None).cast("long")).alias("seq_start"),
        F.col("anchor_t").cast("double").alias("time_stamp"),
        ((F.col("last_t") - F.col("anchor_t")) * 1000).cast("double").alias("duration"),
        "latitude", "longitude", "num_points")
