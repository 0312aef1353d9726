"""Which border features hold a point, through an index of grid cells.

A point lies in a polygon if an odd number of edges pass it on the side of
greater longitude.  The index turns every polygon into cells of ``CELL``
degrees, so that a point needs few edges: those that reach into its cell are kept
as they are, and those farther east only count by how many of them cross the
point's latitude.  There, edges that follow each other cancel out but for the ends
of the chain, of which a cell keeps the latitudes.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.scalars import is_finite
from geotally.session import work_dir

CELL = 1.0
#: Cells beyond these rows and columns are one with the outermost ones.
OUTERMOST = 360
FEATURE = ["file_id", "feature_no"]
BROADCAST_BYTES = 64 * 1024 * 1024
_PART = ("parts array<struct<odd: boolean, flips: array<double>, "
         "edges: array<struct<y0: double, y1: double, x0: double, x1: double>>>>")


def _row(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values / CELL), -OUTERMOST, OUTERMOST).astype(np.int64)


def _polygon_cells(rings: list) -> Iterator[tuple[int, int, dict]]:
    """Row, column and content of all cells where a point may lie in a polygon."""
    rings = [np.array([p[:2] for p in ring], float).reshape(-1, 2) for ring in rings if ring]
    if not rings:
        return
    # Every ring returns to its first position.
    x0, y0 = np.concatenate(rings).T
    x1, y1 = np.concatenate([np.roll(ring, -1, axis=0) for ring in rings]).T
    low, high = np.minimum(y0, y1), np.maximum(y0, y1)
    first, last = _row(low), _row(high)
    for row in range(first.min(), last.max() + 1):
        own = np.flatnonzero((first <= row) & (last >= row) & (low < high))
        if not len(own):
            continue
        west, east = np.minimum(x0[own], x1[own]), np.maximum(x0[own], x1[own])
        south = row * CELL if row > -OUTERMOST else -np.inf
        north = (row + 1) * CELL if row < OUTERMOST else np.inf
        from_column, to_column = _row(west), _row(east)
        for column in range(from_column.min(), to_column.max() + 1):
            near = own[(from_column <= column) & (to_column >= column)]
            ends = np.concatenate([t[own[from_column > column]] for t in (y0, y1)])
            # A latitude that two edges share is crossed by both or by neither.
            ends, times = np.unique(ends, return_counts=True)
            ends = ends[times % 2 == 1]
            flips, odd = ends[(ends > south) & (ends < north)], bool((ends >= north).sum() % 2)
            if odd or len(near) or len(flips):
                yield row, column, {"odd": odd, "flips": flips.tolist(), "edges": [
                    dict(zip(("y0", "y1", "x0", "x1"), map(float, e)))
                    for e in zip(y0[near], y1[near], x0[near], x1[near])]}


def border_index(features: DataFrame) -> DataFrame:
    """Cells of all features of type Polygon or MultiPolygon: file_id, feature_no,
    row, column and parts, one for each polygon that reaches into the cell."""
    schema = f"file_id long, feature_no int, row int, column int, {_PART}"
    parts = pa.list_(pa.struct([
        ("odd", pa.bool_()), ("flips", pa.list_(pa.float64())),
        ("edges", pa.list_(pa.struct([(x, pa.float64()) for x in ("y0", "y1", "x0", "x1")])))]))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, number, kind, text in zip(*(x.to_pylist() for x in batch.columns)):
                polygons, cells = json.loads(text), defaultdict(list)
                for polygon in [polygons] if kind == "Polygon" else polygons:
                    for row, column, part in _polygon_cells(polygon):
                        cells[row, column].append(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file_id] * len(cells), pa.int64()), pa.array([number] * len(cells), pa.int32()),
                     pa.array([x for x, _ in cells], pa.int32()), pa.array([x for _, x in cells], pa.int32()),
                     pa.array(list(cells.values()), parts)],
                    ["file_id", "feature_no", "row", "column", "parts"])

    drawn = features.filter(F.col("geometry_type").isin("Polygon", "MultiPolygon")
                            & F.col("coordinates").isNotNull())
    return drawn.select(*FEATURE, "geometry_type", "coordinates").mapInArrow(index, schema)


def _holds(part: Column, lat: Column, lon: Column) -> Column:
    """Whether the polygon of one part of a cell holds a point of that cell."""
    crossed = F.filter(part.edges, lambda e: ((e.y0 > lat) != (e.y1 > lat)) & (
        e.x0 + (lat - e.y0) * (e.x1 - e.x0) / (e.y1 - e.y0) > lon))
    passed = F.size(F.filter(part.flips, lambda y: y > lat)) + F.size(crossed)
    return (passed + part.odd.cast("int")) % 2 == 1


def points_in_features(points: DataFrame, features: DataFrame,
                       broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Every point once for each feature that holds it: the columns of ``points``,
    file_id and feature_no.

    ``points`` needs latitude and longitude; those without finite coordinates lie
    nowhere.  Positions are planar degrees, without wrap.  The index is written
    once, and broadcast if its size allows.
    """
    spark = points.sparkSession
    path = work_dir(spark, "border-index")
    border_index(features).write.parquet(path)
    index = spark.read.parquet(path)
    size = index.agg(F.sum(64 + F.aggregate("parts", F.lit(0), lambda n, x: n + 64 + 8 * F.size(x.flips)
                                            + 64 * F.size(x.edges)))).first()[0] or 0
    lat, lon = F.col("latitude"), F.col("longitude")

    def cell(value: Column) -> Column:
        return F.greatest(F.lit(-OUTERMOST), F.least(F.lit(OUTERMOST), F.floor(value / CELL))).cast("int")

    placed = points.filter(is_finite(lat) & is_finite(lon)).withColumns(
        {"row": cell(lat), "column": cell(lon)})
    found = placed.join(F.broadcast(index) if size <= broadcast_bytes else index, ["row", "column"])
    return found.filter(F.exists("parts", lambda x: _holds(x, lat, lon))).select(*points.columns, *FEATURE)


def usage_by_feature(interactions: DataFrame, features: DataFrame) -> DataFrame:
    """Interactions and users inside every Polygon and MultiPolygon: file_id,
    feature_no, country_code, name, num_interactions and num_users."""
    inside = points_in_features(interactions.select("user_id", "latitude", "longitude"), features)
    # Users first, so that a feature with most interactions is counted in parts.
    counts = (inside.groupBy(*FEATURE, "user_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*FEATURE).agg(F.sum("n").alias("n"), F.count("user_id").alias("users")))
    areas = features.filter(F.col("geometry_type").isin("Polygon", "MultiPolygon"))
    return areas.join(counts, FEATURE, "left").select(
        *FEATURE, "country_code", "name", F.coalesce("n", F.lit(0)).alias("num_interactions"),
        F.coalesce("users", F.lit(0)).alias("num_users"))
