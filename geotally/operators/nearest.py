"""Exact nearest-city join through boxes that hold equally many cities.

Every point gets the city that minimises the planar squared distance in
degrees, ``(lat - city_lat)^2 + (lon - city_lon)^2``, with no distance limit;
ties go to the smallest (name, country, latitude, longitude).  Points with a
null, NaN or infinite coordinate, and all points when there are no cities,
get null city columns.

Plan (no cross join, the fact table is never shuffled by city):

1. Each point falls in a grid cell.  Only the distinct occupied cells take part
   in the search, so a hot cell holding most points costs one row.
2. Cities are cut into strips of equally many by latitude, and each strip into
   boxes by longitude, about as many boxes as each of them has cities.  Boxes follow
   the number of cities and not their extent: they are small where cities are dense
   and grow towards the outermost ones, so one city or point far out changes nothing
   for the others.
3. One known city of each box bounds ``r``, the distance from a cell's centre to the
   nearest city.  Any point of the cell is within ``h`` (half the cell's diagonal) of
   the centre, so its nearest city, and every tie, lies within ``r + 2h``.  The cell
   goes to all boxes that begin within that reach, and tasks that hold one box each
   compare its cells with its cities.
4. Where cities are dense, a cell has many candidates.  Its occupied parts are
   then searched as smaller cells, until no list is long: the work for a point does not
   grow with the number of cities around it.
5. The points are joined to their cell's candidate list (broadcast when the
   measured size of the list table allows it, a shuffle join with adaptive
   skew splitting otherwise) and take ``array_min`` over it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.scalars import distance_squared, is_finite
from geotally.session import work_dir

DEFAULT_CELL_DEGREES = 0.25
#: Boxes hold at least about this many cities.
BOX_CITIES = 256
BOX = [("box", "i4"), ("south", "f8"), ("north", "f8"), ("west", "f8"), ("east", "f8"),
       ("site_latitude", "f8"), ("site_longitude", "f8")]
#: Cells of a box that one task takes at once, and distances that it holds.
PART_CELLS, BLOCK_DISTANCES = 2_000, 500_000
CANDIDATES = "array<struct<name:string,country:string,latitude:double,longitude:double>>"
#: From here on, a coordinate is a cell of its own.
LARGEST_CELLED = 1e12
#: Room for rounding, as a share of a distance.
SLACK = 1e-12
#: A cell with more candidates is cut, into parts that should have about ``FEW_CANDIDATES``.
MANY_CANDIDATES, FEW_CANDIDATES = 32, 8
#: Cells are halved at most this often, and only where doubles can tell the halves apart.
MOST_HALVINGS, LARGEST_HALVED = 20, 1e8
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Rough width of one candidate-list row plus one candidate, for the size check.
CELL_ROW_BYTES = 48
CANDIDATE_BYTES = 96

AREA, CELL = ["_alat", "_alon"], ["_clat", "_clon", "_halvings"]
CITY_OUT = ["city_name", "city_country", "city_latitude", "city_longitude", "distance_sq"]


def _sites(cities: DataFrame) -> DataFrame:
    """Places with a city; of several cities in one place only the first by name
    can be anyone's nearest."""
    return (cities.filter(is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
            .groupBy("latitude", "longitude").agg(F.min(F.struct("name", "country")).alias("city")))


def _slot(value: str, cuts: Column) -> Column:
    """Number of the part that a value falls in, given the cuts between parts."""
    return F.size(F.filter(cuts, lambda x: x < F.col(value)))


def box_tree(sites: DataFrame, n_sites: int) -> tuple[DataFrame, np.ndarray]:
    """The cities with the number of their box, and the boxes.

    Boxes are rows of ``BOX``: number, extent and the place of one of the cities.
    There are about as many of them as the square root of the number of cities.
    """
    side = max(1, math.ceil(min(n_sites ** 0.25, math.sqrt(n_sites / BOX_CITIES))))
    placed = sites.withColumn("strip", F.lit(0)).withColumn("tile", F.lit(0))
    if side > 1:
        shares = [i / side for i in range(1, side)]
        cuts = sites.agg(F.percentile_approx("latitude", shares)).first()[0]
        placed = sites.withColumn("strip", _slot("latitude", F.lit(cuts)))
        cuts = placed.groupBy("strip").agg(F.percentile_approx("longitude", shares).alias("cuts"))
        placed = placed.join(F.broadcast(cuts), "strip").withColumn("tile", _slot("longitude", F.col("cuts")))
    # Written once: cuts are approximate, and may differ if they are worked out again.
    placed = _stored(placed.select((F.col("strip") * side + F.col("tile")).alias("box"),
                                   "city.name", "city.country", "latitude", "longitude"),
                     work_dir(sites.sparkSession, "boxes"))
    boxes = placed.groupBy("box").agg(
        F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude"),
        F.min(F.struct("latitude", "longitude")).alias("site")).select("*", "site.*").drop("site")
    return placed, np.array([tuple(row) for row in boxes.collect()], dtype=BOX)


def _distance(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    return np.sqrt(lat * lat + lon * lon)


def _reach(bound: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """How far from a cell's centre the nearest city of any of its points can be."""
    return bound + diagonal + SLACK * (1.0 + bound)


def _blocks(cells: pa.RecordBatch | pa.Table, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Start, latitudes, longitudes and diagonals of a few cells at a time, one to a
    row, so that a matrix of ``width`` columns stays small."""
    columns = [cells.column(name).to_numpy(zero_copy_only=False) if isinstance(cells, pa.RecordBatch)
               else cells.column(name).to_numpy() for name in ("_clat", "_clon", "_diagonal")]
    step = max(1, BLOCK_DISTANCES // max(1, width))
    for start in range(0, cells.num_rows, step):
        yield start, *(column[start:start + step, None] for column in columns)


def _boxes_in_reach(batches: Iterator[pa.RecordBatch], boxes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each cell once for every box that can hold the nearest city of one of its points."""
    for batch in batches:
        for start, lat, lon, diagonal in _blocks(batch, len(boxes)):
            with np.errstate(over="ignore"):
                bound = _distance(boxes["site_latitude"] - lat, boxes["site_longitude"] - lon).min(axis=1, keepdims=True)
                near = _distance(np.maximum(np.maximum(boxes["south"] - lat, lat - boxes["north"]), 0.0),
                                 np.maximum(np.maximum(boxes["west"] - lon, lon - boxes["east"]), 0.0))
                cell, box = np.nonzero(near <= _reach(bound, diagonal))
            found = batch.take(pa.array(start + cell))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(boxes["box"][box])],
                                             names=[*found.schema.names, "box"])


def _cities_in_reach(cells: pa.Table, cities: pa.Table) -> pa.Table:
    """The cells of one box with those of its cities that can be nearest to a point."""
    latitude, longitude = (cities.column(name).to_numpy() for name in ("latitude", "longitude"))
    pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start, lat, lon, diagonal in _blocks(cells, len(latitude)):
        with np.errstate(over="ignore"):
            d = _distance(latitude - lat, longitude - lon)
            cell, city = np.nonzero(d <= _reach(d.min(axis=1, keepdims=True), diagonal))
        pairs.append((start + cell, city, d[cell, city]))
    cell, city, d = map(np.concatenate, zip(*pairs))
    found = cells.drop_columns(["box", "part"]).take(pa.array(cell))
    near = cities.select(["name", "country", "latitude", "longitude"]).take(pa.array(city))
    return pa.table([*found.columns, pa.array(d), *near.columns],
                    names=[*found.column_names, "d", *near.column_names])


def city_candidates(cells: DataFrame, cities: DataFrame, boxes: np.ndarray,
                    cell_degrees: float | Column) -> DataFrame:
    """Candidate list ``_cands`` per occupied cell, beside the columns of ``cells``.

    ``cells`` holds the distinct centres ``_clat, _clon``, and what the width
    ``cell_degrees`` is taken from if cells differ in it; cities and boxes are those
    of :func:`box_tree`.
    """
    cell = cells.columns
    if not len(boxes):
        return cells.limit(0).withColumn("_cands", F.array().cast(CANDIDATES))
    cells = cells.withColumn("_diagonal", F.lit(math.sqrt(2.0)) * cell_degrees)
    kept = ", ".join(f"{name} {kind}" for name, kind in cells.dtypes)
    pairs = _stored(cells.mapInArrow(lambda batches: _boxes_in_reach(batches, boxes), f"{kept}, box int"),
                    work_dir(cells.sparkSession, "boxes-in-reach"))
    # Boxes with many cells are searched in parts, each with all cities of the box.
    parts = F.broadcast(pairs.groupBy("box").agg(F.ceil(F.count("box") / PART_CELLS).cast("int").alias("parts")))
    pairs = pairs.join(parts, "box").withColumn("part", F.pmod(F.hash("_clat", "_clon"), "parts")).drop("parts")
    cities = cities.join(parts, "box").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    near = pairs.groupBy("box", "part").cogroup(cities.drop("parts").groupBy("box", "part")).applyInArrow(
        _cities_in_reach, f"{kept}, d double, name string, country string, latitude double, longitude double")
    reach = F.col("_r") + F.col("_diagonal") + F.lit(SLACK) * (F.lit(1.0) + F.col("_r"))
    near = near.groupBy(*cell, "_diagonal").agg(F.min("d").alias("_r"), F.collect_list(
        F.struct("d", F.struct("name", "country", "latitude", "longitude").alias("city"))).alias("_near"))
    return near.select(*cell, reach.alias("_reach"), "_near").select(*cell, F.transform(
        F.filter("_near", lambda x: x.d <= F.col("_reach")), lambda x: x.city).alias("_cands"))


def _centre(value: Column, width: Column) -> Column:
    """Centre of the grid cell that a coordinate falls in."""
    return F.when(F.abs(value) < LARGEST_CELLED,
                  (F.floor(value / width) + F.lit(0.5)) * width).otherwise(value)


def _width(cell_degrees: float) -> Column:
    """Width of a cell: that of its area, halved some times."""
    return F.lit(cell_degrees) / F.pow(F.lit(2.0), F.col("_halvings"))


def _in_areas(points: DataFrame, lat: str, lon: str, cell_degrees: float) -> DataFrame:
    """Add the area of each point, a cell of full width; null without usable coordinates."""
    ok = is_finite(F.col(lat)) & is_finite(F.col(lon))
    return points.withColumns({name: F.when(ok, _centre(F.col(value), F.lit(cell_degrees)))
                               for name, value in zip(AREA, (lat, lon))})


def _in_cells(points: DataFrame, lat: str, lon: str, cell_degrees: float) -> DataFrame:
    """Add the cell of each point, given its area and ``_halvings``."""
    return points.withColumns({name: F.when(F.col(area).isNotNull(), _centre(F.col(value), _width(cell_degrees)))
                               for name, area, value in zip(CELL, AREA, (lat, lon))})


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _crowded_areas(lists: DataFrame) -> DataFrame:
    """Areas in which a cell has many candidates, and how often to halve their cells."""
    length = F.size("_cands")
    more = F.ceil(F.log2(length / FEW_CANDIDATES) / 2).cast("int")
    return lists.filter((length > MANY_CANDIDATES) & (F.col("_halvings") < MOST_HALVINGS) & (
        F.greatest(*map(F.abs, AREA)) < LARGEST_HALVED)).groupBy(*AREA).agg(
        F.least(F.max(F.col("_halvings") + more), F.lit(MOST_HALVINGS)).alias("_halvings"))


def _small(table: DataFrame, n_bytes: int, broadcast_bytes: int) -> DataFrame:
    return F.broadcast(table) if n_bytes <= broadcast_bytes else table


def short_lists(places: DataFrame, sites: DataFrame, cell_degrees: float, path: str,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, DataFrame | None]:
    """Candidate lists of all cells with a place, and the areas whose cells are halved.

    ``places`` holds latitude and longitude.  The lists come with the columns in
    ``CELL``; areas with ``_last``, how often their cells are halved, or None without any.
    """
    spark = places.sparkSession
    cities, boxes = box_tree(sites, sites.count())
    places = _in_areas(places, "latitude", "longitude", cell_degrees).filter(F.col(AREA[0]).isNotNull())
    lists, halved, areas_bytes = [], None, 0
    cells = places.withColumn("_halvings", F.lit(0))
    while True:
        cells = _in_cells(cells, "latitude", "longitude", cell_degrees).select(*AREA, *CELL).distinct()
        # Few and small, but each takes work: deal them to all tasks.
        cells = cells.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        lists.append(_stored(city_candidates(cells, cities, boxes, _width(cell_degrees)),
                             f"{path}/candidates-{len(lists)}"))
        crowded = _crowded_areas(lists[-1])
        n_crowded = crowded.count()
        if not n_crowded:
            break
        # Areas that are cut again are among those that were cut first.
        areas_bytes = areas_bytes or n_crowded * CELL_ROW_BYTES
        halved = crowded if halved is None else halved.unionByName(crowded)
        cells = places.join(_small(crowded, areas_bytes, broadcast_bytes), AREA)
    if halved is None:
        return lists[0].select(*CELL, "_cands"), None
    halved = _stored(halved.groupBy(*AREA).agg(F.max("_halvings").alias("_last")), path + "/halved")
    halved = _small(halved, areas_bytes, broadcast_bytes)
    cands = reduce(DataFrame.unionByName, lists).join(halved, AREA, "left").filter(
        F.col("_halvings") == F.coalesce("_last", F.lit(0)))
    return cands.select(*CELL, "_cands"), halved


def nearest_city(points: DataFrame, cities: DataFrame, lat: str = "latitude",
                 lon: str = "longitude", cell_degrees: float = DEFAULT_CELL_DEGREES,
                 broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                 places: DataFrame | None = None) -> DataFrame:
    """Add city_name, city_country, city_latitude, city_longitude and distance_sq.

    One output row per input row, duplicates included.  ``cities`` needs
    name, country, latitude and longitude.  The coordinates are read once to
    find the occupied cells, once more for each time that cells are cut, and once for
    the join.  If ``points`` takes much work, write it first, or name a plain table
    with at least its coordinates as ``places``.  The size of the candidate lists
    decides whether the final join broadcasts them.
    """
    cell, path = float(cell_degrees), work_dir(points.sparkSession, "nearest-city")
    sites = _stored(_sites(cities), path + "/sites")
    places = (points if places is None else places).select(
        F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))
    cands, halved = short_lists(places, sites, cell, path, broadcast_bytes)
    size = cands.agg(F.count("_clat").alias("rows"), F.sum(F.size("_cands")).alias("items")).first()
    lookup = _small(cands, size["rows"] * CELL_ROW_BYTES + (size["items"] or 0) * CANDIDATE_BYTES, broadcast_bytes)
    placed = _in_areas(points, lat, lon, cell)
    if halved is not None:
        placed = placed.join(halved, AREA, "left")
    placed = placed.withColumn("_halvings", F.lit(0) if halved is None else F.coalesce("_last", F.lit(0)))

    plat, plon = F.col(lat), F.col(lon)
    # Cities compare by name, country, latitude and longitude.
    best = F.array_min(F.transform("_cands", lambda c: F.struct(
        distance_squared(plat, plon, c["latitude"], c["longitude"]).alias("d"), c.alias("city"))))
    # A generator takes the best city once; a plain column would be worked out for each field.
    return _in_cells(placed, lat, lon, cell).join(lookup, CELL, "left").select(
        *points.columns, F.inline_outer(F.array(best)).alias("distance_sq", "_city")).select(
        *points.columns, *[F.col(f"_city.{name.removeprefix('city_')}").alias(name) for name in CITY_OUT[:-1]],
        "distance_sq")
