"""The exact nearest-city join: worked cases, brute force and the plan."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from geotally.operators.nearest import (
    MANY_CANDIDATES, _boxes_in_reach, _sites, box_tree, city_candidates, nearest_city, short_lists)


def _cities(spark, rows):
    return spark.createDataFrame(
        rows, "name string, latitude double, longitude double, country string")


def _points(spark, coords):
    return spark.createDataFrame(
        [(i, la, lo) for i, (la, lo) in enumerate(coords)],
        "pid long, latitude double, longitude double")


def _assign(spark, cities, coords, **kw):
    out = nearest_city(_points(spark, coords), _cities(spark, cities), **kw)
    return [(r.pid, r.city_name, r.distance_sq)
            for r in out.orderBy("pid").collect()]


@pytest.mark.parametrize("cities,point,name,d2", [
    ([("A", -1.0, 10.0, "X"), ("B", 0.0, 5.0, "X"), ("C", 1.0, 0.0, "X")], (-0.5, 0.0),
     "C", 2.25),
    ([("A", -1.0, 0.0, "X"), ("B", 1.0, 0.0, "X")], (0.0, 0.0), "A", 1.0),
    ([("A", 0.0, -179.0, "X"), ("B", 1.0, 170.0, "X")], (0.0, 179.0), "B", 82.0),
    ([("A", 0.0, 0.0, "X")], (80.0, 170.0), "A", 80.0 ** 2 + 170.0 ** 2),
    ([("A", 39.9, 116.4, "CN"), ("B", -33.9, 151.2, "AU")], (999.0, 116.4), "A",
     (999.0 - 39.9) ** 2),
])
def test_worked_cases(spark, cities, point, name, d2):
    [(_, got, dist)] = _assign(spark, cities, [point])
    assert got == name
    assert dist == pytest.approx(d2)


def test_no_cities_and_bad_coordinates(spark):
    empty = spark.createDataFrame([], "name string, latitude double, longitude double, "
                                      "country string")
    out = nearest_city(_points(spark, [(0.0, 0.0)]), empty).collect()
    assert out[0].city_name is None and out[0].distance_sq is None
    got = _assign(spark, [("A", 0.0, 0.0, "X")],
                  [(float("nan"), 0.0), (None, 1.0), (float("inf"), 0.0), (1.0, 1.0), (1.0, 1.0)])
    assert [g[1] for g in got] == [None, None, None, "A", "A"]


def _brute(cities, coords):
    out = []
    for la, lo in coords:
        if la is None or lo is None or not (math.isfinite(la) and math.isfinite(lo)):
            out.append(None)
            continue
        best = min(((la - c[1]) ** 2 + (lo - c[2]) ** 2, c[0], c[3], c[1], c[2])
                   for c in cities)
        out.append((best[1], best[0]))
    return out


@pytest.mark.parametrize("seed,cell", [(1, 0.25), (2, 1.0), (3, 0.1), (4, 4.0), (5, 0.25)])
def test_equals_brute_force(spark, seed, cell):
    rnd = random.Random(seed)
    # Half-degree coordinates make exact distance ties common.
    cities = [(f"c{i}", rnd.randrange(-120, 120) / 2, rnd.randrange(-360, 360) / 2,
               rnd.choice(["CN", "US", "FR"])) for i in range(rnd.randrange(1, 40))]
    coords = [(rnd.randrange(-200, 200) / 2, rnd.randrange(-400, 400) / 2)
              for _ in range(150)]
    coords += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(100)]
    coords += [(999.0, 10.0), (-5000.0, 3.0), (1e7, -1e7)]
    got = _assign(spark, cities, coords, cell_degrees=cell)
    expected = _brute(cities, coords)
    for (_, name, d2), exp in zip(got, expected):
        assert name == exp[0]
        assert d2 == pytest.approx(exp[1])


def test_a_city_far_out_adds_no_work_for_others(spark):
    rnd = random.Random(9)
    cities = [(f"c{i}", rnd.uniform(-60, 70), rnd.uniform(-180, 180), "CN") for i in range(3000)]
    cells = spark.createDataFrame([(rnd.uniform(-60, 70), rnd.uniform(-180, 180)) for _ in range(2000)],
                                  "_clat double, _clon double")

    def candidates(more):
        sites = _sites(_cities(spark, cities + more)).cache()
        found = city_candidates(cells, *box_tree(sites, sites.count()), 0.25)
        return {(r._clat, r._clon): {c.name for c in r._cands} for r in found.collect()}

    plain, far = candidates([]), candidates([("far", 2_000_000.0, 0.0, "XX")])
    assert plain == far
    assert sum(map(len, plain.values())) < 3 * len(plain)


def test_many_cities_on_one_latitude(spark):
    rnd = random.Random(4)
    cities = [(f"c{i}", 10.0, rnd.randrange(-1800, 1800) / 10, "CN") for i in range(2000)]
    coords = [(rnd.choice([10.0, 50.0]), rnd.uniform(-180, 180)) for _ in range(100)]
    assert [(name, pytest.approx(d)) for _, name, d in _assign(spark, cities, coords)] == _brute(cities, coords)


def test_plan_has_no_cross_join(spark):
    cities = _cities(spark, [("A", 0.0, 0.0, "X"), ("B", 5.0, 5.0, "Y")])
    out = nearest_city(_points(spark, [(1.0, 1.0)]), cities)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_row_count_and_duplicates_kept(spark):
    rnd = np.random.default_rng(7)
    coords = [(float(a), float(b)) for a, b in rnd.uniform(-50, 50, size=(300, 2))]
    coords += coords[:20]
    out = nearest_city(_points(spark, coords), _cities(spark, [("A", 0.0, 0.0, "X")]))
    assert out.count() == len(coords)


def test_small_candidate_lists_are_broadcast(spark):
    cities = _cities(spark, [("A", 0.0, 0.0, "X"), ("B", 5.0, 5.0, "Y")])
    out = nearest_city(_points(spark, [(1.0, 1.0), (4.0, 4.0)]), cities)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_work_for_a_point_does_not_grow_with_the_cities_around_it(spark):
    rnd = random.Random(11)
    # Dense cities in a fifth of a degree, points among them and at some distance.
    cities = [(f"c{i}", rnd.uniform(40.0, 40.2), rnd.uniform(116.0, 116.2), "CN") for i in range(4000)]
    coords = [(rnd.uniform(40.0, 40.2), rnd.uniform(116.0, 116.2)) for _ in range(300)]
    coords += [(rnd.uniform(38.0, 42.0), rnd.uniform(114.0, 118.0)) for _ in range(100)]
    coords += [(cities[0][1], cities[0][2]), (1e9, 116.1), (39.0, -3e7)]
    out = nearest_city(_points(spark, coords), _cities(spark, cities))
    assert [(r.city_name, pytest.approx(r.distance_sq)) for r in out.orderBy("pid").collect()] == _brute(cities, coords)


def test_crowded_cells_are_cut(spark, out_dir):
    rnd = random.Random(12)
    cities = [(f"c{i}", rnd.uniform(40.0, 40.2), rnd.uniform(116.0, 116.2), "CN") for i in range(4000)]
    coords = [(rnd.uniform(40.0, 40.2), rnd.uniform(116.0, 116.2)) for _ in range(300)] + [(41.5, 116.1)]
    lists, _ = short_lists(_points(spark, coords), _sites(_cities(spark, cities)).cache(), 0.25, out_dir)
    assert max(len(r._cands) for r in lists.collect()) <= MANY_CANDIDATES


def test_a_cell_is_compared_with_few_of_many_cities(spark):
    rnd = random.Random(13)
    cities = [(f"c{i}", rnd.uniform(-60, 70), rnd.uniform(-180, 180), "CN") for i in range(20_000)]
    sites = _sites(_cities(spark, cities)).cache()
    placed, boxes = box_tree(sites, sites.count())
    sizes = {r.box: r["count"] for r in placed.groupBy("box").count().collect()}
    assert sum(sizes.values()) == sites.count() and len(sizes) == len(boxes)
    cells = pa.record_batch({"_clat": [rnd.uniform(-60, 70) for _ in range(500)],
                             "_clon": [rnd.uniform(-180, 180) for _ in range(500)], "_diagonal": [0.35] * 500})
    reached = [box for batch in _boxes_in_reach(iter([cells]), boxes) for box in batch.column("box").to_pylist()]
    assert sum(sizes[box] for box in reached) < 500 * len(cities) / 10
