"""Usage inside borders, over weeks and between cities, against plain counts."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geotally.functions.scalars import UUID_PATTERN
from geotally.operators import borders, maps, usage
from geotally.operators.nearest import nearest_city
from geotally.plans import analytics, ingest
from geotally.plans import maps as map_jobs
from geotally.plans import usage as jobs
from geotally.streaming import history
from geotally.streaming.live_store import mean_duration, merge_aggregates, signed_aggregate

SALT = "made up for tests"


def _inside(polygon, lon: float, lat: float) -> bool:
    odd = False
    for ring in polygon:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            if (ay > lat) != (by > lat) and ax + (lat - ay) * (bx - ax) / (by - ay) > lon:
                odd = not odd
    return odd


def _shape(rng: random.Random, x: float, y: float, size: float, steps: int) -> list:
    ring = [[x + rng.uniform(-size, size), y + rng.uniform(-size, size)] for _ in range(steps)]
    return ring + ring[:1]


def test_points_in_features_equal_a_test_of_every_edge(spark):
    rng = random.Random(3)
    square = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    # Made-up borders: a hole, shared edges, overlaps, one beyond the grid, odd ones.
    shapes = [("Polygon", [square, [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]]),
              ("Polygon", [[[4, 0], [8, 0], [8, 4], [4, 4], [4, 0]]]), ("MultiPolygon", [[square], [square]]),
              ("Polygon", [[[-5000, -5000], [5000, -5000], [0, 9000], [-5000, -5000]]]), ("Polygon", []),
              ("Polygon", [[]]), ("Point", [1, 1]), ("LineString", square)]
    shapes += [("MultiPolygon", [[_shape(rng, rng.uniform(-5, 5), rng.uniform(-5, 5), 4, 9)] for _ in range(3)])
               for _ in range(8)]
    body = json.dumps({"type": "FeatureCollection", "features": [
        {"properties": {"name": str(i)}, "geometry": {"type": t, "coordinates": c}} for i, (t, c) in enumerate(shapes)]})
    features = maps.scan_features(spark.createDataFrame([(7, "x", body)], "file_id long, file_name string, body string"))
    points = [(rng.choice("abc"), rng.choice([rng.uniform(-9, 9), rng.randrange(-2, 9)]) * 1.0,
               rng.choice([rng.uniform(-9, 9), rng.randrange(-2, 9)]) * 1.0) for _ in range(700)]
    points += [("d", 3000.0, 10.0), ("d", 8999.5, 0.0), ("d", float("nan"), 0.0), ("d", None, 1.0)]
    table = spark.createDataFrame(points, "user_id string, latitude double, longitude double")
    expected = {}
    for i, (kind, c) in enumerate(shapes):
        if kind in ("Polygon", "MultiPolygon"):
            found = [u for u, lat, lon in points if lat is not None and lat == lat
                     and any(_inside(p, lon, lat) for p in ([c] if kind == "Polygon" else c))]
            expected[i] = (len(found), len(set(found)))
    rows = borders.usage_by_feature(table, features).collect()
    assert {r.feature_no: (r.num_interactions, r.num_users) for r in rows} == expected
    assert len(rows) == len(expected) and expected[3][0] > 600
    shuffled = borders.points_in_features(table, features, broadcast_bytes=0).count()
    assert shuffled == sum(n for n, _ in expected.values())


def test_retention_equals_a_plain_count(spark):
    rng = random.Random(1)
    day = 86_400.0
    rows = [(f"u{int(rng.random() ** 3 * 40)}", rng.uniform(0, 300) * day) for _ in range(3000)]
    rows += [("old", -3 * day), ("old", -3 * day - 0.5), ("u1", float("nan")), ("u1", 1e18), ("never", float("inf")),
             ("edge", -62_135_596_800.0), ("edge", 253_402_300_799.5), ("gone", -62_135_596_801.0)]
    weeks = defaultdict(set)
    start = datetime.date(1, 1, 1)
    for user, t in rows:
        if -62_135_596_800 <= t < 253_402_300_800:
            weeks[user].add((int((t + 62_135_596_800) // day)) // 7)
    active = Counter((min(w), x) for w in weeks.values() for x in w)
    expected = {(start + datetime.timedelta(7 * a), b - a, active[a, a], n) for (a, b), n in active.items()}
    table = spark.createDataFrame(rows, "user_id string, time_stamp double")
    assert {tuple(r) for r in usage.weekly_retention(table).collect()} == expected


def test_flows_of_a_user_dealt_over_many_ranges(spark):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.7 else f"u{rng.randrange(30)}", float(i), rng.choice(["A", "A", "A", "B", "C", None]))
            for i in range(5000)] + [("u1", float("nan"), "Z"), ("one", 1.0, "Z")]
    rng.shuffle(rows)
    moves, last = defaultdict(list), {}
    for user, _, city in sorted(rows, key=lambda r: (r[1] != r[1], r[1])):
        if city:
            if last.get(user, city) != city:
                moves[last[user], city].append(user)
            last[user] = city
    table = spark.createDataFrame(rows, "user_id string, time_stamp double, city_name string").withColumn(
        "city_country", F.lit(None).cast("string"))
    found = {(r.from_name, r.to_name): (r.num_moves, r.num_users) for r in usage.city_flows(table).collect()}
    assert found == {k: (len(v), len(set(v))) for k, v in moves.items()}


def test_replaced_durations_leave_no_trace(spark):
    rows = [("a", 200.0, 1), ("a", 1e18, 1), ("a", 240.0, 1), ("a", 160.0, 1), ("b", 0.1, 1), ("b", 0.0, 1), ("b", None, 1),
            ("c", 1e300, 1), ("c", 5e-324, 1), ("d", float("inf"), 1), ("d", 7.0, 1)]
    schema = "user_id string, duration double, sign int"
    first = signed_aggregate(spark.createDataFrame(rows, schema), ["user_id"])
    later = signed_aggregate(spark.createDataFrame(
        [("a", 1e18, -1), ("c", 1e300, -1), ("c", 3.0, 1), ("d", float("inf"), -1)], schema), ["user_id"])
    found = mean_duration(merge_aggregates(first, later, ["user_id"]), ["user_id"]).collect()
    assert {r.user_id: (r.n_rows, r.avg_duration) for r in found} == {
        "a": (3, 200.0), "b": (3, 0.05), "c": (2, 1.5), "d": (1, 7.0)}


def test_full_store_jobs(spark, sf0001, out_dir):
    full = ingest.full_store_state(spark, sf0001, SALT, out_dir)
    again = ingest.full_store_state(spark, sf0001, SALT, out_dir)
    assert full.exceptAll(again).isEmpty() and full.count() == again.count()

    released = jobs.publish_interactions(spark, sf0001, SALT, out_dir)
    stored = Counter(r.user_id for r in full.collect())
    names = Counter(r.user_id for r in released.collect())
    assert sorted(names.values()) == sorted(stored.values()) and not names.keys() & stored.keys()
    assert released.filter(~F.col("user_id").rlike(UUID_PATTERN)).isEmpty()
    assert released.exceptAll(jobs.publish_interactions(spark, sf0001, SALT, out_dir)).isEmpty()
    other = jobs.publish_interactions(spark, sf0001).select("user_id").distinct()
    assert other.join(released, "user_id", "left_semi").isEmpty()
    assert jobs.interactions_within_borders(spark, sf0001, SALT).agg(F.max("num_interactions")).first()[0] > 0


def test_history_equals_a_recomputation_for_every_month(spark, sf0001, out_dir):
    found = ingest.stream_report_history(spark, sf0001, out_dir).collect()
    assert sorted(found) == sorted(ingest.stream_report_history(spark, sf0001, out_dir).collect())
    by_month = defaultdict(dict)
    for r in found:
        by_month[r.month][r.name] = (r.num_interactions, r.avg_duration)
    writes = ingest._live_store(spark, sf0001, f"{out_dir}/stream_report_history").all_writes().cache()
    day = history.store.write_day(F.col("_order"))
    every = history.months(writes.select(F.trunc(day, "month").alias("month")))
    assert set(by_month) <= set(every) and len(by_month) > 12
    cities = analytics.city_table(spark, sf0001)
    for month in every[::7] + every[-1:]:
        following = (month + datetime.timedelta(32)).replace(day=1)
        state = history.store.merge_sources(writes.filter(day < F.lit(following)))
        expected = nearest_city(state, cities).filter("city_name is not null").groupBy("city_name").agg(
            F.count(F.lit(1)).alias("n"), F.avg("duration").alias("d")).collect()
        assert {r.city_name: (r.n, pytest.approx(r.d, nan_ok=True) if r.n > 2 and r.d is not None else None)
                for r in expected} == by_month[month]


def test_markers_per_country_equal_those_of_the_map_pages(spark, sf0001):
    found = map_jobs.country_markers(spark, sf0001)
    for country, view in (("US", "us"), ("CN", "china")):
        page = map_jobs.map_markers(spark, sf0001, view)
        assert found.filter(F.col("country_key") == country).drop("country_key").exceptAll(page).isEmpty()
    assert found.select("country_key").distinct().count() > 3


def test_rows_are_worked_out_once_to_find_the_row_before(spark):
    worked = spark.sparkContext.accumulator(0)

    def work(batches):
        for batch in batches:
            worked.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 400, 1, 4).selectExpr("id % 3 as user", "id as time", "id as value")
    found = usage.with_previous(rows.mapInArrow(work, rows.schema), "user", "time", "value", "before").collect()
    assert all(r.before == (r.value - 3 if r.value > 2 else None) for r in found)
    assert len(found) == worked.value == 400
