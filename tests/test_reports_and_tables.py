"""Report validation, gazetteer cleaning, store resolution, reports and markers."""

from __future__ import annotations

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from geotally.operators import cities, maps, reports, store, validation
from geotally.operators.ranking import positions
from geotally.plans import ingest, traces
from geotally.sources import tables

# Made-up report bodies for the tests.
BASE = {"user_id": "u", "time_stamp": 1, "duration": 2, "coords": {"latitude": 3, "longitude": 4}}


def _with(**change):
    body = json.loads(json.dumps(BASE))
    for k, v in change.items():
        if k in ("latitude", "longitude"):
            body["coords"][k] = v
        elif v is _MISSING:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_MISSING = object()

REPORT_CASES = [
    (json.dumps(BASE), None),
    (_with(extra="x" * 3000), None),
    (_with(duration="2.5"), None), (_with(duration=" 2.5 "), None),
    (_with(duration="1e3"), None), (_with(duration="nan"), None),
    (_with(duration=-1), None), (_with(latitude=999), None), (_with(user_id=7), None),
    (_with(duration=_MISSING), "duration"), ("{}", "user_id"), ('{"user_id": "u"', "malformed"),
    ("", "malformed"), ("[1]", "malformed"), ("null", "malformed"),
    (_with(duration="abc"), "duration"), (_with(duration=""), "duration"),
    (_with(duration="1d"), "duration"), (_with(duration=None), "duration"),
    (_with(duration=[2]), "duration"), (_with(coords=5), "coords"),
    (_with(user_id=None), "user_id"), (_with(duration=True), "duration"),
    (_with(time_stamp="0x1p3"), "time_stamp"), (_with(longitude={"a": 1}), "longitude"),
    ("{'user_id': 'u'}", "malformed"), (json.dumps(BASE) + " {}", "malformed"),
    ('{"user_id": "u", "user_id": null, "time_stamp": 1, "duration": 2, '
     '"coords": {"latitude": 3, "longitude": 4}}', "user_id"),
    ('{"user_id": null, "user_id": "v", "time_stamp": 1, "duration": 2, '
     '"coords": {"latitude": 3, "longitude": 4}}', None),
]


def test_report_validation_cases(spark):
    df = spark.createDataFrame([(i, None, b) for i, (b, _) in enumerate(REPORT_CASES)],
                               "report_id long, received_at timestamp, body string")
    got = {r.report_id: r for r in validation.parse_reports(df).collect()}
    for i, (body, reason) in enumerate(REPORT_CASES):
        assert got[i].reason == reason, body
        assert got[i].is_valid == (reason is None)
    assert got[8].user_id == "7"
    assert math.isnan(got[5].duration)
    assert got[28].user_id == "v"


_NUM = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))")


def _python_reason(body):
    """Sequential statement of the validation rule."""
    def reject(x):
        raise ValueError(x)
    try:
        obj = json.loads(body, parse_constant=reject)
    except Exception:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"

    def num(d, k):
        x = d.get(k)
        if isinstance(x, bool) or x is None:
            return False
        if isinstance(x, (int, float)):
            return True
        return isinstance(x, str) and bool(_NUM.fullmatch(x.strip()))
    u = obj.get("user_id")
    if u is None or isinstance(u, (bool, list, dict)):
        return "user_id"
    for k in ("time_stamp", "duration"):
        if not num(obj, k):
            return k
    if not isinstance(obj.get("coords"), dict):
        return "coords"
    for k in ("latitude", "longitude"):
        if not num(obj["coords"], k):
            return k
    return None


def test_validation_of_whole_backlog(spark, sf001):
    got = ingest.validate_reports_batch(spark, sf001).toPandas().set_index("report_id")
    src = tables.report_bodies(spark, sf001).toPandas().set_index("report_id")
    expected = src["body"].map(_python_reason)
    mine = got["reason"].reindex(expected.index)
    assert [None if r is None or r != r else r for r in mine] == expected.tolist()


def _gaz_line(name, lat, lon, country, admin1, n=19):
    f = ["1", name, name, "", lat, lon, "P", "PPL", country, "", admin1] + [""] * 8
    return "\t".join(f[:n])


def test_gazetteer_rules(spark):
    # Made-up gazetteer lines covering the cleaning rules.
    lines = [
        _gaz_line("Beijing", "39.9", "116.4", "CN", "22"),
        _gaz_line("District", "39.8", "116.3", "CN", "22"),
        _gaz_line("Elsewhere", "35.0", "139.0", "JP", "22"),
        _gaz_line("Blank", "30.0", "120.0", "CN", ""),
        _gaz_line("Alpha, Beta", "38.9", "-77.0", "US", "DC"),
        _gaz_line('"Quoted', "40.7", "-74.0", "US", "NY"),
        _gaz_line("Twin", "51.5", "0.1", "GB", "01"),
        _gaz_line("Twin", "40.0", "-75.0", "US", "01"),
        _gaz_line("Short", "1.0", "1.0", "US", "01", n=7),
        _gaz_line("NoLat", "", "1.0", "US", "01"),
        _gaz_line("BadDistrict", "", "1.0", "CN", "22"),
    ]
    gaz = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)],
                                "line_no long, line string")
    got = {r.name: r for r in cities.prepare_cities(gaz).collect()}
    assert set(got) == {"Beijing", "Elsewhere", "Blank", "Alpha Beta", '"Quoted', "Twin"}
    assert got["Twin"].country == "US"
    assert got['"Quoted'].latitude == 40.7
    rejects = {r.line_no: r.reason for r in cities.gazetteer_rejects(gaz).collect()}
    assert rejects == {9: "fields", 10: "coordinates"}
    collapsed = cities.collapsed_city_names(gaz).collect()
    assert [(r.name, r.num_lines, r.num_countries, r.kept_line_no) for r in collapsed] == [
        ("Twin", 2, 2, 8)]


def test_store_last_write_wins(spark):
    nan = float("nan")
    rows = [
        (1, "2024-01-01 00:00:00", "u", 1.0, 10.0, 1.0, 1.0),
        (2, "2024-01-02 00:00:00", "u", 1.0, None, 2.0, 2.0),
        (3, "2024-01-02 00:00:00", "u", 1.0, 30.0, 3.0, 3.0),
        (4, "2024-01-01 00:00:00", "U", 1.0, 40.0, 4.0, 4.0),
        (5, "2024-01-01 00:00:00", "v", nan, nan, None, None),
        (6, "2024-01-03 00:00:00", "v", nan, nan, None, None),
    ]
    writes = spark.createDataFrame(rows, "write_id long, written_at string, user_id string, "
                                         "time_stamp double, duration double, latitude double, "
                                         "longitude double").withColumn(
        "written_at", F.to_timestamp("written_at"))
    cur = {(r.user_id, r.time_stamp if r.time_stamp == r.time_stamp else "nan"): r
           for r in store.current_interactions(writes).collect()}
    assert len(cur) == 3
    assert cur[("u", 1.0)].duration == 30.0
    assert math.isnan(cur[("v", "nan")].duration)
    audit = {r.user_id: r for r in store.rewritten_keys(writes).collect()}
    assert audit["u"].num_writes == 3 and audit["u"].winning_write_id == 3
    assert audit["u"].changed and not audit["v"].changed


def test_city_reports_rules(spark):
    rows = [("a", 1.0, 0.0, "A", "CN"), ("b", 2.0, 0.0, "A", "CN"), ("c", 3.0, 900.0, "A", "CN"),
            ("d", 4.0, 5.0, "B", "US"), ("e", 5.0, 7.0, "B", "US"), ("f", 6.0, None, "C", "us")]
    enriched = spark.createDataFrame(
        [(u, t, d, n, c, 1.0, 2.0) for u, t, d, n, c in rows],
        "user_id string, time_stamp double, duration double, city_name string, "
        "city_country string, city_latitude double, city_longitude double")
    durations = reports.city_duration_report(enriched).collect()
    assert [(r.name, r.avg_duration, r.num_interactions) for r in durations] == [("A", 300.0, 3)]
    us = reports.top_cities(enriched, "us").orderBy("position").collect()
    assert [(r.name, r.position) for r in us] == [("B", 1), ("C", 2)]
    assert reports.top_cities(enriched, "WORLD").count() == 3
    assert reports.top_cities(enriched, "china").count() == 0


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    got = positions(df, [F.col("k").desc()]).toPandas()
    assert sorted(got["position"]) == list(range(1, 5001))
    assert (got.sort_values("position")["k"].diff().dropna() < 0).all()


def test_marker_fields(spark):
    ranked = spark.createDataFrame(
        [(1, "St. City 7", 3, 0.0, 0.0), (2, "Non Break", 2, 47.0, -117.0)],
        "position int, name string, num_interactions long, latitude double, longitude double")
    world = {r.position: r for r in maps.map_markers(ranked, "world").collect()}
    assert world[1].marker_id == "StCity7"
    assert world[1].label_id == "StCity7count-label"
    assert world[1].label == "St. City 7 3"
    assert (world[1].x, world[1].y) == (400.0, 350.0)
    assert world[2].marker_id == "NonBreak"
    us = {r.position: r for r in maps.map_markers(ranked, "us").collect()}
    assert us[2].x == pytest.approx(400.0) and us[2].y == pytest.approx(350.0)


def test_pseudonyms_are_stable_and_salted(spark, sf0001):
    a = {r.raw_user_id: r.user_id for r in traces.pseudonymize_users(spark, sf0001, "s1").collect()}
    b = {r.raw_user_id: r.user_id for r in traces.pseudonymize_users(spark, sf0001, "s1").collect()}
    c = {r.raw_user_id: r.user_id for r in traces.pseudonymize_users(spark, sf0001, "s2").collect()}
    assert a == b and a != c
    assert len(set(a.values())) == len(a)
    form = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
    assert all(form.fullmatch(v) for v in a.values())
    assert all(k not in v for k, v in a.items())


def test_top_k_is_limited_before_the_shuffle(spark):
    counts = spark.createDataFrame(
        [(f"c{i}", ["CN", "US", "fr"][i % 3], 0.0, 0.0, i) for i in range(100)],
        "name string, country string, latitude double, longitude double, "
        "num_interactions long")
    top = reports.top_k_per_country(counts, 10)
    assert top.count() == 30
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
