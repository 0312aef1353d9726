"""Anchored sessions: worked cases and a sequential model on random input."""

from __future__ import annotations

import random

import pytest

from geotally.operators import sessions


def _points(spark, rows):
    """rows: (user, seconds, line) with one file per user unless given."""
    data = []
    for r in rows:
        user, t, line = r[:3]
        fname = r[3] if len(r) > 3 else "f.plt"
        data.append((user, fname, line, t, 1.0 + line, 2.0 + line))
    return spark.createDataFrame(
        data, "user_id string, file_name string, line_no int, epoch_s long, "
              "latitude double, longitude double")


def _run(spark, rows, **kw):
    df = sessions.sessionize(_points(spark, rows), **kw).toPandas()
    return sorted((r.user_id, int(r.time_stamp), int(r.duration), int(r.num_points))
                  for r in df.itertuples())


def _seq(user, times):
    return [(user, t, i + 1) for i, t in enumerate(times)]


BASE = 1_704_067_200


@pytest.mark.parametrize("times,expected", [
    ([0, 200, 300, 301, 400, 650, 1000], [(0, 300000, 3), (400, 250000, 2)]),
    ([0, 400, 500, 510], [(0, 0, 1), (500, 10000, 2)]),
    ([0, 400, 800, 810], [(0, 0, 1), (800, 10000, 2)]),
    ([0], [(0, 0, 1)]),
    ([1000, 0, 100], [(0, 100000, 2)]),
])
def test_dropping_boundary(spark, times, expected):
    got = _run(spark, _seq("A", [BASE + t for t in times]))
    assert got == [("A", BASE + t, d, n) for t, d, n in expected]


def test_keeping_boundary(spark):
    got = _run(spark, _seq("A", [BASE + t for t in [0, 200, 300, 301, 400, 650, 1000]]),
               drop_boundary=False)
    assert got == [("A", BASE, 300000, 3), ("A", BASE + 301, 99000, 2),
                   ("A", BASE + 650, 0, 1), ("A", BASE + 1000, 0, 1)]


def test_users_are_independent(spark):
    rows = _seq("A", [BASE, BASE + 100]) + _seq("B", [BASE, BASE + 50, BASE + 120])
    assert _run(spark, rows) == [("A", BASE, 100000, 2), ("B", BASE, 120000, 3)]


def test_file_order_allows_steps_back(spark):
    df = sessions.sessionize(_points(spark, _seq("A", [BASE + 1000, BASE, BASE + 100])),
                             order=sessions.FILE_ORDER).toPandas()
    assert [(r.seq_start, int(r.time_stamp), r.duration, r.num_points)
            for r in df.itertuples()] == [(1, BASE + 1000, -900000.0, 3)]


def test_session_crossing_midnight(spark):
    day = 86400 * 19723
    rows = _seq("A", [day - 100, day - 50, day + 50, day + 300])
    assert _run(spark, rows) == [("A", day - 100, 150000, 3)]


def _model(points, span, drop, file_order):
    """Sequential statement of the rule: points (user, file, line, t)."""
    out = []
    by_user = {}
    for p in points:
        by_user.setdefault(p[0], []).append(p)
    for user, pts in by_user.items():
        pts.sort(key=(lambda p: (p[1], p[2])) if file_order else (lambda p: (p[3], p[1], p[2])))
        anchor = None
        cur = None
        for p in pts:
            t = p[3]
            if anchor is None:
                anchor, cur = t, [t]
            elif t - anchor > span:
                out.append((user, anchor, (cur[-1] - anchor) * 1000, len(cur)))
                if drop:
                    anchor, cur = None, None
                else:
                    anchor, cur = t, [t]
            else:
                cur.append(t)
        if anchor is not None:
            out.append((user, anchor, (cur[-1] - anchor) * 1000, len(cur)))
    return sorted(out)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("drop", [True, False])
def test_matches_sequential_model(spark, seed, drop):
    rnd = random.Random(seed)
    rows = []
    for u in range(4):
        t = BASE + rnd.randrange(86400)
        for i in range(rnd.randrange(1, 120)):
            # Gaps around the span, with repeats and long pauses across days.
            t += rnd.choice([0, 1, 60, 150, 299, 300, 301, 450, 4000, 90000])
            rows.append((f"u{u}", t, i + 1, f"{rnd.randrange(3)}.plt"))
    got = _run(spark, rows, drop_boundary=drop)
    pts = [(r[0], r[3], r[2], r[1]) for r in rows]
    assert got == _model(pts, 300, drop, False)


@pytest.mark.parametrize("seed", range(2))
def test_file_order_matches_model(spark, seed):
    rnd = random.Random(100 + seed)
    rows = []
    for u in range(3):
        for f in range(3):
            t = BASE + rnd.randrange(3 * 86400)
            for i in range(rnd.randrange(1, 60)):
                t += rnd.choice([-500, -10, 0, 30, 200, 301, 700, 90000])
                rows.append((f"u{u}", t, i + 1, f"{f}.plt"))
    df = sessions.sessionize(_points(spark, rows), order=sessions.FILE_ORDER).toPandas()
    got = sorted((r.user_id, int(r.time_stamp), int(r.duration), int(r.num_points))
                 for r in df.itertuples())
    pts = [(r[0], r[3], r[2], r[1]) for r in rows]
    assert got == _model(pts, 300, True, True)


def test_session_points_reproduce_sessions(spark):
    rows = _seq("A", [BASE + t for t in [0, 200, 300, 301, 400, 650, 1000]])
    tagged = sessions.tag_sessions(_points(spark, rows)).toPandas()
    assert tagged["dropped"].tolist().count(True) == 2
    kept = tagged[~tagged["dropped"]].groupby("anchor_t").size().to_dict()
    assert kept == {BASE: 3, BASE + 400: 2}


@pytest.mark.parametrize("drop,file_order", [(True, False), (False, False), (True, True)])
def test_bursts_split_across_arrow_batches(spark, drop, file_order):
    rnd = random.Random(7)
    rows = []
    for u in range(2):
        t = BASE
        for i in range(400):
            # Long unbroken bursts (gaps at most 300 s) with a few pauses.
            t += rnd.choice([1, 5, 120, 300, 301]) if file_order is False else rnd.choice(
                [-20, 1, 120, 301])
            rows.append((f"u{u}", t, i + 1, "f.plt"))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        order = sessions.FILE_ORDER if file_order else sessions.TIME_ORDER
        df = sessions.sessionize(_points(spark, rows), drop_boundary=drop, order=order)
        got = sorted((r.user_id, int(r.time_stamp), int(r.duration), int(r.num_points))
                     for r in df.toPandas().itertuples())
    finally:
        spark.conf.set(key, old)
    pts = [(r[0], r[3], r[2], r[1]) for r in rows]
    assert got == _model(pts, 300, drop, file_order)


@pytest.mark.parametrize("drop", [True, False])
def test_a_trace_without_gaps_is_worked_on_by_day(spark, drop):
    times = [BASE + 7 * i for i in range(60_000)]  # almost five days
    points = _points(spark, _seq("A", times))
    got = sessions.sessionize(points, drop_boundary=drop)
    rows = sorted((r.user_id, int(r.time_stamp), int(r.duration), int(r.num_points)) for r in got.collect())
    assert rows == _model([("A", "f.plt", i, t) for i, t in enumerate(times)], 300, drop, False)
    read = sessions._entered(points, 300, drop, sessions.TIME_ORDER).groupBy("chunk").count().collect()
    assert sorted(r["count"] for r in read)[-1] <= 86400 // 7 + 1 and len(read) == 5
