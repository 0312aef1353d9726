"""Laws that jobs without a fixed output must satisfy."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from geotally.plans import analytics, ingest, traces


def _key(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_build_interactions_keeps_sessions(spark, sf001, out_dir):
    built = traces.build_interactions(spark, sf001, salt="k1", out_dir=out_dir).toPandas()
    sess = traces.sessionize_points(spark, sf001).toPandas()
    cols = ["time_stamp", "duration", "latitude", "longitude"]
    assert Counter(map(tuple, built[cols].values.tolist())) == Counter(
        map(tuple, sess[cols].values.tolist()))
    assert built["user_id"].str.fullmatch(
        r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}").all()
    groups_built = sorted(sorted(g) for g in built.groupby("user_id")["time_stamp"]
                          .apply(list))
    groups_sess = sorted(sorted(g) for g in sess.groupby("user_id")["time_stamp"].apply(list))
    assert groups_built == groups_sess
    loaded = spark.read.parquet(f"{out_dir}/interactions/store")
    assert loaded.count() == built.drop_duplicates(["user_id", "time_stamp"]).shape[0]


def test_full_store_combines_three_sources(spark, sf001, out_dir):
    full = ingest.full_store_state(spark, sf001, salt="k1", out_dir=out_dir).toPandas()
    merged = ingest.merge_reports_into_store(spark, sf001, out_dir=out_dir).toPandas()
    trace = traces.trace_interactions(spark, sf001, salt="k1").toPandas()
    keys = set(zip(merged.user_id, merged.time_stamp.map(_key)))
    extra = trace[[(u, _key(t)) not in keys for u, t in zip(trace.user_id, trace.time_stamp)]]
    assert len(full) == len(merged) + len(extra.drop_duplicates(["user_id", "time_stamp"]))
    averages = ingest.full_store_user_averages(spark, sf001, salt="k1", out_dir=out_dir)
    trace_users = set(trace.user_id)
    mine = sorted(round(r.avg_duration, 6) for r in averages.collect()
                  if r.user_id in trace_users)
    theirs = sorted(round(r.avg_duration, 6)
                    for r in traces.trace_user_durations(spark, sf001).collect())
    assert mine == theirs


def test_text_records(spark, sf001, out_dir):
    records = analytics.enriched_interactions_text(spark, sf001, out_dir).collect()
    rows = analytics.interaction_cities(spark, sf001, out_dir).count()
    assert len(records) == rows
    pat = re.compile(r"InteractionCity\((.*),([^,]+),([^,]+),(City\((.*),([^,]+),([^,]+),(.*)\)|null)\)")
    for r in records[:500]:
        assert pat.fullmatch(r.record), r.record
    users = analytics.user_averages_text(spark, sf001, out_dir).collect()
    assert len(users) == analytics.user_duration_report(spark, sf001).count()
    assert all(re.fullmatch(r"\((.*),([^,]+)\)", u.record) for u in users)


def test_acknowledgements_match_accepted_rows(spark, sf001, out_dir):
    acks = {r.report_id: json.loads(r.ack)
            for r in ingest.report_acknowledgements(spark, sf001, out_dir).collect()}
    rows = {r.report_id: r for r in ingest.accepted_batch(spark, sf001).collect()}
    assert set(acks) == set(rows)
    for rid, a in acks.items():
        r = rows[rid]
        assert set(a) == {"user_id", "time_stamp", "duration", "coords"}
        assert a["user_id"] == r.user_id
        for got, want in [(a["time_stamp"], r.time_stamp), (a["duration"], r.duration),
                          (a["coords"]["latitude"], r.latitude),
                          (a["coords"]["longitude"], r.longitude)]:
            assert (math.isnan(got) and math.isnan(want)) or got == want


def test_merge_is_idempotent_and_reports_win_ties(spark, sf001):
    once = ingest.merged_store(spark, sf001)
    reports = ingest.accepted_batch(spark, sf001)
    from geotally.operators import store
    from geotally.sources import tables
    from geotally.streaming.live_store import report_writes
    writes = store.writes_with_order(tables.interaction_writes(spark, sf001))
    twice = store.merge_sources(writes, report_writes(reports), report_writes(reports))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == once.select("user_id", "time_stamp").distinct().count()


def test_city_views_and_top_k_agree(spark, sf001, out_dir):
    views = analytics.city_reports_all_views(spark, sf001, out_dir).toPandas()
    world = views[views.view == "world"]
    cn = views[views.view == "CN"].sort_values("position")
    assert cn["name"].tolist() == world[world.country.str.lower() == "cn"].sort_values(
        "position")["name"].tolist()
    topk = analytics.top_k_per_country(spark, sf001).toPandas()
    assert topk[topk.country_key == "CN"].sort_values("rank")["name"].tolist() == \
        cn["name"].tolist()[:10]
    written = spark.read.csv(f"{out_dir}/city_views/top_cities_CN")
    assert written.count() == len(cn)
