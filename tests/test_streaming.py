"""Streaming jobs: the stream equals the batch path across batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geotally.operators import reports
from geotally.operators.nearest import nearest_city
from geotally.plans import analytics, ingest
from geotally.streaming import ingest as stream_ingest
from geotally.streaming.live_store import WEEK_S, LiveStore

from conftest import TABLES, assert_same_rows


@pytest.fixture(scope="module")
def split_root(spark, sf001, tmp_path_factory):
    """A data folder whose report table is three files, for several micro-batches."""
    root = str(tmp_path_factory.mktemp("split"))
    for t in TABLES:
        if t != "report_bodies":
            os.symlink(os.path.join(sf001, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    bodies = spark.read.parquet(os.path.join(sf001, "report_bodies.parquet"))
    parts = bodies.withColumn("_part", (F.col("report_id") % 3).cast("int"))
    for i in range(3):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(root, "staging", f"p{i}"))
    return root


def _stage(root, i):
    """Link one staged file into the report folder (simulates its arrival)."""
    src = os.path.join(root, "staging", f"p{i}")
    dst = os.path.join(root, "report_bodies.parquet")
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        target = os.path.join(dst, f"part-{i}-{name}")
        if name.endswith(".parquet") and not os.path.exists(target):
            os.link(os.path.join(src, name), target)


def _stage_all(root):
    for i in range(3):
        _stage(root, i)


def test_ingest_restart_neither_loses_nor_repeats(spark, split_root, out_dir):
    _stage(split_root, 0)
    _stage(split_root, 1)
    source = os.path.join(split_root, "report_bodies.parquet")
    sink, ckpt = f"{out_dir}/sink", f"{out_dir}/ckpt"
    stream_ingest.ingest_reports(spark, source, sink, ckpt, max_files_per_trigger=1)
    stream_ingest.ingest_reports(spark, source, sink, ckpt, max_files_per_trigger=1)
    _stage(split_root, 2)
    stream_ingest.ingest_reports(spark, source, sink, ckpt, max_files_per_trigger=1)
    got = stream_ingest.read_ingested(spark, sink)
    ids = [r.report_id for r in got.select("report_id").collect()]
    assert len(ids) == len(set(ids))
    batch = ingest.validate_reports_batch(spark, split_root)
    assert_same_rows(got.select("report_id", "is_valid", "reason").toPandas(),
                     batch.toPandas())


def test_live_reports_equal_batch_recomputation(spark, split_root, out_dir):
    _stage_all(split_root)
    merged = ingest.merged_store(spark, split_root)
    cities = analytics.city_table(spark, split_root)
    expected_top = reports.top_cities(nearest_city(merged, cities)).toPandas()
    expected_users = reports.user_duration_report(merged).toPandas()
    expected_dur = reports.city_duration_report(nearest_city(merged, cities)).toPandas()

    got_top = ingest.stream_top_cities(spark, split_root, out_dir, max_files_per_trigger=1)
    assert_same_rows(got_top.toPandas(), expected_top)
    got_users = ingest.stream_user_averages(spark, split_root, out_dir, max_files_per_trigger=1)
    assert_same_rows(got_users.toPandas(), expected_users)
    got_dur = ingest.stream_city_durations(spark, split_root, out_dir, max_files_per_trigger=2)
    assert_same_rows(got_dur.toPandas(), expected_dur)


def test_reject_counts_and_enrichment_streams(spark, split_root, out_dir):
    _stage_all(split_root)
    counts = ingest.reject_counts_by_reason(spark, split_root, out_dir).toPandas()
    batch = ingest.validate_reports_batch(spark, split_root).filter(~F.col("is_valid"))
    expected = batch.groupBy("reason").agg(F.count(F.lit(1)).alias("num_reports")).toPandas()
    assert_same_rows(counts, expected)
    enriched = ingest.stream_interaction_cities(spark, split_root, out_dir,
                                                max_files_per_trigger=1)
    accepted = ingest.accepted_batch(spark, split_root)
    assert enriched.count() == accepted.count()
    assert enriched.select("report_id").distinct().count() == accepted.count()


def test_a_batch_reads_only_the_weeks_of_its_reports(spark, out_dir):
    writes = [("a", float(w * WEEK_S), 1.0, 0.0, 0.0, 1) for w in range(2800, 2840)]
    writes += [("a", t, 1.0, 0.0, 0.0, 1) for t in (-5.0, float("nan"), float("inf"), 1e300)]
    history = spark.createDataFrame(writes, "user_id string, time_stamp double, duration double, latitude double, "
                                            "longitude double, _order int").withColumn(
        "_order", F.col("_order").cast("decimal(38,0)"))
    live = LiveStore(spark, out_dir, history)
    kind = "report_id long, received_at timestamp, user_id string, time_stamp double, duration double, " \
           "latitude double, longitude double"

    def changes(rows, batch_id):
        reports = spark.createDataFrame([(10 * batch_id + i, None, *r, 0.0, 0.0) for i, r in enumerate(rows)], kind)
        reports = reports.withColumn("received_at", F.lit("2024-05-01").cast("timestamp"))
        return sorted((str(r.time_stamp), r.duration, r.sign) for r in live.apply(reports, batch_id).collect())

    t = 2801.0 * WEEK_S
    assert changes([("a", t, 2.0), ("a", t + 1, 3.0)], 0) == [(str(t), 1.0, -1), (str(t), 2.0, 1), (str(t + 1), 3.0, 1)]
    assert changes([], 1) == []
    assert changes([("a", t + 1, 4.0), ("a", float("nan"), 5.0)], 2) == [
        (str(t + 1), 3.0, -1), (str(t + 1), 4.0, 1), ("nan", 1.0, -1), ("nan", 5.0, 1)]
    plan = live.history_before(2, [2801])._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("PartitionFilters:")[1] for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and all("week#" in filters.split("PushedFilters:")[0] for filters in scans)
    assert live.all_writes().count() == len(writes) + 4
