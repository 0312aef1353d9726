"""Inputs at the edges: far-out coordinates, large rankings, odd report bodies,
texts that CSV tends to lose, and jobs that run again into the same folder."""

from __future__ import annotations

import json
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from geotally.functions.scalars import UUID_PATTERN, epoch_seconds
from geotally.operators.maps import scan_features
from geotally.operators.nearest import nearest_city
from geotally.operators.ranking import positions
from geotally.operators.validation import parse_reports
from geotally.plans import ingest
from geotally.session import pseudonym_salt, work_dir
from geotally.sources import files

CITIES = [("Ada", 10.0, 20.0, "AA"), ("Bex", -35.5, 149.25, "BB"), ("Cor", 60.0, -120.0, None), ("Dun", 10.0, 20.5, "AA")]
FAR = [(1e17, 0.0), (1e18, 3.0), (-1e19, 5.0), (1e300, 0.0), (-1e300, -1e300), (2e6, 1.0), (0.0, -3e6), (999.0, 999.0),
       (10.0, 20.2), (float("nan"), 0.0), (float("inf"), 0.0), (None, None)]


@pytest.mark.parametrize("more", [[], [("Far", 5e7, 0.0, "FF")]])
def test_far_out_coordinates_get_their_nearest_city(spark, more):
    cities = CITIES + more
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(FAR * 2)], "id int, latitude double, longitude double")
    table = spark.createDataFrame(cities, "name string, latitude double, longitude double, country string")
    rows = nearest_city(points, table).collect()
    assert len(rows) == 2 * len(FAR)
    for r in rows:
        lat, lon = FAR[r.id % len(FAR)]
        if lat is None or lat != lat or abs(lat) == float("inf"):
            assert r.city_name is None
            continue
        square = lambda c: (lat - c[1]) * (lat - c[1]) + (lon - c[2]) * (lon - c[2])
        assert r.city_name == min((square(c), c[0]) for c in cities)[1]


def test_positions_of_a_large_table_are_complete(spark):
    rows = spark.range(600_000).select(F.xxhash64("id").alias("key"), F.lit("x" * 20).alias("text"))
    table = files.materialize(spark, positions(rows, [F.col("key")]), work_dir(spark, "t"))
    found = table.agg(F.count("key").alias("n"), F.countDistinct("position").alias("d"), F.min("position").alias("a"),
                      F.max("position").alias("b"), F.corr(F.col("position"), F.col("key").cast("double")).alias("c")).first()
    assert (found.n, found.d, found.a, found.b) == (600_000, 600_000, 1, 600_000) and found.c > 0.999


REST = '"time_stamp": 1, "duration": 2, "coords": {"latitude": 3, "longitude": 4}}'


def test_bodies_with_trailing_text_and_numeric_ids(spark):
    # Made-up bodies: one valid report with text after it, and ids as numbers.
    good = '{"user_id": "a", ' + REST
    cases = [(good, "a"), (good + "\n ", "a"), (good + "]", None), (good + "],[", None), (good + "] junk", None),
             (good + ", 1", None), (good + ",1]", None), ("", None), (None, None)]
    cases += [(f'{{"user_id": {x}, ' + REST, x) for x in ("7", "7.0", "1.10", "1e3", "-0", "12345678901234567890123")]
    cases += [('{"user_id": 5, "user_id": 6.50, ' + REST, "6.50"), ('{"user_id": null, ' + REST, None)]
    table = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(cases)], "report_id long, body string")
    found = {r.report_id: r.user_id for r in parse_reports(table).collect()}
    assert found == {i: x for i, (_, x) in enumerate(cases)}


def test_border_bodies(spark):
    feature = {"type": "Feature", "properties": {"ADM0_A3": "CHN", "name": None}, "geometry": {"type": "Point", "coordinates": [1, 2]}}
    body = json.dumps({"type": "FeatureCollection", "features": [feature]})
    repeated = body.replace('"type": "FeatureCollection"', '"type": "x", "type": "y"')
    table = spark.createDataFrame([(1, "a", body), (2, "b", body + " x"), (3, "c", body + "]"), (4, "d", repeated)],
                                  "file_id long, file_name string, body string")
    for repeats in ("false", "true"):  # whatever ran before in the session
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", repeats)
        rows = scan_features(table).orderBy("file_id").collect()
        assert [(r.file_id, r.feature_no, r.country_code, r.geometry_type, r.coordinates.replace(" ", "")) for r in rows] == [
            (1, 0, "CHN", "Point", "[1,2]"), (4, 0, "CHN", "Point", "[1,2]")]


def test_interchange_files_keep_every_text(spark):
    texts = ["", None, "a\rb", "a\r\nb", "\r", "x\ny", 'q"r', '"', "c,d", " s ", "\\N", "\\\\N", "a\\"]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    path = files.write_exchange_csv(table, work_dir(spark, "t"))
    assert {r.n: r.text for r in files.read_csv(spark, path, table.schema).collect()} == dict(enumerate(texts))


def test_seconds_and_uuids(spark):
    row = spark.range(1).select(
        epoch_seconds(F.lit("2024-01-01"), F.lit("12:00:59")).alias("a"), epoch_seconds(F.lit("2024-01-01"), F.lit("12:00:60")).alias("b"),
        F.lit(str(uuid.uuid4())).rlike(UUID_PATTERN).alias("c"), F.lit(f"{uuid.uuid4()}\n").rlike(UUID_PATTERN).alias("d")).first()
    assert tuple(row) == (1704110459, None, True, False)


def test_the_salt_is_private_and_holds_for_the_session(spark):
    assert len(pseudonym_salt(spark)) >= 32 and pseudonym_salt(spark) == pseudonym_salt(spark)


@pytest.fixture
def growing_root(spark, sf0001, tmp_path):
    """The smallest tables, with reports as a folder that can receive files."""
    for name in ("interaction_writes", "gazetteer_lines"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    rows = spark.read.parquet(os.path.join(sf0001, "report_bodies.parquet"))
    folder = str(tmp_path / "report_bodies.parquet")
    rows.where("report_id % 2 = 0").coalesce(1).write.parquet(folder)
    return str(tmp_path), lambda: rows.where("report_id % 2 = 1").coalesce(1).write.mode("append").parquet(folder)


def test_jobs_resume_in_their_folder(spark, growing_root, out_dir):
    root, grow = growing_root
    ingest.ingest_reports(spark, root, out_dir)
    ingest.stream_top_cities(spark, root, out_dir).count()
    ingest.stream_interaction_cities(spark, root, out_dir).count()
    before = ingest.merge_reports_into_store(spark, root, out_dir).count()
    assert ingest.merge_reports_into_store(spark, root, out_dir).count() == before
    grow()
    accepted = ingest.accepted_batch(spark, root).count()
    assert ingest.ingest_reports(spark, root, out_dir).count() == accepted
    assert ingest.stream_interaction_cities(spark, root, out_dir).count() == accepted
    total = ingest.stream_top_cities(spark, root, out_dir).agg(F.sum("num_interactions")).first()[0]
    fresh = ingest.stream_top_cities(spark, root).agg(F.sum("num_interactions")).first()[0]
    assert total == fresh
