"""Border features and map markers against the raw files and the batch reports."""

from __future__ import annotations

import json

import pytest

from geotally.operators import reports
from geotally.operators.maps import map_markers
from geotally.operators.nearest import nearest_city
from geotally.plans import analytics, ingest, maps

from conftest import assert_same_rows

SALT = "made up for tests"


@pytest.mark.parametrize("job,codes", [
    (maps.border_features_all, None), (maps.border_features_us, {"USA"}),
    (maps.border_features_china, {"CHN", "HKG", "TWN"})])
def test_border_features_equal_the_parsed_files(spark, sf001, job, codes):
    expected = {}
    for row in spark.read.parquet(f"{sf001}/border_files.parquet").collect():
        for number, feature in enumerate(json.loads(row.body)["features"]):
            properties = feature["properties"] or {}
            code = next((v for k, v in properties.items() if k.lower() == "adm0_a3"), None)
            if codes is None or code in codes:
                expected[row.file_id, number] = (code, properties.get("name"), feature["geometry"]["type"],
                                                 feature["geometry"]["coordinates"])
    found = {(r.file_id, r.feature_no): (r.country_code, r.name, r.geometry_type, json.loads(r.coordinates))
             for r in job(spark, sf001).collect()}
    assert found == expected and expected


def test_streamed_markers_equal_those_of_the_merged_store(spark, sf0001, out_dir):
    merged = nearest_city(ingest.merged_store(spark, sf0001), analytics.city_table(spark, sf0001))
    expected = map_markers(reports.top_cities(merged), "world")
    found = ingest.stream_map_markers_world(spark, sf0001, out_dir)
    assert_same_rows(found.toPandas(), expected.toPandas())
    assert found.count() == 10


def test_ranking_of_the_full_store(spark, sf0001, out_dir):
    full = ingest.full_store_state(spark, sf0001, SALT)
    counts: dict[tuple, int] = {}
    cities = [tuple(r) for r in analytics.city_table(spark, sf0001).select(
        "latitude", "longitude", "name", "country").collect()]
    for lat, lon in full.select("latitude", "longitude").toPandas().dropna().itertuples(index=False):
        near = min(((lat - a) * (lat - a) + (lon - b) * (lon - b), name, country) for a, b, name, country in cities)
        counts[near[1:]] = counts.get(near[1:], 0) + 1
    expected = [(*city, n) for city, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))]
    ranked = ingest.full_store_top_cities(spark, sf0001, SALT, out_dir).orderBy("position").collect()
    assert [(r.name, r.country, r.num_interactions) for r in ranked] == expected
