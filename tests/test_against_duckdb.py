"""Each job against an independent DuckDB statement over the same raw tables
(brute force for the nearest city, a recursive walk for sessions)."""

from __future__ import annotations

import pytest

from geotally.plans import analytics, duckdb_sql, gazetteer, maps, traces

from conftest import assert_same_rows, duck

CASES = [
    (traces.extract_points, duckdb_sql.EXTRACT_POINTS_SQL),
    (traces.scan_trajectories, duckdb_sql.SCAN_TRAJECTORIES_SQL),
    (traces.trace_line_rejects, duckdb_sql.TRACE_LINE_REJECTS_SQL),
    (traces.trace_time_reversals, duckdb_sql.TRACE_TIME_REVERSALS_SQL),
    (traces.points_csv_roundtrip, duckdb_sql.POINTS_CSV_ROUNDTRIP_SQL),
    (traces.sessionize_points, duckdb_sql.SESSIONIZE_POINTS_SQL),
    (traces.sessionize_keep_boundary, duckdb_sql.SESSIONIZE_KEEP_BOUNDARY_SQL),
    (traces.sessionize_file_order, duckdb_sql.SESSIONIZE_FILE_ORDER_SQL),
    (traces.trace_user_durations, duckdb_sql.TRACE_USER_DURATIONS_SQL),
    (traces.trace_city_durations, duckdb_sql.TRACE_CITY_DURATIONS_SQL),
    (traces.session_durations_by_day, duckdb_sql.SESSION_DURATIONS_BY_DAY_SQL),
    (traces.nearest_city_trace_points, duckdb_sql.NEAREST_CITY_TRACE_POINTS_SQL),
    (gazetteer.scan_gazetteer, duckdb_sql.SCAN_GAZETTEER_SQL),
    (gazetteer.prepare_cities, duckdb_sql.PREPARE_CITIES_SQL),
    (gazetteer.gazetteer_rejects, duckdb_sql.GAZETTEER_REJECTS_SQL),
    (gazetteer.collapsed_city_names, duckdb_sql.COLLAPSED_CITY_NAMES_SQL),
    (gazetteer.cities_csv_roundtrip, duckdb_sql.CITIES_CSV_ROUNDTRIP_SQL),
    (gazetteer.interactions_csv_roundtrip, duckdb_sql.INTERACTIONS_CSV_ROUNDTRIP_SQL),
    (analytics.current_interactions, duckdb_sql.CURRENT_INTERACTIONS_SQL),
    (analytics.rewritten_keys, duckdb_sql.REWRITTEN_KEYS_SQL),
    (analytics.store_uuid_check, duckdb_sql.STORE_UUID_CHECK_SQL),
    (analytics.nearest_city, duckdb_sql.NEAREST_CITY_SQL),
    (analytics.interaction_cities, duckdb_sql.INTERACTION_CITIES_SQL),
    (analytics.user_duration_report, duckdb_sql.USER_DURATION_REPORT_SQL),
    (analytics.city_duration_report, duckdb_sql.CITY_DURATION_REPORT_SQL),
    (analytics.top_cities_world, duckdb_sql.TOP_CITIES_WORLD_SQL),
    (analytics.top_cities_cn, duckdb_sql.TOP_CITIES_CN_SQL),
    (analytics.top_cities_us, duckdb_sql.TOP_CITIES_US_SQL),
    (analytics.top_k_per_country, duckdb_sql.TOP_K_PER_COUNTRY_SQL),
    (analytics.city_reports_all_views, duckdb_sql.CITY_REPORTS_ALL_VIEWS_SQL),
    (maps.map_markers_world, duckdb_sql.MAP_MARKERS_WORLD_SQL),
    (maps.map_markers_us, duckdb_sql.MAP_MARKERS_US_SQL),
    (maps.map_markers_china, duckdb_sql.MAP_MARKERS_CHINA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, sf001, job, sql):
    got = job(spark, sf001).toPandas()
    expected = duck(sf001).execute(sql).df()
    assert_same_rows(got, expected)
