"""Jobs behind the map pages: marker tables and border features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import maps
from geotally.operators import reports
from geotally.plans.analytics import enriched_store
from geotally.session import work_dir
from geotally.sources import files, tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else work_dir(spark, name)


def map_markers(spark: SparkSession, root: str, view: str = "world",
                out_dir: str | None = None) -> DataFrame:
    """The marker table of one map view (``world``, ``us`` or ``china``), written
    as a table."""
    v = maps.VIEWS[view]
    ranked = reports.top_cities(enriched_store(spark, root), v.country)
    path = _out(spark, out_dir, f"markers_{view}")
    return files.materialize(spark, maps.map_markers(ranked, view), path)


def map_markers_world(spark: SparkSession, root: str) -> DataFrame:
    return map_markers(spark, root, "world")


def map_markers_us(spark: SparkSession, root: str) -> DataFrame:
    return map_markers(spark, root, "us")


def map_markers_china(spark: SparkSession, root: str) -> DataFrame:
    return map_markers(spark, root, "china")


def country_markers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Markers of the ten top cities of every country, from one city assignment;
    written as one table for each country."""
    path = _out(spark, out_dir, "country_markers")
    top = files.materialize(spark, reports.top_k_per_country(reports.city_counts(enriched_store(spark, root))),
                            path + "/top")
    markers = maps.markers_per_country(top)
    markers.withColumn("page", F.col("country_key")).write.partitionBy("page").parquet(path + "/markers")
    return markers


def border_features(spark: SparkSession, root: str, view: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Features of the border files, all of them or those a view draws.

    Bodies that are not valid JSON are written to a quarantine table.
    """
    borders = tables.border_files(spark, root)
    files.write_table(maps.border_rejects(borders), _out(spark, out_dir, "border_rejects"))
    codes = maps.VIEWS[view].border_codes if view else None
    return maps.filter_features(maps.scan_features(borders), codes)


def border_features_all(spark: SparkSession, root: str) -> DataFrame:
    return border_features(spark, root)


def border_features_china(spark: SparkSession, root: str) -> DataFrame:
    return border_features(spark, root, "china")


def border_features_us(spark: SparkSession, root: str) -> DataFrame:
    return border_features(spark, root, "us")
