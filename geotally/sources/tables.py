"""Readers for the raw input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally import schemas
from geotally.session import table_path


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def trace_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of a trace file: user_dir, file_name, line_no, line."""
    return _read(spark, root, "trace_lines", schemas.TRACE_LINES)


def interaction_writes(spark: SparkSession, root: str) -> DataFrame:
    """Every write made to the keyed interaction store, with its write order."""
    return _read(spark, root, "interaction_writes", schemas.INTERACTION_WRITES)


def report_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON bodies posted by devices, in arrival order."""
    return _read(spark, root, "report_bodies", schemas.REPORT_BODIES)


def gazetteer_lines(spark: SparkSession, root: str) -> DataFrame:
    """The city gazetteer, one raw tab-separated line per row."""
    return _read(spark, root, "gazetteer_lines", schemas.GAZETTEER_LINES)


def border_files(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON border files, one file body per row."""
    return _read(spark, root, "border_files", schemas.BORDER_FILES)
