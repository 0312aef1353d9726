"""Parsing is spread over tasks, however few files hold the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotally.operators import points, validation


@pytest.fixture
def no_merged_partitions(spark):
    """Small partitions stay apart, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def _tasks(table) -> int:
    return table.select(F.spark_partition_id().alias("task")).distinct().count()


def test_reports_of_one_file_are_parsed_by_many_tasks(spark, no_merged_partitions):
    body = '{"user_id": "a", "time_stamp": 1, "duration": 2, "coords": {"latitude": 3, "longitude": 4}}'
    table = spark.range(200).coalesce(1).select(
        F.col("id").alias("report_id"), F.lit("2024-05-01").cast("timestamp").alias("received_at"),
        F.when(F.col("id") % 2 == 0, body).otherwise("{").alias("body"))
    accepted = validation.accepted_reports(validation.parse_reports(table))
    assert _tasks(accepted) > 1
    assert accepted.count() == 100
    # The filter on the verdict stays above the parse, which so runs once.
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("RepartitionByExpression"):]
    assert "parse" not in below.lower()


def test_lines_of_one_file_are_parsed_by_many_tasks(spark, no_merged_partitions):
    lines = spark.range(1, 200_001).coalesce(1).select(
        F.lit("000").alias("user_dir"), F.lit("a.plt").alias("file_name"), F.col("id").cast("int").alias("line_no"),
        F.lit("39.9,116.4,0,82,45561.5,2024-09-26,13:11:43").alias("line"))
    found = points.extract_points(lines)
    assert _tasks(found) > 1
    assert found.count() == 200_000 - points.PREAMBLE_LINES
