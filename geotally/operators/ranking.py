"""Ordered positions without funnelling a table into one task.

``row_number()`` over a window with no partition moves every row to a single
partition.  Here the table is range-partitioned by the sort key instead; each
partition numbers its own rows and adds the row count of the partitions
before it, taken from a one-row-per-partition side table.  The partitioned
table is written once and read for both: range bounds come from a sample and
may differ between two runs of the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import work_dir


def positions(df: DataFrame, order: list[Column], name: str = "position",
              within: list[str] | None = None) -> DataFrame:
    """Add ``name``: 1..n in ``order`` (restarting for each value of ``within``).

    ``order`` must be a total order within each group, so the numbering is
    deterministic.
    """
    within = within or []
    keys = [F.col(c) for c in within] + list(order)
    path = work_dir(df.sparkSession, "ranked")
    df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    counts = ranged.groupBy(*within, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *within, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*within, "_pid").orderBy(*order)
    numbered = ranged.withColumn("_rn", F.row_number().over(local))
    return numbered.join(F.broadcast(offsets), [*within, "_pid"]).withColumn(
        name, (F.col("_off") + F.col("_rn")).cast("int")
    ).drop("_pid", "_rn", "_off", "_n")
