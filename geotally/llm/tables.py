"""Small tables from values, intermediate tables in the shared folder, and
connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A short table whose values are part of the plan."""
    values = [F.struct(*[F.lit(x).alias(n) for x, n in zip(row, names)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*values)))


def stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that later steps neither repeat its
    work nor depend on the executors that did it."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest node that every node of ``links`` (a, b) can reach.

    Returns node and component for all nodes but those that are the smallest
    of their component. Links turn into stars around smallest nodes in a
    number of steps that grows with the logarithm of the longest path. Self
    links and repeated links have no effect.
    """
    links = links.where("a <> b").select("a", "b")
    step = 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        # Every larger neighbour moves to the node's smallest neighbour,
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), f"{folder}/large-{step}")
        # then the smaller neighbours do.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = stored(small.select("e.*").where("a <> b").distinct(), f"{folder}/small-{step}")
        step += 1
        # Done when every node has either one smaller neighbour or only larger ones.
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("b")))
        if ends.groupBy("a").agg(F.min("b").alias("x"), F.max("b").alias("y")).where("x < y").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
