"""Usage of the service over time and between cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import work_dir

# First and last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def week_number(seconds: Column) -> Column:
    """Weeks from Monday 1969-12-29 to an instant in UTC, null outside the years 1 to 9999."""
    days = F.floor(seconds / 86_400)
    return F.when((seconds >= FIRST_SECOND) & (seconds < LAST_SECOND + 1),
                  F.floor((days + 3) / 7).cast("int"))


def weekly_retention(interactions: DataFrame) -> DataFrame:
    """Of the users first active in a week, how many are active in each later one:
    cohort_week (its Monday), weeks_later, cohort_size and active_users.

    Each user's weeks form a set that is merged before the shuffle, so a user
    with most rows costs as little as any other.  Rows whose time_stamp is no
    instant of the years 1 to 9999 are skipped.
    """
    active = interactions.select("user_id", week_number(F.col("time_stamp")).alias("week")).filter(
        "week is not null")
    users = active.groupBy("user_id").agg(F.collect_set("week").alias("weeks")).withColumn(
        "first", F.array_min("weeks"))
    counts = users.select("first", F.explode("weeks").alias("week")).groupBy("first", "week").agg(
        F.count("week").alias("active_users"))
    size = F.max(F.when(F.col("week") == F.col("first"), F.col("active_users")))
    return counts.select(
        F.date_from_unix_date(F.col("first") * 7 - 3).alias("cohort_week"),
        (F.col("week") - F.col("first")).alias("weeks_later"),
        size.over(Window.partitionBy("first")).alias("cohort_size"), "active_users")


def with_previous(rows: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``value`` of the row before in the same group as ``name``, null for the first.

    No task holds a whole group.  Rows are dealt out in ranges of (group, order),
    which must be unique; each range looks back within itself, and its first row
    takes the last value of the range before, carried in a table with one row for
    each group and range.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "ranges")
    # Ranges come from a sample, so rows are read twice: written first, they are worked out once.
    rows.write.parquet(path + "/rows")
    spark.read.schema(rows.schema).parquet(path + "/rows").repartitionByRange(group, order).withColumn(
        "_range", F.spark_partition_id()).write.parquet(path + "/ranged")
    ranged = spark.read.parquet(path + "/ranged")
    carried = ranged.groupBy(group, "_range").agg(F.max_by(value, order).alias("_last")).withColumn(
        "_carried", F.lag("_last").over(Window.partitionBy(group).orderBy("_range"))).filter(
        "_carried is not null").select(group, "_range", "_carried")
    local = Window.partitionBy(group, "_range").orderBy(order)
    return ranged.withColumn("_before", F.lag(value).over(local)).join(
        carried, [group, "_range"], "left").withColumn(
        name, F.coalesce("_before", F.when(F.row_number().over(local) == 1, F.col("_carried")))).drop(
        "_range", "_before", "_carried")


def city_flows(enriched: DataFrame) -> DataFrame:
    """Moves between cities: from_name, from_country, to_name, to_country, num_moves
    and num_users.

    A move is a row whose city differs from that of the same user's row before.
    Rows without a city are skipped, so that their neighbours follow each other.
    """
    rows = enriched.filter("city_name is not null").select(
        "user_id", "time_stamp", F.struct(F.col("city_name").alias("name"),
                                          F.col("city_country").alias("country")).alias("city"))
    moves = with_previous(rows, "user_id", "time_stamp", "city", "before").filter(
        "before is not null and not (before <=> city)")
    return (moves.groupBy("before", "city", "user_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("before", "city").agg(F.sum("n").alias("num_moves"), F.count("user_id").alias("num_users"))
            .select(F.col("before.name").alias("from_name"), F.col("before.country").alias("from_country"),
                    F.col("city.name").alias("to_name"), F.col("city.country").alias("to_country"),
                    "num_moves", "num_users"))
