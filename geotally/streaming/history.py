"""Reports as they stood at the end of earlier months.

The latest write of a key in a month holds from that month on until a later month
rewrites it.  Such an interval counts as one row more when it begins and one less
when it ends, so all months follow from running totals over these changes, and no
row is repeated for each month in which it held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators import store
from geotally.streaming.live_store import AGG_FIELDS, mean_duration, signed_aggregate


def monthly_versions(writes: DataFrame) -> DataFrame:
    """Per key and month with a write, the values at the month's end: the
    interaction columns, month (its first day) and until, the month of the next
    write, or null.  ``writes`` carries the interaction columns and ``_order``."""
    month = F.trunc(store.write_day(F.col("_order")), "month")
    last = writes.withColumn("month", month).groupBy(*store.KEY, "month").agg(
        *[F.max_by(v, "_order").alias(v) for v in store.VALUES])
    return last.withColumn("until", F.lead("month").over(Window.partitionBy(*store.KEY).orderBy("month")))


def months(versions: DataFrame) -> list:
    """All months with a write, in order."""
    return [r.month for r in versions.select("month").distinct().orderBy("month").collect()]


def monthly_aggregates(versions: DataFrame, group: list[str], every_month: list) -> DataFrame:
    """Rows and mean duration of each group at the end of every month: the group,
    month, n_rows and avg_duration; groups without rows are absent."""
    begins = versions.withColumn("sign", F.lit(1))
    ends = versions.filter("until is not null").withColumn("month", F.col("until")).withColumn(
        "sign", F.lit(-1))
    changes = signed_aggregate(begins.unionByName(ends), [*group, "month"])
    order = Window.partitionBy(*group, "scale").orderBy("month")
    totals = changes.select(*group, "scale", "month", F.lead("month").over(order).alias("next"),
                            *[F.sum(f).over(order).alias(f) for f in AGG_FIELDS]).filter("n_rows > 0")
    held = F.filter(F.array(*map(F.lit, every_month)), lambda x: (x >= F.col("month")) & (
        F.col("next").isNull() | (x < F.col("next"))))
    held = totals.withColumn("month", F.explode(held))
    return mean_duration(held, [*group, "month"])
