"""Incremental upserts of streamed reports into the interaction store.

The store is append-only: the existing write history plus one folder of
accepted reports per micro-batch.  All of them are kept apart by the week of
their time stamp, which is part of the key, so a batch reads the weeks of its own
reports and not the whole history; each key whose winner changes yields a
retraction of the old row (sign -1) and an insertion of the new one
(sign +1).  Reports are maintained from those signed rows as mergeable
aggregates (row count, sum and count of durations, NaN and infinity
counts), so no batch rescans the whole store's aggregates.

Sums are exact.  Durations of one magnitude (``scale``) are added up as whole
multiples of the smallest part that any of them can have, so a replaced value
leaves no trace in the mean, however large it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.operators import store
from geotally.schemas import INTERACTION_COLUMNS

KEY = store.KEY
VALUES = store.VALUES
AGG_FIELDS = ["n_rows", "n_val", "part", "n_nan", "n_pinf", "n_ninf"]
# Powers of two that one scale covers; a double has 53 significant bits.
SCALE_BITS, DOUBLE_BITS = 8, 53
SMALLEST_SCALE = -120
WEEK_S = 7 * 86400
# Time stamps beyond this week, before 1970 or not a number share one folder.
LAST_WEEK = 10_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def report_writes(accepted: DataFrame) -> DataFrame:
    """Accepted reports as store writes ordered after store writes of equal time."""
    return accepted.select(
        *INTERACTION_COLUMNS,
        store.write_order_key(F.col("received_at"), 2, F.col("report_id")).alias("_order"),
    )


def week(time_stamp: Column) -> Column:
    """The week that a key's time stamp falls in, counted from 1970."""
    inside = (time_stamp >= 0) & (time_stamp < LAST_WEEK * WEEK_S)
    return F.when(inside, F.floor(time_stamp / WEEK_S)).otherwise(LAST_WEEK).cast("int")


def _winners(writes: DataFrame) -> DataFrame:
    """Latest write per key, keeping its order."""
    return writes.groupBy(*KEY).agg(
        *[F.max_by(v, F.col("_order")).alias(v) for v in VALUES],
        F.max("_order").alias("_order"))


def signed_changes(history: DataFrame, batch_writes: DataFrame) -> DataFrame:
    """Signed rows (-1 old winner, +1 new winner) for keys whose winner changes.

    ``history`` and ``batch_writes`` both carry the interaction columns and
    ``_order``.  Only history rows of keys present in the batch are compared.
    """
    new = _winners(batch_writes)
    old = _winners(history.join(batch_writes.select(*KEY), KEY, "left_semi"))
    o = old.select(*KEY, *[F.col(v).alias(f"o_{v}") for v in VALUES],
                   F.col("_order").alias("o_order"))
    both = new.join(o, KEY, "left")
    changed = both.filter(F.col("o_order").isNull() | (F.col("_order") > F.col("o_order")))
    plus = changed.select(*KEY, *VALUES, F.lit(1).alias("sign"))
    minus = changed.filter(F.col("o_order").isNotNull()).select(
        *KEY, *[F.col(f"o_{v}").alias(v) for v in VALUES], F.lit(-1).alias("sign"))
    return plus.unionByName(minus)


def _unit(scale: Column) -> Column:
    """The smallest part that a double of this scale can have, a power of two."""
    return F.pow(F.lit(2.0), scale * SCALE_BITS - DOUBLE_BITS)


def signed_aggregate(rows: DataFrame, group: list[str]) -> DataFrame:
    """Mergeable duration aggregates of signed rows, per group and scale."""
    d = F.col("duration")
    sign = F.col("sign")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    scale = F.greatest(F.floor(F.log2(F.abs(d)) / SCALE_BITS).cast("int"), F.lit(SMALLEST_SCALE))
    rows = rows.withColumn("scale", F.when(finite, F.when(d == 0, F.lit(0)).otherwise(scale)))
    part = (d / _unit(F.col("scale"))).cast("long") * sign

    def signed_count(cond):
        return F.sum(F.when(cond, sign).otherwise(F.lit(0))).cast("long")

    return rows.groupBy(*group, "scale").agg(
        F.sum(sign).cast("long").alias("n_rows"),
        signed_count(d.isNotNull()).alias("n_val"),
        F.coalesce(F.sum(F.when(finite, part).cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)")
        .alias("part"),
        signed_count(F.isnan(d)).alias("n_nan"),
        signed_count(d == F.lit(float("inf"))).alias("n_pinf"),
        signed_count(d == F.lit(float("-inf"))).alias("n_ninf"),
    )


def tidy_aggregate(agg: DataFrame, group: list[str]) -> DataFrame:
    """Drop groups and scales left with no rows and fix the field types."""
    return agg.filter(F.col("n_rows") > 0).select(
        *group, "scale",
        *[F.col(f).cast("decimal(38,0)" if f == "part" else "long").alias(f) for f in AGG_FIELDS])


def merge_aggregates(prev: DataFrame, delta: DataFrame, group: list[str]) -> DataFrame:
    """Add two aggregate tables; groups left with no rows disappear."""
    both = prev.unionByName(delta)
    return tidy_aggregate(
        both.groupBy(*group, "scale").agg(*[F.sum(f).alias(f) for f in AGG_FIELDS]), group)


def mean_duration(agg: DataFrame, group: list[str]) -> DataFrame:
    """n_rows and avg_duration of each group: the mean over non-null durations
    (NaN propagates)."""
    agg = agg.groupBy(*group).agg(
        F.sum(F.col("part").cast("double") * _unit(F.coalesce("scale", F.lit(0)))).alias("s"),
        *[F.sum(f).alias(f) for f in AGG_FIELDS if f != "part"])
    nan = (F.col("n_nan") > 0) | ((F.col("n_pinf") > 0) & (F.col("n_ninf") > 0))
    avg = (
        F.when(F.col("n_val") == 0, F.lit(None).cast("double"))
        .when(nan, F.lit(float("nan")))
        .when(F.col("n_pinf") > 0, F.lit(float("inf")))
        .when(F.col("n_ninf") > 0, F.lit(float("-inf")))
        .otherwise(F.col("s") / F.col("n_val"))
    )
    return agg.select(*group, "n_rows", avg.alias("avg_duration"))


class LiveStore:
    """Folder layout and per-batch upsert of one streaming store.

    ``base`` holds ``history`` (the store's writes when the stream first ran, by
    week), ``reports/batch=<n>`` (accepted reports of batch ``n``),
    ``changes/batch=<n>`` (rows that they added and replaced) and ``agg/batch=<n>``
    (the maintained aggregate after batch ``n``).
    """

    def __init__(self, spark: SparkSession, base: str, store_writes: DataFrame):
        self.spark = spark
        self.base = base.rstrip("/")
        self.store_writes = store_writes
        self.last_batch: int | None = None

    @property
    def reports_dir(self) -> str:
        return f"{self.base}/reports"

    @property
    def agg_dir(self) -> str:
        return f"{self.base}/agg"

    def _write(self, writes: DataFrame, path: str) -> None:
        # Rebalanced, so that a week gets as many files as its size needs.
        by_week = writes.withColumn("week", week(F.col("time_stamp"))).hint("rebalance", "week")
        by_week.write.mode("overwrite").partitionBy("week").parquet(path)

    def _read(self, path: str, *folders: str) -> DataFrame:
        # The schema is given: a batch without accepted reports leaves no file.
        schema = T.StructType([*self.store_writes.schema, *(T.StructField(f, T.IntegerType()) for f in folders)])
        return self.spark.read.schema(schema).parquet(path)

    def history_before(self, batch_id: int, weeks: list[int]) -> DataFrame:
        """Writes to the given weeks before a batch."""
        path = f"{self.base}/history"
        if not path_exists(self.spark, path + "/_SUCCESS"):
            self._write(self.store_writes, path)
        history = self._read(path, "week").where(F.col("week").isin(weeks))
        if batch_id > 0:
            earlier = self._read(self.reports_dir, "batch", "week").where(
                (F.col("batch") < batch_id) & F.col("week").isin(weeks))
            history = history.unionByName(earlier.drop("batch"))
        return history.drop("week")

    def apply(self, accepted: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's reports and return its signed changes."""
        path = f"{self.reports_dir}/batch={batch_id}"
        self._write(report_writes(accepted), path)
        batch_writes = self._read(path, "week")
        weeks = [r.week for r in batch_writes.select("week").distinct().collect()]
        changes = f"{self.base}/changes/batch={batch_id}"
        signed_changes(self.history_before(batch_id, weeks), batch_writes).write.mode("overwrite").parquet(changes)
        return self.spark.read.parquet(changes)

    def all_writes(self) -> DataFrame:
        """The store's writes and all reports that were streamed in."""
        if not path_exists(self.spark, self.reports_dir):
            return self.store_writes
        return self.store_writes.unionByName(self._read(self.reports_dir, "batch", "week").drop("batch", "week"))

    def previous_aggregate(self, batch_id: int, initial) -> DataFrame:
        if batch_id == 0:
            return initial()
        return self.spark.read.parquet(f"{self.agg_dir}/batch={batch_id - 1}")

    def save_aggregate(self, agg: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.agg_dir}/batch={batch_id}"
        agg.write.mode("overwrite").parquet(path)
        self.last_batch = batch_id
        return self.spark.read.parquet(path)

    def final_aggregate(self, initial) -> DataFrame:
        """The aggregate after the last batch (the initial one if none ran)."""
        if not path_exists(self.spark, self.agg_dir):
            return initial()
        df = self.spark.read.parquet(self.agg_dir)
        last = df.agg(F.max("batch")).first()[0]
        return df.filter(F.col("batch") == F.lit(last)).drop("batch")
