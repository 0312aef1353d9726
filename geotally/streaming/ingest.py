"""Report ingest as Structured Streaming queries.

The posting endpoint becomes a stream over the report table: every
micro-batch is validated and normalized with the same expressions as the
batch path.  Two kinds of query are provided.

* :func:`ingest_reports` writes every report once to a Parquet file sink
  partitioned by validity (accepted rows with their acknowledgement,
  rejected rows with their reason).  The sink's log and the checkpoint make a
  restart neither lose nor repeat a report.
* :func:`run_upsert_stream` drives a ``foreachBatch`` function that upserts
  the accepted reports into the interaction store and maintains a report
  incrementally.  Every output of batch ``n`` goes to a folder named after
  ``n`` and is overwritten if the batch is replayed, so a restart gives the
  same final state.

Neither query uses ``dropDuplicates`` or a watermark: a report of any age is
stored and a resent key overwrites.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally import schemas
from geotally.operators import validation


def stream_glob(path: str) -> str:
    """A glob matching ``path`` whether it is a single file or a folder of parts.

    The file stream source needs a folder or a pattern, not a bare file.
    """
    return f"{path[:-1]}[{path[-1]}]"


def report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """The report table read as a stream with its declared schema."""
    reader = spark.readStream.schema(schemas.REPORT_BODIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def verdicts(stream: DataFrame) -> DataFrame:
    """Validated, normalized reports with their acknowledgement document."""
    parsed = validation.parse_reports(stream)
    ack = validation.acknowledgement(F.col("user_id"), F.col("time_stamp"),
                                     F.col("duration"), F.col("latitude"),
                                     F.col("longitude"))
    return parsed.withColumn("ack", F.when(F.col("is_valid"), ack))


def ingest_reports(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream over everything available, then stop.

    ``sink`` receives ``is_valid=true`` (accepted, normalized, acknowledged)
    and ``is_valid=false`` (rejected, with the body and reason) partitions.
    """
    query = (
        verdicts(report_stream(spark, source, max_files_per_trigger))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("is_valid")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the ingest sink holds (through its log: exactly once)."""
    df = spark.read.parquet(sink)
    return df.withColumn("is_valid", F.col("is_valid").cast("boolean"))


def reject_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Running count of rejected reports per reason, a stateful streaming aggregate.

    Each batch writes the complete counts to ``sink/batch=<id>``; the state
    store in the checkpoint carries the counts across restarts.
    """
    counts = (
        validation.parse_reports(report_stream(spark, source, max_files_per_trigger))
        .filter(~F.col("is_valid"))
        .groupBy("reason").agg(F.count(F.lit(1)).alias("num_reports"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest ``batch=<n>`` folder under ``path``."""
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch")).first()[0]
    return df.filter(F.col("batch") == F.lit(last)).drop("batch")


def run_upsert_stream(spark: SparkSession, source: str, checkpoint: str,
                      on_batch: Callable[[DataFrame, int], None],
                      max_files_per_trigger: int | None = None) -> None:
    """Feed validated report batches to ``on_batch(verdicts, batch_id)`` until
    the available input is consumed.  Acknowledgements are left to the ingest."""
    query = (
        validation.parse_reports(report_stream(spark, source, max_files_per_trigger))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
