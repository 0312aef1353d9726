"""Headerless interchange files, text records and written tables.

CSV follows the usual convention: a value is quoted only when it needs it
(separator, quote or line break), quotes are doubled, and leading or trailing
spaces are kept.  Interchange files, which are made to be loaded again, hold an
empty text as ``""`` and null as an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# What the reader is told to take for null: no text that it could meet.
_NO_TEXT = "\x00null\x00"


def write_exchange_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headerless CSV files that :func:`read_csv` reads back
    exactly, with any kind of line break in a value."""
    def field(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.isNull(), "").when(text.rlike(r'^\z|[",\r\n]'), quoted).otherwise(text)

    df.select(F.concat_ws(",", *map(field, df.columns)).alias("value")).write.text(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as headerless CSV files under ``path`` (column order as given)."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless interchange files by position into ``schema``.

    Multi-line parsing keeps quoted line breaks; each file is then read by
    one task, so writers should produce many moderate files.  Adds
    ``_file`` and ``_row`` (position within the file's partition) so a
    keyed load can let the later row win.
    """
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=_NO_TEXT, lineSep="\n")
        .option("multiLine", "true").option("mode", "FAILFAST")
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_row", F.monotonically_increasing_id())
    )


def write_text(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> str:
    """Write one text line per row from a string column."""
    df.select(column).write.mode(mode).text(path)
    return path


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "record")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write a Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and continue from the written table.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan) and lets several outputs share one computation.
    """
    write_table(df, path)
    return spark.read.parquet(path)
