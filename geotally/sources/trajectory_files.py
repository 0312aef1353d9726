"""Readers for raw trace and gazetteer files on a file system.

A trace collection is laid out as ``<root>/<user>/Trajectory/<file>``.  Each
file is read whole (trace files are one recording each, so a file is a
bounded unit of work) and split into numbered lines, giving the same shape
as the ``trace_lines`` table: user_dir, file_name, line_no, line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _numbered_lines(df: DataFrame) -> DataFrame:
    """Explode whole-file text into (file_path, line_no, line).

    Lines end at ``\\n``; a carriage return before it stays part of the line,
    and a final newline does not start an empty last line.
    """
    body = F.col("value")
    trimmed = F.when(body.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")
                     ).otherwise(body)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.posexplode(F.split(trimmed, "\n", -1)).alias("pos", "line"),
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_trace_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every trace file under ``root`` as user_dir, file_name,
    line_no, line.  Hidden users and files are kept here; the trace jobs skip
    them, as they do for the table form."""
    raw = spark.read.text(f"{root.rstrip('/')}/*/Trajectory/*", wholetext=True)
    lines = _numbered_lines(raw)
    # The metadata path is a URI: decode it, keeping a literal "+" as is.
    path = F.try_url_decode(F.regexp_replace("file_path", r"\+", "%2B"))
    parts = F.split(path, "/")
    return lines.select(
        F.element_at(parts, -3).alias("user_dir"),
        F.element_at(parts, -1).alias("file_name"),
        "line_no", "line",
    )


def read_gazetteer_file(spark: SparkSession, path: str) -> DataFrame:
    """A gazetteer text file as line_no, line (1-based, in file order)."""
    raw = spark.read.text(path, wholetext=True)
    return _numbered_lines(raw).select(F.col("line_no").cast("long"), "line")
