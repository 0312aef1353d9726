"""Trace lines to GPS points.

A trace file has six preamble lines, then one fix per line:
``latitude,longitude,0,altitude_ft,days_since_1899-12-30,date,time``.
Users and files whose name starts with ``.`` are hidden and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.scalars import epoch_seconds, is_decimal, rtrim_space

PREAMBLE_LINES = 6
#: So many neighbouring lines of a file are parsed by one task.
STRETCH_LINES = 10_000


def scan_trajectories(trace_lines: DataFrame, skip: int = PREAMBLE_LINES,
                      keep_empty: bool = False) -> DataFrame:
    """Data lines of every visible trace file: user_id, file_name, line_no, line.

    Hidden users and files are skipped, and so are the first ``skip`` lines of
    each file.  Lines are not parsed; empty lines are dropped unless
    ``keep_empty``.
    """
    visible = (
        ~F.col("user_dir").startswith(".") & ~F.col("file_name").startswith(".")
        & (F.col("line_no") > skip)
    )
    out = trace_lines.filter(visible)
    if not keep_empty:
        out = out.filter(F.col("line") != "")
    return out.select(
        F.col("user_dir").alias("user_id"), "file_name", "line_no", "line",
    )


def classify_lines(trace_lines: DataFrame) -> DataFrame:
    """Every considered line with its parsed fields and the first failing check.

    The parsed row is built once as a struct and unpacked with ``inline``:
    a later filter on the outcome then cannot be pushed beneath the parse,
    which would make Catalyst evaluate the split and the timestamp parse
    again inside the filter condition.

    Lines are first dealt to all tasks in stretches, since a few large files would
    else keep a few tasks busy.
    """
    lines = scan_trajectories(trace_lines, keep_empty=True).repartition(
        "user_id", "file_name", F.floor(F.col("line_no") / STRETCH_LINES))
    fields = F.split(F.col("line"), ",", -1)
    parsed = lines.select(
        "user_id", "file_name", "line_no", "line",
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("_lat"),
        F.get(fields, 1).alias("_lon"),
        F.get(fields, 5).alias("date"),
        rtrim_space(F.get(fields, 6)).alias("time"),
    )
    epoch = epoch_seconds(F.col("date"), F.col("time"))
    row = F.struct(
        F.col("user_id"), F.col("file_name"), F.col("line_no"), F.col("line"),
        F.col("_lat").try_cast("double").alias("latitude"),
        F.col("_lon").try_cast("double").alias("longitude"),
        F.col("date"), F.col("time"), epoch.alias("epoch_s"),
        F.when(F.col("_n") < 7, F.lit("fields"))
        .when(~(is_decimal(F.col("_lat")) & is_decimal(F.col("_lon"))), F.lit("coordinates"))
        .when(epoch.isNull(), F.lit("time"))
        .alias("reason"),
    )
    return parsed.select(F.inline(F.array(row)))


def points_of(classified: DataFrame) -> DataFrame:
    """The points among classified lines (see :func:`classify_lines`)."""
    return classified.filter(F.col("reason").isNull()).select(
        "user_id", "file_name", "line_no", "latitude", "longitude", "date", "time",
        "epoch_s",
    )


def rejects_of(classified: DataFrame) -> DataFrame:
    """The quarantined lines among classified lines, with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "user_id", "file_name", "line_no", "line", "reason",
    )


def extract_points(trace_lines: DataFrame) -> DataFrame:
    """Typed GPS points, one per parseable data line.

    Columns: user_id (the user directory, leading zeros kept), file_name,
    line_no, latitude, longitude, date, time (right-trimmed), epoch_s.
    """
    return points_of(classify_lines(trace_lines))


def trace_line_rejects(trace_lines: DataFrame) -> DataFrame:
    """Quarantine: considered data lines that give no point, with the first failing check.

    Reasons are ``fields`` (fewer than 7 comma fields), ``coordinates``
    (latitude or longitude not a decimal number) and ``time`` (no valid
    date and time).
    """
    return rejects_of(classify_lines(trace_lines))


def time_reversals(points: DataFrame) -> DataFrame:
    """Points whose time steps back from the previous point of the same file.

    The window is one trace file, so a hot user is spread over all of its
    files.  Equal times are not reversals.
    """
    w = Window.partitionBy("user_id", "file_name").orderBy("line_no")
    prev = points.select(
        "user_id", "file_name", "line_no", "epoch_s",
        F.lag("epoch_s").over(w).alias("prev_epoch_s"),
    )
    return prev.filter(F.col("epoch_s") < F.col("prev_epoch_s")).select(
        "user_id", "file_name", "line_no", "epoch_s", "prev_epoch_s",
        (F.col("epoch_s") - F.col("prev_epoch_s")).alias("step_s"),
    )
