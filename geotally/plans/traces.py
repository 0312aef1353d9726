"""Jobs from raw trace files to points, sessions and pseudonymized interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from geotally.functions.scalars import pseudonym
from geotally.operators import cities as city_ops
from geotally.operators import points as point_ops
from geotally.operators import reports, sessions, store
from geotally.operators.nearest import nearest_city as assign_nearest_city
from geotally.schemas import INTERACTION_COLUMNS, INTERACTIONS_CSV, POINTS_CSV
from geotally.session import pseudonym_salt, work_dir
from geotally.sources import files, tables
from geotally.sources.trajectory_files import read_trace_files

POINT_CSV_COLUMNS = ["user_id", "latitude", "longitude", "date", "time"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else work_dir(spark, name)


def points(spark: SparkSession, root: str) -> DataFrame:
    """Typed GPS points of all visible trace files."""
    return point_ops.extract_points(tables.trace_lines(spark, root))


def city_table(spark: SparkSession, root: str) -> DataFrame:
    return city_ops.prepare_cities(tables.gazetteer_lines(spark, root))


# --- scans and points ------------------------------------------------------

def scan_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of every visible trace file, unparsed."""
    return point_ops.scan_trajectories(tables.trace_lines(spark, root))


def trace_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that give no point, with the reason."""
    return point_ops.trace_line_rejects(tables.trace_lines(spark, root))


def extract_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Trace files to the points table.

    Writes the points table, the quarantine of unparseable lines (with file
    and line number) and the headerless interchange CSV
    ``user_id,latitude,longitude,date,time``.
    """
    path = _out(spark, out_dir, "points")
    return _write_points(spark, tables.trace_lines(spark, root), path)


def _write_points(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Parse once; write the points table, the quarantine and the CSV."""
    classified = point_ops.classify_lines(lines).persist(StorageLevel.DISK_ONLY)
    table = files.materialize(spark, point_ops.points_of(classified), path + "/table")
    files.write_table(point_ops.rejects_of(classified), path + "/rejects")
    files.write_exchange_csv(table.select(*POINT_CSV_COLUMNS), path + "/csv")
    classified.unpersist()
    return table


def extract_points_from_files(spark: SparkSession, trace_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """The points job over a raw collection laid out as
    ``<trace_dir>/<user>/Trajectory/<file>`` instead of the line table."""
    path = _out(spark, out_dir, "points_from_files")
    return _write_points(spark, read_trace_files(spark, trace_dir), path)


def trace_time_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Points whose time steps back from the previous point of their file."""
    return point_ops.time_reversals(points(spark, root))


def points_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Points written as headerless CSV and read back with the declared schema."""
    path = _out(spark, out_dir, "points_csv")
    files.write_exchange_csv(points(spark, root).select(*POINT_CSV_COLUMNS), path)
    return files.read_csv(spark, path, POINTS_CSV).select(*POINT_CSV_COLUMNS)


# --- sessions --------------------------------------------------------------

def sessionize_points(spark: SparkSession, root: str) -> DataFrame:
    """Anchored 300-second sessions in time order; the boundary point is dropped."""
    return sessions.sessionize(points(spark, root)).drop("seq_start")


def sessionize_keep_boundary(spark: SparkSession, root: str) -> DataFrame:
    """Anchored sessions where the boundary point opens the next session."""
    return sessions.sessionize(points(spark, root), drop_boundary=False).drop("seq_start")


def sessionize_file_order(spark: SparkSession, root: str) -> DataFrame:
    """Anchored sessions taken in each user's file order instead of time order."""
    return sessions.sessionize(points(spark, root), order=sessions.FILE_ORDER)


def session_points(spark: SparkSession, root: str) -> DataFrame:
    """Every point tagged with its session's anchor time, or dropped."""
    tagged = sessions.tag_sessions(points(spark, root))
    return tagged.select("user_id", "file_name", "line_no", "epoch_s",
                         F.col("anchor_t").alias("session_start"), "dropped")


def pseudonymize_users(spark: SparkSession, root: str, salt: str | None = None
                       ) -> DataFrame:
    """Raw trace user number to its salted UUID-form pseudonym."""
    users = points(spark, root).select(F.col("user_id").alias("raw_user_id")).distinct()
    return users.withColumn("user_id", pseudonym(F.col("raw_user_id"), salt or pseudonym_salt(spark)))


def trace_interactions(spark: SparkSession, root: str, salt: str | None = None
                       ) -> DataFrame:
    """Sessions as interactions under pseudonymous user ids (no I/O)."""
    sess = sessions.sessionize(points(spark, root))
    return sess.select(pseudonym(F.col("user_id"), salt or pseudonym_salt(spark)).alias("user_id"), "time_stamp",
                       "duration", "latitude", "longitude")


def build_interactions(spark: SparkSession, root: str, salt: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Trace files to pseudonymized interactions, loaded into the store.

    Writes the headerless interchange CSV
    ``user_id,time_stamp,duration,latitude,longitude`` and bulk-loads it into
    an empty store keyed by (user_id, time_stamp), later rows winning.
    """
    path = _out(spark, out_dir, "interactions")
    rows = files.materialize(spark, trace_interactions(spark, root, salt), path + "/table")
    files.write_exchange_csv(rows.select(*INTERACTION_COLUMNS), path + "/csv")
    load_csv_store(spark, path + "/csv", path + "/store")
    return rows


def load_csv_store(spark: SparkSession, csv_path: str, store_path: str) -> DataFrame:
    """Bulk-load interaction CSV into an empty keyed store (later row wins)."""
    loaded = files.read_csv(spark, csv_path, INTERACTIONS_CSV)
    current = store.latest_by_key(loaded, store.KEY, ["_file", "_row"], store.VALUES)
    return files.materialize(spark, current.select(*INTERACTION_COLUMNS), store_path)


def trace_user_durations(spark: SparkSession, root: str) -> DataFrame:
    """Mean session duration and session count per raw trace user."""
    sess = sessions.sessionize(points(spark, root))
    return sess.groupBy("user_id").agg(F.avg("duration").alias("avg_duration"),
                                       F.count(F.lit(1)).alias("num_sessions"))


def session_durations_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Usage trend per raw trace user and UTC day of the session start: number of
    sessions, points kept and total session time (ms)."""
    sess = sessions.sessionize(points(spark, root))
    day = F.date_from_unix_date(F.floor(F.col("time_stamp") / 86400).cast("int"))
    return sess.groupBy("user_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("num_sessions"),
        F.sum("num_points").alias("num_points"),
        F.sum("duration").alias("total_duration"),
    )


def trace_city_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per-city mean session duration straight from trace files and the gazetteer."""
    sess = files.materialize(spark, sessions.sessionize(points(spark, root)).drop("seq_start"),
                             work_dir(spark, "sessions"))
    enriched = assign_nearest_city(sess, city_table(spark, root))
    return reports.city_duration_report(enriched)


def nearest_city_trace_points(spark: SparkSession, root: str) -> DataFrame:
    """Every raw GPS point with its nearest city."""
    pts = files.materialize(
        spark, points(spark, root).select("user_id", "file_name", "line_no", "latitude", "longitude"),
        work_dir(spark, "points"))
    return assign_nearest_city(pts, city_table(spark, root)).select(
        "user_id", "file_name", "line_no", "city_name", "city_country", "distance_sq")


def raw_to_top_cities(spark: SparkSession, root: str, salt: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """End to end: trace files and gazetteer to the ranked city report.

    Writes the points, their quarantine, the interactions (table, CSV and
    keyed store), the city table and its quarantine, and the sorted report.
    """
    path = _out(spark, out_dir, "raw_to_top_cities")
    pts = _write_points(spark, tables.trace_lines(spark, root), path + "/points")

    gaz = tables.gazetteer_lines(spark, root)
    cities = files.materialize(spark, city_ops.prepare_cities(gaz), path + "/cities")
    files.write_table(city_ops.gazetteer_rejects(gaz), path + "/city_rejects")

    sess = sessions.sessionize(pts)
    inter = files.materialize(
        spark, sess.select(pseudonym(F.col("user_id"), salt or pseudonym_salt(spark)).alias("user_id"), "time_stamp",
                           "duration", "latitude", "longitude"), path + "/interactions")
    files.write_csv(inter, path + "/interactions_csv")
    stored = load_csv_store(spark, path + "/interactions_csv", path + "/store")

    ranked = files.materialize(
        spark, reports.top_cities(assign_nearest_city(stored, cities)), path + "/report_table")
    files.write_csv(ranked.orderBy("position").select(
        "name", "country", "latitude", "longitude", "num_interactions"), path + "/report")
    return ranked
