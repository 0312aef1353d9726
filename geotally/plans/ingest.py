"""Jobs over posted reports: validation, streaming ingest and the live store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import cities as city_ops
from geotally.operators import maps, reports, store, validation
from geotally.operators.nearest import nearest_city as assign_nearest_city
from geotally.operators.ranking import positions
from geotally.plans.analytics import user_record
from geotally.plans.traces import trace_interactions
from geotally.schemas import INTERACTION_COLUMNS
from geotally.session import run_dir, table_path, work_dir
from geotally.sources import files, tables
from geotally.streaming import history
from geotally.streaming import ingest as stream_ingest
from geotally.streaming.live_store import (
    LiveStore, mean_duration, merge_aggregates, report_writes, signed_aggregate,
    tidy_aggregate)

CITY_GROUP = ["city_name", "city_country", "city_latitude", "city_longitude"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else work_dir(spark, name)


def _source(root: str) -> str:
    return table_path(root, "report_bodies")


# --- batch validation ------------------------------------------------------

def validate_reports_batch(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every report of the backlog: report_id, is_valid, reason."""
    parsed = validation.parse_reports(tables.report_bodies(spark, root))
    return parsed.select("report_id", "is_valid", "reason")


def accepted_batch(spark: SparkSession, root: str) -> DataFrame:
    """Accepted reports of the whole backlog, normalized (batch path)."""
    return validation.accepted_reports(
        validation.parse_reports(tables.report_bodies(spark, root)))


def merged_store(spark: SparkSession, root: str) -> DataFrame:
    """Store writes and accepted reports resolved by key: latest time wins, a
    report wins over a store write of equal time, then the higher id."""
    writes = store.writes_with_order(tables.interaction_writes(spark, root))
    return store.merge_sources(writes, report_writes(accepted_batch(spark, root)))


def merge_reports_into_store(spark: SparkSession, root: str, out_dir: str | None = None
                             ) -> DataFrame:
    """The store after upserting every accepted report; written as a table.

    Applying the same reports again yields the same rows: resolution depends
    only on each write's time and id.
    """
    path = _out(spark, out_dir, "merged_store")
    return files.materialize(spark, merged_store(spark, root), run_dir(path))


# --- streaming ingest --------------------------------------------------------

def _ingested(spark: SparkSession, root: str, out_dir: str | None) -> DataFrame:
    path = _out(spark, out_dir, "ingest")
    stream_ingest.ingest_reports(spark, _source(root), path + "/sink", path + "/checkpoint")
    return stream_ingest.read_ingested(spark, path + "/sink")


def ingest_reports(spark: SparkSession, root: str, out_dir: str | None = None
                   ) -> DataFrame:
    """Stream the reports in: accepted rows (normalized) land in the sink's
    ``is_valid=true`` part, rejects with their reason in ``is_valid=false``;
    the accepted rows are then upserted into the interaction store."""
    path = _out(spark, out_dir, "ingest_reports")
    sink = _ingested(spark, root, path)
    accepted = sink.filter(F.col("is_valid"))
    writes = store.writes_with_order(tables.interaction_writes(spark, root))
    files.write_table(store.merge_sources(writes, report_writes(accepted)), run_dir(path + "/store"))
    return accepted.select("report_id", "user_id", "time_stamp", "duration", "latitude",
                           "longitude")


def report_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reports the stream rejected, with the body and first failing check."""
    sink = _ingested(spark, root, out_dir)
    return sink.filter(~F.col("is_valid")).select("report_id", "body", "reason")


def report_acknowledgements(spark: SparkSession, root: str, out_dir: str | None = None
                            ) -> DataFrame:
    """The acknowledgement document of every accepted report."""
    sink = _ingested(spark, root, out_dir)
    return sink.filter(F.col("is_valid")).select("report_id", "ack")


def reject_counts_by_reason(spark: SparkSession, root: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Rejected reports per reason, counted by a stateful streaming aggregate."""
    path = _out(spark, out_dir, "reject_counts")
    stream_ingest.reject_counts_stream(spark, _source(root), path + "/counts",
                                       path + "/checkpoint")
    return stream_ingest.latest_batch(spark, path + "/counts").select("reason", "num_reports")


# --- the full store ----------------------------------------------------------

def full_store_state(spark: SparkSession, root: str, salt: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Store writes, accepted reports and bulk-loaded trace sessions, resolved
    by key; a trace session only fills keys the other two lack.  Written as a
    table."""
    path = _out(spark, out_dir, "full_store")
    writes = store.writes_with_order(tables.interaction_writes(spark, root))
    reps = report_writes(accepted_batch(spark, root))
    # Trace sessions rank below every dated write: they only fill missing keys.
    trace = trace_interactions(spark, root, salt).select(
        *INTERACTION_COLUMNS,
        store.write_order_key(F.lit(None).cast("timestamp"), 0, F.lit(0)).alias("_order"))
    return files.materialize(spark, store.merge_sources(writes, reps, trace), run_dir(path))


def full_store_top_cities(spark: SparkSession, root: str, salt: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """The city ranking over the full store; written as a sorted CSV."""
    path = run_dir(_out(spark, out_dir, "full_store_top_cities"))
    full = full_store_state(spark, root, salt, path)
    cities = city_ops.prepare_cities(tables.gazetteer_lines(spark, root))
    ranked = files.materialize(spark, reports.top_cities(assign_nearest_city(full, cities)),
                               path + "/table")
    files.write_csv(ranked.orderBy("position").select(
        "name", "country", "latitude", "longitude", "num_interactions"), path + "/report")
    return ranked


def full_store_user_averages(spark: SparkSession, root: str, salt: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Mean duration per user of the full store; written as text records."""
    path = run_dir(_out(spark, out_dir, "full_store_users"))
    full = full_store_state(spark, root, salt, path)
    table = files.materialize(spark, reports.user_duration_report(full), path + "/table")
    files.write_text(table.select(user_record().alias("record")), "record", path + "/records")
    return table


# --- live reports over the stream -----------------------------------------------

def _city_aggregate(rows: DataFrame, cities: DataFrame, places: DataFrame | None = None) -> DataFrame:
    enriched = assign_nearest_city(rows, cities, places=places).filter(F.col("city_name").isNotNull())
    return signed_aggregate(enriched, CITY_GROUP)


def _user_aggregate(rows: DataFrame) -> DataFrame:
    return signed_aggregate(rows, ["user_id"])


def _ranked_cities(agg: DataFrame) -> DataFrame:
    counts = mean_duration(agg, CITY_GROUP).select(
        F.col("city_name").alias("name"), F.col("city_country").alias("country"),
        F.col("city_latitude").alias("latitude"), F.col("city_longitude").alias("longitude"),
        F.col("n_rows").alias("num_interactions"))
    return reports.rank_by_count(counts).select(
        "name", "country", "latitude", "longitude", "num_interactions", "position")


def _city_durations(agg: DataFrame, min_count_exclusive: int = 2) -> DataFrame:
    kept = mean_duration(agg, CITY_GROUP).filter(F.col("n_rows") > min_count_exclusive).select(
        F.col("city_name").alias("name"), F.col("city_country").alias("country"),
        "avg_duration", F.col("n_rows").alias("num_interactions"))
    return positions(kept, [F.col("country"), F.col("name")]).select(
        "name", "country", "avg_duration", "num_interactions", "position")


def _live_store(spark: SparkSession, root: str, path: str) -> LiveStore:
    writes = store.writes_with_order(tables.interaction_writes(spark, root))
    return LiveStore(spark, path + "/state", writes)


def _live(spark: SparkSession, root: str, path: str, kind: str,
          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the report stream, maintaining one aggregate (``city`` or ``user``)
    batch by batch, and return the aggregate after the last batch.

    Each batch ``n`` writes its reports to ``<name>/batch=<n>``: ``report`` (the
    city ranking, or the users' means), for cities also ``durations`` and
    ``markers``, and the reports that it turned down to ``rejects``.
    """
    live = _live_store(spark, root, path)
    cities = None
    if kind == "city":
        cities = files.materialize(
            spark, city_ops.prepare_cities(tables.gazetteer_lines(spark, root)),
            run_dir(path + "/cities"))

    def aggregate(rows: DataFrame, places: DataFrame | None = None) -> DataFrame:
        return _city_aggregate(rows, cities, places) if kind == "city" else _user_aggregate(rows)

    group = CITY_GROUP if kind == "city" else ["user_id"]

    def initial() -> DataFrame:
        writes = tables.interaction_writes(spark, root)
        # The writes hold all places of the store, so it is resolved only once.
        current = store.current_interactions(writes).withColumn("sign", F.lit(1))
        return tidy_aggregate(aggregate(current, writes), group)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Written first: both accepted and rejected reports are taken from it.
        batch = files.materialize(spark, batch, work_dir(spark, "verdicts"))
        accepted = validation.accepted_reports(batch)
        delta = aggregate(live.apply(accepted, batch_id))
        agg = live.save_aggregate(
            merge_aggregates(live.previous_aggregate(batch_id, initial), delta, group),
            batch_id)

        def publish(table: DataFrame, name: str) -> DataFrame:
            folder = f"{path}/{name}/batch={batch_id}"
            table.write.mode("overwrite").parquet(folder)
            return spark.read.parquet(folder)

        publish(batch.filter("not is_valid").select("report_id", "body", "reason"), "rejects")
        if kind == "city":
            ranked = publish(_ranked_cities(agg), "report")
            publish(_city_durations(agg), "durations")
            publish(maps.map_markers(ranked, "world"), "markers")
        else:
            publish(mean_duration(agg, group), "report")

    stream_ingest.run_upsert_stream(spark, _source(root), path + "/checkpoint", on_batch,
                                    max_files_per_trigger)
    return live.final_aggregate(initial)


def stream_top_cities(spark: SparkSession, root: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The ranked city report, kept current while reports stream into the store."""
    path = _out(spark, out_dir, "stream_top_cities")
    return _ranked_cities(_live(spark, root, path, "city", max_files_per_trigger))


def stream_city_durations(spark: SparkSession, root: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-city mean duration report, kept current while reports stream in."""
    path = _out(spark, out_dir, "stream_city_durations")
    return _city_durations(_live(spark, root, path, "city", max_files_per_trigger))


def stream_user_averages(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user mean durations, kept current while reports stream in; a
    replaced value leaves the mean."""
    path = _out(spark, out_dir, "stream_user_averages")
    agg = _live(spark, root, path, "user", max_files_per_trigger)
    return mean_duration(agg, ["user_id"]).select("user_id", "avg_duration")


def stream_map_markers_world(spark: SparkSession, root: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The world map's ten markers from the streamed city report."""
    path = _out(spark, out_dir, "stream_markers_world")
    agg = _live(spark, root, path, "city", max_files_per_trigger)
    ranked = files.materialize(spark, _ranked_cities(agg), run_dir(path + "/ranked"))
    markers = maps.map_markers(ranked, "world")
    files.write_table(markers, run_dir(path + "/markers"))
    return markers


def stream_report_history(spark: SparkSession, root: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """City counts, positions and mean durations as they stood at each month's end.

    One stream keeps the current ranking, duration report and map markers written
    while it runs; it resumes in the same ``out_dir``.  The history covers every
    month with a write or an accepted report.
    """
    path = _out(spark, out_dir, "stream_report_history")
    _live(spark, root, path, "city", max_files_per_trigger)
    versions = files.materialize(
        spark, history.monthly_versions(_live_store(spark, root, path).all_writes()), run_dir(path + "/versions"))
    cities = city_ops.prepare_cities(tables.gazetteer_lines(spark, root))
    placed = assign_nearest_city(versions, cities).filter("city_name is not null")
    counts = history.monthly_aggregates(placed, CITY_GROUP, history.months(versions))
    return reports.rank_by_count(counts.select(
        "month", F.col("city_name").alias("name"), F.col("city_country").alias("country"),
        F.col("n_rows").alias("num_interactions"),
        F.when(F.col("n_rows") > 2, F.col("avg_duration")).alias("avg_duration")), within=["month"]).select(
        "month", "name", "country", "num_interactions", "position", "avg_duration")


def stream_interaction_cities(spark: SparkSession, root: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each accepted report enriched with its nearest city as it streams in.

    Each batch appends its rows to ``rows/batch=<id>`` (replaced if the batch
    is replayed), so a restart neither loses nor repeats a report.
    """
    path = _out(spark, out_dir, "stream_interaction_cities")
    cities = files.materialize(
        spark, city_ops.prepare_cities(tables.gazetteer_lines(spark, root)),
        run_dir(path + "/cities"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Written first: the search reads its points more than once.
        accepted = files.materialize(spark, validation.accepted_reports(batch), work_dir(spark, "accepted"))
        enriched = assign_nearest_city(accepted, cities).select(
            "report_id", "user_id", "time_stamp", "duration", "city_name", "city_country")
        enriched.write.mode("overwrite").parquet(f"{path}/rows/batch={batch_id}")

    stream_ingest.run_upsert_stream(spark, _source(root), path + "/checkpoint", on_batch,
                                    max_files_per_trigger)
    return spark.read.parquet(path + "/rows").drop("batch")
