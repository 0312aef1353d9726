"""Analytics jobs over the interaction store and the city table.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame.  Jobs that publish a report also write it, under
``out_dir`` when given, otherwise under a fresh folder in the shared
checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.scalars import jvm_double_text, text_or_null
from geotally.operators import cities as city_ops
from geotally.operators import reports
from geotally.operators import store
from geotally.operators.nearest import nearest_city as assign_nearest_city
from geotally.session import work_dir
from geotally.sources import files, tables


def current_store(spark: SparkSession, root: str, values: list[str] | None = None
                  ) -> DataFrame:
    """Current state of the interaction store, last write wins per key."""
    return store.current_interactions(tables.interaction_writes(spark, root), values)


def city_table(spark: SparkSession, root: str) -> DataFrame:
    """The city table built from the gazetteer."""
    return city_ops.prepare_cities(tables.gazetteer_lines(spark, root))


def enriched_store(spark: SparkSession, root: str) -> DataFrame:
    """Current interactions with their nearest city."""
    # Every stored row is one of the writes, so their places are all that occur.
    return assign_nearest_city(current_store(spark, root), city_table(spark, root),
                               places=tables.interaction_writes(spark, root))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else work_dir(spark, name)


# --- store -----------------------------------------------------------------

def current_interactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user_id, time_stamp) with the latest write's values."""
    return current_store(spark, root)


def rewritten_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys written more than once, the winning write and whether values changed."""
    return store.rewritten_keys(tables.interaction_writes(spark, root))


def store_uuid_check(spark: SparkSession, root: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Flag stored rows whose user id is not a UUID; quarantines those rows."""
    checked = store.store_uuid_check(current_store(spark, root, ["duration"]))
    files.write_table(checked.filter(~F.col("is_uuid")), _out(spark, out_dir, "non_uuid_rows"))
    return checked


# --- nearest city ----------------------------------------------------------

def nearest_city(spark: SparkSession, root: str) -> DataFrame:
    """Every current interaction with its nearest city and the squared distance."""
    return enriched_store(spark, root)


def interaction_cities(spark: SparkSession, root: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Each interaction with its city, also written as one text record per row."""
    path = _out(spark, out_dir, "interaction_cities")
    table = files.materialize(spark, reports.interaction_cities(enriched_store(spark, root)),
                              path + "/table")
    files.write_text(table.select(interaction_city_record().alias("record")), "record",
                     path + "/records")
    return table


def interaction_city_record():
    """``InteractionCity(id,ts,dur,City(name,lat,lon,cc))`` in the JVM's number form."""
    c = F.col
    city = F.concat(
        F.lit("City("), text_or_null(c("city_name")), F.lit(","),
        jvm_double_text(c("city_latitude")), F.lit(","),
        jvm_double_text(c("city_longitude")), F.lit(","),
        text_or_null(c("city_country")), F.lit(")"))
    return F.concat(
        F.lit("InteractionCity("), text_or_null(c("user_id")), F.lit(","),
        jvm_double_text(c("time_stamp")), F.lit(","), jvm_double_text(c("duration")),
        F.lit(","), F.when(c("city_name").isNull(), F.lit("null")).otherwise(city), F.lit(")"))


def enriched_interactions_text(spark: SparkSession, root: str, out_dir: str | None = None
                               ) -> DataFrame:
    """The enriched records as written text, read back."""
    path = _out(spark, out_dir, "enriched_text")
    rows = reports.interaction_cities(enriched_store(spark, root))
    files.write_text(rows.select(interaction_city_record().alias("record")), "record", path)
    return files.read_text(spark, path)


# --- city reports ----------------------------------------------------------

TOP_CITY_COLUMNS = ["name", "country", "latitude", "longitude", "num_interactions"]


def write_top_cities(report: DataFrame, path: str) -> str:
    """The sorted, headerless report file: name,country,latitude,longitude,count."""
    return files.write_csv(report.orderBy("position").select(*TOP_CITY_COLUMNS), path)


def top_cities(spark: SparkSession, root: str, country: str = reports.WORLD,
               out_dir: str | None = None) -> DataFrame:
    """Cities ranked by assigned interactions, for one country or the world.

    Writes ``top_cities_<country>`` as a sorted headerless CSV.
    """
    path = _out(spark, out_dir, f"top_cities_{country}")
    ranked = files.materialize(
        spark, reports.top_cities(enriched_store(spark, root), country), path + "/table")
    write_top_cities(ranked, path + "/report")
    return ranked


def top_cities_world(spark: SparkSession, root: str) -> DataFrame:
    return top_cities(spark, root, "world")


def top_cities_cn(spark: SparkSession, root: str) -> DataFrame:
    return top_cities(spark, root, "CN")


def top_cities_us(spark: SparkSession, root: str) -> DataFrame:
    return top_cities(spark, root, "US")


def city_counts_table(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Per-city counts from one assignment, written once and shared by views."""
    return files.materialize(spark, reports.city_counts(enriched_store(spark, root)), path)


def city_reports_all_views(spark: SparkSession, root: str, out_dir: str | None = None,
                           views: tuple[str, ...] = ("world", "CN", "US")) -> DataFrame:
    """World, CN and US rankings from a single nearest-city assignment."""
    path = _out(spark, out_dir, "city_views")
    counts = city_counts_table(spark, root, path + "/counts")
    ranked = files.materialize(spark, reports.city_reports_all_views(counts, views),
                               path + "/table")
    for v in views:
        write_top_cities(ranked.filter(F.col("view") == v), f"{path}/top_cities_{v}")
    return ranked


def top_k_per_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top ``k`` cities of every country at once."""
    return reports.top_k_per_country(reports.city_counts(enriched_store(spark, root)), k)


def city_duration_report(spark: SparkSession, root: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Mean duration per city with more than two interactions, by country then name.

    Writes the sorted headerless CSV ``name,country,avg_duration``.
    """
    path = _out(spark, out_dir, "average_city_duration")
    table = files.materialize(
        spark, reports.city_duration_report(enriched_store(spark, root)), path + "/table")
    files.write_csv(table.orderBy("position").select("name", "country", "avg_duration"),
                    path + "/report")
    return table


def user_record():
    """``(user_id,avg_duration)`` in the JVM's number form."""
    return F.concat(F.lit("("), text_or_null(F.col("user_id")), F.lit(","),
                    jvm_double_text(F.col("avg_duration")), F.lit(")"))


def user_duration_report(spark: SparkSession, root: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Mean duration per user of the store; also written as text records."""
    path = _out(spark, out_dir, "user_durations")
    current = current_store(spark, root, ["duration"])
    table = files.materialize(spark, reports.user_duration_report(current), path + "/table")
    files.write_text(table.select(user_record().alias("record")), "record", path + "/records")
    return table


def user_averages_text(spark: SparkSession, root: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Per-user means as written text records, read back."""
    path = _out(spark, out_dir, "user_averages_text")
    rows = reports.user_duration_report(current_store(spark, root, ["duration"]))
    files.write_text(rows.select(user_record().alias("record")), "record", path)
    return files.read_text(spark, path)
