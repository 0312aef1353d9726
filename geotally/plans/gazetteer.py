"""Jobs from the raw gazetteer to the city table keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import cities as city_ops
from geotally.operators import store
from geotally.plans.traces import load_csv_store
from geotally.schemas import CITIES_CSV, CITY_COLUMNS, INTERACTION_COLUMNS
from geotally.session import work_dir
from geotally.sources import files, tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else work_dir(spark, name)


def scan_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """The raw fields the city jobs use, one row per gazetteer line."""
    return city_ops.scan_gazetteer(tables.gazetteer_lines(spark, root))


def gazetteer_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer lines that cannot become cities, with the reason."""
    return city_ops.gazetteer_rejects(tables.gazetteer_lines(spark, root))


def collapsed_city_names(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several city lines, and the line the table keeps."""
    return city_ops.collapsed_city_names(tables.gazetteer_lines(spark, root))


def load_city_csv(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load headerless ``name,latitude,longitude,country`` files by position into
    an empty table keyed by name; the later row wins."""
    loaded = files.read_csv(spark, csv_path, CITIES_CSV)
    keyed = store.latest_by_key(loaded, ["name"], ["_file", "_row"],
                                ["latitude", "longitude", "country"])
    return files.materialize(spark, keyed.select(*CITY_COLUMNS), table_path)


def prepare_cities(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The city table: quarantines short or non-numeric lines, writes the
    headerless interchange CSV and loads it into a table keyed by name."""
    path = _out(spark, out_dir, "cities")
    gaz = tables.gazetteer_lines(spark, root)
    files.write_table(city_ops.gazetteer_rejects(gaz), path + "/rejects")
    lines = city_ops.city_lines(gaz)
    # File order is line order, so the keyed load keeps the latest line of a name.
    files.write_exchange_csv(lines.orderBy("line_no").select(*CITY_COLUMNS), path + "/csv")
    return load_city_csv(spark, path + "/csv", path + "/table")


def cities_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None
                         ) -> DataFrame:
    """The city table exported as headerless CSV and loaded back by position."""
    path = _out(spark, out_dir, "cities_csv")
    cities = city_ops.prepare_cities(tables.gazetteer_lines(spark, root))
    files.write_exchange_csv(cities.select(*CITY_COLUMNS), path + "/csv")
    return load_city_csv(spark, path + "/csv", path + "/table")


def interactions_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None
                               ) -> DataFrame:
    """The current store exported as headerless CSV and bulk-loaded back into an
    empty keyed store."""
    path = _out(spark, out_dir, "interactions_csv")
    current = store.current_interactions(tables.interaction_writes(spark, root))
    files.write_exchange_csv(current.select(*INTERACTION_COLUMNS), path + "/csv")
    return load_csv_store(spark, path + "/csv", path + "/store")
