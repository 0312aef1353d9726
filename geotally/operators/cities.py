"""Gazetteer lines to the city table keyed by name.

A gazetteer line has tab-separated fields with no quoting; fields 1, 4, 5, 8
and 10 (zero-based) are the name, latitude, longitude, country code and
first-level admin code.  Beijing's districts (country CN, admin1 22) are
folded into Beijing itself by dropping the district lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.scalars import decimal_value, strip_commas

# The district rule: lines of this country and admin1 code are dropped,
# except the line of the city that stands for them.
DISTRICT_COUNTRY = "CN"
DISTRICT_ADMIN1 = "22"
DISTRICT_KEEP_NAME = "Beijing"
MIN_FIELDS = 11


def scan_gazetteer(gazetteer_lines: DataFrame) -> DataFrame:
    """Raw fields of every line: line_no, num_fields, name, latitude_text,
    longitude_text, country, admin1 (null when the line is too short)."""
    fields = F.split(F.col("line"), "\t", -1)
    return gazetteer_lines.select(
        "line_no",
        F.size(fields).alias("num_fields"),
        F.get(fields, 1).alias("name"),
        F.get(fields, 4).alias("latitude_text"),
        F.get(fields, 5).alias("longitude_text"),
        F.get(fields, 8).alias("country"),
        F.get(fields, 10).alias("admin1"),
    )


def _classified(gazetteer_lines: DataFrame, country: str = DISTRICT_COUNTRY,
                admin1: str = DISTRICT_ADMIN1, keep: str = DISTRICT_KEEP_NAME) -> DataFrame:
    fields = F.split(F.col("line"), "\t", -1)
    g = gazetteer_lines.select(
        "line_no", "line",
        F.size(fields).alias("num_fields"),
        F.get(fields, 1).alias("_name"),
        F.get(fields, 4).alias("_lat"),
        F.get(fields, 5).alias("_lon"),
        F.get(fields, 8).alias("_country"),
        F.get(fields, 10).alias("_admin1"),
    )
    # Null-safe equality: an empty or missing field never matches.
    district = (
        F.col("_admin1").eqNullSafe(F.lit(admin1)) & F.col("_country").eqNullSafe(F.lit(country))
        & ~F.col("_name").eqNullSafe(F.lit(keep))
    )
    lat = decimal_value(strip_commas(F.col("_lat")))
    lon = decimal_value(strip_commas(F.col("_lon")))
    return g.select(
        "line_no", "line",
        strip_commas(F.col("_name")).alias("name"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        strip_commas(F.col("_country")).alias("country"),
        F.when(F.col("num_fields") < MIN_FIELDS, F.lit("fields"))
        .when(district, F.lit("district"))
        .when(lat.isNull() | lon.isNull(), F.lit("coordinates"))
        .alias("status"),
    )


def city_lines(gazetteer_lines: DataFrame, **district) -> DataFrame:
    """Lines that become cities before the name key is applied."""
    return _classified(gazetteer_lines, **district).filter(F.col("status").isNull()).select(
        "line_no", "name", "latitude", "longitude", "country",
    )


def gazetteer_rejects(gazetteer_lines: DataFrame, **district) -> DataFrame:
    """Quarantine: lines too short (``fields``) or with non-numeric coordinates
    (``coordinates``).  District lines are dropped, not rejected."""
    return _classified(gazetteer_lines, **district).filter(
        F.col("status").isin("fields", "coordinates")
    ).select("line_no", "line", F.col("status").alias("reason"))


def latest_city_per_name(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """Apply the name key: among rows of one name the one latest in ``order`` wins.

    A hash aggregate with partial aggregation, so a name repeated on many lines
    is combined map-side before the shuffle.
    """
    return lines.groupBy("name").agg(
        *[F.max_by(c, F.col(order)).alias(c) for c in ("latitude", "longitude", "country")])


def prepare_cities(gazetteer_lines: DataFrame, **district) -> DataFrame:
    """The city table: one row per distinct name with latitude, longitude, country."""
    return latest_city_per_name(city_lines(gazetteer_lines, **district))


def collapsed_city_names(gazetteer_lines: DataFrame, **district) -> DataFrame:
    """Audit of the name key: names on more than one city line, and the line kept."""
    return (
        city_lines(gazetteer_lines, **district)
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("num_lines"),
            F.count_distinct("country").alias("num_countries"),
            F.max("line_no").alias("kept_line_no"),
        )
        .filter(F.col("num_lines") > 1)
    )
