"""Map-ready marker tables and border features.

Each map view shows the ten top cities of one country ranking, projected
with spherical Mercator onto an 800 x 700 canvas centred at (400, 350).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.functions.scalars import marker_id, marker_label, mercator_xy
from geotally.operators.validation import allow_repeated_keys, parse_single_value


@dataclass(frozen=True)
class MapView:
    """A map page: the country ranking it shows and its projection."""
    country: str
    scale: float
    center_lon: float
    center_lat: float
    border_codes: tuple[str, ...] | None


# The three pages: ranking country, Mercator scale, centre (longitude,
# latitude) and the border country codes drawn.
VIEWS = {
    "world": MapView("world", 110.0, 0.0, 0.0, None),
    "us": MapView("US", 350.0, -117.0, 47.0, ("USA",)),
    "china": MapView("CN", 700.0, 105.0, 37.5, ("CHN", "HKG", "TWN")),
}
TOP_K = 10


def map_markers(ranked: DataFrame, view: str, k: int = TOP_K, keep: tuple[str, ...] = ()) -> DataFrame:
    """Markers for the first ``k`` positions of a view's ranking: position, name,
    num_interactions, latitude, longitude, x, y, marker_id, label_id, label, after
    the columns in ``keep``."""
    v = VIEWS[view]
    top = ranked.filter(F.col("position") <= k)
    x, y = mercator_xy(F.col("longitude"), F.col("latitude"), v.scale, v.center_lon,
                       v.center_lat)
    mid = marker_id(F.col("name"))
    return top.select(
        *keep, "position", "name", "num_interactions", "latitude", "longitude",
        x.alias("x"), y.alias("y"), mid.alias("marker_id"),
        F.concat(mid, F.lit("count-label")).alias("label_id"),
        marker_label(F.col("name"), F.col("num_interactions")).alias("label"),
    )


def markers_per_country(top: DataFrame) -> DataFrame:
    """Markers of every country's top cities (country_key, rank and the city's
    columns), on the country's own map page or else on the world's."""
    own = {v.country: name for name, v in VIEWS.items() if v.border_codes}
    ranked = top.withColumnRenamed("rank", "position")
    key = F.coalesce("country_key", F.lit(""))
    result = map_markers(ranked.filter(~key.isin(*own)), "world", keep=("country_key",))
    for country, view in own.items():
        result = result.unionByName(map_markers(ranked.filter(key == country), view, keep=("country_key",)))
    return result


_FEATURES = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ]))),
])


def _valid_json(border_files: DataFrame) -> Column:
    """Whether a body is one JSON value and nothing else; keys may repeat."""
    allow_repeated_keys(border_files.sparkSession)
    return parse_single_value(F.col("body")).isNotNull()


def scan_features(border_files: DataFrame) -> DataFrame:
    """One row per feature of every valid GeoJSON body: file_id, feature_no,
    country_code (the ``adm0_a3`` property, key compared ignoring case), name,
    geometry_type, coordinates (JSON text; nesting depth varies)."""
    parsed = border_files.filter(_valid_json(border_files)).select(
        "file_id", F.from_json("body", _FEATURES).alias("_doc"))
    feats = parsed.select("file_id", F.posexplode("_doc.features").alias("feature_no", "_f"))
    props = F.col("_f.properties")
    code = F.map_values(F.map_filter(props, lambda k, _: F.lower(k) == F.lit("adm0_a3")))
    return feats.select(
        "file_id", F.col("feature_no").cast("int").alias("feature_no"),
        F.get(code, 0).alias("country_code"),
        props.getItem("name").alias("name"),
        F.col("_f.geometry.type").alias("geometry_type"),
        F.col("_f.geometry.coordinates").alias("coordinates"),
    )


def border_rejects(border_files: DataFrame) -> DataFrame:
    """Quarantine: border files whose body is not valid JSON."""
    return border_files.filter(~_valid_json(border_files)).select("file_id", "file_name")


def filter_features(features: DataFrame, codes: tuple[str, ...] | None) -> DataFrame:
    """Keep features of the given country codes (exact); ``None`` keeps all."""
    if codes is None:
        return features
    return features.filter(F.col("country_code").isin(*codes))
