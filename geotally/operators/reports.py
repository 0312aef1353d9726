"""City and user reports over interactions.

All aggregates are hash aggregates with partial (map-side) aggregation, so a
city or user holding most rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.ranking import positions

CITY_FIELDS = ["city_name", "city_country", "city_latitude", "city_longitude"]
WORLD = "world"


def _by_city(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("city_name").isNotNull())


def _city_names(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("city_name", "name").withColumnRenamed(
        "city_country", "country").withColumnRenamed(
        "city_latitude", "latitude").withColumnRenamed("city_longitude", "longitude")


def city_counts(enriched: DataFrame) -> DataFrame:
    """Interactions per assigned city: name, country, latitude, longitude,
    num_interactions.  Rows without a city are skipped; cities with none are absent."""
    return _city_names(
        _by_city(enriched).groupBy(*CITY_FIELDS).agg(
            F.count(F.lit(1)).alias("num_interactions"))
    )


def filter_country(counts: DataFrame, country: str = WORLD) -> DataFrame:
    """Keep one country, compared ignoring case; ``world`` in any case keeps all.

    Applied after the city assignment: filtering cities first would hand
    foreign interactions to domestic cities.
    """
    if country.lower() == WORLD:
        return counts
    return counts.filter(F.lower(F.col("country")) == F.lit(country.lower()))


def rank_by_count(counts: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Position 1..n by num_interactions descending, then name, then country."""
    return positions(
        counts, [F.col("num_interactions").desc(), F.col("name"), F.col("country")],
        within=within)


def top_cities(enriched: DataFrame, country: str = WORLD) -> DataFrame:
    """The ranked city report: name, country, latitude, longitude,
    num_interactions, position."""
    ranked = rank_by_count(filter_country(city_counts(enriched), country))
    return ranked.select("name", "country", "latitude", "longitude", "num_interactions",
                         "position")


def city_reports_all_views(counts: DataFrame, views: tuple[str, ...] = ("world", "CN", "US")
                           ) -> DataFrame:
    """Several country views from one set of counts, numbered within each view."""
    tagged = None
    for v in views:
        part = filter_country(counts, v).withColumn("view", F.lit(v))
        tagged = part if tagged is None else tagged.unionByName(part)
    ranked = rank_by_count(tagged, within=["view"])
    return ranked.select("view", "position", "name", "country", "latitude", "longitude",
                         "num_interactions")


def top_k_per_country(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with most interactions in every country (compared
    ignoring case).  Planned as a per-group limit ahead of the shuffle."""
    from pyspark.sql import Window

    keyed = counts.withColumn("country_key", F.upper("country"))
    w = Window.partitionBy("country_key").orderBy(
        F.col("num_interactions").desc(), "name", "country")
    return keyed.withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= k
    ).select("country_key", "rank", "name", "country", "latitude", "longitude",
             "num_interactions")


def city_duration_report(enriched: DataFrame, min_count_exclusive: int = 2) -> DataFrame:
    """Mean duration per city with more than ``min_count_exclusive`` interactions.

    Every interaction weighs the same (there is no per-user step).  Nulls are
    left out of the mean; NaN makes it NaN.  Numbered by country, then name.
    """
    agg = _city_names(
        _by_city(enriched).groupBy(*CITY_FIELDS).agg(
            F.avg("duration").alias("avg_duration"),
            F.count(F.lit(1)).alias("num_interactions"),
        )
    ).filter(F.col("num_interactions") > min_count_exclusive)
    ranked = positions(agg, [F.col("country"), F.col("name")])
    return ranked.select("name", "country", "avg_duration", "num_interactions", "position")


def user_duration_report(interactions: DataFrame) -> DataFrame:
    """Mean duration per user: nulls left out, NaN propagates, null if none."""
    return interactions.groupBy("user_id").agg(F.avg("duration").alias("avg_duration"))


def interaction_cities(enriched: DataFrame) -> DataFrame:
    """Each interaction with its city; the interaction's own coordinates are dropped."""
    return enriched.select("user_id", "time_stamp", "duration", "city_name",
                           "city_latitude", "city_longitude", "city_country")
