"""Jobs on who uses the service where and when, over the full store of writes,
streamed reports and trace sessions."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.scalars import keyed_pseudonym
from geotally.operators import borders, maps, usage
from geotally.operators.nearest import nearest_city
from geotally.plans.analytics import city_table
from geotally.plans.ingest import full_store_state
from geotally.session import SALT_CONF, run_dir, work_dir
from geotally.sources import files, tables


def interactions_within_borders(spark: SparkSession, root: str, salt: str | None = None) -> DataFrame:
    """Interactions and users inside every border feature, also those without any."""
    features = files.materialize(spark, maps.scan_features(tables.border_files(spark, root)),
                                 work_dir(spark, "features"))
    return borders.usage_by_feature(full_store_state(spark, root, salt), features)


def weekly_retention(spark: SparkSession, root: str, salt: str | None = None) -> DataFrame:
    """How many users of each week's cohort are active again in later weeks."""
    return usage.weekly_retention(full_store_state(spark, root, salt))


def city_flows(spark: SparkSession, root: str, salt: str | None = None) -> DataFrame:
    """How often users' successive interactions lead from one city to another."""
    return usage.city_flows(nearest_city(full_store_state(spark, root, salt), city_table(spark, root)))


def publish_interactions(spark: SparkSession, root: str, salt: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The full store for outside readers: pseudonyms for user ids, cities for
    coordinates.  Written as a table.

    ``salt`` is private; it comes from the caller or the session's setting, and
    without either every run draws its own.
    """
    salt = salt or spark.conf.get(SALT_CONF, None) or secrets.token_hex(32)
    rows = full_store_state(spark, root, salt)
    users, turn = rows.select("user_id").distinct(), 0
    # An id in the store could be a pseudonym that was published before.
    while True:
        name = keyed_pseudonym(F.col("user_id"), f"{salt}:{turn}")
        if users.select(name.alias("user_id")).join(users, "user_id", "left_semi").isEmpty():
            break
        turn += 1
    released = nearest_city(rows, city_table(spark, root)).select(
        name.alias("user_id"), "time_stamp", "duration", "city_name", "city_country")
    path = f"{out_dir.rstrip('/')}/published" if out_dir else work_dir(spark, "published")
    return files.materialize(spark, released, run_dir(path))
