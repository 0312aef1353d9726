"""Spark session helpers shared by the jobs.

Jobs never create their own storage location on a cluster: they write
intermediate tables under the shared folder named by ``spark.checkpoint.dir``.
Only when that setting is absent (a laptop or a test run) is a private
temporary folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import secrets
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SALT_CONF = "spark.geotally.pseudonymSalt"
DRAWN_SALT_CONF = "spark.geotally.drawnSalt"


def build_session(app_name: str = "geotally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    UTC time zone, adaptive execution with skew-join splitting, Arrow for
    pandas exchange and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="geotally-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def run_dir(path: str) -> str:
    """A fresh folder under ``path`` for what one run of a restartable job
    publishes, so that a rerun neither fails on nor replaces earlier output."""
    return f"{path}/run-{uuid.uuid4().hex[:12]}"


def pseudonym_salt(spark: SparkSession) -> str:
    """The private salt from the session's settings.  Without one, a random
    salt holds for this session: pseudonyms then differ between sessions."""
    salt = spark.conf.get(SALT_CONF, None) or spark.conf.get(DRAWN_SALT_CONF, None)
    if not salt:
        salt = secrets.token_hex(32)
        spark.conf.set(DRAWN_SALT_CONF, salt)
    return salt


def table_path(root: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return os.path.join(root, f"{name}.parquet")
