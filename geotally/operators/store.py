"""The keyed interaction store on append-only Parquet.

Every write is kept with its write order; the current state is resolved on
read with last-write-wins per key (user_id, time_stamp).  Resolution is a
hash aggregate (``max_by`` per value over one numeric write-order key)
rather than a window, so it combines map-side and a key written many times
costs nothing extra in the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.scalars import UUID_PATTERN
from geotally.schemas import INTERACTION_COLUMNS

KEY = ["user_id", "time_stamp"]
VALUES = ["duration", "latitude", "longitude"]


_KEY_TYPE = "decimal(38,0)"
_TIME_SCALE = Decimal(10) ** 20
_RANK_SCALE = Decimal(2) ** 64
_SEQ_OFFSET = Decimal(2) ** 63
# Below every key a real write can have (Spark timestamps start in year 1).
LOWEST_ORDER = Decimal(-(10 ** 37))


def _dec(value: Decimal) -> Column:
    return F.lit(value).cast(_KEY_TYPE)


def write_order_key(t: Column, rank: int, seq: Column) -> Column:
    """One exact numeric key ordering writes by (time, source rank, sequence).

    ``micros(t) * 10**20 + rank * 2**64 + (seq + 2**63)`` as decimal(38,0):
    any timestamp Spark can hold and any long sequence number fit, so the
    order is the lexicographic one, and ``max_by`` over it runs as a hash
    aggregate with fixed-width buffers.  ``rank`` (0, 1 or 2) breaks ties of
    equal time between sources.  A null time sorts below everything.
    """
    micros = F.unix_micros(t).cast(_KEY_TYPE)
    tail = _dec(Decimal(rank) * _RANK_SCALE) + (seq.cast(_KEY_TYPE) + _dec(_SEQ_OFFSET))
    return F.coalesce(micros * _dec(_TIME_SCALE) + tail, _dec(LOWEST_ORDER) + tail)


def write_day(order: Column) -> Column:
    """The UTC day of a write, from its :func:`write_order_key`."""
    micros = F.floor(order / _dec(_TIME_SCALE)).cast("long")
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def latest_by_key(df: DataFrame, key: list[str], order: list[str] | Column,
                  values: list[str]) -> DataFrame:
    """Keep, per key, the values of the row that is last in ``order``.

    ``order`` is either one orderable column (a numeric write-order key:
    the aggregate is then hash-based) or a list of columns compared
    lexicographically.  Values of the winning row are taken whole, nulls and
    NaN included; nothing is merged from older rows.
    """
    if isinstance(order, Column):
        return df.groupBy(*key).agg(*[F.max_by(v, order).alias(v) for v in values])
    winner = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*key).agg(winner.alias("_w")).select(
        *key, *[F.col(f"_w.{v}").alias(v) for v in values],
    )


def current_interactions(writes: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Current store state: one row per (user_id, time_stamp), latest written_at
    then highest write_id wins.

    ``values`` narrows the value columns carried (all three by default), so a
    report that needs only durations does not read coordinates.
    """
    values = list(values) if values else VALUES
    order = write_order_key(F.col("written_at"), 0, F.col("write_id"))
    return latest_by_key(writes, KEY, order, values).select(*KEY, *values)


def rewritten_keys(writes: DataFrame) -> DataFrame:
    """Audit of upserts: keys written more than once, the winning write and whether
    any other write of the key carried different values."""
    order = write_order_key(F.col("written_at"), 0, F.col("write_id"))
    return (
        writes.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("num_writes"),
            F.max_by("write_id", order).alias("winning_write_id"),
            F.count_distinct(F.struct(*VALUES)).alias("_versions"),
        )
        .filter(F.col("num_writes") > 1)
        .select(*KEY, "num_writes", "winning_write_id",
                (F.col("_versions") > 1).alias("changed"))
    )


def store_uuid_check(interactions: DataFrame) -> DataFrame:
    """Flag ids that are not a UUID; ``uuid_text`` is the lower-cased UUID or null."""
    is_uuid = F.coalesce(F.col("user_id").rlike(UUID_PATTERN), F.lit(False))
    return interactions.select(
        "user_id", "time_stamp", is_uuid.alias("is_uuid"),
        F.when(is_uuid, F.lower("user_id")).alias("uuid_text"),
    )


def merge_sources(*sources: DataFrame) -> DataFrame:
    """Last-write-wins over several write histories.

    Each source carries the interaction columns plus ``_order``, a
    :func:`write_order_key` comparable across sources.
    """
    union = sources[0]
    for s in sources[1:]:
        union = union.unionByName(s)
    return latest_by_key(union, KEY, F.col("_order"), VALUES).select(*INTERACTION_COLUMNS)


def writes_with_order(writes: DataFrame) -> DataFrame:
    """Store writes tagged with a cross-source write order (time, rank 1, write_id)."""
    return writes.select(
        *INTERACTION_COLUMNS,
        write_order_key(F.col("written_at"), 1, F.col("write_id")).alias("_order"),
    )
