"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  No white space, no nan or inf.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The numeric text a posted report may carry, after trimming white space:
# a decimal number as above, or nan / inf / infinity in any case, with an
# optional sign.
REPORT_NUMBER_PATTERN = (
    r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"
)

# Trace date and time fields; month, day and time parts may lack leading zeros.
TRACE_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
TRACE_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# A UUID written as 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_decimal(col: Column) -> Column:
    """True when the text is a plain decimal number (null stays false)."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_value(col: Column) -> Column:
    """The double value of a plain decimal text, null otherwise."""
    return F.when(is_decimal(col), col.try_cast("double"))


def rtrim_space(col: Column) -> Column:
    """Remove trailing white space, carriage returns included."""
    return F.regexp_replace(col, r"\s+$", "")


def epoch_seconds(date: Column, time: Column) -> Column:
    """Epoch seconds of a ``year-month-day`` date and ``hour:minute:second`` time read as UTC.

    Null when either part is malformed or names no real instant; the parse
    does not depend on the session time zone.
    """
    ok = F.coalesce(date.rlike(TRACE_DATE_PATTERN) & time.rlike(TRACE_TIME_PATTERN),
                    F.lit(False))
    d = F.split(date, "-")
    t = F.split(time, ":")

    def part(arr, idx):
        return F.get(arr, idx).try_cast("int")

    ts = F.try_make_timestamp(
        part(d, 0), part(d, 1), part(d, 2), part(t, 0), part(t, 1),
        F.get(t, 2).try_cast("decimal(8,6)"), F.lit("UTC"),
    )
    # A sixtieth second would count as the next minute.
    return F.when(ok & (part(t, 2) < 60), F.unix_seconds(ts))


def distance_squared(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Planar squared distance in degrees: no great circle, no wrap at +-180."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return dlat * dlat + dlon * dlon


def is_finite(col: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def strip_commas(col: Column) -> Column:
    """Delete every comma."""
    return F.translate(col, ",", "")


def marker_id(name: Column) -> Column:
    """Element id of a map marker: the name without white space (Unicode too) or periods."""
    return F.regexp_replace(name, r"(?U)[\s.]", "")


def marker_label(name: Column, count: Column) -> Column:
    """Marker text: the name, a space and the count in plain decimal."""
    return F.concat_ws(" ", name, count.cast("string"))


def mercator_xy(lon: Column, lat: Column, scale: float, center_lon: float,
                center_lat: float) -> tuple[Column, Column]:
    """Screen position of a spherical Mercator projection centred on (400, 350).

    ``x = 400 + k (lon - lon0)`` and ``y = 350 - k (m(lat) - m(lat0))`` with
    ``m(p) = ln tan(pi/4 + p/2)``, angles in radians.  Latitudes at or beyond
    the poles give an infinite ``y``.
    """
    m0 = math.log(math.tan(math.pi / 4 + math.radians(center_lat) / 2))
    x = F.lit(400.0) + F.lit(float(scale)) * (F.radians(lon) - F.lit(math.radians(center_lon)))
    m = F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    y_inner = F.lit(350.0) - F.lit(float(scale)) * (m - F.lit(m0))
    y = (
        F.when(lat >= 90, F.lit(float("-inf")))
        .when(lat <= -90, F.lit(float("inf")))
        .otherwise(y_inner)
    )
    return x, y


def pseudonym(raw: Column, salt: str) -> Column:
    """A stable UUID-form pseudonym for a raw id, keyed by a secret salt.

    The id is the first 128 bits of ``sha256(salt ':' raw)`` laid out as
    8-4-4-4-12 lower-case hexadecimal digits.  The same salt gives the same id
    in every run and task retry; without the salt the raw id is not
    recoverable from it.
    """
    h = F.sha2(F.concat_ws(":", F.lit(salt), raw), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def keyed_pseudonym(raw: Column, secret: str) -> Column:
    """A UUID-form pseudonym that nobody can recompute without the secret: the first
    128 bits of the id's HMAC with SHA-256."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(x ^ pad for x in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, raw.cast("binary")), 256))
    return F.regexp_replace(F.substring(F.sha2(F.concat(outer, digest), 256), 1, 32),
                            "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def jvm_double_text(col: Column) -> Column:
    """The JVM's text form of a double (``1.704067207E9``), or ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def text_or_null(col: Column) -> Column:
    return F.coalesce(col, F.lit("null"))
