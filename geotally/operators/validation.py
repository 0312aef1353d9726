"""Validation and normalization of posted JSON reports.

A report is accepted when its body is a strict JSON object whose
``user_id`` is a string or a number, and whose ``time_stamp``,
``duration`` and ``coords.latitude`` / ``coords.longitude`` are each a JSON
number or a string that, trimmed, is a decimal number (optional sign,
fraction, exponent) or nan / inf / infinity in any case.  ``coords`` must be
an object.  With repeated keys the last one counts; other keys are ignored;
ranges are not checked.

Bodies are parsed once into Spark's VARIANT type, which keeps each value's
JSON type (string, number, boolean, null, array, object); the checks are
plain column expressions on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.scalars import REPORT_NUMBER_PATTERN

REASONS = ["malformed", "user_id", "time_stamp", "duration", "coords", "latitude", "longitude"]
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# A user_id written as a number; a key's own quote never follows a backslash.
NUMBER_ID_PATTERN = r'(?<!\\)("user_id"[ \t\r\n]*:[ \t\r\n]*)(-?[0-9][0-9.eE+-]*)'
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key keep its last value instead of failing the parse."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def parse_single_value(body: Column) -> Column:
    """The body as a VARIANT when it is exactly one strict JSON value, else null.

    The parser stops after the first complete value, so the body is parsed as
    the first of two elements. The second is the body's own hash, which the body
    cannot hold: it is missing if anything in the body ends the array early.
    """
    own = F.xxhash64(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), own.cast("string"), F.lit("]")))
    single = F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == own, F.lit(False)) & (
        F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number_kind(kind: Column) -> Column:
    return F.coalesce(kind.rlike(_NUMERIC_TYPES), F.lit(False))


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def _number(v: Column, path: str) -> tuple[Column, Column]:
    """(is valid, double value) of one numeric field."""
    kind = _kind(v, path)
    text = _trimmed(F.try_variant_get(v, path, "string"))
    is_num = _is_number_kind(kind)
    is_text = F.coalesce(kind == F.lit("STRING"), F.lit(False)) & F.coalesce(
        text.rlike(REPORT_NUMBER_PATTERN), F.lit(False))
    value = F.when(is_num, F.try_variant_get(v, path, "double")).when(
        is_text, text.try_cast("double"))
    return is_num | is_text, value


def parse_reports(reports: DataFrame) -> DataFrame:
    """Every report with its verdict: report_id, received_at, body, is_valid,
    reason (first failing check, null when valid) and the normalized fields
    user_id, time_stamp, duration, latitude, longitude (null when invalid).

    Parsing takes most of the work, so reports are first dealt to all tasks: a few
    large files would else keep a few tasks busy.
    """
    allow_repeated_keys(reports.sparkSession)
    reports = reports.repartition("report_id")
    v = parse_single_value(F.col("body"))
    top = F.schema_of_variant(v)
    is_object = F.coalesce(top.startswith("OBJECT"), F.lit(False))
    uid_kind = _kind(v, "$.user_id")
    uid_ok = F.coalesce(uid_kind == F.lit("STRING"), F.lit(False)) | _is_number_kind(uid_kind)
    ts_ok, ts = _number(v, "$.time_stamp")
    dur_ok, dur = _number(v, "$.duration")
    coords_ok = F.coalesce(_kind(v, "$.coords").startswith("OBJECT"), F.lit(False))
    lat_ok, lat = _number(v, "$.coords.latitude")
    lon_ok, lon = _number(v, "$.coords.longitude")
    reason = (
        F.when(~is_object, F.lit("malformed"))
        .when(~uid_ok, F.lit("user_id"))
        .when(~ts_ok, F.lit("time_stamp"))
        .when(~dur_ok, F.lit("duration"))
        .when(~coords_ok, F.lit("coords"))
        .when(~lat_ok, F.lit("latitude"))
        .when(~lon_ok, F.lit("longitude"))
    )
    parsed = reports.select("*", reason.alias("reason"),
                            v.alias("_v"), _is_number_kind(uid_kind).alias("_number_id"), ts.alias("_ts"), dur.alias("_dur"),
                            lat.alias("_lat"), lon.alias("_lon"))
    # A filter on the verdict can't pass a generator, so it doesn't parse the bodies again.
    parsed = parsed.select(F.inline(F.array(F.struct(*parsed.columns))))
    ok = F.col("reason").isNull()
    quoted = F.regexp_replace("body", NUMBER_ID_PATTERN, '$1"$2"')
    return parsed.select(
        *reports.columns,
        ok.alias("is_valid"), "reason",
        # A number keeps the text it was written with.
        F.when(ok, F.when(F.col("_number_id"), F.from_json(quoted, "user_id string").user_id)
               .otherwise(F.try_variant_get(F.col("_v"), "$.user_id", "string"))).alias("user_id"),
        F.when(ok, F.col("_ts")).alias("time_stamp"),
        F.when(ok, F.col("_dur")).alias("duration"),
        F.when(ok, F.col("_lat")).alias("latitude"),
        F.when(ok, F.col("_lon")).alias("longitude"),
    )


def accepted_reports(parsed: DataFrame) -> DataFrame:
    """Normalized rows of the accepted reports."""
    return parsed.filter(F.col("is_valid")).select(
        "report_id", "received_at", "user_id", "time_stamp", "duration", "latitude",
        "longitude")


def json_number(x: Column) -> Column:
    """A double as a JSON number token; NaN and infinities as NaN, Infinity, -Infinity."""
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(x.cast("string"))
    )


def acknowledgement(user_id: Column, time_stamp: Column, duration: Column,
                    latitude: Column, longitude: Column) -> Column:
    """The acknowledgement document of an accepted report, as JSON text.

    Numbers are written as number tokens, non-finite ones included (which
    ``to_json`` would turn into strings); the id is escaped by ``to_json``.
    """
    head = F.to_json(F.struct(user_id.alias("user_id")))
    return F.concat(
        F.regexp_replace(head, r"\}$", ""),
        F.lit(',"time_stamp":'), json_number(time_stamp),
        F.lit(',"duration":'), json_number(duration),
        F.lit(',"coords":{"latitude":'), json_number(latitude),
        F.lit(',"longitude":'), json_number(longitude), F.lit("}}"),
    )
